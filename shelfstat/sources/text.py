"""Reading the original text files of the library statistics into the raw input tables.

The files are plain text: white-space, comma or tab separated cells bound to
columns by position, a header line to skip (except in the name lookup), and
the school listing, whose line order carries meaning. Spark's text reader
gives lines without numbers, so :func:`read_numbered_lines` numbers them
without putting a file on one task: every input split is identified by its
file and start offset, lines are numbered inside each split, and a small
per-file table of split sizes turns those into line numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.functions.expr import WHITESPACE_RUN, split_cells, trim_control
from shelfstat.schema import RAW
from shelfstat.sources.inputs import Inputs

TAB = "\t"
COMMA = ","


@dataclass(frozen=True)
class Layout:
    """How one input file is laid out: its name, cell separator and header."""

    file: str
    separator: str | None  # regex; None for line tables (one row per line)
    header: bool = True
    rest_in_last_cell: bool = False  # the last column takes the rest of the line


# File layouts of the eleven inputs (file name, separator, header line).
LAYOUTS: dict[str, Layout] = {
    "states": Layout("states.txt", WHITESPACE_RUN),
    "state_names": Layout("state_code_and_names.txt", TAB, header=False),
    "school_lines": Layout("schools.txt", None),
    "counties": Layout("county.csv", COMMA, rest_in_last_cell=True),
    "operating_revenues": Layout("operating_revenues.txt", WHITESPACE_RUN),
    "capital_revenues": Layout("capital_revenues.txt", WHITESPACE_RUN),
    "collection_expenditures": Layout("collection_expenditures.txt", WHITESPACE_RUN),
    "employee_expenditure_lines": Layout("employee_expenditures.txt", None),
    "staff_members_counts": Layout("staff_members_counts.txt", WHITESPACE_RUN),
    "databases_counts": Layout("databases_counts.txt", WHITESPACE_RUN),
    "libraries": Layout("library.txt", TAB),
}


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``source_file`` (its full path), ``line_no``, ``line`` of every line of the text files at ``path``.

    Line numbers start at 1 in each file and follow file order. Lines are
    numbered within each input split from the scan's own row order, then
    offset by the sizes of the file's earlier splits (a small aggregate and a
    window over one row per split), so no file has to fit one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("source_file", "_start").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("source_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return raw.join(splits, ["source_file", "_start"]).select(
        "source_file",
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _cell(cells: Column, i: int, dt: T.DataType, strict: bool) -> Column:
    c = F.get(cells, i)
    if isinstance(dt, T.StringType):
        return c
    value = F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast(dt)) if isinstance(
        dt, (T.IntegerType, T.LongType)
    ) else c.try_cast(dt)
    if strict:
        return F.when(c.isNull() | value.isNotNull(), value).otherwise(
            F.raise_error(F.concat(F.lit("cannot read cell: "), c))
        ).cast(dt)
    return value


def read_delimited(spark: SparkSession, path: str, name: str, strict: bool = False) -> DataFrame:
    """One raw input table from its text file, cells bound to columns by position.

    Cells are split after trimming each line; extra cells are ignored. A
    missing or unreadable cell is null (and loading then quarantines the
    row), or with ``strict`` fails the read.
    """
    layout = LAYOUTS[name]
    schema = RAW[name]
    if layout.separator is None:
        return read_numbered_lines(spark, path)
    lines = read_numbered_lines(spark, path)
    if layout.header:
        lines = lines.where(F.col("line_no") != 1)
    if name == "state_names":
        columns = [f for f in schema.fields if f.name != "line_no"]
    else:
        columns = list(schema.fields)
    text = trim_control("line")
    if layout.rest_in_last_cell:
        parts = F.split(text, layout.separator, len(columns))
    else:
        parts = split_cells(text, layout.separator)
    body = lines.select("line_no", parts.alias("_cells"))
    if strict:
        body = body.where(
            F.when(F.size("_cells") >= len(columns), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("short line "), F.col("line_no").cast("string")))
            )
        )
    cells = [_cell(F.col("_cells"), i, f.dataType, strict).alias(f.name) for i, f in enumerate(columns)]
    if name == "state_names":
        return body.select("line_no", *cells)
    return body.select(*cells)


def read_text_inputs(spark: SparkSession, folder: str, strict: bool = False) -> Inputs:
    """All eleven raw inputs read from the original text files in ``folder``."""
    frames = {
        name: read_delimited(spark, f"{folder.rstrip('/')}/{layout.file}", name, strict)
        for name, layout in LAYOUTS.items()
    }
    return Inputs.from_frames(spark, frames)


def write_inputs(inputs: Inputs, folder: str) -> None:
    """Store raw inputs as ``<name>.parquet`` tables, the layout jobs read from."""
    for name in RAW:
        inputs[name].write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}.parquet")
