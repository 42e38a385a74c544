"""Running totals over groups too large for one task.

A plain window puts a whole group on one task. Here each group is cut into
cells by ranges of a random 64-bit key; the cells' sums, a few rows, give each
cell its start, and a window runs inside each cell only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELL_BITS = 10


def with_total_before(
    rows: DataFrame, group: str, key: str, tie: str, value: str, name: str, bits: int = CELL_BITS
) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows ordered before this one.

    Rows are ordered by ``key`` (a random long, such as a hash), then ``tie``.
    ``group`` must not be null. Rows equal in all of these follow each other in
    any order.
    """
    celled = rows.withColumn("_cell", F.shiftrightunsigned(F.col(key), 64 - bits))
    starts = (
        celled.groupBy(group, "_cell")
        .agg(F.sum(value).alias("_sum"))
        .withColumn(
            "_start",
            F.coalesce(
                F.sum("_sum").over(
                    Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(group, "_cell", "_start")
    )
    inside = (
        Window.partitionBy(group, "_cell")
        .orderBy(key, tie)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        celled.join(starts, [group, "_cell"])
        .withColumn(name, F.col("_start") + F.sum(value).over(inside) - F.col(value))
        .drop("_cell", "_start")
    )
