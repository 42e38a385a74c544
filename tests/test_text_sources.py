"""Text files -> raw input tables: a round trip through the original layouts."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfstat.functions.expr import WHITESPACE_RUN
from shelfstat.schema import RAW
from shelfstat.sources.inputs import Inputs
from shelfstat.sources.text import LAYOUTS, read_numbered_lines, read_text_inputs


def render(df, name, folder):
    """Write a raw table as its text file: a header line, then one line per row."""
    layout = LAYOUTS[name]
    path = os.path.join(folder, layout.file)
    rows = df.collect()
    sep = {"\t": "\t", ",": ","}.get(layout.separator, "  ")
    with open(path, "w", encoding="utf-8") as fh:
        if layout.separator is None:
            for r in sorted(rows, key=lambda r: r.line_no):
                fh.write(r.line + "\n")
            return
        if layout.header:
            fh.write("HEADER LINE\n")
        order = (lambda r: r.line_no) if name == "state_names" else (lambda r: tuple(str(v) for v in r))
        for r in sorted(rows, key=order):
            cells = [r[c] for c in df.columns if not (name == "state_names" and c == "line_no")]
            fh.write(sep.join("" if v is None else str(v) for v in cells) + "\n")


def test_numbered_lines_across_many_splits(spark):
    folder = tempfile.mkdtemp(prefix="text-test-")
    with open(os.path.join(folder, "a.txt"), "w") as fh:
        for i in range(1, 5001):
            fh.write(f"line {i} " + "x" * (i % 37) + "\n")
    with open(os.path.join(folder, "b.txt"), "w") as fh:
        fh.write("only\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_numbered_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r.line_no, r.line) for r in got if r.source_file.endswith("/a.txt"))
    assert [n for n, _ in a] == list(range(1, 5001))
    assert all(line.startswith(f"line {n} ") for n, line in a)
    assert [(r.line_no, r.line) for r in got if r.source_file.endswith("/b.txt")] == [(1, "only")]


def test_files_of_one_name_in_two_folders_stay_apart(spark):
    folder = tempfile.mkdtemp(prefix="text-test-")
    for part, lines in (("one", "a\nb\n"), ("two", "c\n")):
        os.mkdir(os.path.join(folder, part))
        with open(os.path.join(folder, part, "schools.txt"), "w") as fh:
            fh.write(lines)
    got = read_numbered_lines(spark, f"{folder}/*/schools.txt").select("line_no", "line").collect()
    assert sorted(map(tuple, got)) == [(1, "a"), (1, "c"), (2, "b")]


def test_round_trip_of_clean_inputs(spark, odd_dir):
    src = Inputs(spark, odd_dir)
    folder = tempfile.mkdtemp(prefix="text-test-")
    clean = {}
    for name in RAW:
        df = src[name]
        layout = LAYOUTS[name]
        if layout.separator is not None and name != "state_names":
            df = df.dropna()
            for f in df.schema.fields:
                if f.dataType.simpleString() != "string":
                    continue
                # a cell cannot hold its separator, surrounding blanks or be empty
                bad = r"[\t,]|^\s|\s$" if layout.separator != WHITESPACE_RUN else r"\s"
                df = df.where(~F.col(f.name).rlike(bad) & (F.col(f.name) != ""))
        clean[name] = df
        render(df, name, folder)
    back = read_text_inputs(spark, folder)
    for name in RAW:
        want = sorted(tuple(r) for r in clean[name].collect())
        got = [tuple(r) for r in back[name].select(*RAW[name].names).collect()]
        if LAYOUTS[name].separator is None:
            # one source file per listing here, rendered under the layout's file name
            # and a carriage return before the line feed is part of the line end
            want = sorted((f"file:{folder}/{LAYOUTS[name].file}", r[1], r[2].rstrip("\r")) for r in want)
        assert sorted(got) == want, name


def test_short_or_bad_cells(spark):
    folder = tempfile.mkdtemp(prefix="text-test-")
    path = os.path.join(folder, "county.csv")
    with open(path, "w") as fh:
        # made-up county lines for the test: a good one, a short one, a bad number
        fh.write("STATE,COUNTY,POP,NAME\n1,3,100,Ash County, North\n2,5\n3,x,10,Bad\n")
    from shelfstat.sources.text import read_delimited

    rows = sorted(tuple(r) for r in read_delimited(spark, path, "counties").collect())
    assert rows == [(1, 3, 100, "Ash County, North"), (2, 5, None, None), (3, None, 10, "Bad")]
    with pytest.raises(Exception):
        read_delimited(spark, path, "counties", strict=True).collect()
