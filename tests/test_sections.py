"""Section tagging does not depend on bucket size, storage order or file splits."""

import random

import pytest

from shelfstat.schema import RAW
from shelfstat.sources.sections import tag_sections


def brute_force(lines, skip_first_line=True):
    """Sequential scan per file: the heading in force at each line."""
    out = []
    for f in sorted({l[0] for l in lines}):
        current = None
        for _, no, text in sorted((l for l in lines if l[0] == f), key=lambda l: l[1]):
            if skip_first_line and no == 1:
                continue
            t = text.strip("".join(chr(c) for c in range(0x21)))
            heading = "\t" not in t
            if heading:
                current = t
            out.append((f, no, heading, current))
    return sorted(out, key=lambda r: (r[0], r[1]))


def random_listing(seed, files=3, lines_per_file=60):
    rnd = random.Random(seed)
    rows = []
    for f in range(files):
        for no in range(1, lines_per_file + 1):
            r = rnd.random()
            if r < 0.12:
                text = rnd.choice(["ALPHA", "BETA ", " GAMMA", "DELTA, X"])
            elif r < 0.17:
                text = ""
            else:
                text = f"{rnd.randint(0, 9999):06d}\tSchool {no}" + rnd.choice(["", "\t", " "])
            rows.append((f"file{f}.txt", no, text))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket_lines", [1, 2, 7, 1000])
@pytest.mark.parametrize("skip", [True, False])
def test_matches_sequential_scan(spark, bucket_lines, skip):
    lines = random_listing(seed=bucket_lines)
    df = spark.createDataFrame(lines, RAW["school_lines"]).repartition(5)
    got = sorted(
        (tuple(r) for r in tag_sections(df, skip, bucket_lines).drop("text").collect()),
        key=lambda r: (r[0], r[1]),
    )
    assert got == brute_force(lines, skip)
