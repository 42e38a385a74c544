"""Core operators against brute-force Python versions on random small inputs."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfstat.operators.relational import collapse_repeats, nearest_value, top_k_per_group


def random_rows(seed, n=300):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rnd.randint(0, 40)
        name = rnd.choice(["a", "b", None, "é", "a "])
        value = rnd.choice([None, Decimal(rnd.randint(-2, 2))])
        rows.append((key, name, value))
        if rnd.random() < 0.3:
            rows.append((key, name, value))  # exact repeat
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_collapse_repeats_matches_brute_force(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "k int, name string, v decimal(18,0)")
    got = {r.k: (r._rows, r._consistent, r.name if r._consistent else None, r.v if r._consistent else None)
           for r in collapse_repeats(df, ["k"]).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        distinct = set(group)
        ok = len(distinct) == 1
        want[k] = (len(group), ok, group[0][1] if ok else None, group[0][2] if ok else None)
    assert got == want
    # numbers only: the hash-aggregate path
    nums = df.select("k", "v")
    got_n = {r.k: r._consistent for r in collapse_repeats(nums, ["k"]).collect()}
    want_n = {k: len({r[2] for r in rows if r[0] == k}) == 1 for k in {r[0] for r in rows}}
    assert got_n == want_n


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_per_group_matches_brute_force(spark, k):
    rnd = random.Random(k)
    rows = [(rnd.randint(0, 5), f"id{i:03d}", rnd.randint(0, 20)) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, id string, v int").repartition(4)
    ranked = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], k, "r")
    got = sorted((r.g, r.r, r.id) for r in ranked.collect())
    want = []
    for g in {r[0] for r in rows}:
        best = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        want += [(g, i + 1, r[1]) for i, r in enumerate(best)]
    assert got == sorted(want)


def test_nearest_value_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 3), f"id{i:03d}", Decimal(rnd.randint(0, 50))) for i in range(120)]
    df = spark.createDataFrame(rows, "g int, id string, v decimal(38,0)")
    for target in (-3.0, 10.5, 25.0, 99.0):
        got = {r.g: r.id for r in nearest_value(df, "v", target, [F.col("id").asc()], ["g"]).collect()}
        want = {}
        for g in {r[0] for r in rows}:
            best = min((r for r in rows if r[0] == g), key=lambda r: (abs(float(r[2]) - target), -r[2], r[1]))
            want[g] = best[1]
        assert got == want, target
