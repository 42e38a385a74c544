"""Nearest libraries, peers and standing on small made-up tables, against plain searches."""

import math
import random

import pytest

from inputs import STATES, library, make_tables
from shelfstat.operators.standing import percent_below
from shelfstat.plans import comparisons


def arc(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def test_nearest_library_everywhere_on_earth(spark):
    r = random.Random(8)
    places = {f"L{i}": (r.uniform(-75, -70), r.uniform(40, 42)) for i in range(80)}
    places |= {"west": (-179.99, 10.0), "east": (179.98, 10.0), "pole1": (0.0, 89.9), "pole2": (180.0, 89.9), "alone": (20.0, -60.0)}
    places |= {"same1": (5.0, 5.0), "same2": (5.0, 5.0), "same1 ": (5.0, 5.0)}
    rows = [library(name, lon=lon, lat=lat) for name, (lon, lat) in places.items()] * 2
    rows += [library("off", lon=181.0), library("nan", lon=float("nan")), library("moved", lon=1.1), library("moved", lon=1.2)]
    rows += [library("alone", lon=21.0, lat=-60.0)[:3] + (None,) + library("alone", lon=21.0, lat=-60.0)[4:]]  # kept out by its null
    found = comparisons.nearest_library(make_tables(spark, libraries=rows)).collect()
    assert {x.library_id for x in found} == set(places) and len(found) == len(places)
    for row in found:
        near = min(arc(places[row.library_id], p) for name, p in places.items() if name != row.library_id)
        assert row.distance_km == pytest.approx(near, abs=1e-6)
        assert arc(places[row.library_id], places[row.nearest_library_id]) == pytest.approx(near, abs=1e-6)
        assert row.library_id != row.nearest_library_id


def test_one_library_has_no_neighbour(spark):
    assert comparisons.nearest_library(make_tables(spark, libraries=[library("A")])).count() == 0


def test_peers_match_a_search_of_all(spark):
    r = random.Random(9)
    figures = {i: (r.choice([0, 5, 5000]), r.choice([0, 7, 900]), r.randrange(-1, 4)) for i in range(60)}
    t = make_tables(
        spark, states=STATES, counties=[(1, 1, 500, "One"), (1, 2, 90000, "Two")],
        libraries=[library(f"L{i}", county=1 + i % 3, staff=i, op=i, coll=i) for i in figures],
        staff_members_counts=[(i, float(a), 0.0) for i, (a, _, _) in figures.items()],
        operating_revenues=[(i, float(b), 0.0, 0.0, 0.0) for i, (_, b, _) in figures.items()],
        collection_expenditures=[(i, float(c), 0.0, 0.0) for i, (_, _, c) in figures.items()],
    )
    sides = {f"L{i}": [math.log1p(x) for x in (500 if i % 3 == 0 else 90000, *f)] for i, f in figures.items() if f[2] >= 0 and i % 3 < 2}
    found = comparisons.peer_libraries(t).collect()
    assert {x.library_id for x in found} == set(sides)
    for name, place in sides.items():
        mine = sorted((x for x in found if x.library_id == name), key=lambda x: x.peer_rank)
        wanted = sorted(math.dist(place, p) for other, p in sides.items() if other != name)[:10]
        assert [x.peer_rank for x in mine] == list(range(1, 1 + len(wanted)))
        assert [x.distance for x in mine] == pytest.approx(wanted, abs=1e-9)
        assert all(math.dist(place, sides[x.peer_id]) == pytest.approx(x.distance, abs=1e-9) for x in mine)
        assert len({x.peer_id for x in mine} | {name}) == 1 + len(mine)


def test_percent_below_is_a_plain_count(spark):
    r = random.Random(10)
    rows = [(r.choice("aab"), r.choice([0, 0, 0, r.randrange(50)])) for _ in range(500)]
    found = percent_below(spark.createDataFrame(rows, "g string, v long").withColumnRenamed("g", "group"), "v",
                          {"own": ["group"], "all": []}).collect()
    assert len(found) == len(rows)
    for row in found:
        own = [v for g, v in rows if g == row.group]
        assert row.own == pytest.approx(100 * sum(v < row.v for v in own) / len(own))
        assert row["all"] == pytest.approx(100 * sum(v < row.v for _, v in rows) / len(rows))
