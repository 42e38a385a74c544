"""Nearest neighbours against a search of all pairs."""

import random

import numpy as np
import pytest

from shelfstat.operators.neighbours import PointTree, Tiles, box_distance, nearest_rows


def test_tree_finds_all_points_within_a_radius():
    r = np.random.default_rng(5)
    points, wanted = r.normal(size=(700, 3)).round(1), r.normal(size=(40, 3))
    row, point, _ = PointTree(points, 8).within(wanted, np.full(40, 0.5))
    far = ((wanted[:, None] - points[None]) ** 2).sum(axis=2)
    assert set(zip(row.tolist(), point.tolist())) == {(i, j) for i, j in zip(*np.nonzero(far <= 0.5))}


def test_tiles_fill_space_once():
    r = np.random.default_rng(6)
    sample = r.integers(0, 9, (500, 2)).astype(float)
    tiles = Tiles(sample, 7)
    points = r.normal(4, 20, (300, 2))
    inside = ((points[:, None] >= tiles.low) & (points[:, None] < tiles.high)).all(axis=2)
    assert len(tiles.low) == 7 and (inside.sum(axis=1) == 1).all()
    assert (inside.argmax(axis=1) == tiles.find(points)).all()


@pytest.mark.parametrize("k, tile_points", [(1, 10), (3, 40), (10, 15), (10, 1000)])
def test_same_distances_as_all_pairs(spark, k, tile_points):
    r = random.Random(k)
    dense = [(r.gauss(0, 0.01), r.gauss(0, 0.01)) for _ in range(120)]
    points = dense + [(r.uniform(-50, 50), r.uniform(-50, 50)) for _ in range(60)] + [(1000.0, 0.0)] + [(7.0, 7.0)] * 40
    rows = spark.createDataFrame([(f"p{i}", *p) for i, p in enumerate(points)], "id string, x double, y double")
    found = nearest_rows(rows, "id", ["x", "y"], k, tile_points).collect()
    assert len(found) == len(points)
    places = np.array(points)
    for row in found:
        own = int(row.id[1:])
        far = np.sqrt(((places - places[own]) ** 2).sum(axis=1))
        wanted = np.sort(np.delete(far, own))[:k]
        assert [x.distance for x in row.found] == pytest.approx(wanted.tolist(), abs=1e-12)
        named = [int(x.name[1:]) for x in row.found]
        assert own not in named and len(set(named)) == k
        assert far[named].tolist() == pytest.approx(wanted.tolist(), abs=1e-12)


def test_few_rows_and_none(spark):
    schema = "id string, x double, y double"
    assert nearest_rows(spark.createDataFrame([], schema), "id", ["x", "y"], 2).count() == 0
    one, other = nearest_rows(spark.createDataFrame([("a", 0.0, 0.0), ("b", 3.0, 4.0)], schema), "id", ["x", "y"], 2).collect()
    assert len(one.found) == len(other.found) == 1 and one.found[0].distance == 5


def test_a_radius_reaches_the_same_tiles_as_all_boxes_compared():
    r = np.random.default_rng(8)
    tiles = Tiles(r.normal(size=(600, 3)), 13)
    points, radius = r.normal(size=(200, 3)), r.uniform(0, 1, 200) ** 2
    radius[:3] = np.inf, 0, 100
    row, tile = tiles.within(points, radius)
    wanted = {(i, j) for i in range(200) for j in np.flatnonzero(box_distance(points[i], tiles.low, tiles.high) <= radius[i]).tolist()}
    assert len(row) == len(wanted) and set(zip(row.tolist(), tile.tolist())) == wanted


def test_rows_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    rows = spark.range(30).selectExpr("string(id) AS id", "double(id) AS x").mapInPandas(count, "id string, x double")
    assert nearest_rows(rows, "id", ["x"], 1).count() == 30
    assert computed.value == 30
