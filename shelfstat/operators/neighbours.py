"""Exact nearest neighbours among points too many for one machine.

Space is cut into tiles that hold about equally many points, by medians of a
bounded sample. Each tile is searched by itself first. That gives every point a
distance within which its true neighbours lie; where a ball of that radius reaches
into other tiles, the point is sent to those tiles as well. So only points near
a border, or far from all others, are looked at twice, and no pairs of tiles are formed.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.operators.relational import top_k_per_group
from shelfstat.session import checkpointed, stored

#: Points of a tile, about; points that the tiles are planned from, at most.
TILE_POINTS, SAMPLE = 50_000, 500_000
#: Points of a leaf of the tree inside a tile; points that are searched for at once.
LEAF, AT_ONCE = 24, 20_000


class PointTree:
    """Points in leaves of equal size, found by boxes around ever smaller groups of them."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order, self.starts = np.arange(len(points)), np.array([0])
        self.boxes: list[tuple[np.ndarray, np.ndarray]] = []
        while True:
            placed = points[self.order]
            low, high = (f.reduceat(placed, self.starts) for f in (np.minimum, np.maximum))
            self.boxes.append((low, high))
            sizes = np.diff(self.starts, append=len(points))
            if sizes.max() <= leaf:
                break
            # every group is halved along its widest side
            group = np.repeat(np.arange(len(sizes)), sizes)
            along = placed[np.arange(len(points)), (high - low).argmax(axis=1)[group]]
            self.order = self.order[np.lexsort((along, group))]
            self.starts = np.stack([self.starts, self.starts + sizes // 2], axis=1).ravel()
        self.points, self.sizes = points, sizes

    def within(self, wanted: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row of ``wanted``, number of a point, squared distance) of all points within each squared radius."""
        row, group = np.arange(len(wanted)), np.zeros(len(wanted), np.int64)
        for level, (low, high) in enumerate(self.boxes):
            if level:
                row, group = np.repeat(row, 2), np.repeat(2 * group, 2) + np.tile([0, 1], len(group))
            near = box_distance(wanted[row], low[group], high[group]) <= radius[row]
            row, group = row[near], group[near]
        sizes = self.sizes[group]
        row = np.repeat(row, sizes)
        place = np.repeat(self.starts[group] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))
        point = self.order[place]
        distance = ((wanted[row] - self.points[point]) ** 2).sum(axis=1)
        near = distance <= radius[row]
        return row[near], point[near], distance[near]

    def first_radius(self, count: int) -> np.ndarray:
        """For every point, a squared distance within which it has ``count`` points, itself included."""
        found = np.full(len(self.points), np.inf)
        for size in np.unique(self.sizes):
            if size >= count:
                members = self.order[self.starts[self.sizes == size][:, None] + np.arange(size)]
                here = self.points[members]
                distances = ((here[:, :, None] - here[:, None]) ** 2).sum(axis=3)
                found[members] = np.partition(distances, count - 1, axis=2)[:, :, count - 1]
        return found


def box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The squared distance of points from boxes; a little less, so that rounding hides no neighbour."""
    return (np.maximum(0, np.maximum(low - points, points - high)) ** 2).sum(axis=1) * (1 - 1e-12)


class Tiles:
    """Boxes (``low``, ``high``) that fill all of space and hold equally many points of the sample."""

    def __init__(self, sample: np.ndarray, tiles: int):
        sides = sample.shape[1]
        #: (side, place of the cut, node below it, node from it on), or (-1, 0, tile, tile).
        self.nodes: list[tuple[int, float, int, int]] = [(-1, 0.0, 0, 0)]
        boxes, todo = [], [(0, sample, np.full(sides, -np.inf), np.full(sides, np.inf), tiles)]
        while todo:
            node, points, low, high, parts = todo.pop()
            side = int(np.ptp(points, axis=0).argmax()) if len(points) else 0
            cut = float(np.quantile(points[:, side], (parts // 2) / parts)) if parts > 1 and len(points) > 1 else -np.inf
            below = points[:, side] < cut
            if not below.any():
                self.nodes[node] = (-1, 0.0, len(boxes), len(boxes))
                boxes.append((low, high))
                continue
            self.nodes[node] = (side, cut, len(self.nodes), len(self.nodes) + 1)
            self.nodes += [(-1, 0.0, 0, 0)] * 2
            left, right = high.copy(), low.copy()
            left[side] = right[side] = cut
            todo += [(len(self.nodes) - 2, points[below], low, left, parts // 2)]
            todo += [(len(self.nodes) - 1, points[~below], right, high, parts - parts // 2)]
        self.low, self.high = (np.array(b) for b in zip(*boxes))

    def find(self, points: np.ndarray) -> np.ndarray:
        """The tile of each point."""
        found, todo = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while todo:
            node, rows = todo.pop()
            side, cut, below, above = self.nodes[node]
            if side < 0:
                found[rows] = below
            elif len(rows):
                under = points[rows, side] < cut
                todo += [(below, rows[under]), (above, rows[~under])]
        return found

    def within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row of ``points``, tile) of all tiles that a point's squared radius reaches into, its own included."""
        reach = np.sqrt(radius) * (1 + 1e-9)
        rows, tiles, todo = [], [], [(0, np.arange(len(points)))]
        while todo:
            node, some = todo.pop()
            side, cut, below, above = self.nodes[node]
            if side < 0:
                some = some[box_distance(points[some], self.low[below], self.high[below]) <= radius[some]]
                rows.append(some)
                tiles.append(np.full(len(some), below))
            elif len(some):
                todo.append((below, some[points[some, side] - reach[some] <= cut]))
                todo.append((above, some[points[some, side] + reach[some] >= cut]))
        return np.concatenate(rows), np.concatenate(tiles)


class Names:
    """The names at each point, one after another."""

    def __init__(self, names: pd.Series):
        self.sizes = names.str.len().to_numpy()
        self.starts, self.all = np.cumsum(self.sizes) - self.sizes, np.concatenate(names.to_numpy())

    def first(self, row: np.ndarray, point: np.ndarray, distance: np.ndarray, wanted: int, count: int) -> tuple[np.ndarray, ...]:
        """The first ``count`` names of each wanted row by distance: where each row's begin and end, distances, names."""

        def kept(row: np.ndarray) -> np.ndarray:
            return np.arange(len(row)) - np.searchsorted(row, row) < count

        order = np.lexsort((distance, row))
        order = order[kept(row[order])]
        row, point, distance = row[order], point[order], distance[order]
        sizes = self.sizes[point]
        row, distance = np.repeat(row, sizes), np.repeat(distance, sizes)
        name = np.repeat(self.starts[point] - np.cumsum(sizes) + sizes, sizes) + np.arange(len(row))
        some = kept(row)
        return np.searchsorted(row[some], np.arange(wanted + 1)), distance[some], self.all[name[some]]


def cut_up(values: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The stretches of ``values`` between each bound and the next."""
    return [values[start:end] for start, end in zip(bounds.tolist(), bounds[1:].tolist())]


def nearest_rows(rows: DataFrame, name: str, sides: Sequence[str], k: int, tile_points: int = TILE_POINTS) -> DataFrame:
    """The ``k`` nearest other rows of every row, by straight distance.

    ``name`` is a column of unique strings; ``sides`` are the coordinates, which
    are finite doubles. Returns the name and ``found``, an array of up to ``k``
    structs of distance and name, nearest first; equal distances may come in any
    order. Rows at one place are searched for once, however many they are.
    """
    sides = list(sides)
    rows = stored(rows.select(name, *sides))
    some = top_k_per_group(rows.select(name, *sides), sides, [F.col(name)], k + 1)
    places = checkpointed(some.groupBy(*sides).agg(F.collect_list(name).alias("names")))
    count = places.count()
    sample = places.select(*sides).sample(min(1.0, SAMPLE / max(count, 1)), 1).toPandas().to_numpy(float)
    tiles = Tiles(sample.reshape(-1, len(sides)), max(1, -(-count // tile_points)))
    def tile_of(frames):
        for frame in frames:
            yield frame.assign(tile=tiles.find(frame[sides].to_numpy()))

    side_fields = ", ".join(f"`{s}` double" for s in sides)
    found_fields = "distance array<double>, name array<string>"

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        """Neighbours within the tile, and the other tiles that nearer ones may lie in."""
        points, names, tile = frame[sides].to_numpy(), Names(frame["names"]), frame["tile"].iloc[0]
        tree, parts = PointTree(points, max(LEAF, 2 * k + 2)), []
        radius = tree.first_radius(min(k + 1, len(points)))
        for at in range(0, len(points), AT_ONCE):
            some = slice(at, at + AT_ONCE)
            here = points[some]
            bounds, distance, found = names.first(*tree.within(here, radius[some]), len(here), k + 1)
            reach = np.full(len(here), np.inf)
            full = np.diff(bounds) > k
            reach[full] = distance[bounds[1:][full] - 1]
            row, other = tiles.within(here, reach)
            row, other = row[other != tile], other[other != tile]
            others = cut_up(other[np.argsort(row)], np.searchsorted(np.sort(row), np.arange(len(here) + 1)))
            parts.append(frame.iloc[some][sides].assign(
                distance=cut_up(distance, bounds), name=cut_up(found, bounds), reach=reach, others=others
            ))
        return pd.concat(parts)

    def search_others(key: tuple, frame: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if frame.empty or asking.empty:
            return asking[sides].iloc[:0].assign(distance=pd.Series(dtype=object), name=pd.Series(dtype=object))
        tree, names, parts = PointTree(frame[sides].to_numpy()), Names(frame["names"]), []
        for at in range(0, len(asking), AT_ONCE):
            some = asking.iloc[at : at + AT_ONCE]
            # without bounds where its own tile has fewer points than asked for
            radius = np.minimum(some["reach"].to_numpy(), np.finfo(float).max)
            bounds, distance, found = names.first(*tree.within(some[sides].to_numpy(), radius), len(some), k + 1)
            parts.append(some[sides].assign(distance=cut_up(distance, bounds), name=cut_up(found, bounds)))
        return pd.concat(parts)

    tiled = places.mapInPandas(tile_of, f"{side_fields}, names array<string>, tile long")
    near = checkpointed(tiled.groupBy("tile").applyInPandas(search, f"{side_fields}, {found_fields}, reach double, others array<long>"))
    asking = near.select(*sides, "reach", F.explode("others").alias("tile"))
    further = tiled.groupBy("tile").cogroup(asking.groupBy("tile")).applyInPandas(search_others, f"{side_fields}, {found_fields}")
    merged = (
        near.select(*sides, "distance", "name").unionByName(further)
        .select(*sides, F.arrays_zip("distance", "name").alias("found"))
        .groupBy(*sides).agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found"))
    )
    others = F.slice(F.filter("found", lambda x: x["name"] != F.col(name)), 1, k)
    rooted = F.transform(others, lambda x: F.struct(F.sqrt(x["distance"]).alias("distance"), x["name"].alias("name")))
    return rows.select(name, *sides).join(merged, sides).select(name, rooted.alias("found"))
