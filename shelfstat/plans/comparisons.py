"""Comparing libraries with each other: the nearest one, peers, and standing among all."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.operators.components import components
from shelfstat.operators.neighbours import nearest_rows
from shelfstat.operators.relational import collapse_repeats
from shelfstat.operators.standing import percent_below
from shelfstat.plans.loaders import library_rules
from shelfstat.plans.reports import total_of, with_measure
from shelfstat.plans.tables import LoadedTables, Tables
from shelfstat.schema import MEASURE_KEYS, MEASURES, TOTAL
from shelfstat.session import checkpointed

EARTH_RADIUS_KM = 6371.0

#: What the sum of each measure's columns is called.
TOTALS = {
    "operating_revenues": "total_operating_revenue",
    "capital_revenues": "total_capital_revenue",
    "collection_expenditures": "total_collection_expenditures",
    "employee_expenditures": "total_employee_expenditures",
    "staff_members_counts": "total_staff",
    "databases_counts": "total_databases",
}


def located_libraries(t: LoadedTables) -> DataFrame:
    """Loaded libraries with their exact coordinates in degrees.

    Leaves out those off the map and those whose repeated records differ in a coordinate.
    """
    kept_out = reduce(or_, [F.coalesce(rule, F.lit(False)) for _, rule in library_rules()])
    records = t.inputs["libraries"].where(~kept_out).select("library_id", "longitude", "latitude")
    on_map = F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)
    places = collapse_repeats(records, ["library_id"]).where(F.col("_consistent") & on_map)
    return places.select("library_id", "longitude", "latitude").join(t.libraries.select("library_id"), "library_id", "left_semi")


def on_unit_sphere(longitude: str, latitude: str) -> list[Column]:
    """The point of a unit sphere with these degrees, as three coordinates named x, y and z."""
    east, north = F.radians(longitude), F.radians(latitude)
    return [(F.cos(north) * F.cos(east)).alias("x"), (F.cos(north) * F.sin(east)).alias("y"), F.sin(north).alias("z")]


def nearest_library(t: LoadedTables) -> DataFrame:
    """For every library on the map, the nearest other one and the distance along the surface.

    Places are points of a sphere in space, where straight distances order
    neighbours as distances on the ground do, also across the poles and the 180th meridian.
    """
    places = located_libraries(t).select("library_id", *on_unit_sphere("longitude", "latitude"))
    nearest = F.get("found", F.lit(0))
    arc = 2 * F.asin(F.least(F.lit(1.0), nearest["distance"] / 2))
    return nearest_rows(places, "library_id", ["x", "y", "z"], 1).where(F.size("found") > 0).select(
        "library_id", nearest["name"].alias("nearest_library_id"), (arc * EARTH_RADIUS_KM).alias("distance_km")
    )


def peer_libraries(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` libraries most like each one in county population, staff, revenue and collection spending.

    Figures are compared by their logarithms, so that ratios count. Libraries
    that lack a figure or have a negative one take no part.
    """
    libraries = t.libraries.join(t.counties.select("state_code", "county_code", "county_population"), ["state_code", "county_code"])
    figures = ["county_population"]
    for measure in ("staff_members_counts", "operating_revenues", "collection_expenditures"):
        name = TOTALS[measure]
        libraries = with_measure(libraries, t, measure).withColumn(name, total_of(MEASURES[measure][1]))
        figures.append(name)
    shown = libraries.where(F.least(*[F.col(c).cast(TOTAL) for c in figures]) >= 0)
    sides = shown.select("library_id", *[F.log1p(F.col(c).cast("double")).alias(c) for c in figures])
    found = nearest_rows(sides, "library_id", figures, k)
    ranked = found.select("library_id", F.posexplode("found").alias("place", "peer"))
    return ranked.select(
        "library_id", (F.col("place") + 1).alias("peer_rank"), F.col("peer.name").alias("peer_id"), F.col("peer.distance").alias("distance")
    )


def library_standing(t: Tables) -> DataFrame:
    """Where each library stands in its state and the country, for each measure that it has.

    The share of libraries with a smaller total, in per cent; equal totals stand equal.
    """
    rows = []
    for measure, name in TOTALS.items():
        key, parts = MEASURES[measure]
        joined = with_measure(t.libraries.select("library_id", "state_code", key), t, measure)
        rows.append(joined.select("library_id", "state_code", F.lit(name).alias("measure"), total_of(parts).alias("value")))
    totals = reduce(DataFrame.unionByName, rows)
    return percent_below(
        totals, "value", {"state_percent_below": ["measure", "state_code"], "country_percent_below": ["measure"]}
    ).select("library_id", "measure", "value", "state_percent_below", "country_percent_below")


def joint_reporting_groups(t: Tables) -> DataFrame:
    """Groups of libraries that share measure rows, directly or through others, with each shared row counted once.

    Each library is linked with one library of every measure row it refers to, so a row
    that many share adds as many links as it has libraries, not pairs of them.
    """
    libraries = checkpointed(t.libraries.select(F.xxhash64("library_id").alias("node"), "library_id", *MEASURE_KEYS))
    referred = {name: with_measure(libraries.select("node", key), t, name) for name, (key, _) in MEASURES.items()}
    firsts, links = {}, []
    for name, (key, _) in MEASURES.items():
        firsts[name] = referred[name].groupBy(key).agg(F.min("node").alias("first"))
        fresh = firsts[name].withColumn(key, F.bitwise_not(F.bitwise_not(key)))
        links.append(libraries.select("node", key).join(fresh, key).select("node", "first"))
    found = checkpointed(components(reduce(DataFrame.unionByName, links)))
    group = F.coalesce("component", "node")
    groups = libraries.join(found, "node", "left").groupBy(group.alias("group")).agg(
        F.min("library_id").alias("group_id"), F.count(F.lit(1)).alias("libraries")
    )
    for name in ("operating_revenues", "employee_expenditures", "staff_members_counts"):
        key, parts = MEASURES[name]
        # each measure row belongs to the group of its first library
        rows = firsts[name].join(t.table(name), key).select(F.col("first").alias("node"), total_of(parts).alias("value"))
        totals = rows.join(found, "node", "left").groupBy(group.alias("group")).agg(F.sum("value").cast(TOTAL).alias(TOTALS[name]))
        groups = groups.join(totals, "group", "left")
    return groups.drop("group")
