"""Small handwritten inputs for edge-case tests (all values are made up)."""

from __future__ import annotations

from shelfstat.plans.tables import LoadedTables
from shelfstat.schema import RAW
from shelfstat.sources.inputs import Inputs


def library(lid, state=1, county=1, staff=None, op=None, emp=None, coll=None, cap=None, db=None,
            name=None, lon=-70.0, lat=40.0, zipcode=1001):
    return (lid, name or f"Library {lid}", "1 Main St", "Town", zipcode, lon, lat,
            staff, op, emp, coll, cap, db, state, county)


def make_tables(spark, **rows) -> LoadedTables:
    """Typed tables loaded from raw rows given per input name (missing inputs are empty)."""
    frames = {name: spark.createDataFrame(rows.get(name, []), RAW[name]) for name in RAW}
    return LoadedTables(Inputs.from_frames(spark, frames))


STATES = [(1, "AA"), (2, "BB")]
STATE_NAMES = [(1, "AA", "Alpha"), (2, "BB", "Beta")]
