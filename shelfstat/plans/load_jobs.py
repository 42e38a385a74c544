"""Load jobs: parse, validate and store the ten typed tables, and run reports
on what is stored.

``seed_all`` replaces every table; ``seed_if_empty`` fills only tables that
are absent or empty, so a stopped load can be resumed. Both build all
tables from the raw inputs with the loaders, and store next to them the
quarantined rows, the school rejects and the findings of the three checks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.operators.relational import CONSISTENT
from shelfstat.plans import checks as C
from shelfstat.plans import reports as R
from shelfstat.plans.loaders import Load
from shelfstat.plans.schools import school_rejects
from shelfstat.plans.tables import LoadedTables, Tables, loaded
from shelfstat.schema import KEYS, LOADED, TABLE_ORDER
from shelfstat.sources import store

COUNTS_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


#: Stored next to the tables: what loading kept out, and what the checks found.
SIDE_TABLES = ("quarantine", "school_rejects", "check_primary_keys", "check_foreign_keys", "check_columns")


class StoredTables(Tables):
    """The typed tables as last stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        df = store.read_stored(self.spark, self.root, name, LOADED[name])
        if df is None:
            raise FileNotFoundError(f"table {name!r} is not stored under {self.root}")
        return df


def _check_key(spark: SparkSession, name: str, path: str) -> None:
    df = spark.read.parquet(path)
    keys = list(KEYS[name])
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = df.groupBy(*keys).count().where((F.col("count") > 1) | null_key)
    if not bad.isEmpty():
        raise ValueError(f"table {name!r} breaks its primary key; nothing was replaced")


def check_keys(spark: SparkSession, staged: dict[str, str]) -> None:
    """Key and not-null rules on tables just written; raises on any violation."""
    checks = {name: path for name, path in staged.items() if name in LOADED}
    with ThreadPoolExecutor(max_workers=4) as pool:
        for f in [pool.submit(_check_key, spark, name, path) for name, path in checks.items()]:
            f.result()


class StagedTables(Tables):
    """Tables just written to staging folders, read back for the checks."""

    def __init__(self, spark: SparkSession, staged: dict[str, str]):
        self.spark = spark
        self.staged = staged

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(LOADED[name]).parquet(self.staged[name])


def _side_outputs(t: LoadedTables, written: Tables) -> dict[str, DataFrame]:
    """Quarantined rows, school rejects and check findings stored next to the tables.

    The foreign key check describes ``written``, the typed tables as stored.
    """
    quarantine = None
    for load in t.all_loads():
        q = load.quarantine.select(F.lit(load.name).alias("table_name"), "reason", "row")
        quarantine = q if quarantine is None else quarantine.unionByName(q)
    return {
        "quarantine": quarantine,
        "school_rejects": school_rejects(t.resolved_school_lines()),
        "check_primary_keys": C.check_primary_keys(t),
        "check_foreign_keys": C.check_foreign_keys(written),
        "check_columns": C.check_columns(t),
    }


def _stage_all(outputs: dict[str, DataFrame], target: str, run_id: str) -> dict[str, str]:
    # Independent writes run as concurrent Spark jobs so small tables do not
    # leave the cluster idle while a large one finishes.
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {name: pool.submit(store.stage, df, target, name, run_id) for name, df in outputs.items()}
        return {name: f.result() for name, f in futures.items()}


def _count_stored(spark: SparkSession, root: str, name: str) -> int:
    df = store.read_stored(spark, root, name)
    return 0 if df is None else df.count()


def _counts(spark: SparkSession, root: str, names) -> DataFrame:
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [(name, pool.submit(_count_stored, spark, root, name)) for name in names]
        rows = [(name, f.result()) for name, f in futures]
    return spark.createDataFrame(rows, COUNTS_SCHEMA)


@contextmanager
def aggregated_once(spark: SparkSession, loads: Sequence[Load], target: str) -> Iterator[None]:
    """Aggregate each input by its key once and write it to a scratch folder of
    this run; the tables, conflicting keys and quarantine counts are then all
    read from there. The folder is removed at the end, also after a failure."""
    scratch = f"{target}/_keys-{store.new_run_id()}"

    def aggregate(load: Load) -> None:
        groups, conflicts = f"{scratch}/{load.name}", f"{scratch}/{load.name}-conflicts"
        load.groups.write.parquet(groups)
        rows = spark.read.parquet(groups)
        rows.where(~F.col(CONSISTENT)).select(*KEYS[load.name]).write.parquet(conflicts)
        load.use_groups(rows, spark.read.parquet(conflicts))

    try:
        with ThreadPoolExecutor(max_workers=4) as pool:
            for f in [pool.submit(aggregate, load) for load in loads]:
                f.result()
        yield
    finally:
        store.remove_own(spark, scratch)


def seed_all(spark: SparkSession, input_dir: str, target: str, **load_options) -> DataFrame:
    """Load all ten tables from ``input_dir`` and replace them under ``target``.

    Every table and side output is written to staging first and the tables
    are validated there; only then are they published, so a parse or
    validation failure replaces nothing. Returns ``table_name, row_count``.
    """
    t = loaded(spark, input_dir, **load_options)
    run_id = store.new_run_id()
    with aggregated_once(spark, t.all_loads(), target):
        staged = _stage_all({name: t.table(name) for name in TABLE_ORDER}, target, run_id)
        check_keys(spark, staged)
        staged.update(_stage_all(_side_outputs(t, StagedTables(spark, staged)), target, run_id))
    for name, path in staged.items():
        store.publish(spark, path, target, name, run_id)
    return _counts(spark, target, TABLE_ORDER)


def _side_tables_current(spark: SparkSession, target: str) -> bool:
    """Whether all side tables are stored and none is older than a typed table."""

    def version(name: str) -> str:
        return (store.current_version(spark, target, name) or "").rpartition("/")[2]

    return min(map(version, SIDE_TABLES)) >= max(map(version, TABLE_ORDER))


def seed_if_empty(spark: SparkSession, input_dir: str, target: str, **load_options) -> DataFrame:
    """Load only the tables under ``target`` that are absent or empty.

    Filled tables are left as they are, even when they differ from the input.
    Each table is published all or nothing, so rerunning after a stop resumes
    where it left off without duplicates. The side tables are stored again
    whenever a typed table is newer; their foreign key findings describe the
    stored tables. Returns ``table_name, row_count``.
    """
    t = loaded(spark, input_dir, **load_options)
    todo = [name for name in TABLE_ORDER if not store.is_filled(spark, target, name)]
    if todo or not _side_tables_current(spark, target):
        with aggregated_once(spark, t.all_loads(), target):
            for name in todo:
                run_id = store.new_run_id()
                path = store.stage(t.table(name), target, name, run_id)
                check_keys(spark, {name: path})
                store.publish(spark, path, target, name, run_id)
            side_run = store.new_run_id()
            for name, path in _stage_all(_side_outputs(t, StoredTables(spark, target)), target, side_run).items():
                store.publish(spark, path, target, name, side_run)
    return _counts(spark, target, TABLE_ORDER)


# The reports by menu number, then the two extra ones.
MENU: dict[int, tuple[str, Callable[..., DataFrame], tuple[str, ...]]] = {
    1: ("closest_operating_revenue", R.closest_operating_revenue, ("n",)),
    2: ("libraries_by_id", R.libraries_by_id, ("id1", "id2")),
    3: ("avg_databases_in_small_states", R.avg_databases_in_small_states, ()),
    4: ("top_average_pay", R.top_average_pay, ()),
    5: ("schools_with_state_population", R.schools_with_state_population, ()),
    6: ("top_counties_by_libraries", R.top_counties_by_libraries, ()),
    7: ("top_total_cost", R.top_total_cost, ()),
    8: ("staff_and_pay", R.staff_and_pay, ()),
    9: ("library_count_per_county", R.library_count_per_county, ()),
    10: ("database_counts", R.database_counts, ()),
    11: ("library_addresses", R.library_addresses, ()),
    12: ("capital_revenue_ranking", R.capital_revenue_ranking, ()),
    13: ("operating_revenue_ranking", R.operating_revenue_ranking, ()),
    14: ("collection_expenditure_ranking", R.collection_expenditure_ranking, ()),
    15: ("low_librarian_share", R.low_librarian_share, ()),
    16: ("population_per_library", R.population_per_library, ()),
    17: ("library_count_per_county_by_state", R.library_count_per_county_by_state, ()),
}


def ensure_loaded(spark: SparkSession, input_dir: str, target: str) -> StoredTables:
    """The stored tables, loading them first when ``libraries`` has never been stored."""
    if store.current_version(spark, target, "libraries") is None:
        seed_all(spark, input_dir, target)
    return StoredTables(spark, target)


def run_report(
    spark: SparkSession,
    input_dir: str,
    target: str,
    number: int,
    first: str | None = None,
    second: str | None = None,
) -> DataFrame:
    """Run one report chosen by menu number with up to two text parameters."""
    if number not in MENU:
        raise ValueError(f"no report number {number}; choose one of {sorted(MENU)}")
    name, fn, params = MENU[number]
    args = [first, second][: len(params)]
    if params == ("n",):
        if first is None:
            raise ValueError("report 1 needs n")
        args = [float(first)]
    t = ensure_loaded(spark, input_dir, target)
    return fn(t, *args)


def report_batch(
    spark: SparkSession,
    input_dir: str,
    target: str,
    output: str,
    n: float,
    id1: str | None,
    id2: str | None,
) -> DataFrame:
    """Run every report on the stored tables and publish each under ``output/<report>``.

    Each report replaces its earlier result as a new version (all or
    nothing). Returns ``report, row_count``.
    """
    t = ensure_loaded(spark, input_dir, target)
    params = {"n": n, "id1": id1, "id2": id2}
    run_id = store.new_run_id()
    reports = {name: fn(t, *[params[p] for p in names]) for _, (name, fn, names) in sorted(MENU.items())}
    staged = _stage_all(reports, output, run_id)
    rows = []
    for name, path in staged.items():
        rows.append((name, spark.read.parquet(store.publish(spark, path, output, name, run_id)).count()))
    schema = T.StructType(
        [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
    )
    return spark.createDataFrame(rows, schema)


def reset_tables(spark: SparkSession, target: str) -> DataFrame:
    """Make every stored table empty (a new, empty version of each, in load order)."""
    run_id = store.new_run_id()
    for name in TABLE_ORDER:
        store.write_table(spark, spark.createDataFrame([], LOADED[name]), target, name, run_id)
    return _counts(spark, target, TABLE_ORDER)
