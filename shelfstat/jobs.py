"""One function per named job, each taking ``(spark, input_dir)``.

``input_dir`` holds the raw inputs as Parquet tables (``states.parquet``,
``libraries.parquet``, ...). Report jobs load the typed tables on the fly and
return the report as a lazy DataFrame; parameters have defaults and can be
given as keyword arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstat import __version__
from shelfstat.plans import checks as C
from shelfstat.plans import comparisons as CM
from shelfstat.plans import load_jobs as J
from shelfstat.plans import loaders as L
from shelfstat.plans import profiles as P
from shelfstat.plans import release_jobs as RJ
from shelfstat.plans import reports as R
from shelfstat.plans import schools as S
from shelfstat.plans.tables import loaded
from shelfstat.session import folder_key, work_path
from shelfstat.sources import store
from shelfstat.sources.inputs import Inputs, later_inputs
from shelfstat.streaming import loads as ST

DEFAULT_N = 1_000_000.0
DEFAULT_ID1 = "AG00000236"
DEFAULT_ID2 = "ZO00000339"


def closest_operating_revenue(spark: SparkSession, input_dir: str, n: float = DEFAULT_N) -> DataFrame:
    return R.closest_operating_revenue(loaded(spark, input_dir), n)


def libraries_by_id(
    spark: SparkSession, input_dir: str, id1: str | None = DEFAULT_ID1, id2: str | None = DEFAULT_ID2
) -> DataFrame:
    return R.libraries_by_id(loaded(spark, input_dir), id1, id2)


def libraries_by_id_ignore_case(
    spark: SparkSession, input_dir: str, id1: str | None = DEFAULT_ID1, id2: str | None = DEFAULT_ID2
) -> DataFrame:
    return R.libraries_by_id_ignore_case(loaded(spark, input_dir), id1, id2)


def avg_databases_in_small_states(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.avg_databases_in_small_states(loaded(spark, input_dir))


def top_average_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_average_pay(loaded(spark, input_dir))


def schools_with_state_population(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.schools_with_state_population(loaded(spark, input_dir))


def top_counties_by_libraries(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_counties_by_libraries(loaded(spark, input_dir))


def top_total_cost(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.top_total_cost(loaded(spark, input_dir))


def staff_and_pay(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.staff_and_pay(loaded(spark, input_dir))


def library_count_per_county(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.library_count_per_county(loaded(spark, input_dir))


def library_count_per_county_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.library_count_per_county_by_state(loaded(spark, input_dir))


def database_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.database_counts(loaded(spark, input_dir))


def library_addresses(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.library_addresses(loaded(spark, input_dir))


def capital_revenue_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.capital_revenue_ranking(loaded(spark, input_dir))


def operating_revenue_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.operating_revenue_ranking(loaded(spark, input_dir))


def collection_expenditure_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.collection_expenditure_ranking(loaded(spark, input_dir))


def low_librarian_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.low_librarian_share(loaded(spark, input_dir))


def population_per_library(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.population_per_library(loaded(spark, input_dir))


def population_per_library_top20(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.population_per_library_top20(loaded(spark, input_dir))


def state_population(spark: SparkSession, input_dir: str) -> DataFrame:
    return R.state_population(loaded(spark, input_dir))


# ---------------------------------------------------------------------------
# Loaders, as jobs returning the typed table.



def _table(spark: SparkSession, input_dir: str, name: str, **options) -> DataFrame:
    return loaded(spark, input_dir, **options).table(name)


def load_states(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "states")


def load_counties(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "counties")


def load_libraries(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "libraries")


def load_staff_members_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "staff_members_counts")


def load_operating_revenues(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "operating_revenues")


def load_capital_revenues(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "capital_revenues")


def load_collection_expenditures(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "collection_expenditures")


def load_databases_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return _table(spark, input_dir, "databases_counts")


def _keep_rejects(spark: SparkSession, input_dir: str, job: str, load: L.Load, rejects: str | None) -> DataFrame:
    """The loaded table, after storing the rows kept out of it, with their reasons, as table ``job``.

    ``rejects`` defaults to a folder under the shared work folder.
    """
    folder = rejects or work_path(spark, "rejects", __version__, folder_key(input_dir))
    store.write_table(spark, load.quarantine, folder, job)
    return load.table


def load_employee_expenditures(
    spark: SparkSession, input_dir: str, strict: bool = False, rejects: str | None = None
) -> DataFrame:
    """Pay per reporting unit; bad lines are stored apart, or with ``strict`` fail the load."""
    load = L.load_employee_expenditures(Inputs(spark, input_dir)["employee_expenditure_lines"], strict=strict)
    return load.table if strict else _keep_rejects(spark, input_dir, "employee_expenditures", load, rejects)


def employee_expenditure_bad_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return L.employee_expenditure_bad_lines(Inputs(spark, input_dir)["employee_expenditure_lines"])


def load_schools(spark: SparkSession, input_dir: str, rejects: str | None = None) -> DataFrame:
    """Schools under headings that name a state exactly; rejected lines are stored apart."""
    return _keep_rejects(spark, input_dir, "schools", loaded(spark, input_dir).load("schools"), rejects)


def load_schools_all_sections(spark: SparkSession, input_dir: str, rejects: str | None = None) -> DataFrame:
    """As ``load_schools``, with the first section of each file."""
    load = loaded(spark, input_dir, skip_first_line=False).load("schools")
    return _keep_rejects(spark, input_dir, "schools_all_sections", load, rejects)


def load_schools_normalized(spark: SparkSession, input_dir: str, rejects: str | None = None) -> DataFrame:
    """As ``load_schools``, with headings compared by letters and digits only."""
    load = loaded(spark, input_dir, school_matching="normalized").load("schools")
    return _keep_rejects(spark, input_dir, "schools_normalized", load, rejects)


def section_of_each_line(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.section_of_each_line(Inputs(spark, input_dir)["school_lines"])


def state_name_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    t = loaded(spark, input_dir)
    return S.state_name_lookup(t.inputs["state_names"], t.states)


def school_rejects(spark: SparkSession, input_dir: str) -> DataFrame:
    return S.school_rejects(loaded(spark, input_dir).resolved_school_lines())


# ---------------------------------------------------------------------------
# Checks.


def check_primary_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.check_primary_keys(loaded(spark, input_dir))


def check_foreign_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.check_foreign_keys(loaded(spark, input_dir))


def check_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.check_columns(loaded(spark, input_dir))


def quarantine_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return C.quarantine_summary(loaded(spark, input_dir))


# ---------------------------------------------------------------------------
# Profiles and summaries.


def state_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.state_summary(loaded(spark, input_dir))


def county_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.county_summary(loaded(spark, input_dir))


def schools_per_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.schools_per_state(loaded(spark, input_dir))


def states_without_schools(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.states_without_schools(loaded(spark, input_dir))


def revenue_source_shares_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.revenue_source_shares_by_state(loaded(spark, input_dir))


def operating_revenue_per_capita_by_county(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.operating_revenue_per_capita_by_county(loaded(spark, input_dir))


def staff_per_10k_residents_by_county(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.staff_per_10k_residents_by_county(loaded(spark, input_dir))


def pay_per_staff_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.pay_per_staff_by_state(loaded(spark, input_dir))


def digital_collection_share_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.digital_collection_share_by_state(loaded(spark, input_dir))


def top_total_cost_per_state(spark: SparkSession, input_dir: str, k: int = 3) -> DataFrame:
    return P.top_total_cost_per_state(loaded(spark, input_dir), k)


def closest_operating_revenue_per_state(
    spark: SparkSession, input_dir: str, n: float = DEFAULT_N
) -> DataFrame:
    return P.closest_operating_revenue_per_state(loaded(spark, input_dir), n)


def deficit_libraries_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.deficit_libraries_by_state(loaded(spark, input_dir))


def libraries_missing_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.libraries_missing_measures(loaded(spark, input_dir))


def unreferenced_measure_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.unreferenced_measure_rows(loaded(spark, input_dir))


def shared_measure_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.shared_measure_rows(loaded(spark, input_dir))


def library_id_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.library_id_variants(loaded(spark, input_dir))


def county_code_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.county_code_collisions(loaded(spark, input_dir))


def measure_column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.measure_column_profile(loaded(spark, input_dir))


def counties_without_libraries(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.counties_without_libraries(loaded(spark, input_dir))


def libraries_per_100k_residents_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.libraries_per_100k_residents_by_state(loaded(spark, input_dir))


def library_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.library_profile(loaded(spark, input_dir))


def approx_distinct_library_ids_per_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.approx_distinct_library_ids_per_state(Inputs(spark, input_dir)["libraries"])


def approx_operating_revenue_quantiles_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.approx_operating_revenue_quantiles_by_state(loaded(spark, input_dir))


# ---------------------------------------------------------------------------
# Stored tables. ``target`` defaults to a folder under the shared work folder
# (``spark.checkpoint.dir``), one per package version and input folder.


def _target(spark: SparkSession, input_dir: str, target: str | None) -> str:
    return target or work_path(spark, "stored", __version__, folder_key(input_dir))


def seed_all(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    return J.seed_all(spark, input_dir, _target(spark, input_dir, target))


def seed_if_empty(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    return J.seed_if_empty(spark, input_dir, _target(spark, input_dir, target))


def run_report(
    spark: SparkSession,
    input_dir: str,
    number: int = 13,
    first: str | None = None,
    second: str | None = None,
    target: str | None = None,
) -> DataFrame:
    return J.run_report(spark, input_dir, _target(spark, input_dir, target), number, first, second)


def report_batch(
    spark: SparkSession,
    input_dir: str,
    n: float = DEFAULT_N,
    id1: str | None = DEFAULT_ID1,
    id2: str | None = DEFAULT_ID2,
    target: str | None = None,
    output: str | None = None,
) -> DataFrame:
    tgt = _target(spark, input_dir, target)
    out = output or work_path(spark, "reports", __version__, folder_key(input_dir))
    return J.report_batch(spark, input_dir, tgt, out, n, id1, id2)


def write_library_profile(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Store the library profile as a table and return the stored rows."""
    out = output or work_path(spark, "profiles", __version__, folder_key(input_dir))
    path = store.write_table(spark, P.library_profile(loaded(spark, input_dir)), out, "library_profile")
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Streams. Each reads the input table's file as a file stream; state and
# progress live under the shared work folder, one set per input folder, so a
# second call resumes (and finds nothing new) instead of starting over.


def _stream_paths(spark: SparkSession, input_dir: str, name: str) -> tuple[str, str]:
    base = work_path(spark, "streams", ST.STATE_LAYOUT, folder_key(input_dir), name)
    return f"{base}/tables", f"{base}/checkpoint"


def stream_load_libraries(spark: SparkSession, input_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, input_dir, "libraries")
    return ST.stream_load_libraries(spark, f"{input_dir}/libraries.parquet", root, ckpt)


def stream_library_count_per_county(spark: SparkSession, input_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, input_dir, "libraries")
    return ST.stream_library_count_per_county(spark, f"{input_dir}/libraries.parquet", root, ckpt)


def stream_load_employee_expenditures(spark: SparkSession, input_dir: str) -> DataFrame:
    root, ckpt = _stream_paths(spark, input_dir, "employee_expenditures")
    return ST.stream_load_employee_expenditures(
        spark, f"{input_dir}/employee_expenditure_lines.parquet", root, ckpt
    )


def county_measure_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    return P.county_measure_coverage(loaded(spark, input_dir))


# ---------------------------------------------------------------------------
# Libraries compared with each other.


def nearest_library(spark: SparkSession, input_dir: str) -> DataFrame:
    return CM.nearest_library(loaded(spark, input_dir))


def peer_libraries(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    return CM.peer_libraries(loaded(spark, input_dir), k)


def library_standing(spark: SparkSession, input_dir: str) -> DataFrame:
    return CM.library_standing(loaded(spark, input_dir))


def joint_reporting_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    return CM.joint_reporting_groups(loaded(spark, input_dir))


# ---------------------------------------------------------------------------
# Two releases of the statistics. Stored releases go under the shared work folder by default.


def load_later_release(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    root = target or work_path(spark, "releases", __version__, folder_key(input_dir))
    return RJ.load_later_release(spark, input_dir, root)


def measure_changes_between_loads(spark: SparkSession, input_dir: str, target: str | None = None) -> DataFrame:
    root = target or work_path(spark, "measure_releases", __version__, folder_key(input_dir))
    return RJ.measure_changes_between_loads(spark, input_dir, root)


def operating_revenue_change_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return RJ.operating_revenue_change_by_state(*RJ.reporting_releases(spark, input_dir))


def combine_measure_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    return RJ.combine_measure_releases(Inputs(spark, input_dir), later_inputs(spark, input_dir))


def report_changes_between_releases(
    spark: SparkSession, input_dir: str, target: str | None = None, output: str | None = None
) -> DataFrame:
    root = target or work_path(spark, "reported_releases", __version__, folder_key(input_dir))
    out = output or work_path(spark, "report_changes", __version__, folder_key(input_dir))
    return RJ.report_changes_between_releases(spark, input_dir, root, out)
