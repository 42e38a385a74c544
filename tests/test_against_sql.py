"""Each job against its reference SQL (DuckDB over the same raw inputs)."""

import pytest

import sqlcheck
from shelfstat import jobs
from shelfstat.plans import sql as S

# Jobs whose rows come in a defined order; the rest are compared as sets.
ORDERED = {
    "avg_databases_in_small_states",
    "top_average_pay",
    "top_counties_by_libraries",
    "top_total_cost",
    "staff_and_pay",
    "library_count_per_county",
    "library_count_per_county_by_state",
    "database_counts",
    "capital_revenue_ranking",
    "operating_revenue_ranking",
    "collection_expenditure_ranking",
    "low_librarian_share",
    "population_per_library",
    "population_per_library_top20",
    "closest_operating_revenue",
}

NAMES = S.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_sf001(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_odd(spark, odd_dir, name):
    _check(spark, odd_dir, name)


def _check(spark, folder, name):
    job = getattr(jobs, name)
    got = [tuple(r) for r in job(spark, folder).collect()]
    want = sqlcheck.duckdb_result(folder, S.statement(name))
    err = sqlcheck.compare(got, want, ordered=name in ORDERED)
    assert err is None, f"{name}: {err}"
