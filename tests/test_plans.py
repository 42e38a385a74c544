"""Plan shape: what runs where, checked on the physical plans."""

import pytest

from inputs import library, make_tables

from shelfstat import jobs
from shelfstat.plans import profiles
from shelfstat.plans.reports import operating_revenue_totals, total_cost_rows, with_measure
from shelfstat.plans.tables import loaded
from shelfstat.schema import MEASURES


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "operating_revenue_ranking", "top_total_cost", "state_summary", "library_profile",
        "check_foreign_keys", "section_of_each_line", "load_employee_expenditures",
        "county_code_collisions", "top_total_cost_per_state",
    ],
)
def test_no_python_or_cartesian(spark, sf001, name):
    p = plan(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name} plans {bad}"


@pytest.mark.parametrize("name", ["top_total_cost", "top_average_pay", "top_counties_by_libraries",
                                  "closest_operating_revenue", "population_per_library_top20"])
def test_top_k_is_take_ordered(spark, sf001, name):
    assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, sf001))


def test_lookup_filter_reaches_scan(spark, sf001):
    p = plan(jobs.libraries_by_id(spark, sf001, "AB0100001", "CD0200002"))
    assert "PushedFilters: [In(library_id" in p or "PushedFilters: [Or(EqualTo(library_id" in p


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    p = plan(jobs.top_total_cost_per_state(spark, sf001))
    assert "WindowGroupLimit" in p


def test_scan_prunes_columns(spark, sf001):
    # Loading compares whole rows, so loaders read every column; jobs over the
    # raw rows read only what they use.
    p = plan(jobs.approx_distinct_library_ids_per_state(spark, sf001))
    scan = [l for l in p.splitlines() if "FileScan parquet" in l][0]
    assert "ReadSchema: struct<library_id:string,state_code:int>" in scan


def test_hot_measure_key_is_split(spark):
    """Half of the libraries share one staff row; the join splits their task."""
    libs = [library(f"AA{i:06}", staff=1 if i % 2 else i, county=1) for i in range(2, 40_000)]
    staff = [(i, 1.0, 2.0) for i in range(1, 40_000)]
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        t = make_tables(spark, libraries=libs, staff_members_counts=staff)
        joined = with_measure(t.libraries.select("library_id", "staff_members_count_id"), t, "staff_members_counts")
        assert len(joined.collect()) == len(libs)
        assert "skew=true" in plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_library_profile_sums_measures_before_joining_them(spark, sf001):
    plan = profiles.library_profile(loaded(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    result = plan.splitlines()[0]
    assert "total_capital_revenue" in result
    assert not any(part in result for part in MEASURES["capital_revenues"][1])


def test_measures_are_added_up_before_they_are_joined(spark):
    large = 900_000_000_000_000_000.0  # as many digits as are stored
    t = make_tables(spark, libraries=[library("AA1", op=1)], operating_revenues=[(1, *[large] * 4)])
    assert operating_revenue_totals(t).first().total_operating_revenue == 4 * int(large)
    found = total_cost_rows(t)._jdf.queryExecution().optimizedPlan().toString()
    above = found[: found.index("Join ")]
    assert "local_government" not in above and "salaries" not in above
