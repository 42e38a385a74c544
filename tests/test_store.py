"""Load jobs: replace, fill-if-empty, resume and report runs on stored tables."""

import os
import tempfile

import pytest

from shelfstat import jobs
from shelfstat.plans import load_jobs as J
from shelfstat.plans.tables import loaded
from shelfstat.schema import TABLE_ORDER
from shelfstat.sources import store


def counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_seed_if_empty_fills_only_missing_tables(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="store-test-")
    # an existing, filled table that differs from the input is left alone
    store.write_table(spark, spark.createDataFrame([(99, "ZZ")], "state_code int, state_alpha_code string"),
                      target, "states")
    # an existing but empty table is filled
    store.write_table(spark, spark.createDataFrame([], "school_code bigint, school_name string, state_code int"),
                      target, "schools")
    # a stopped run leaves only a staging folder behind, which is ignored
    store.stage(spark.createDataFrame([(1, 2)], "a int, b int"), target, "counties", store.new_run_id())
    got = counts(J.seed_if_empty(spark, odd_dir, target))
    assert got["states"] == 1
    assert got["schools"] > 0 and got["counties"] > 0
    again = counts(J.seed_if_empty(spark, odd_dir, target))
    assert again == got


def test_a_stopped_fill_is_completed_by_the_next(spark, odd_dir, monkeypatch):
    target = tempfile.mkdtemp(prefix="store-test-")
    publish = store.publish

    def stop_at(stopped):
        def publish_or_stop(spark, staged, root, table, run_id):
            if table == stopped:
                raise RuntimeError("made-up stop for the test")
            return publish(spark, staged, root, table, run_id)

        return publish_or_stop

    for stopped in ("counties", "quarantine", "check_columns"):
        monkeypatch.setattr(store, "publish", stop_at(stopped))
        with pytest.raises(RuntimeError):
            J.seed_if_empty(spark, odd_dir, target)
        assert not [name for name in os.listdir(target) if name.startswith("_keys")]
        assert store.current_version(spark, target, stopped) is None
    monkeypatch.setattr(store, "publish", publish)
    got = counts(J.seed_if_empty(spark, odd_dir, target))
    t = loaded(spark, odd_dir)
    assert got == {name: t.table(name).count() for name in TABLE_ORDER}
    side = {name: store.current_version(spark, target, name) for name in J.SIDE_TABLES}
    assert None not in side.values()
    J.seed_if_empty(spark, odd_dir, target)
    assert side == {name: store.current_version(spark, target, name) for name in J.SIDE_TABLES}


def test_failed_validation_replaces_nothing(spark, odd_dir, monkeypatch):
    target = tempfile.mkdtemp(prefix="store-test-")
    J.seed_all(spark, odd_dir, target)
    before = {n: store.current_version(spark, target, n) for n in TABLE_ORDER}

    def refuse(*args, **kwargs):
        raise ValueError("made-up validation failure for the test")

    monkeypatch.setattr(J, "check_keys", refuse)
    with pytest.raises(ValueError):
        J.seed_all(spark, odd_dir, target)
    assert {n: store.current_version(spark, target, n) for n in TABLE_ORDER} == before


def test_run_report_loads_first_and_report_batch_writes_each(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="store-test-")
    out = tempfile.mkdtemp(prefix="reports-test-")
    top = J.run_report(spark, odd_dir, target, 7).collect()
    assert len(top) == 10
    assert store.current_version(spark, target, "libraries") is not None
    with pytest.raises(ValueError):
        J.run_report(spark, odd_dir, target, 99)
    summary = {r.report: r.row_count for r in J.report_batch(spark, odd_dir, target, out, 1e6, "x", None).collect()}
    assert len(summary) == 17 and summary["top_total_cost"] == 10
    assert store.read_stored(spark, out, "staff_and_pay").count() == summary["staff_and_pay"]


def test_reset_empties_every_table_and_fill_refills(spark, odd_dir):
    target = tempfile.mkdtemp(prefix="store-test-")
    J.seed_all(spark, odd_dir, target)
    assert set(counts(J.reset_tables(spark, target)).values()) == {0}
    refilled = counts(J.seed_if_empty(spark, odd_dir, target))
    assert refilled == counts(J.seed_all(spark, odd_dir, tempfile.mkdtemp(prefix="store-test-")))


def test_library_profile_is_stored(spark, odd_dir):
    from shelfstat.plans.profiles import library_profile

    out = tempfile.mkdtemp(prefix="profile-test-")
    stored = jobs.write_library_profile(spark, odd_dir, out)
    assert store.current_version(spark, out, "library_profile") is not None
    assert sorted(stored.collect()) == sorted(library_profile(loaded(spark, odd_dir)).collect())


@pytest.mark.parametrize(
    "job, table, reason",
    [
        (jobs.load_schools, "schools", "unresolved_section"),
        (jobs.load_schools_all_sections, "schools_all_sections", "unresolved_section"),
        (jobs.load_schools_normalized, "schools_normalized", "unresolved_section"),
        (jobs.load_employee_expenditures, "employee_expenditures", "bad_line"),
    ],
)
def test_loaders_store_what_they_reject(spark, odd_dir, tmp_path, job, table, reason):
    want = job(spark, odd_dir, rejects=str(tmp_path)).count()
    kept_out = store.read_stored(spark, str(tmp_path), table)
    assert kept_out.columns == ["reason", "row"]
    assert want > 0 and kept_out.where(kept_out.reason == reason).count() > 0


def test_rows_of_conflicting_keys_are_found_without_shuffling_the_input(spark, odd_dir, tmp_path):
    load = loaded(spark, odd_dir).load("libraries")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # less than the aggregated libraries take, more than their few conflicting keys
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    try:
        with J.aggregated_once(spark, [load], str(tmp_path)):
            plan = load.quarantine._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
