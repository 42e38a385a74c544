"""Edge cases of loading and of the reports, on small handwritten inputs."""

from decimal import Decimal

import pytest

from inputs import STATE_NAMES, STATES, library, make_tables
from shelfstat.plans import profiles as P
from shelfstat.plans import reports as R
from shelfstat.plans.loaders import employee_expenditure_bad_lines, load_employee_expenditures
from shelfstat.plans.schools import school_rejects


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_whole_number_rounding(spark):
    t = make_tables(
        spark,
        staff_members_counts=[(1, 0.4, 0.4), (2, 2.5, -2.5), (3, 0.5, 1.49)],
        libraries=[library("A", lon=-149.5, lat=10.5, zipcode=1001)],
    )
    staff = {r[0]: (r[1], r[2]) for r in rows(t.staff_members_counts)}
    assert staff == {1: (0, 0), 2: (3, -3), 3: (1, 1)}
    lib = t.libraries.collect()[0]
    assert (lib.longitude, lib.latitude, lib.zipcode) == (Decimal(-150), Decimal(11), 1001)


def test_repeats_collapse_and_conflicts_are_quarantined(spark):
    t = make_tables(
        spark,
        operating_revenues=[
            (1, 10.0, 0.0, 0.0, 0.0), (1, 10.0, 0.0, 0.0, 0.0),  # exact repeat: loads once
            (2, 10.4, 0.0, 0.0, 0.0), (2, 9.6, 0.0, 0.0, 0.0),    # equal after rounding
            (3, 1.0, 0.0, 0.0, 0.0), (3, 2.0, 0.0, 0.0, 0.0),     # conflict
            (4, None, 0.0, 0.0, 0.0),                              # null cell
        ],
    )
    assert sorted(r[0] for r in rows(t.operating_revenues)) == [1, 2]
    counts = dict((r.reason, r.row_count) for r in t.load("operating_revenues").counts.collect())
    assert counts == {"conflicting_key": 2, "null_cell": 1}


def test_numbers_too_large_to_store_are_quarantined(spark):
    t = make_tables(
        spark,
        staff_members_counts=[(1, 1e19, 2.0), (2, 1.0, 2.0), (3, 1.0, float("nan"))],
        libraries=[library("A", lon=-1e19), library("B")],
    )
    assert [r[0] for r in rows(t.staff_members_counts)] == [2]
    assert [r.library_id for r in t.libraries.collect()] == ["B"]
    kept_out = t.load("staff_members_counts").quarantine.collect() + t.load("libraries").quarantine.collect()
    assert [r.reason for r in kept_out] == ["out_of_range"] * 3
    assert "1.0E19" in kept_out[0].row


def test_expenditure_lines(spark):
    from shelfstat.schema import RAW

    # made-up lines for the test, several deliberately malformed
    lines = spark.createDataFrame(
        [
            ("f", 1, "ID SALARIES BENEFITS"),  # header
            ("f", 2, "7"),
            ("f", 3, "8\t\t"),
            ("f", 4, "9 100"),
            ("f", 5, "10 x y"),
            ("f", 6, " 11 \t 1.5e3  2.5\r"),
            ("f", 7, ""),
            ("f", 8, "12 1 2 extra cells"),
            ("g", 1, "13 5 5"),  # header line of another file
        ],
        RAW["employee_expenditure_lines"],
    )
    load = load_employee_expenditures(lines)
    got = {r[0]: (int(r[1]), int(r[2])) for r in rows(load.table)}
    assert got == {7: (0, 0), 8: (0, 0), 11: (1500, 3), 12: (1, 2)}
    bad = sorted(r.line_no for r in employee_expenditure_bad_lines(lines).collect())
    assert bad == [4, 5, 7]
    with pytest.raises(Exception):
        load_employee_expenditures(lines, strict=True).table.collect()


def test_closest_operating_revenue_rules(spark):
    revs = [(1, 10.0, 0.0, 0.0, 0.0), (2, 20.0, 0.0, 0.0, 0.0), (3, 40.0, 0.0, 0.0, 0.0)]
    libs = [library("L1", op=1), library("L2", op=2), library("L3", op=3)]
    t = make_tables(spark, states=STATES, operating_revenues=revs, libraries=libs)
    expect = {-5: 10, 14: 10, 15: 20, 20: 20, 99: 40, 30: 40}
    for n, total in expect.items():
        got = rows(R.closest_operating_revenue(t, n))
        assert got == [(f"Library L{[10, 20, 40].index(total) + 1}", Decimal(total), float(n))], n
    for bad in (float("nan"), float("inf"), 2e15):
        with pytest.raises(ValueError):
            R.closest_operating_revenue(t, bad)
    empty = make_tables(spark, operating_revenues=revs)
    assert rows(R.closest_operating_revenue(empty, 5)) == []


def test_closest_ties_pick_smallest_id(spark):
    revs = [(1, 10.0, 0.0, 0.0, 0.0)]
    libs = [library("B", op=1), library("A", op=1)]
    t = make_tables(spark, operating_revenues=revs, libraries=libs)
    assert rows(R.closest_operating_revenue(t, 3))[0][0] == "Library A"


def test_libraries_by_id(spark):
    libs = [library("AB01"), library("ab01"), library(" AB01 "), library("CD02")]
    t = make_tables(spark, libraries=libs)
    assert sorted(r[0] for r in rows(R.libraries_by_id(t, "AB01", "AB01"))) == ["AB01"]
    assert rows(R.libraries_by_id(t, "zz", None)) == []
    assert rows(R.libraries_by_id(t, None, None)) == []
    loose = sorted(r[0] for r in rows(R.libraries_by_id_ignore_case(t, "ab01  ", None)))
    assert loose == ["AB01", "ab01"]


def test_top_average_pay_zero_staff_sorts_last(spark):
    staff = [(1, 1.0, 1.0), (2, 0.0, 0.0), (3, 2.0, 2.0)]
    emp = ["7 100 100", "8 500 0", "9 100 0"]
    t = make_tables(
        spark,
        staff_members_counts=staff,
        employee_expenditure_lines=[("f", 1, "header")] + [("f", i + 2, l) for i, l in enumerate(emp)],
        libraries=[library("A", staff=1, emp=7), library("B", staff=2, emp=8), library("C", staff=3, emp=9)],
    )
    got = rows(R.top_average_pay(t))
    assert got == [("Library A", 100.0), ("Library C", 25.0), ("Library B", None)]


def test_total_cost_is_a_surplus(spark):
    t = make_tables(
        spark,
        operating_revenues=[(1, 60.0, 20.0, 10.0, 0.0)],
        capital_revenues=[(1, 10.0, 0.0, 0.0, 0.0)],
        employee_expenditure_lines=[("f", 1, "h"), ("f", 2, "1 20 5")],
        collection_expenditures=[(1, 3.0, 1.0, 1.0)],
        libraries=[library("A", op=1, cap=1, emp=1, coll=1)],
    )
    assert rows(R.top_total_cost(t)) == [("Library A", Decimal(70))]


def test_top_k_ties_take_lowest_ids(spark):
    revs = [(1, 5.0, 0.0, 0.0, 0.0), (2, 4.0, 0.0, 0.0, 0.0), (3, 6.0, 0.0, 0.0, 0.0)]
    cap = [(1, 0.0, 0.0, 0.0, 0.0)]
    coll = [(1, 0.0, 0.0, 0.0)]
    lines = [("f", 1, "h"), ("f", 2, "1 0 0")]
    libs = [library(f"L{i:02d}", op=1, cap=1, emp=1, coll=1) for i in range(11, 0, -1)]
    t = make_tables(spark, operating_revenues=revs, capital_revenues=cap, collection_expenditures=coll,
                    employee_expenditure_lines=lines, libraries=libs)
    got = [r[0] for r in rows(R.top_total_cost(t))]
    assert got == [f"Library L{i:02d}" for i in range(1, 11)]


def test_county_join_on_code_alone(spark):
    counties = [(1, 1, 100, "One"), (2, 1, 200, "Uno")]
    libs = [library("A", 1, 1), library("B", 1, 1), library("C", 2, 1), library("D", 2, 1), library("E", 2, 1)]
    t = make_tables(spark, states=STATES, counties=counties, libraries=libs)
    code_only = {(r[0], r[3]) for r in rows(R.library_count_per_county(t))}
    assert code_only == {("AA", 5), ("BB", 5)}
    by_state = {(r[0], r[3]) for r in rows(R.library_count_per_county_by_state(t))}
    assert by_state == {("AA", 2), ("BB", 3)}


def test_population_per_library_truncates_and_needs_schools(spark):
    counties = [(1, 1, 10, "One"), (2, 1, 10, "Two")]
    libs = [library(x, 1, 1) for x in "ABCD"] + [library("E", 2, 1)]
    lines = [("s", 1, "ignored"), ("s", 2, "ALPHA"), ("s", 3, "0001\tSchool")]
    t = make_tables(spark, states=STATES, state_names=STATE_NAMES, counties=counties, libraries=libs,
                    school_lines=lines)
    assert rows(R.population_per_library(t)) == [(1, 10, 4, 2)]
    assert rows(P.states_without_schools(t)) == [(2, "BB", 1)]


def test_low_librarian_share(spark):
    counties = [(1, 1, 10, "One"), (1, 3, 10, "Three")]
    staff = [(1, 0.0, 10.0), (2, 2.0, 8.0), (3, 0.0, 0.0), (4, 3.0, 17.0)]
    libs = [library("A", 1, 1, staff=1), library("B", 1, 1, staff=2), library("C", 1, 1, staff=3),
            library("D", 1, 3, staff=4)]
    t = make_tables(spark, states=STATES, counties=counties, staff_members_counts=staff, libraries=libs)
    assert rows(R.low_librarian_share(t)) == [(1, 1, "10.00")]


def test_small_states_average(spark):
    counties = [(1, c, 10, f"C{c}") for c in (1, 3, 5, 7)] + [(2, c, 10, f"D{c}") for c in (1, 3, 5, 7, 9)]
    dbs = [(1, 0, 1), (2, 0, 2)]
    libs = [library("A", 1, 1, db=1), library("B", 1, 1, db=2), library("C", 2, 1, db=1)]
    t = make_tables(spark, states=STATES, counties=counties, databases_counts=dbs, libraries=libs)
    assert rows(R.avg_databases_in_small_states(t)) == [(1, 1, 1)]


def test_null_and_dangling_keys_drop_from_inner_joins(spark):
    revs = [(1, 10.0, 0.0, 0.0, 0.0)]
    libs = [library("A", op=1), library("B", op=1), library("C", op=None), library("D", op=9)]
    t = make_tables(spark, operating_revenues=revs, libraries=libs)
    assert sorted(r[0] for r in rows(R.operating_revenue_ranking(t))) == ["Library A", "Library B"]
    missing = {r[0]: tuple(r[1:]) for r in rows(P.libraries_missing_measures(t))}
    assert missing["operating_revenue_id"] == (1, 1, 2)


def test_school_sections(spark):
    lines = [
        ("s", 1, "ALPHA"),                  # line 1 is skipped: its schools are lost
        ("s", 2, "0001\tLost School"),
        ("s", 3, "BETA  "),                 # trailing spaces are trimmed
        ("s", 4, "0002\tBeta School\t"),
        ("s", 5, ""),                       # a blank line ends the section
        ("s", 6, "0003\tOrphan"),
        ("s", 7, "GAMMA"),                  # no such state
        ("s", 8, "x004\tBad Code"),
    ]
    t = make_tables(spark, states=STATES, state_names=STATE_NAMES, school_lines=lines)
    assert rows(t.schools) == [(2, "Beta School", 2)]
    rej = sorted(rows(school_rejects(t.resolved_school_lines())))
    assert rej == [("s", 2, None, 1), ("s", 6, "", 3), ("s", 8, "GAMMA", None)]
    counts = {r.reason: r.row_count for r in t.load("schools").counts.collect() if r.row_count}
    assert counts == {"unresolved_section": 3}


def test_low_librarian_share_of_exactly_fifteen(spark):
    """1/3, 1/12 and 1/30 average exactly 15 per cent, which is not below 15."""
    libs = [library(f"AA{i}", staff=i) for i in (1, 2, 3)] + [library(f"AA{i}", staff=i, county=2) for i in (4, 5, 6)]
    staff = [(1, 1.0, 2.0), (2, 1.0, 11.0), (3, 1.0, 29.0), (4, 1.0, 2.0), (5, 1.0, 11.0), (6, 1.0, 30.0)]
    t = make_tables(spark, states=STATES, counties=[(1, 1, 10, "A"), (1, 2, 10, "B")], libraries=libs,
                    staff_members_counts=staff)
    assert [r.county_code for r in R.low_librarian_share(t).collect()] == [2]


def test_low_librarian_share_with_the_largest_numbers(spark):
    most = 999_999_999_999_999_744.0  # the largest double below 10^18, which whole numbers are stored up to
    t = make_tables(
        spark, states=STATES, counties=[(1, 1, 5, "One")], libraries=[library("A", staff=1), library("B", staff=2)],
        staff_members_counts=[(1, 1.0, most), (2, 2e15, 1e17)],
    )
    assert [r[0] for r in R.low_librarian_share(t).collect()] == [1]


def test_measure_keys_are_counted_without_sorting_or_joining(spark):
    libraries = [library("A", staff=1), library("B", staff=1), library("C", staff=9), library("D")]
    t = make_tables(spark, libraries=libraries, staff_members_counts=[(1, 1.0, 1.0), (2, 1.0, 1.0)])
    narrow = t.libraries.select("staff_members_count_id")
    reports = [P.libraries_missing_measures(t), P.unreferenced_measure_rows(t), P.shared_measure_rows(t)]
    for df in [narrow, *reports]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert "Sort" not in plan and "Join" not in plan
    missing, unreferenced, shared = map(rows, reports)
    assert len(missing) == 6 and ("staff_members_count_id", 1, 1, 2) in map(tuple, missing)
    assert [tuple(r) for r in unreferenced] == [("staff_members_counts", 2)]
    assert [tuple(r) for r in shared] == [("staff_members_counts", 1, 2)]
