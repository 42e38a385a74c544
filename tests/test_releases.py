"""Two releases of the statistics: stored together, compared and combined, against plain dictionaries."""

from collections import defaultdict

import duckdb
import pytest

from inputs import library, make_tables
from shelfstat import jobs
from shelfstat.plans import comparisons
from shelfstat.plans import sql as S
from shelfstat.schema import INPUTS, KEYS, LOADED, MEASURES
from shelfstat.sources.inputs import LATER


def loaded_rows(folder, table, later):
    """The loaded table by key, as its reference SQL defines it over the inputs of either release."""
    con = duckdb.connect()
    for name in INPUTS:
        file = f"later_{name}" if later and name in LATER else name
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{file}.parquet')")
    names = LOADED[table].names
    rows = [dict(zip(names, r)) for r in con.execute(S.select_table(table, names)).fetchall()]
    return {tuple(r.pop(k) for k in KEYS[table]): r for r in rows}


def test_operating_revenue_change(spark, odd_dir):
    old, new = (loaded_rows(odd_dir, "operating_revenues", later) for later in (False, True))
    sums = defaultdict(list)
    for row in loaded_rows(odd_dir, "libraries", False).values():
        key = (row["operating_revenue_id"],)
        if key in old and key in new:
            sums[row["state_code"]].append((sum(old[key].values()), sum(new[key].values())))
    rows = jobs.operating_revenue_change_by_state(spark, odd_dir).collect()
    assert {r.state_code for r in rows} == {k for k, in loaded_rows(odd_dir, "states", False)}
    for row in rows:
        before, after = (sum(x) for x in zip(*sums[row.state_code])) if sums[row.state_code] else (None, None)
        assert (row.compared_libraries, row.revenue_before, row.revenue_after) == (len(sums[row.state_code]), before, after)
        if before is None or before <= 0:
            assert row.change_percent is None
        else:
            assert row.change_percent == pytest.approx(float(100 * (after - before) / before))


def test_joint_groups_count_shared_rows_once(spark):
    t = make_tables(
        spark,
        libraries=[library("c", op=1, emp=9), library("b", op=1, staff=2), library("a", staff=2, op=3), library("é", db=4),
                   library("z", db=4, op=8), library("alone", op=5), library("without", op=77), library("also", op=77)],
        operating_revenues=[(i, float(i), 1.0, 0.0, 0.0) for i in (1, 3, 5)], staff_members_counts=[(2, 4.0, 3.0)],
        databases_counts=[(4, 1, 1)], employee_expenditure_lines=[("f", 1, "head"), ("f", 2, "9 50 6")],
    )
    found = {tuple(r) for r in comparisons.joint_reporting_groups(t).collect()}
    assert found == {
        ("a", 3, 6, 56, 7), ("z", 2, None, None, None), ("alone", 1, 6, None, None), ("without", 1, None, None, None), ("also", 1, None, None, None)
    }


def test_every_library_is_in_one_joint_group(spark, odd_dir):
    rows = jobs.joint_reporting_groups(spark, odd_dir).collect()
    parent = {k: k for k, in loaded_rows(odd_dir, "libraries", False)}

    def top(x):
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    first, revenue = {}, defaultdict(set)
    libraries = loaded_rows(odd_dir, "libraries", False)
    tables = {name: loaded_rows(odd_dir, name, False) for name in MEASURES}
    for (name,), row in libraries.items():
        for table, (key, _) in MEASURES.items():
            if (row[key],) in tables[table]:
                a, b = sorted((top(name), top(first.setdefault((table, row[key]), name))))
                parent[b] = a
    for (name,), row in libraries.items():
        revenue[top(name)] |= {row["operating_revenue_id"]} & {k for k, in tables["operating_revenues"]}
    sizes = defaultdict(int)
    for name in parent:
        sizes[top(name)] += 1
    assert {r.group_id: r.libraries for r in rows} == dict(sizes)
    for row in rows:
        own = [sum(tables["operating_revenues"][k,].values()) for k in revenue[row.group_id]]
        assert row.total_operating_revenue == (sum(own) if own else None)
