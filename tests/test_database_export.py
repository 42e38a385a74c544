"""Choosing the rows a database export may write (the write itself needs a database)."""

from inputs import STATE_NAMES, STATES, library, make_tables
from shelfstat.sources.database import create_table_sql, export_summary, rows_to_export


def test_children_of_rejected_parents_are_held_back(spark):
    counties = [(1, 1, 10, "One"), (9, 1, 10, "No state")]
    revs = [(1, 1.0, 1.0, 1.0, 1.0)]
    libs = [
        library("A", 1, 1, op=1),        # written
        library("B", 9, 1, op=1),        # its county is held back (state 9 missing)
        library("C", 1, 1, op=7),        # dangling measure key
        library("D", 1, 1, op=None),     # null key passes
    ]
    t = make_tables(spark, states=STATES, state_names=STATE_NAMES, counties=counties,
                    operating_revenues=revs, libraries=libs)
    rows = rows_to_export(t)
    assert sorted(r.library_id for r in rows["libraries"].collect()) == ["A", "D"]
    summary = {r.table_name: (r.row_count, r.rejected) for r in export_summary(t, rows).collect()}
    assert summary["counties"] == (1, 1)
    assert summary["libraries"] == (2, 2)
    assert summary["states"] == (2, 0)


def test_ddl_declares_keys():
    names = {n: n for n in ("states", "counties", "libraries")}
    names.update({n: n for n in ("staff_members_counts", "operating_revenues", "employee_expenditures",
                                 "collection_expenditures", "capital_revenues", "databases_counts")})
    ddl = create_table_sql("counties", "counties", names)
    assert "PRIMARY KEY (state_code, county_code)" in ddl
    assert "FOREIGN KEY (state_code) REFERENCES states (state_code)" in ddl
    assert "county_name VARCHAR(32000) NOT NULL" in ddl
    lib = create_table_sql("libraries", "libraries", names)
    assert "operating_revenue_id BIGINT," in lib and "library_id VARCHAR(32000) NOT NULL" in lib
