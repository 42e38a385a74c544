"""Reference SQL stating what each job returns, written directly over the raw inputs.

Each ``<job>.sql`` is one SELECT over the typed tables that
``loaded_tables.sql`` defines as common table expressions (``l_states``,
``l_libraries``, ...). The SQL is plain and deliberately unoptimised (fan-out
joins, correlated subqueries) so that comparing it with the Spark job checks
the job's rewrites independently. It runs on DuckDB with the raw inputs
registered as views under their input names.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "loaded_tables.sql"
    )


def statement(name: str) -> str:
    """The full SQL of one job: the typed-table CTEs followed by the job's query."""
    prelude = _read("loaded_tables")
    body = _read(name).strip().rstrip(";")
    if body[:4].upper() == "WITH":
        return f"WITH {prelude},\n{body[4:].lstrip()}"
    return f"WITH {prelude}\n{body}"


def select_table(table: str, columns: list[str]) -> str:
    """SQL that selects the loaded rows of one typed table."""
    return f"WITH {_read('loaded_tables')}\nSELECT {', '.join(columns)} FROM l_{table}"
