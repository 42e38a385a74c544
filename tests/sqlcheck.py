"""Helpers comparing a Spark job's result with its reference SQL on DuckDB."""

from __future__ import annotations

import decimal
import math

import duckdb

from shelfstat.schema import INPUTS


def duckdb_result(input_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in INPUTS:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{input_dir}/{name}.parquet')"
        )
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def compare(spark_rows, sql_rows, ordered: bool) -> str | None:
    a, b = normalized(spark_rows), normalized(sql_rows)
    if len(a) != len(b):
        return f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return f"row {i}: {x} != {y}"
    return None
