"""Exporting the ten loaded tables into a relational database over JDBC.

The database gets the stored schema's keys: primary keys, not-null columns
and foreign keys. Rows that would break a foreign key are held back, and so
is any child whose parent was held back, so the database accepts every row
written. Which rows go is decided in Spark; the database only receives them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.plans.tables import Tables
from shelfstat.schema import KEYS, LOADED, MEASURES

# Parents first: the order tables are created and filled in.
EXPORT_ORDER = (
    "states",
    "staff_members_counts",
    "operating_revenues",
    "employee_expenditures",
    "collection_expenditures",
    "capital_revenues",
    "databases_counts",
    "counties",
    "schools",
    "libraries",
)

# Columns that may be null in the database (all others are declared not null).
NULLABLE = {"schools": {"state_code"}, "libraries": {k for k, _ in MEASURES.values()}}

# child table -> [(child columns, parent table, parent columns)]
REFERENCES = {
    "schools": [(("state_code",), "states", ("state_code",))],
    "counties": [(("state_code",), "states", ("state_code",))],
    "libraries": [(("state_code", "county_code"), "counties", ("state_code", "county_code"))]
    + [((key,), name, (key,)) for name, (key, _) in MEASURES.items()],
}

_SQL_TYPES = {
    T.IntegerType: "INTEGER",
    T.LongType: "BIGINT",
    T.StringType: "VARCHAR(32000)",
}


def rows_to_export(t: Tables) -> dict[str, DataFrame]:
    """Each table's rows that keep every foreign key, parents filtered first."""
    out: dict[str, DataFrame] = {}
    for name in EXPORT_ORDER:
        df = t.table(name)
        for cols, parent, pcols in REFERENCES.get(name, []):
            ok = out[parent].select(*[F.col(p).alias(c) for c, p in zip(cols, pcols)])
            nullable = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
            df = df.where(nullable).unionByName(df.where(~nullable).join(ok, list(cols), "left_semi"))
        out[name] = df
    return out


def export_summary(t: Tables, rows: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count, rejected`` for the rows chosen by :func:`rows_to_export`."""
    parts = []
    for name in EXPORT_ORDER:
        tagged = t.table(name).select(F.lit(1).alias("_loaded"), F.lit(0).alias("_written")).unionByName(
            rows[name].select(F.lit(0).alias("_loaded"), F.lit(1).alias("_written"))
        )
        parts.append(
            tagged.agg(F.sum("_loaded").alias("_all"), F.sum("_written").alias("_w")).select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("_w"), F.lit(0)).cast("bigint").alias("row_count"),
                F.coalesce(F.col("_all") - F.col("_w"), F.lit(0)).cast("bigint").alias("rejected"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def create_table_sql(name: str, table_name: str, names: dict[str, str]) -> str:
    """DDL for one table with its primary key, not-null columns and foreign keys."""
    cols = []
    for f in LOADED[name].fields:
        if isinstance(f.dataType, T.DecimalType):
            sql_type = f"DECIMAL({f.dataType.precision},{f.dataType.scale})"
        else:
            sql_type = _SQL_TYPES[type(f.dataType)]
        null = "" if f.name in NULLABLE.get(name, set()) else " NOT NULL"
        cols.append(f"{f.name} {sql_type}{null}")
    cols.append(f"PRIMARY KEY ({', '.join(KEYS[name])})")
    for child_cols, parent, pcols in REFERENCES.get(name, []):
        cols.append(
            f"FOREIGN KEY ({', '.join(child_cols)}) REFERENCES {names[parent]} ({', '.join(pcols)})"
        )
    return f"CREATE TABLE {table_name} ({', '.join(cols)})"


def export_tables_to_database(
    spark: SparkSession,
    t: Tables,
    url: str,
    properties: dict[str, str] | None = None,
    table_names: dict[str, str] | None = None,
) -> DataFrame:
    """Replace the ten database tables at ``url`` with the loaded tables.

    Existing tables are dropped children first, recreated parents first with
    their keys, then filled through Spark's JDBC writer (executors write in
    parallel). Returns ``table_name, row_count, rejected``.
    """
    props = dict(properties or {})
    names = {n: (table_names or {}).get(n, n) for n in EXPORT_ORDER}
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        for name in reversed(EXPORT_ORDER):
            try:
                stmt.executeUpdate(f"DROP TABLE {names[name]}")
            except Exception:  # the table did not exist
                pass
        for name in EXPORT_ORDER:
            stmt.executeUpdate(create_table_sql(name, names[name], names))
    finally:
        conn.close()
    rows = rows_to_export(t)
    for name in EXPORT_ORDER:
        rows[name].write.jdbc(url, names[name], mode="append", properties=props)
    return export_summary(t, rows)
