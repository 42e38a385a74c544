"""Relational building blocks shared by loaders and reports.

Each function returns a lazy DataFrame; Catalyst plans it. The designs keep
hot keys cheap: every aggregate here combines map-side before the shuffle, so
a key holding a large share of the rows never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstat.functions.expr import row_hash

ROWS = "_rows"
CONSISTENT = "_consistent"


def _fixed_width(dt: T.DataType) -> bool:
    if isinstance(dt, T.DecimalType):
        return dt.precision <= 18
    return isinstance(
        dt,
        (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
         T.DoubleType, T.DateType, T.TimestampType),
    )


def q(name: str) -> str:
    """A column name quoted for SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def collapse_repeats(df: DataFrame, keys: Sequence[str], whole: bool = False) -> DataFrame:
    """Group rows by ``keys`` and tell whether each key's rows are all equal.

    Returns one row per key with the key columns, every other column (the
    common value when the rows agree), ``_rows`` (input rows of the key) and
    ``_consistent`` (True when all rows of the key are equal, nulls compared
    as values). Loaders keep consistent keys once and quarantine the rest.

    The check takes one shuffle on the key with map-side combining. When every
    value column is fixed width it is a hash aggregate of per-column minimum
    and maximum (whole decimals compared as longs). Otherwise rows of a key are
    told apart by 128 bits of hashes, so that columns nobody reads are neither
    shuffled nor held. Callers that read every column ask for ``whole`` rows:
    their minimum and maximum, compared null-safely, in a sort aggregate.
    Expressions are passed as SQL text, one parse each.
    """
    keys = list(keys)
    values = [f for f in df.schema.fields if f.name not in keys]
    if all(_fixed_width(f.dataType) for f in values):
        aggs = ["count(1) AS _rows"]
        outs, checks = [], []
        for f in values:
            v = q(f.name)
            if isinstance(f.dataType, T.DecimalType) and f.dataType.scale == 0:
                v = f"CAST({v} AS BIGINT)"
            lo, hi, n = q("_min_" + f.name), q("_max_" + f.name), q("_cnt_" + f.name)
            aggs += [f"min({v}) AS {lo}", f"max({v}) AS {hi}", f"count({v}) AS {n}"]
            outs.append(f"CAST({lo} AS {f.dataType.simpleString()}) AS {q(f.name)}")
            checks.append(f"(({lo} = {hi} AND {n} = _rows) OR {n} = 0)")
        g = df.groupBy(*keys).agg(*[F.expr(a) for a in aggs])
        ok = " AND ".join(checks) if checks else "true"
        return g.selectExpr(*[q(k) for k in keys], *outs, "_rows", f"({ok}) AS _consistent")
    if whole:
        row = "struct(" + ", ".join(q(f.name) for f in values) + ")"
        g = df.groupBy(*keys).agg(
            F.expr("count(1) AS _rows"), F.expr(f"min({row}) AS _lo"), F.expr(f"max({row}) AS _hi")
        )
        return g.selectExpr(
            *[q(k) for k in keys],
            *[f"_lo.{q(f.name)} AS {q(f.name)}" for f in values],
            "_rows",
            "(_lo <=> _hi) AS _consistent",
        )
    names = [f.name for f in values]
    hashed = df.withColumns({"_hash": row_hash(names), "_other": row_hash(names[::-1])})
    g = hashed.groupBy(*keys).agg(
        F.expr("count(1) AS _rows"),
        *[F.expr(f"{f}({c}) AS {f}{c}") for c in ("_hash", "_other") for f in ("min", "max")],
        *[F.expr(f"min({q(n)}) AS {q(n)}") for n in names],
    )
    return g.selectExpr(
        *[q(c) for c in [*keys, *names]], "_rows", "(min_hash = max_hash AND min_other = max_other) AS _consistent"
    )


def ordered(df: DataFrame, order: Sequence[Column], columns: Sequence[str | Column]) -> DataFrame:
    """Total order by ``order`` (which may use columns not in the output), then project."""
    return df.orderBy(*order).select(*columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int, columns: Sequence[str | Column]) -> DataFrame:
    """The first ``k`` rows in ``order``, in that order.

    Plans as ``TakeOrderedAndProject``: each partition keeps its own k best
    rows and only those reach the final merge, so there is no full sort.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    return df.orderBy(*order).limit(k).select(*columns)


def top_k_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, rank: str = "_rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties must be broken by ``order``).

    ``row_number() <= k`` lets Spark insert a partial window group limit
    before the shuffle, so each map task forwards at most k rows per group;
    a group holding a third of all rows still sends only k rows per task.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def nearest_value(
    df: DataFrame,
    value: str,
    target: float,
    tiebreak: Sequence[Column],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Row(s) whose ``value`` is nearest to ``target``: one overall, or one per group.

    Equal distance picks the larger value, then ``tiebreak``. The distance is
    computed in decimal arithmetic, so ties are exact. Without groups this is
    a distributed top-1; with groups a per-group top-1.
    """
    t = F.lit(target).cast("decimal(32,16)")
    dist = F.abs(F.col(value).cast("decimal(20,0)") - t)
    order = [dist.asc(), F.col(value).desc(), *tiebreak]
    if groups:
        return top_k_per_group(df, groups, order, 1).drop("_rank")
    return df.orderBy(*order).limit(1)


def evaluate_once(df: DataFrame) -> DataFrame:
    """The same rows, with every column computed once before later filters.

    The optimizer pushes a filter below the projection that defines its
    column by copying the column's expression into the filter; for costly
    expressions (parsing text) that means evaluating them twice or more per
    row. Passing the row through a one-element ``inline`` is a barrier filters
    are not pushed through, so the values are computed once, in the same
    pipelined stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
