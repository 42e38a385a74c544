"""Standing within groups of any size.

A plain rank over a group sorts it whole in one task. Here rows are counted by
value first, the values are cut into ranges over all tasks, and each range
starts from the number of rows in the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.session import checkpointed


def rows_below(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups``, value, and how many rows of the group have a smaller one (``_below``) and how many there are (``_all``).

    ``counts`` has the groups, the value and ``_rows``, how many rows have it.
    """
    groups = list(groups)
    by_value = counts.groupBy(*groups, value).agg(F.sum("_rows").alias("_rows"))
    # written down, as ranges may fall elsewhere when they are computed again
    ranged = checkpointed(by_value.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id()))
    group, before = Window.partitionBy(*groups), (Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*groups, "_range").agg(F.sum("_rows").alias("_size")).select(
        *groups, "_range",
        F.coalesce(F.sum("_size").over(group.orderBy("_range").rowsBetween(*before)), F.lit(0)).alias("_start"),
        F.sum("_size").over(group).alias("_all"),
    )
    inside = Window.partitionBy(*groups, "_range").orderBy(value).rowsBetween(*before)
    earlier = F.coalesce(F.sum("_rows").over(inside), F.lit(0))
    return ranged.withColumn("_earlier", earlier).join(starts, [*groups, "_range"]).select(
        *groups, value, (F.col("_start") + F.col("_earlier")).alias("_below"), "_all"
    )


def percent_below(rows: DataFrame, value: str, shares: dict[str, Sequence[str]]) -> DataFrame:
    """Adds, for each name in ``shares``, the per cent of rows of the same group with a smaller value.

    ``shares`` maps a new column to the columns that make its groups, none of which may be
    null. The smallest value of a group stands at 0 and equal values stand equal.
    """
    keys = list(dict.fromkeys(c for groups in shares.values() for c in groups))
    counts = checkpointed(rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")))
    found = counts.drop("_rows")
    for name, groups in shares.items():
        share = (100 * F.col("_below") / F.col("_all")).alias(name)
        found = found.join(rows_below(counts, groups, value).select(*groups, value, share), [*groups, value])
    return rows.join(found, [*keys, value])
