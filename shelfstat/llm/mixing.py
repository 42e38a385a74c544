"""Mixing sources to target weights.

Every source gets a budget of words. Its documents are put in a random but
repeatable order by a hash, running totals of their sizes are summed across
tasks, and the order is cut where the budget ends. A budget above the source's
size takes whole passes over the source first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstat.llm.running import with_total_before
from shelfstat.llm.selection import matched, row_key
from shelfstat.llm.words import text_of, word_count
from shelfstat.session import checkpointed

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
SHARE = 1.5
#: Times that a document may be taken.
MOST_PASSES = 2


def targets(sources: DataFrame, share: float = SHARE, passes: int = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to a table of ``source_size`` and ``weight`` with one row a source.

    Targets are in proportion to the weights, but none is above ``passes``
    times its source; what that leaves over goes to the others by weight. With
    the sources ordered by size for their weight, those that reach their limit
    come first, so the level of the others is the highest that any such split gives.
    """
    limit = F.col("source_size") * F.lit(passes)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    before = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - before) / onward
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(whole))
        .withColumn("target", F.least(limit.cast("double"), F.col("_level") * F.col("weight")))
        .drop("_level")
    )


def weight_of(number: Column, weights: tuple[int, ...] = WEIGHTS) -> Column:
    return F.element_at(
        F.array(*[F.lit(w) for w in weights]), (F.pmod(number, F.lit(len(weights))) + 1).cast("int")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES
) -> DataFrame:
    """How many words the mix takes of every row of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns doc_id, size (words), source_size, target, taken. The row in which
    a budget ends is taken in part, so each source's total is its target. A
    null text has no words, a null source is a source of its own, the last
    one. Rows that repeat an id, or have none, count each. Other columns are ignored.
    """
    return find_mix(docs, weights, share, passes)


def find_mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MOST_PASSES, keys: dict[str, Column] | None = None
) -> DataFrame:
    """``mix_sources`` with the columns in ``keys``, which tell rows apart."""
    keys = keys or {}
    sized = checkpointed(
        docs.select("doc_id", "source", word_count(text_of()).alias("size"), *[c.alias(name) for name, c in keys.items()])
    )
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight_of(F.col("source_no"), weights))
    )
    planned = targets(sources, share, passes)
    named = sized.join(planned, sized["source"].eqNullSafe(planned["source"])).select(
        "doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id", "size").alias("_key"), *keys
    )
    budget, size = F.round("target").cast("long"), F.col("source_size")
    rounds = F.when(size > 0, F.floor(budget / size)).otherwise(0)
    last_part = budget - rounds * size - F.col("_before")
    return with_total_before(named, "source_no", "_key", "doc_id", "size", "_before").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (rounds * F.col("size") + F.greatest(F.lit(0), F.least("size", last_part))).cast("long").alias("taken"),
        *keys,
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the mix takes, repeated as often as it takes them.

    A document in which a budget ends counts when at least half of it fits.
    Documents without words stay once. Rows are told apart by id, text and
    source; of rows equal in all three, as many copies are taken as the mix takes of
    them together, up to chance. All columns are kept, whatever their names.
    """
    taken = find_mix(docs, keys={"row": row_key("source")})
    times = F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size")))
    kept = taken.groupBy("doc_id", "row").agg(F.avg(times).alias("_times")).where("_times > 0")
    copies = F.floor(kept["_times"] + F.rand(1)).cast("int")  # a whole number stays as it is
    whole = F.struct(*[docs[c] for c in docs.columns])
    return matched(docs, kept, "inner", "source").select(F.explode(F.array_repeat(whole, copies)).alias("_doc")).select("_doc.*")
