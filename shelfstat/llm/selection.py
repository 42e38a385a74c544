"""Finding the rows that an operator decided on, and dropping documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.words import text_of
from shelfstat.session import checkpointed


def joined(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with what an aggregate by ``keys`` (longs) found.

    The keys are computed anew (their bits inverted twice), which puts a shuffle
    right under the join, so that Spark can split the task of a hot key.
    """
    return rows.join(found.withColumns({k: F.bitwise_not(F.bitwise_not(k)) for k in keys}), keys, how)


def row_key(*columns: str) -> Column:
    """A hash of doc_id, text and ``columns``, which tells rows apart that share an id or have none."""
    return F.xxhash64("doc_id", text_of(), *columns)


def matched(docs: DataFrame, rows: DataFrame, how: str, *columns: str) -> DataFrame:
    """``docs`` joined with ``rows`` (doc_id, row and others) by id and ``row_key(*columns)``."""
    rows = rows.withColumnsRenamed({"doc_id": "_found_id", "row": "_found_row"})
    same = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (row_key(*columns) == F.col("_found_row"))
    return docs.join(rows, same, how)


def without(docs: DataFrame, dropped: DataFrame, *columns: str) -> DataFrame:
    """``docs``, all columns kept, without the rows in ``dropped``: doc_id and row, their ``row_key(*columns)``."""
    return matched(docs, dropped.select("doc_id", "row").distinct(), "left_anti", *columns)


def one_of_each(docs: DataFrame, grouped: DataFrame) -> DataFrame:
    """``docs``, all columns kept, with one row of each group.

    ``grouped`` has the rows of groups with several: doc_id, row (their
    ``row_key()``), group, and whether their id is the one that is kept. Rows in
    no group stay.
    """
    grouped = checkpointed(grouped.select("doc_id", "row", "group", "kept"))
    kept = grouped.where("kept")
    # rows of a group may share the id that is kept, or all be without one
    shared = kept.groupBy("group").count().where("count > 1").select("group")
    several = checkpointed(kept.join(shared, "group").select("doc_id", "row", F.col("group").alias("_group")).distinct())
    rest = without(docs, grouped.where("NOT kept").select("doc_id", "row").union(several.select("doc_id", "row")))
    if several.isEmpty():
        return rest
    one = matched(docs, several, "inner").dropDuplicates(["_group"]).select(*docs.columns)
    return rest.unionByName(one)
