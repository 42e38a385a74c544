"""Exact duplicates by an extendible-hash index.

A text's 64-bit hash is its address. Texts of one address are compared byte by
byte and chained as separate links when they differ. The directory starts with
one bucket and doubles while a bucket holds too many links: its addresses are
then told apart by one more leading bit. Each bucket is a range of addresses
and is written by one owner task to the shared work folder; rows look up their
link there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.selection import one_of_each, row_key
from shelfstat.llm.words import one_spaced, text_of
from shelfstat.session import checkpointed

#: Links that a bucket holds before it is split, and the leading bits that may be used.
BUCKET_LINKS = 100_000
MOST_BITS = 16


def directory(links: dict[int, int], capacity: int = BUCKET_LINKS, bits: int = MOST_BITS) -> dict[int, int]:
    """The bucket of each ``bits``-bit address prefix, given its number of links.

    Buckets are numbered in the order of their addresses. One that is still too
    full with all ``bits`` stays as it is.
    """
    full, depth = [sorted(links)], 0
    done: list[list[int]] = []
    while full:
        overfull = [b for b in full if sum(links[a] for a in b) > capacity and depth < bits]
        done += [b for b in full if b not in overfull]
        depth += 1  # the directory doubles
        half = bits - depth
        full = [part for b in overfull for side in (0, 1) if (part := [a for a in b if a >> half & 1 == side])]
    return {a: number for number, b in enumerate(sorted(b for b in done if b)) for a in b}


def build_index(rows: DataFrame, capacity: int = BUCKET_LINKS) -> DataFrame:
    """One row for each distinct text of ``rows`` (doc_id, address, normal).

    Copies are combined inside each task before the shuffle, so a text that a
    third of all rows share never meets in one task.
    """
    links = checkpointed(
        rows.groupBy("address", "normal")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("address", F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    prefix = F.shiftrightunsigned("address", 64 - MOST_BITS).cast("int")
    counts = {r["prefix"]: r["count"] for r in links.groupBy(prefix.alias("prefix")).count().collect()}
    buckets = directory(counts, capacity)
    table = links.sparkSession.createDataFrame(list(buckets.items()), "prefix int, bucket int")
    return checkpointed(
        links.withColumn("prefix", prefix).join(table, "prefix").drop("prefix")
        .repartition(max(1, len(set(buckets.values()))), "bucket")
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """``mark_copies`` with each row's key in ``row``."""
    normal = one_spaced(text_of())
    rows = docs.select("doc_id", row_key().alias("row"), F.xxhash64(normal).alias("address"), normal.alias("normal"))
    index = build_index(rows).drop("bucket")
    found = rows.select("doc_id", "row", "address", F.sha2("normal", 256).alias("text_sha256")).join(
        index, ["address", "text_sha256"]
    )
    return found.select(
        "row", "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def mark_copies(docs: DataFrame) -> DataFrame:
    """The duplicate group of every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are identical after each run of white space is
    replaced by one space; null counts as empty. Returns doc_id, keep_id (the
    smallest id of the group), group_size, kept, text_sha256. Rows that repeat
    the smallest id are all kept; a null id is kept only in a group without
    ids. Other columns are ignored.
    """
    return find_copies(docs).drop("row")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of copies, all columns kept."""
    return one_of_each(docs, find_copies(docs).where("group_size > 1").withColumnRenamed("text_sha256", "group"))
