"""Shards of near equal size that never part the copies of a text.

Texts are put in order by their hash and fall into ``GROUPS`` atomic groups,
so equal texts always share one. The smallest shard capacity that holds the
ordered groups is found by binary search; each step checks greedily whether
the shards suffice. The groups are then cut within that capacity, each cut as
near an even share as the capacity allows. Only the groups' sizes, a fixed
number of rows at any corpus size, reach Spark's driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.running import with_total_before
from shelfstat.llm.words import text_of
from shelfstat.session import checkpointed

#: Atomic groups; a shard's size is off an even share by about one group at most.
GROUPS = 1 << 16
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


def shards_needed(ends: list[int], capacity: int) -> int:
    """Shards that a greedy fill takes; ``ends`` are the running sums of the group sizes."""
    start, shards, at = 0, 0, 0
    while at < len(ends):
        at = bisect_right(ends, start + capacity, at)
        start = ends[at - 1]
        shards += 1
    return shards


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` contiguous shards hold all groups."""
    ends = list(accumulate(sizes))
    low, high = max(max(sizes), -(-ends[-1] // shards)), ends[-1]
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def cut(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group, in order: contiguous, none above the smallest capacity."""
    if not sizes:
        return []
    capacity, ends = smallest_capacity(sizes, shards), list(accumulate(sizes))
    # the earliest end of each shard that leaves no more than the later ones can hold
    least, at = [len(ends)], len(ends)
    for _ in range(shards - 1):
        rest = ends[at - 1] - capacity if at else 0
        at = bisect_left(ends, rest) + 1 if rest > 0 else 0
        least.append(at)
    least.reverse()
    found: list[int] = []
    start = 0
    for shard in range(shards):
        share = start + (ends[-1] - start) / (shards - shard)
        at = bisect_left(ends, share) + 1
        if at > 1 and share - ends[at - 2] < ends[min(at, len(ends)) - 1] - share:
            at -= 1
        at = max(min(at, bisect_right(ends, start + capacity)), least[shard], len(found))
        found += [shard] * (at - len(found))
        start = ends[at - 1] if at else 0
    return found


def shard_of_groups(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each group. A group above an even share of what is left gets its own."""
    order, own, left = sorted(sizes), {}, sum(sizes.values())
    for group in sorted(sizes, key=lambda g: (-sizes[g], g)):
        if shards - len(own) <= 1 or sizes[group] * (shards - len(own)) <= left:
            break
        own[group] = len(own)
        left -= sizes[group]
    rest = [g for g in order if g not in own]
    return own | {g: len(own) + s for g, s in zip(rest, cut([sizes[g] for g in rest], shards - len(own)))}


def shard_documents(docs: DataFrame, shards: int = 40, groups: int = GROUPS) -> DataFrame:
    """Shard and position of every row of ``docs`` (``doc_id``, ``text``).

    Returns doc_id, size (bytes of the text plus ``ROW_BYTES``), text_crc32,
    shard, slot (0, 1, ... in each shard). A null text counts as empty. Rows
    that repeat an id each get a slot; a null id is kept. Other columns are
    ignored. An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = text_of()
    sized = checkpointed(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group"),
        )
    )
    sizes = {r["group"]: r["size"] for r in sized.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    placed = sized.sparkSession.createDataFrame(
        list(shard_of_groups(sizes, shards).items()), "group int, shard int"
    )
    numbered = with_total_before(
        sized.join(placed, "group").withColumns(
            {"_key": F.xxhash64("doc_id", "text_crc32", "size"), "_one": F.lit(1).cast("long")}
        ),
        "shard", "_key", "doc_id", "_one", "slot",
    )
    return numbered.select("doc_id", "size", "text_crc32", "shard", "slot")
