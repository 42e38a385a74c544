"""Packing documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The
pieces are dealt at random into blocks of bounded size, and each block is
packed by itself, longest piece first. Open bins are kept in the order of the
room they have left; the search begins at the tightest bin that could hold the
piece and goes on to the next until one is found that has no conflict. A bin
keeps a bitmap of the duplicate clusters in it, which may not repeat, and
bitmaps of the sources in it. A source that has come ``per_source`` times gives way to
others; a piece that finds no such bin takes the tightest in which only its source repeats.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.words import one_spaced, text_of, word_count
from shelfstat.session import checkpointed

CAPACITY = 2048
PER_SOURCE = 8
BLOCK_ROWS = 8192


def best_fit(
    pieces: Iterator[tuple[int, int, int]], capacity: int, per_source: int = PER_SOURCE
) -> list[tuple[int, int]]:
    """(bin, start) of each (length, source, cluster); source and cluster are small numbers.

    Lengths must not rise from one piece to the next by more than the capacity
    allows; longest first packs best. Cluster -1 conflicts with nothing. A new
    bin is begun only where no open one has room for the piece without a copy of it.
    """
    bins: list[tuple[int, int]] = []  # (room left, bin), in order
    clusters: list[int] = []
    sources: list[list[int]] = []  # a bitmap for the first piece of each source, one for the second, ...
    found = []
    for length, source, cluster in pieces:
        source_bit, cluster_bit = 1 << source, 1 << cluster if cluster >= 0 else 0
        at, repeated = bisect_left(bins, (length, -1)), None
        while at < len(bins):
            if not clusters[bins[at][1]] & cluster_bit:
                if not sources[bins[at][1]][-1] & source_bit:
                    break
                repeated = at if repeated is None else repeated
            at += 1
        if at == len(bins) and repeated is not None:
            at = repeated
        if at < len(bins):
            room, number = bins.pop(at)
        else:
            room, number = capacity, len(clusters)
            clusters.append(0)
            sources.append([0] * per_source)
        found.append((number, capacity - room))
        clusters[number] |= cluster_bit
        planes = sources[number]
        planes[next((i for i, plane in enumerate(planes) if not plane & source_bit), -1)] |= source_bit
        if room > length:
            insort(bins, (room - length, number))
    return found


def pack(pieces: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Places the rows of ``pieces``: doc_id, piece, length (1 to capacity), source, cluster.

    Returns doc_id, piece, length, bin (text, unique over all blocks), start.
    A null source is a source of its own; a null cluster conflicts with nothing.
    """
    blocks = max(1, -(-pieces.count() // block_rows))

    def pack_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        codes = zip(
            rows["length"].tolist(),
            pd.factorize(rows["source"], use_na_sentinel=False)[0].tolist(),
            pd.factorize(rows["cluster"])[0].tolist(),
        )
        placed = best_fit(codes, capacity, per_source)
        return pd.DataFrame(
            {
                "doc_id": rows["doc_id"],
                "piece": rows["piece"],
                "length": rows["length"],
                "bin": [f"{rows['block'].iloc[0]}-{b}" for b, _ in placed],
                "start": [s for _, s in placed],
            }
        )

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)))
    return dealt.groupBy("block").applyInPandas(
        pack_block, "doc_id long, piece long, length long, bin string, start long"
    )


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, per_source: int = PER_SOURCE) -> DataFrame:
    """Packs all rows of ``docs`` (``doc_id``, ``text``, ``source``) by their number of words.

    Copies of a text, white space aside, are a cluster, so no sequence holds a
    text twice. One row a piece, as ``pack`` returns them; documents without
    words have no piece. Rows that repeat an id are packed each, their pieces
    numbered alike. Other columns are ignored.
    """
    text = text_of()
    sized = docs.select(
        "doc_id", "source", word_count(text).alias("_words"), F.xxhash64(one_spaced(text)).alias("cluster")
    ).where("_words > 0")
    last = F.floor((F.col("_words") - 1) / capacity)
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last))).select(
        "doc_id",
        "piece",
        F.least(F.lit(capacity), F.col("_words") - F.col("piece") * capacity).cast("long").alias("length"),
        "source",
        "cluster",
    )
    return pack(checkpointed(pieces), capacity, per_source)
