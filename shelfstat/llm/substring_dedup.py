"""Removing passages that an earlier document holds already.

Passages are found by hashes, which are grouped over many tasks, and not by
extending each match as far as it goes. Texts are cut into blocks that their own words define: of every
window of ``WINDOW`` words, the run of ``ANCHOR`` words with the smallest hash
is its anchor, and the consecutive windows with one anchor make a block. A
passage that occurs elsewhere has the same anchors there, wherever it stands.
A block that an earlier document has whole is a repeat at once. Where blocks
share an anchor but differ, a repeat may end inside, and their windows are
compared one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.hashing import range_hashes, run_hashes, word_hashes
from shelfstat.llm.selection import joined
from shelfstat.llm.words import text_of, words_of
from shelfstat.session import stored

WINDOW = 50
ANCHOR = 8


def blocks_of(words: np.ndarray, window: int = WINDOW, anchor: int = ANCHOR) -> tuple[np.ndarray, ...]:
    """(anchor hash, block hash, first window, windows) of each block of a text's word hashes."""
    if len(words) < window:
        return tuple(np.empty(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64))
    runs = run_hashes(words, anchor)
    choices = np.lib.stride_tricks.sliding_window_view(runs, window - anchor + 1)
    chosen = choices.argmin(axis=1) + np.arange(len(choices))
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    ends = np.append(starts[1:], len(chosen))
    return runs[chosen[starts]], range_hashes(words, starts, ends + window - 1), starts, ends - starts


def find_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = batch.iloc[at : at + 500]
            found = [blocks_of(np.asarray(w).astype(np.int64).view(np.uint64)) for w in rows["words"]]
            sizes = [len(f[0]) for f in found]
            anchor, block, start, windows = (np.concatenate(column) for column in zip(*found))
            yield pd.DataFrame(
                {
                    "row": np.repeat(rows["row"].to_numpy(), sizes),
                    "doc_id": np.repeat(rows["doc_id"].to_numpy(), sizes),
                    "anchor": anchor.view(np.int64),
                    "block": block.view(np.int64),
                    "place": start << 32 | windows,
                }
            )


def find_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows of the blocks in ``parts``, by hash."""
    for batch in batches:
        for row in batch.itertuples():
            hashes = run_hashes(np.asarray(row.words).astype(np.int64).view(np.uint64), WINDOW).view(np.int64)
            places = np.unique(np.asarray(row.parts))
            starts = np.concatenate([np.arange(p >> 32, (p >> 32) + (p & 0xFFFFFFFF)) for p in places])
            yield pd.DataFrame({"row": row.row, "doc_id": row.doc_id, "window": hashes[starts], "place": starts << 32 | 1})


def remove_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What is left of each text without the words of its ``factors``."""
    for batch in batches:
        left = []
        for text, factors in zip(batch["text"], batch["factors"]):
            words = text.encode().split()  # bytes split at ASCII white space only
            depth = np.zeros(len(words) + 1, np.int64)
            places = np.asarray(factors).astype(np.int64)
            np.add.at(depth, places >> 32, 1)
            np.add.at(depth, (places >> 32) + (places & 0xFFFFFFFF) + WINDOW - 1, -1)
            left.append([w for w, d in zip(words, np.cumsum(depth)) if not d])
        yield pd.DataFrame(
            {
                "row": batch["row"],
                "n_kept": [len(words) for words in left],
                "text": [b" ".join(words).decode() for words in left],
            }
        )


def with_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Adds the smallest doc_id of each key that several ids share; null for other keys."""
    ids = rows.groupBy(*keys).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    return joined(rows, ids.where("first_id < last_id").drop("last_id"), keys, "left")


def remove_repeats(docs: DataFrame, kept: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without its repeated passages.

    A word goes when a window of ``WINDOW`` words around it also occurs in a
    document with a smaller id. Returns doc_id, n_words, n_removed, kept (the
    words left, one space between them). Where only something made from that
    text is needed, such as a digest, ``kept`` makes it before rows are moved.
    A null text counts as empty.
    Rows with one id do not count as earlier than each other; a null id
    neither loses words nor makes others lose them. Other columns are ignored.
    """
    texts = docs.select("doc_id", text_of().alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    hashed = texts.where("doc_id IS NOT NULL").select("row", "doc_id", word_hashes(F.col("text")).alias("words"))
    blocks = stored(hashed.mapInPandas(find_blocks, "row long, doc_id long, anchor long, block long, place long"))
    repeated = (
        blocks.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("a"), F.max("doc_id").alias("z"), (F.min("block") != F.max("block")).alias("differ")
        )
        .where("a < z").select("anchor", "differ")
    )
    shared = stored(joined(blocks, repeated, ["anchor"]))
    whole = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    found = (
        with_first(shared, ["anchor", "block"])
        .groupBy("row")
        .agg(
            F.collect_list(F.when(whole, F.col("place"))).alias("factors"),
            F.collect_list(F.when(~whole & F.col("differ"), F.col("place"))).alias("parts"),
        )
        .where("size(factors) + size(parts) > 0")
    )
    candidates = stored(texts.join(found, "row").dropDuplicates(["row"]))
    windows = (
        candidates.where("size(parts) > 0").select("row", "doc_id", "parts", word_hashes(F.col("text")).alias("words"))
        .mapInPandas(find_windows, "row long, doc_id long, window long, place long")
    )
    inside = with_first(windows, ["window"]).where(whole).groupBy("row").agg(F.collect_list("place").alias("more"))
    cut = (
        candidates.join(inside, "row", "left")
        .select("row", "text", F.concat("factors", F.coalesce("more", F.array().cast("array<long>"))).alias("factors"))
        .where("size(factors) > 0")
        .mapInPandas(remove_spans, "row long, n_kept long, text string")
        .select("row", "n_kept", kept(F.col("text")).alias("cut"))
    )
    words = words_of(F.col("text"))
    return (
        texts.select("row", "doc_id", F.size(words).cast("long").alias("n_words"), kept(F.array_join(words, " ")).alias("whole"))
        .join(cut, "row", "left")
        .select(
            "doc_id", "n_words",
            (F.col("n_words") - F.coalesce("n_kept", "n_words")).alias("n_removed"),
            F.when(F.col("n_kept").isNull(), F.col("whole")).otherwise(F.col("cut")).alias("kept"),
        )
    )
