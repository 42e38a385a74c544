"""Text quality by a language model of trusted text.

An interpolated n-gram model with modified Kneser-Ney smoothing is trained, for
each language, on the texts that are known to be good. Its units are
characters, four to an n-gram, so that new words of good text are no surprise.
N-grams are counted over all documents and spread by their value; joins with the
counts of the shorter ones give each n-gram's probability. A document's
perplexity is compared with a quantile of the perplexities of trusted texts in
its language that the model has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.selection import row_key, without
from shelfstat.llm.words import text_of
from shelfstat.session import checkpointed, stored

#: An n-gram is four UTF-16 units of 16 bits, which fill one long.
ORDER, UNIT = 4, 16
#: One trusted text in so many is kept from training, to set the threshold.
CALIBRATION = 5
#: Texts above this quantile of the perplexities of trusted text are rejected.
QUANTILE = 0.99
#: N-gram probabilities that may be sent to every task, at 16 bytes each; more are joined instead.
MOST_SENT = 4_000_000
#: Ids of trusted texts up to which they are sent to every task instead of moving all texts to meet them.
MOST_IDS = 500_000
#: Units handled at once, which bounds a task's memory.
SLICE = 1 << 21


def ngrams(text: str) -> np.ndarray:
    """The n-gram that ends at each unit of the text; zeros stand before it."""
    units = np.frombuffer(("\0" * (ORDER - 1) + text).encode("utf-16-le", "surrogatepass"), np.uint16).astype(np.int64)
    size = len(units) - ORDER + 1
    found = units[:size]
    for i in range(1, ORDER):
        found = found << UNIT | units[i : i + size]
    return found


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(lang, text, trained) to (lang, gram, n); n counts in the texts trained on and may be 0."""

    def counted(lang: str, trained: bool, parts: list[np.ndarray]) -> pd.DataFrame:
        grams, n = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame({"lang": lang, "gram": grams, "n": n if trained else 0})

    for batch in batches:
        for (lang, trained), rows in batch.groupby(["lang", "trained"]):
            parts, size = [], 0
            for text in rows["text"]:
                parts.append(ngrams(text))
                size += len(parts[-1])
                if size >= SLICE:
                    yield counted(lang, trained, parts)
                    parts, size = [], 0
            if parts:
                yield counted(lang, trained, parts)


def ending(gram: Column, units: int) -> Column:
    """The last units of an n-gram."""
    return gram if units == ORDER else gram.bitwiseAND(F.lit((1 << UNIT * units) - 1))


def probabilities(grams: DataFrame) -> DataFrame:
    """The log-probability of the last unit of each n-gram after the others.

    ``grams`` has lang, gram and n, its count in trusted text; those with 0 are
    given a probability too. Shorter n-grams count by how many longer ones end
    in them. Every order takes a discount from its counts (one for counts of 1,
    2, and more) and passes what that frees to the next shorter order.
    """
    orders = [grams.where("n > 0").select(F.lit(ORDER).alias("order"), "lang", F.col("gram").alias("g"), F.col("n").alias("c"))]
    for order in range(ORDER - 1, 0, -1):
        shorter = orders[-1].groupBy("lang", ending(F.col("g"), order).alias("g")).agg(F.count(F.lit(1)).alias("c"))
        orders.append(shorter.select(F.lit(order).alias("order"), "lang", "g", "c"))
    # the orders are written together and read from there, as each would be counted again wherever it is joined
    seen = stored(reduce(DataFrame.unionByName, orders))
    n1, n2, n3, n4 = (F.count_if(F.col("c") == i) for i in (1, 2, 3, 4))
    part = n1 / F.greatest(n1 + 2 * n2, F.lit(1))
    # few or odd counts, as in tiny corpora, keep the discounts within their bounds
    discounts = seen.groupBy("order", "lang").agg(*[
        F.least(F.lit(float(i)), F.greatest(F.lit(0.1), i - (i + 1) * part * above / F.greatest(count, F.lit(1)))).alias(f"d{i}")
        for i, count, above in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    ])
    discount = F.when(F.col("c") == 1, F.col("d1")).when(F.col("c") == 2, F.col("d2")).otherwise(F.col("d3"))
    all_cut = stored(seen.join(discounts, ["order", "lang"]).select("order", "lang", "g", "c", discount.alias("d")))
    all_contexts = stored(
        all_cut.groupBy("order", "lang", F.shiftrightunsigned("g", UNIT).alias("context"))
        .agg(F.sum("c").alias("total"), F.sum("d").alias("freed"))
    )
    found = grams.select("lang", "gram", F.lit(1.0 / (1 << UNIT)).alias("p"))
    for order in range(1, ORDER + 1):
        cut, contexts = (t.where(F.col("order") == order).drop("order") for t in (all_cut, all_contexts))
        found = (
            found.withColumns({"g": ending(F.col("gram"), order), "context": F.shiftrightunsigned(ending(F.col("gram"), order), UNIT)})
            .join(contexts, ["lang", "context"], "left")
            .join(cut, ["lang", "g"], "left")
            .select(
                "lang", "gram",
                F.when(F.col("total").isNull(), F.col("p"))
                .otherwise((F.coalesce(F.col("c") - F.col("d"), F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total"))
                .alias("p"),
            )
        )
    return found.select("lang", "gram", F.log("p").alias("log_p"))


def sum_by_lookup(docs: DataFrame, table: DataFrame) -> DataFrame:
    """(row, doc_id, lang, units, total) of each text, with the probabilities at hand in every task."""
    rows = table.toArrow()
    known = {}
    for lang in rows["lang"].unique().to_pylist():
        part = rows.filter(pc.equal(rows["lang"], lang))
        known[lang] = part["gram"].to_numpy(), part["log_p"].to_numpy()
    sent = docs.sparkSession.sparkContext.broadcast(known)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = {lang: (pd.Index(grams), log_p) for lang, (grams, log_p) in sent.value.items()}
        for batch in batches:
            units, totals = [], []
            for lang, text in zip(batch["lang"], batch["text"]):
                grams = ngrams(text)
                units.append(len(grams))
                index, log_p = tables.get(lang, (None, None))
                totals.append(float(log_p[index.get_indexer(grams)].sum()) if len(grams) else 0.0)
            yield pd.DataFrame(
                {"row": batch["row"], "doc_id": batch["doc_id"], "lang": batch["lang"], "units": units, "total": totals}
            )

    return docs.mapInPandas(add, "row long, doc_id long, lang string, units long, total double")


def sum_by_join(docs: DataFrame, table: DataFrame) -> DataFrame:
    """The same by a join, for more n-grams than a task can hold."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grams, n = np.unique(ngrams(row.text), return_counts=True)
                yield pd.DataFrame(
                    {"number": row.number, "row": row.row, "doc_id": row.doc_id, "lang": row.lang, "gram": grams, "n": n}
                )

    # a row's own number keeps rows apart that are repeated whole
    numbered = docs.withColumn("number", F.monotonically_increasing_id())
    counted = numbered.mapInPandas(count, "number long, row long, doc_id long, lang string, gram long, n long").join(table, ["lang", "gram"])
    sums = counted.groupBy("number", "row", "doc_id", "lang").agg(F.sum("n").alias("units"), F.sum(F.col("n") * F.col("log_p")).alias("total"))
    empty = docs.where("text = ''").select("row", "doc_id", "lang", F.lit(0).cast("long").alias("units"), F.lit(0.0).alias("total"))
    return sums.drop("number").unionByName(empty)


def find_perplexity(docs: DataFrame, trusted: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """``judge_perplexity`` with each row's key, its language included, in ``row``."""
    texts = docs.select(
        row_key("lang").alias("row"), "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text_of().alias("text")
    )
    known = trusted.select(
        F.col("doc_id").alias("_id"), (F.pmod(F.xxhash64("doc_id"), F.lit(CALIBRATION)) == 0).alias("aside")
    ).where("_id IS NOT NULL").distinct()
    known = checkpointed(known)
    trained = known.where("NOT aside").select(F.col("_id").alias("doc_id"), F.lit(True).alias("trained"))
    if known.count() <= MOST_IDS:
        trained = F.broadcast(trained)
    counted = (
        texts.join(trained, "doc_id", "left")
        .select("lang", "text", F.coalesce("trained", F.lit(False)).alias("trained"))
        .mapInPandas(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    table = checkpointed(probabilities(checkpointed(counted)))
    add = sum_by_lookup if table.count() <= most_sent else sum_by_join
    scored = checkpointed(
        add(texts, table).select(
            "row", "doc_id", "lang", F.when(F.col("units") > 0, F.exp(-F.col("total") / F.col("units"))).alias("perplexity")
        )
    )
    thresholds = (
        scored.join(known.where("aside"), F.col("doc_id") == F.col("_id"))
        .groupBy("lang")
        .agg(F.percentile_approx("perplexity", QUANTILE, 10_000).alias("threshold"))
    )
    return scored.join(thresholds, "lang", "left").select(
        "row", "doc_id", "lang", "perplexity", "threshold",
        (F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))).alias("kept"),
    )


def judge_perplexity(docs: DataFrame, trusted: DataFrame, most_sent: int = MOST_SENT) -> DataFrame:
    """Perplexity and verdict of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    ``trusted`` has the doc_id of texts known to be good. Returns doc_id,
    lang, perplexity (per character), threshold, kept. A null language is one
    of its own. A language without trusted text to set its threshold keeps
    everything; texts without a character, null ones included, have no
    perplexity and are not kept. Rows that repeat an id are judged each.
    Other columns are ignored.
    """
    return find_perplexity(docs, trusted, most_sent).drop("row")


def without_unlikely(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs``, all columns kept, without the texts that the model of ``trusted`` ones rejects."""
    return without(docs, find_perplexity(docs, trusted).where("NOT kept"), "lang")
