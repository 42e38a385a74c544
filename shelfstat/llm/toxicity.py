"""Toxicity from many weak voters.

The voters are words, their stems and, in scripts without spaces, short runs of
characters, taken from a bounded sample of labelled documents as those that are
far more frequent in toxic ones, and a few patterns.
Each fires or not. A generative model estimates how often each fires on toxic
and on clean texts, with the given labels as one more voter that may err, and how
far voters only repeat each other. Its posterior labels train a linear
classifier on the voters alone, which then scores every document.
"""

from __future__ import annotations

from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.words import text_of
from shelfstat.session import checkpointed

#: Letters of a word's stem: enough to join the forms of a word.
STEM = 4
#: Different words that a stem needs in toxic texts. With fewer, words that only begin alike would be judged by one.
STEM_WORDS = 5
#: What stands between words. Marks belong to their letter, as accents and vowel signs do.
BETWEEN = r"[^\p{L}\p{M}]+"
#: Characters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese, Chinese.
UNSPACED = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3041-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
)
#: Lengths of the runs of such characters that may vote.
RUNS = (1, 2, 3, 4)
#: Labelled documents that the classifier is fitted on, and terms that may vote.
MOST_TRAINING, MOST_VOTERS = 50_000, 800
#: Evidence (log-likelihood ratio) that a term needs; by chance, one term in ten million has as much.
LEAST_EVIDENCE = 28.0
#: How often a given label says toxic on a toxic and on a clean text.
LABEL_RATES = (0.95, 0.01)
#: Correlation within a class from which two voters count as repeating each other.
REPEATS = 0.6
#: Other voters: masked swear words, repeated exclamation marks.
PATTERNS = {"masked word": r"[A-Za-z][*@#$%]{2,}[A-Za-z]", "!!": "!!"}
TOXIC_FROM = 0.7


def words_in(text: Column) -> Column:
    """The words of a text in lower case."""
    return F.split(F.lower(text), BETWEEN)


def runs_in(text: Column) -> Column:
    """All runs of unspaced characters of a text, wherever they start."""
    # the pattern only looks ahead, so a run is found from every character on
    runs = [F.regexp_extract_all(text, F.lit(f"(?=({UNSPACED}{{{n}}}))"), F.lit(1)) for n in RUNS]
    return F.when(F.rlike(text, F.lit(UNSPACED)), F.concat(*runs)).otherwise(F.array().cast("array<string>"))


def terms_of(text: Column) -> Column:
    """The distinct words of a text, their stems (``stem*``) and its runs of unspaced characters."""
    words = F.array_distinct(F.array_remove(words_in(text), ""))
    long = F.filter(words, lambda w: F.length(w) >= STEM)
    stems = F.transform(long, lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return F.array_distinct(F.concat(words, stems, runs_in(text)))


def find_terms(labelled: DataFrame) -> list[str]:
    """The terms of ``labelled`` (text, toxic) with the most evidence for toxic texts."""
    sizes = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not sizes[0] or not sizes[1]:
        return []
    terms = labelled.select("toxic", F.explode(terms_of(F.col("text"))).alias("term"))
    counts = checkpointed(terms.groupBy("term").agg(F.sum("toxic").alias("bad"), F.count(F.lit(1)).alias("all")))
    stem, is_stem = F.concat(F.substring("term", 1, STEM), F.lit("*")), F.endswith("term", F.lit("*"))
    backed = counts.where(~is_stem & (F.col("bad") > 0)).groupBy(stem.alias("term")).count().where(F.col("count") >= STEM_WORDS)
    rate = sizes[0] / (sizes[0] + sizes[1])
    share = F.col("bad") / F.col("all")
    clean = F.when(share < 1, (F.col("all") - F.col("bad")) * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    evidence = 2 * (F.col("bad") * F.log(share / rate) + clean)
    found = (
        counts.where(~is_stem).unionByName(counts.join(backed.select("term"), "term"))
        .where((F.col("bad") > 0) & (share > 3 * rate))
        .withColumn("evidence", evidence)
        .where(F.col("evidence") >= LEAST_EVIDENCE)
    )
    return [r["term"] for r in found.orderBy(F.desc("evidence"), "term").limit(MOST_VOTERS).collect()]


def find_votes(texts: DataFrame, terms: list[str]) -> DataFrame:
    """(doc_id, votes): the names of the voters that fire on each text."""
    stems, plain = [t[:-1] for t in terms if t.endswith("*")], [t for t in terms if not t.endswith("*")]
    text, words = F.col("text"), F.col("words")
    begun = F.filter(F.transform(words, lambda w: F.substring(w, 1, STEM)), lambda s: s.isin(stems))
    found = [F.filter(words, lambda w: w.isin(plain)), F.transform(begun, lambda s: F.concat(s, F.lit("*")))]
    if any(max(t) >= "\u0E00" for t in plain):  # the first of the unspaced characters
        found.append(F.filter(runs_in(text), lambda r: r.isin(plain)))
    patterns = [F.when(F.rlike(text, F.lit(p)), F.lit(name)) for name, p in PATTERNS.items()]
    votes = F.concat(F.array_distinct(F.concat(*found)), F.array_compact(F.array(*patterns)))
    # the words are a column of their own, so that each text is split once
    return texts.select("doc_id", "text", words_in(text).alias("words")).select("doc_id", votes.alias("votes"))


def posterior(fired: np.ndarray, labels: np.ndarray, counts: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The probability that each row is toxic; rows are vote patterns that ``counts`` documents have.

    Starts from the labels, whose own error rates are given. Voters that fire together more than their classes
    explain share their weight, so that a repeated signal counts once.
    """
    votes = np.column_stack([fired, labels]).astype(float)
    toxic = np.where(labels == 1, 0.9, 0.02)
    for _ in range(rounds):
        rates, shared = [], np.ones(votes.shape[1])
        for weight in (counts * toxic, counts * (1 - toxic)):
            total = weight.sum()
            rate = (weight @ votes + 0.1) / (total + 1)
            both = (votes * weight[:, None]).T @ votes / max(total, 1e-9) - np.outer(rate, rate)
            rate[-1] = LABEL_RATES[len(rates)]
            spread = np.sqrt(rate * (1 - rate))
            related = np.clip(both / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(related, 0)
            related[-1] = related[:, -1] = 0  # a label is given by someone who knows nothing of the voters
            shared = np.maximum(shared, 1 + np.where(related > REPEATS, related, 0).sum(axis=1))
            rates.append(rate)
        a, b = rates
        base = (counts @ toxic + 0.1) / (counts.sum() + 1)
        odds = log(base / (1 - base)) + votes @ (np.log(a / b) / shared)
        # a voter that does not fire abstains; only the given label also speaks for a clean text
        odds += (1 - labels) * log((1 - a[-1]) / (1 - b[-1]))
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(fired: np.ndarray, toxic: np.ndarray, counts: np.ndarray, ridge: float = 0.5) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the intercept."""
    x = np.column_stack([fired, np.ones(len(fired))]).astype(float)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - toxic)) + penalty * weights
        bend = (x * (counts * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(bend, slope)
        weights -= step / max(1.0, np.abs(step).max() / 2)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id``, ``text``) after learning from ``labels`` (doc_id, toxic 0 or 1).

    Returns doc_id, score (0 to 1), predicted (1 from ``TOXIC_FROM``). Only
    the text decides a score. A null text counts as empty. Labels beyond
    ``MOST_TRAINING`` are not used, nor are null ones; without any toxic label
    no text is scored above one half. Of the terms with enough evidence, the ``MOST_VOTERS`` with the most
    vote. A text may be as long as a row can hold. Other columns are ignored.
    """
    used = (
        labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_TRAINING)
    )
    used = checkpointed(used)  # at most MOST_TRAINING rows, so it may be broadcast
    texts = docs.select("doc_id", text_of().alias("text"))
    terms = find_terms(texts.join(F.broadcast(used), "doc_id"))
    voted = checkpointed(find_votes(texts, terms))
    patterns = voted.join(F.broadcast(used), "doc_id").groupBy(F.sort_array("votes").alias("votes"), "toxic").count().collect()
    names = [*terms, *PATTERNS]
    weights, start = {n: 0.0 for n in names}, -5.0
    if terms:
        place = {n: i for i, n in enumerate(names)}
        fired = np.zeros((len(patterns), len(names)), dtype=bool)
        for i, r in enumerate(patterns):
            fired[i, [place[v] for v in r["votes"]]] = True
        given, counts = np.array([r["toxic"] for r in patterns]), np.array([float(r["count"]) for r in patterns])
        *found, start = fit_linear(fired, posterior(fired, given, counts), counts).tolist()
        weights = dict(zip(names, found))
    by_name = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    total = F.aggregate("votes", F.lit(float(start)), lambda sum_, v: sum_ + F.element_at(by_name, v))
    return voted.select("doc_id", (1 / (1 + F.exp(-total))).alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
