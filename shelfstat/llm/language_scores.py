"""Log-likelihood of whole texts under a recurrent language model of the corpus.

Words are counted over all texts to learn from. The most frequent ones are
symbols of a recurrent network; every other word belongs to a class by how it
ends, and its probability within the class follows from its count, whatever the
size of the vocabulary. The network is trained where the texts lie: each task
learns from its own, and the tasks' weights are averaged after every round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.recurrent_model import END, Network, Trainer, batches_of
from shelfstat.llm.words import text_of
from shelfstat.session import stored

#: Frequent words are symbols of the network, in classes of equal size; the other classes are endings.
GROUPS, MEMBERS, ENDINGS = 16, 64, 32
#: Last bytes of a word that tell its ending.
ENDING_BYTES = 2
#: A word that makes up at least one in so many of all words is sent to every task. So many can there be at most.
COMMON = 200_000
#: Which share of the texts is learned from in each round; together all of them, once.
ROUNDS = (0.1, 0.3, 0.6)
#: Symbols that a task learns from, at least; symbols held by a task at once; networks averaged into one before they are fetched.
TASK_SYMBOLS, BATCH_SYMBOLS, MERGED = 4_000_000, 2_000_000, 32


def words_in(text: bytes) -> list[bytes]:
    """The words, A-Z in lower case; bytes know no other letters and only ASCII white space."""
    return text.lower().split()


def ending_of(word: bytes) -> int:
    return crc32(word[-ENDING_BYTES:]) % ENDINGS


def count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and their counts, combined within each task as far as its memory allows. The empty word ends each text."""
    counts: Counter[bytes] = Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    for batch in batches:
        for text in batch["text"]:
            counts.update(words_in(text))
            counts[b""] += 1
            if len(counts) >= BATCH_SYMBOLS // 4:
                yield counted()
                counts.clear()
    yield counted()


class Vocabulary:
    """Word counts as the base model and the network need them.

    ``tokens`` are all words and ends, ``words`` the distinct ones and ``ends`` the texts. ``common`` has the
    words sent to every task with their counts, the most frequent first. The first of them are symbols of the
    network; ``rest`` has the number and summed counts of all others by ending.
    """

    def __init__(self, tokens: int, words: int, ends: int, common: list[tuple[bytes, int]], by_ending: dict[int, tuple[int, int]]):
        self.tokens, self.words, self.ends, self.common = tokens, words, ends, common
        self.symbols = GROUPS * MEMBERS
        self.single = common[: self.symbols - 1]
        rest = np.array([by_ending.get(i, (0, 0)) for i in range(ENDINGS)], np.int64)
        for word, n in self.single:
            rest[ending_of(word)] -= 1, n
        self.rest: list[list[int]] = rest.tolist()

    def symbol_counts(self) -> list[int]:
        """How often each symbol of the network occurs."""
        unused = [0] * (self.symbols - 1 - len(self.single))
        return [self.ends, *[n for _, n in self.single], *unused, *[n for _, n in self.rest]]

    def base(self, n: np.ndarray) -> np.ndarray:
        """log10 of each word's smoothed share of all words, given its count."""
        return np.log10((n + 0.5) / (self.tokens + 0.5 * (self.words + 1)))

    def share(self, n: np.ndarray, ending: np.ndarray) -> np.ndarray:
        """log10 of its smoothed share of the words with its ending."""
        words, tokens = np.array(self.rest).T[:, ending]
        return np.log10((n + 0.5) / (tokens + 0.5 * (words + 1)))

    def encode(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Texts as symbols, with what the common words add to their scores; all other words are listed."""
        place = {word: i for i, (word, _) in enumerate(self.common)}
        n = np.array([count for _, count in self.common] + [0], np.int64)
        single = np.arange(len(n)) < self.symbols - 1
        endings = np.array([ending_of(word) for word, _ in self.common] + [0])
        symbols = np.where(single, np.arange(len(n)) + 1, self.symbols + endings).astype(np.int16)
        base, share = self.base(n), np.where(single, 0, self.share(n, endings))
        # words that are not common add nothing here
        base[-1] = share[-1] = 0
        known = (n > 0).astype(np.int64)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_in(text)
                found = np.array([place.get(w, -1) for w in words], np.int64)
                code, rare = np.append(symbols[found], np.int16(END)), np.flatnonzero(found < 0)
                others = [words[i] for i in rare.tolist()]
                code[rare] = [self.symbols + ending_of(w) for w in others]
                rows.append((len(words) + 1, known[found].sum(), base[found].sum(), share[found].sum(), code.tobytes(), b" ".join(others)))
            columns = dict(zip(("n_tokens", "n_known", "base", "share", "symbols", "others"), zip(*rows)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "learned": batch["learned"], **columns})


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """What every task is told of ``counts`` (word, n)."""
    is_word = F.length("word") > 0
    tokens, words, ends = (x or 0 for x in counts.agg(F.sum("n"), F.count("n"), F.sum(F.when(~is_word, F.col("n")))).first())
    common = counts.where(is_word & (F.col("n") * COMMON >= tokens)).toPandas()
    common = common.sort_values(["n", "word"], ascending=[False, True])
    by_ending = counts.where(is_word).groupBy(ending("word").alias("ending")).agg(F.count("n"), F.sum("n")).collect()
    return Vocabulary(
        tokens, words, ends, list(zip(map(bytes, common["word"]), common["n"].tolist())), {e: (n, total) for e, n, total in by_ending}
    )


def ending(word: str) -> Column:
    """``ending_of`` as a column."""
    return (F.crc32(F.substring(word, -ENDING_BYTES, ENDING_BYTES)) % ENDINGS).cast("int")


def train(encoded: DataFrame, network: Network, weights: np.ndarray, symbols: int) -> np.ndarray:
    """The network's weights after learning from all rows of ``encoded`` (row, symbols), about ``symbols`` in all."""
    context, done = encoded.sparkSession.sparkContext, 0.0
    for share in ROUNDS:
        sent = context.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            trainer, size = Trainer(network, sent.value), 0
            texts = (np.frombuffer(s, np.int16) for batch in batches for s in batch["symbols"])
            for some in batches_of(texts, BATCH_SYMBOLS):
                joined = np.concatenate(some)
                trainer.learn(joined)
                size += len(joined)
            if size:
                yield pd.DataFrame({"size": [float(size)], "weights": [trainer.weights.tobytes()]})

        drawn = F.pmod(F.xxhash64("row"), F.lit(1000))
        part = encoded.where((drawn >= round(1000 * done)) & (drawn < round(1000 * (done + share)))).select("symbols")
        tasks = max(1, int(symbols * share / TASK_SYMBOLS))
        trained = part.coalesce(tasks).mapInPandas(learn, "size double, weights binary")
        if tasks > MERGED:
            trained = trained.repartition(MERGED).mapInPandas(average, "size double, weights binary")
        for merged in average([trained.toPandas()]):
            weights = np.frombuffer(merged["weights"][0], np.float32)
        sent.unpersist()
        done += share
    return weights


def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One network from many, each weighted by how much it has learned from."""
    size, total = 0.0, None
    for batch in batches:
        for some, weights in zip(batch["size"], batch["weights"]):
            added = some * np.frombuffer(weights, np.float32).astype(float)
            size, total = size + some, added if total is None else total + added
    if size:
        yield pd.DataFrame({"size": [size], "weights": [(total / size).astype(np.float32).tobytes()]})


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """The log10 probability of every row of ``docs`` (``doc_id``, ``text``), learned from those where ``learned`` holds.

    Returns doc_id, n_tokens (the words and one end), n_known (those that occur
    in the texts learned from), train_tokens, base_score (words by their counts
    alone) and score (the network's). A null text is empty and has an end only. A
    null in ``learned`` is false. Rows that repeat an id are scored each. Words that the
    learned texts lack count as one unknown word, for the network one for each
    ending. Other columns are ignored. A text may be as long as a row can hold.
    """
    texts = docs.select("doc_id", F.coalesce(learned, F.lit(False)).alias("learned"), text_of().cast("binary").alias("text"))
    counts = texts.where("learned").select("text").mapInPandas(count_words, "word binary, n long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")))
    vocabulary = build_vocabulary(counts)
    fields = "doc_id long, learned boolean, n_tokens long, n_known long, base double, share double, symbols binary, others binary"
    encoded = stored(texts.mapInPandas(vocabulary.encode, fields).withColumn("row", F.monotonically_increasing_id()))

    network = Network(GROUPS, MEMBERS, ENDINGS)
    start = network.start(vocabulary.symbol_counts())
    weights = train(encoded.where("learned").select("row", "symbols"), network, start, vocabulary.tokens)
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = (np.frombuffer(s, np.int16) for s in batch.pop("symbols"))
            found = [network.score(sent.value, some) for some in batches_of(texts, BATCH_SYMBOLS)]
            yield batch.assign(net=np.concatenate(found) / math.log(10))

    columns = ["row", "doc_id", "n_tokens", "n_known", "base", "share"]
    scored = encoded.select(*columns, "symbols").mapInPandas(
        score, "row long, doc_id long, n_tokens long, n_known long, base double, share double, net double"
    )

    # words too rare to be sent to every task are looked up by a join
    rare = encoded.where(F.length("others") > 0).select("row", F.explode(F.split(F.col("others").cast("string"), " ")).alias("word"))
    n = F.coalesce("n", F.lit(0))
    words, tokens = (F.element_at(F.array(*map(F.lit, column)), ending("bytes") + 1) for column in zip(*vocabulary.rest))
    looked_up = (
        rare.join(counts.select(F.col("word").cast("string").alias("word"), "n"), "word", "left")
        .withColumn("bytes", F.col("word").cast("binary"))
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10((n + 0.5) / (vocabulary.tokens + 0.5 * (vocabulary.words + 1)))).alias("rare_base"),
            F.sum(F.log10((n + 0.5) / (tokens + 0.5 * (words + 1)))).alias("rare_share"),
        )
    )
    end = float(vocabulary.base(np.array(vocabulary.ends)))
    added = [F.coalesce(c, F.lit(0)) for c in ("rare_known", "rare_base", "rare_share")]
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_known") + added[0] + int(vocabulary.ends > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + added[1] + end).alias("base_score"),
        (F.col("net") + F.col("share") + added[2]).alias("score"),
    )
