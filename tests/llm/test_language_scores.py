import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts

from shelfstat.llm import language_scores, queries
from shelfstat.llm.recurrent_model import Network, Trainer


def words_of(text):
    return (text or "").encode().lower().split() + [b""]


def plain_scores(texts, learned):
    """(n_tokens, n_known, train_tokens, base_score) by counting everything in one place."""
    counts = Counter(w for i, t in enumerate(texts) if learned(i) for w in words_of(t))
    total, distinct = sum(counts.values()), len(counts)
    for text in texts:
        words = words_of(text)
        log_p = [math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words]
        yield len(words), sum(counts[w] > 0 for w in words), total, pytest.approx(sum(log_p), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("common", [200_000, 40])
def test_counts_and_base_match_plain_counting(spark, monkeypatch, common):
    monkeypatch.setattr(language_scores, "COMMON", common)  # with 40, most words are looked up by a join
    r = random.Random(41)
    texts = odd_texts(41, 80) + [" ".join(r.choice(["The", "é", "É", f"w{r.randrange(90)}"]) for _ in range(40)) for _ in range(40)]
    rows = language_scores.score_texts(documents(spark, texts).repartition(3), F.col("doc_id") % 4 != 1).collect()
    found = {x.doc_id: tuple(x)[1:5] for x in rows}
    assert len(rows) == len(texts)
    for i, wanted in enumerate(plain_scores(texts, lambda i: i % 4 != 1)):
        assert found[i] == wanted, texts[i]
    assert all(math.isfinite(x.score) and x.score < 0 for x in rows)


def test_slopes_match_differences():
    r = np.random.default_rng(42)
    network = Network(3, 4, 2, units=3)
    weights = (network.start(r.integers(1, 9, 14)) + r.normal(0, 0.3, network.size)).astype(np.float32)
    before, after = r.integers(0, 14, (2, 5, 6))
    state = np.zeros((6, 3), np.float32)

    def loss(weights):
        p, now, total = network.parts(weights), state.astype(float), 0.0
        for t in range(5):
            now = network.step(p, now, before[t])[0]
            total -= network.predict(p, now, after[t])[0].sum()
        return total / before.size

    slope, _ = network.slopes_of(network.parts(weights), state, before, after)
    for i in r.choice(network.size, 60, replace=False):
        step = np.zeros(network.size)
        step[i] = 1e-4
        assert slope[i] == pytest.approx((loss(weights + step) - loss(weights - step)) / 2e-4, abs=2e-4)


def test_probabilities_sum_to_one_and_state_is_carried():
    network = Network(3, 4, 2, units=5)
    weights = network.start(range(14), seed=3)
    texts = [np.array([5, 13, 1, s], np.int16) for s in range(14)]
    same = network.score(weights, [t[:3] for t in texts[:1]])[0]
    assert np.exp(network.score(weights, texts) - same).sum() == pytest.approx(1, abs=1e-4)
    long = np.random.default_rng(1).integers(1, 14, 300).astype(np.int16)
    alone = network.score(weights, [long])
    assert network.score(weights, [texts[0], long, texts[1]], rows=7)[1] == pytest.approx(alone[0], rel=1e-5)


def test_learns_what_follows_what():
    network = Network(3, 4, 2)
    turns = np.array([1, 5, 9, 13, 2, 0] * 4000, np.int16)
    trainer = Trainer(network, network.start(np.bincount(turns, minlength=14)))
    before = network.score(trainer.weights, [turns[:6]])[0]
    for _ in range(8):
        trainer.learn(turns, streams=16)
    assert network.score(trainer.weights, [turns[:6]])[0] > before / 4


def test_held_out_texts_are_likelier_than_by_counts_alone(spark, sf001):
    rows = queries.text_likelihoods(spark, sf001)
    held = rows.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert held[0] > held[1] + 0.1 * held[2]
    assert rows.count() == queries.table(spark, sf001, "documents").count()


def test_no_documents_and_none_to_learn_from(spark):
    assert language_scores.score_texts(documents(spark, []), F.lit(True)).count() == 0
    rows = language_scores.score_texts(documents(spark, ["a b", None]), F.lit(None).cast("boolean")).collect()
    assert {(x.n_tokens, x.n_known, x.train_tokens, x.base_score) for x in rows} == {(3, 0, 0, 0.0), (1, 0, 0, 0.0)}
