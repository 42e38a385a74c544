import math
import random
from collections import Counter

import pytest

from shelfstat.llm import quality_model


def plain_probability(gram, counts):
    """Interpolated modified Kneser-Ney by its textbook formula, on strings."""
    if not gram:
        return 1 / 65536
    level, size = counts, len(next(iter(counts)))
    while size > len(gram):
        level, size = Counter(g[1:] for g in level), size - 1
    n = Counter(level.values())
    y = n[1] / max(n[1] + 2 * n[2], 1)
    discounts = [min(i, max(0.1, i - (i + 1) * y * n[i + 1] / max(n[i], 1))) for i in (1, 2, 3)]
    discount = lambda c: discounts[min(c, 3) - 1]
    same = {g: c for g, c in level.items() if g[:-1] == gram[:-1]}
    shorter = plain_probability(gram[1:], counts)
    if not same:
        return shorter
    own = same.get(gram, 0)
    return ((own - discount(own) if own else 0) + sum(map(discount, same.values())) * shorter) / sum(same.values())


def test_perplexities_match_the_formula(spark):
    r = random.Random(8)
    texts = ["".join(r.choice("aab cé𝒳\n") for _ in range(r.randint(0, 40))) for _ in range(60)] + [None, "zzzz"]
    docs = spark.createDataFrame([(i, t, "en" if i % 9 else None, 3) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n int")
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(None,), (3,)], "doc_id long")
    rows = {x.doc_id: x for x in quality_model.judge_perplexity(docs, trusted).collect()}
    joined = {x.doc_id: x for x in quality_model.judge_perplexity(docs, trusted, most_sent=0).collect()}
    assert len(rows) == len(joined) == len(texts)
    aside = {x.doc_id for x in trusted.selectExpr("doc_id", "pmod(xxhash64(doc_id), 5) = 0 aside").collect() if x.aside}
    units = lambda t: [t.encode("utf-16-le")[i : i + 2] for i in range(0, len(t.encode("utf-16-le")), 2)]
    grams = lambda t: [tuple(([b"\0\0"] * 3 + units(t))[i : i + 4]) for i in range(len(units(t)))]
    counts = Counter(g for i, t in enumerate(texts[:40]) if i % 9 and i not in aside for g in grams(t))
    for i, text in enumerate(texts):
        if not text:
            assert rows[i].perplexity is None and not rows[i].kept
        elif i % 9:
            found = grams(text)
            wanted = math.exp(-sum(math.log(plain_probability(g, counts)) for g in found) / len(found))
            assert rows[i].perplexity == pytest.approx(wanted)
        assert joined[i].perplexity == pytest.approx(rows[i].perplexity)


def test_probabilities_are_planned_with_few_shuffles(spark):
    """The driver holds a plan and a thread for each; two joins for each length of n-gram are all that is left."""
    grams = spark.createDataFrame([("en", g, g % 3) for g in range(1, 50)], "lang string, gram long, n long")
    found = quality_model.probabilities(grams)
    assert str(found._jdf.queryExecution().executedPlan()).count("Exchange") <= 4 * quality_model.ORDER


def test_threshold_is_the_quantile_of_unseen_trusted_texts(spark):
    r = random.Random(5)
    rows = [(i, "".join(r.choice("aaabbc d") for _ in range(30)), "en") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = quality_model.judge_perplexity(docs, docs.where("doc_id < 800").select("doc_id")).selectExpr(
        "*", "doc_id < 800 AND pmod(xxhash64(doc_id), 5) = 0 AS unseen"
    ).collect()
    unseen = sorted(x.perplexity for x in found if x.unseen)
    assert {x.threshold for x in found} == {unseen[math.ceil(0.99 * len(unseen)) - 1]}
    assert all(x.kept == (x.perplexity <= x.threshold) for x in found)


def test_no_trusted_text_and_no_documents(spark):
    schema = "doc_id long, text string, lang string"
    none = spark.createDataFrame([], "doc_id long")
    docs = spark.createDataFrame([(1, "abc", "en"), (1, "abd", "en")], schema)
    assert [r.kept for r in quality_model.judge_perplexity(docs, none).collect()] == [True, True]
    assert quality_model.judge_perplexity(spark.createDataFrame([], schema), none).count() == 0
