import re

import pytest
from pyspark.sql import functions as F
from rows import documents, odd_texts

from shelfstat.llm import mixing


def plain_targets(sizes, weights, total, passes):
    """Targets by sharing the excess again and again until no source is above its limit."""
    full = set()
    while True:
        left = total - sum(passes * sizes[s] for s in full)
        weight = sum(weights[s] for s in sizes if s not in full)
        found = {s: passes * sizes[s] if s in full else left * weights[s] / weight for s in sizes}
        above = {s for s in sizes if s not in full and found[s] > passes * sizes[s]}
        if not above:
            return found
        full |= above


def test_targets_and_taken_words(spark):
    texts = odd_texts(2, 120)
    names = [[None, "b", "é", "Z", "a"][i * i % 5] if i % 7 else "big" for i in range(len(texts))]
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    order = sorted(set(names) - {None}) + [None]
    sizes = {s: sum(w for w, n in zip(words, names) if n == s) for s in order}
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    wanted = plain_targets(sizes, weights, 1.5 * sum(words), 2)
    docs = documents(spark, texts, names)
    rows = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        name = names[r.doc_id]
        assert (r.size, r.source_size) == (words[r.doc_id], sizes[name])
        assert r.target == pytest.approx(wanted[name])
        assert 0 <= r.taken <= 2 * r.size
    for s in order:
        assert abs(sum(r.taken for r in rows if names[r.doc_id] == s) - wanted[s]) <= 1
    again = mixing.mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}


def test_empty_table_and_tables_without_words(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0
    assert [r.taken for r in mixing.mix_sources(documents(spark, [None, ""])).collect()] == [0, 0]


def test_mixed_documents_repeat_rows(spark):
    docs = documents(spark, ["a b c d"] * 8 + ["e f g h"] * 2 + [""], ["a"] * 8 + ["b"] * 3)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.collect()]
    assert ids.count(10) == 1 and max(ids.count(i) for i in range(10)) == 2
    assert len(ids) == pytest.approx(15 + 1, abs=1)


def test_budgets_hold_without_ids_and_with_clashing_names(spark):
    rows = [(None, f"w{i} " * 100, "a", i) for i in range(40)] + [(7, f"x{i} " * 100, "b", i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _time int").withColumn("_doc", rows_text("_time"))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    taken = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    # 12,000 words by weights 3 and 1, with at most 8,000 of a source
    assert taken == {"a": pytest.approx(80, abs=1), "b": pytest.approx(40, abs=1)}


def rows_text(name):
    return F.col(name).cast("string")
