import re

import corpus_pipeline
from rows import odd_texts

from shelfstat.llm.queries import table


def test_every_stage_on_all_that_the_last_one_kept(spark, sf001):
    docs = table(spark, sf001, "documents")
    columns, kept = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = spark.createDataFrame(stage(spark, docs, sf001).collect(), docs.schema)
        assert docs.columns == columns, name
        kept.append([r.doc_id for r in docs.collect()])
    good, distinct, different, mixed = kept
    labels = {r.doc_id: r.quality for r in table(spark, sf001, "labels").collect()}
    assert set(good) >= set(distinct) >= set(different) >= set(mixed)
    clean = [i for i, q in labels.items() if q == 1]
    assert len(set(clean) & set(good)) >= 0.97 * len(clean)
    assert len(set(different)) == len(different) and 1 < max(map(mixed.count, set(mixed))) + 1 <= 3
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in docs.collect()}
    placed = corpus_pipeline.packed(spark, docs, sf001).collect()
    assert sum(r.length for r in placed) == sum(sizes[i] for i in mixed)


def test_stages_take_odd_and_empty_documents(spark, sf001):
    schema = table(spark, sf001, "documents").schema
    for texts in (odd_texts(3, 40), []):
        docs = spark.createDataFrame([(i if i % 7 else None, t, None, None, None) for i, t in enumerate(texts)], schema)
        for _, stage in corpus_pipeline.STAGES[:4]:
            docs = spark.createDataFrame(stage(spark, docs, sf001).collect(), schema)
        corpus_pipeline.packed(spark, docs, sf001).collect()


def test_rows_that_share_an_id_or_have_none(spark, sf001):
    schema = table(spark, sf001, "documents").schema
    rows_of = lambda found: sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)
    frame = lambda rows: spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], schema)
    stages = dict(corpus_pipeline.STAGES)
    exact = frame([(3, "A"), (7, "A"), (7, "B"), (8, "C"), (8, "C"), (9, "D  d"), (9, "D d"), (None, "A"), (None, "E"), (None, "E")])
    found = rows_of(stages["exact dedup"](spark, exact, sf001))
    assert [(i, t.replace("  ", " ")) for i, t in found] == [(3, "A"), (7, "B"), (8, "C"), (9, "D d"), (None, "E")]
    long = " ".join(f"w{i}" for i in range(60))
    near = frame([(3, long), (7, long + " x"), (7, "other"), (8, "Own words"), (8, "own words"), (None, long + " y"), (None, "z"), (None, "Z")])
    found = rows_of(stages["n-gram Jaccard join"](spark, near, sf001))
    assert [(i, t.lower()) for i, t in found] == [(3, long), (7, "other"), (8, "own words"), (None, "z")]
    docs, labels = table(spark, sf001, "documents"), table(spark, sf001, "labels")
    good = docs.where("lang = 'en'").join(labels.where("quality = 1"), "doc_id").orderBy("doc_id").first().text
    junk = "一二#三" * 50  # made-up text that no trusted one resembles
    odd = spark.createDataFrame([(i, t, "en", "s", None) for i, t in [(-5, good), (-5, junk), (None, good), (None, junk)]], schema)
    left = stages["quality classifier"](spark, docs.unionByName(odd), sf001).where("doc_id IS NULL OR doc_id = -5")
    assert rows_of(left) == [(-5, good), (None, good)]
