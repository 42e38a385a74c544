import random

from rows import documents

from shelfstat.llm import queries, toxicity


def test_held_out_documents(spark, sf001):
    rows = queries.toxicity_scores(spark, sf001)
    labels = queries.table(spark, sf001, "labels")
    found = rows.where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    right = sum(r.predicted == r.toxic for r in found)
    assert right >= 0.9 * len(found)
    assert sum(r.predicted > r.toxic for r in found) <= 0.01 * len(found)
    assert rows.count() == queries.table(spark, sf001, "documents").count()


def test_clean_words_that_begin_like_toxic_ones(spark, sf001):
    # made-up clean sentences; their words share first letters with insults
    one = "Take the path, or you lose an hour; it is a worthy walk past Morocco Street."
    texts = [one, one + " The prince went in disguise.", " ".join([one] * 400)]
    labels = queries.table(spark, sf001, "labels")
    documents_ = queries.table(spark, sf001, "documents").select("doc_id", "text")
    made = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], documents_.schema)
    scored = toxicity.score_toxicity(documents_.union(made), labels).where("doc_id < 0").collect()
    assert len(scored) == 3 and all(r.score < 0.5 for r in scored)


def test_learns_words_and_ignores_wrong_labels(spark):
    r = random.Random(3)  # made-up words; "grob..." marks the toxic texts
    texts, labels = [None, ""], []
    for i in range(2, 600):
        toxic = r.random() < 0.2
        words = [r.choice("amber birch cedar dunes eagle").strip() + r.choice("xyz") * 4 for _ in range(20)]
        texts.append(" ".join(words + ["Grob" + r.choice(["ian", "heit", "st!"])] * toxic))
        labels.append((i, int(toxic) if r.random() > 0.03 else int(not toxic)))
    labels += [(5, None), (None, 1)]
    found = toxicity.score_toxicity(documents(spark, texts), spark.createDataFrame(labels, "doc_id long, toxic int"))
    for row in found.collect():
        assert row.predicted == ("Grob" in (texts[row.doc_id] or "")), (texts[row.doc_id], row.score)


def test_words_of_any_length_and_script(spark):
    r = random.Random(4)  # made-up words; "zug", "loserix" and "醜悪漢" mark the toxic texts, "lose" is clean
    plain = lambda: " ".join(r.choice(["amber", "birch", "lose", "so", "天地玄黃宇宙洪荒"]) for _ in range(12))
    marks = ["“zug”", "«Loserix»", "¡loserix!", "天地醜悪漢玄黃宇", "宙洪荒天地玄醜悪漢"]
    texts = [plain() + (" " + marks[i // 5 % 5] + " " + plain() if i % 5 == 0 else "") for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(documents(spark, texts), labels).collect()
    assert [x.doc_id for x in found if x.predicted != (x.doc_id % 5 == 0)] == []


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(documents(spark, ["a", None]), none).collect())
    assert toxicity.score_toxicity(documents(spark, []), none).count() == 0
