import itertools
import random
import re

import numpy as np
from pyspark.sql import functions as F
from rows import documents, odd_texts

from shelfstat.llm import similarity_join
from shelfstat.operators.components import components


def plain_components(n, links):
    found = list(range(n))
    for a, b in links:
        low, high = sorted((found[a], found[b]))
        found = [low if f == high else f for f in found]
    return found


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def linked(a, b):
    return bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)


def test_components_match_all_pairs(spark):
    r = random.Random(11)
    texts = odd_texts(11, 60)
    for _ in range(25):
        text = [f"{r.choice('abÉÄé')}{r.randrange(500)}" for _ in range(r.choice([3, 6, 20, 90, 300]))]
        shared = ["common"] * 3 + [f"line{i}" for i in range(30)]
        for _ in range(r.randint(1, 9)):
            copy = list(text)
            for _ in range(r.randint(0, 1 + len(text) // 30)):
                copy[r.randrange(len(copy))] = f"new{r.randrange(99)}"
            texts.append(" ".join(copy + shared * (r.random() < 0.3)).replace("a", r.choice("aA")))
    sets = [shingles(t) for t in texts]
    pairs = [p for p in itertools.combinations(range(len(texts)), 2) if linked(sets[p[0]], sets[p[1]])]
    wanted = plain_components(len(texts), pairs)
    rows = similarity_join.near_duplicates(documents(spark, texts).repartition(5)).collect()
    assert {(x.doc_id, x.n_shingles, x.component_id) for x in rows} == {
        (i, len(s), wanted[i]) for i, s in enumerate(sets)
    }
    assert len(rows) == len(texts) and len(pairs) > 50


def test_large_clusters_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "TREE_SETS", 4)
    monkeypatch.setattr(similarity_join, "TASK_SETS", 10)
    monkeypatch.setattr(similarity_join, "CLUSTER_SETS", 4)
    monkeypatch.setattr(similarity_join, "FEW", 3)
    test_components_match_all_pairs(spark)


def test_chained_texts_meet_their_neighbours_only(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "CLUSTER_SETS", 3)
    passages = [" ".join(f"p{i}w{j}" for j in range(20)) for i in range(3001)]
    docs = documents(spark, [f"{a} {b}" for a, b in zip(passages, passages[1:])])
    described = docs.select("doc_id", similarity_join.word_hashes(F.col("text")).alias("words"), F.col("doc_id").alias("row"))
    sets = described.mapInPandas(similarity_join.describe, "row long, doc_id long, n_shingles long, digest binary, sketch array<long>")
    trees = similarity_join.find_trees(sets.withColumnRenamed("row", "node")).groupBy("tree").agg(F.collect_list("node")).collect()
    assert len(trees) <= 3000 and all(max(nodes) - min(nodes) <= 2 and len(nodes) <= 3 for _, nodes in trees)
    found = similarity_join.near_duplicates(docs)
    assert found.where("doc_id = component_id").count() == 3000


def test_tree_matches_all_pairs():
    r = random.Random(12)
    for _ in range(150):
        base = r.sample(range(1, 80), r.randint(1, 30))
        sets = {tuple(sorted(set(x for x in base if r.random() < 0.9) | set(r.sample(range(1, 80), r.randint(0, 4)))) or [1]) for _ in range(25)}
        sets = [set(s) for s in sorted(sets)]
        found = similarity_join.linked_groups([np.array(sorted(s), np.uint64) for s in sets])
        pairs = [p for p in itertools.combinations(range(len(sets)), 2) if linked(sets[p[0]], sets[p[1]])]
        wanted = plain_components(len(sets), pairs)
        assert all((found[a] == found[b]) == (wanted[a] == wanted[b]) for a, b in itertools.combinations(range(len(sets)), 2))


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(41)} | {(i, 90) for i in (90, 95, 100)}


def test_empty_table(spark):
    assert similarity_join.near_duplicates(documents(spark, [])).count() == 0


def test_texts_around_a_common_passage_are_searched_quickly():
    r = np.random.default_rng(13)
    passage = r.integers(0, 1 << 62, 70, np.uint64)
    sets = [np.unique(np.concatenate([passage, r.integers(0, 1 << 62, 90, np.uint64)])) for _ in range(3000)]
    assert [len(found) for found in similarity_join.shared_elements(sets)] == [0, 0]
    assert similarity_join.linked_groups(sets) == list(range(3000))


def test_links_of_near_copies_are_few(spark):
    links = spark.createDataFrame([(i, j) for i in range(40, 140) for j in range(40)], "node long, first long")
    rows = similarity_join.fewest(links).collect()
    assert len(rows) == 139 and {r.least for r in rows} == {0}


def test_texts_are_found_whether_their_keys_are_sent_or_not(spark, monkeypatch):
    docs = spark.createDataFrame([(i % 90, f"t{i % 90}") for i in range(100)], "row long, text string")
    nodes = spark.range(3, 10).withColumnRenamed("id", "node")
    for most in (7, 6):
        monkeypatch.setattr(similarity_join, "SENT_KEYS", most)
        assert sorted(similarity_join.with_rows(docs, nodes).collect()) == [(i, f"t{i}") for i in range(3, 10)]
