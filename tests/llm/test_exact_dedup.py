import hashlib
import random
import re
from collections import defaultdict

from rows import documents, odd_texts

from shelfstat.llm import exact_dedup


def test_groups_match_a_plain_grouping(spark):
    texts = odd_texts(4, 150)
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    wanted = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    }
    docs = documents(spark, texts)
    assert {tuple(r) for r in exact_dedup.mark_copies(docs).collect()} == wanted
    kept = exact_dedup.without_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(ids) for ids in groups.values()}


def test_directory_splits_only_overfull_buckets():
    r = random.Random(1)
    links = {r.randrange(256): r.randint(1, 9) for _ in range(150)} | {7: 500}
    found = exact_dedup.directory(links, capacity=40, bits=8)
    assert found.keys() == links.keys()
    order = [found[a] for a in sorted(links)]
    assert order == sorted(order)
    for b in set(order):
        inside = [a for a in links if found[a] == b]
        assert sum(links[a] for a in inside) <= 40 or len(inside) == 1
    assert set(exact_dedup.directory(links, capacity=10_000, bits=8).values()) == {0}


def test_empty_table_and_null_ids(spark):
    assert exact_dedup.mark_copies(documents(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (None, "b")], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.mark_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 3, 3, False), (3, 3, 3, True), (3, 3, 3, True)]
