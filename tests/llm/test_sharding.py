import itertools
import random
import zlib

from rows import documents, odd_texts

from shelfstat.llm import sharding


def best(sizes, shards):
    """The smallest possible largest shard, by trying every way to cut."""
    n = len(sizes)
    return min(
        max(sum(sizes[a:b]) for a, b in itertools.pairwise((0, *cuts, n)))
        for cuts in itertools.combinations_with_replacement(range(n + 1), shards - 1)
    )


def test_cut_is_minimax_and_contiguous():
    r = random.Random(3)
    for _ in range(200):
        sizes = [r.randint(1, 30) for _ in range(r.randint(1, 8))]
        shards = r.randint(1, 4)
        found = sharding.cut(sizes, shards)
        assert found == sorted(found) and len(found) == len(sizes) and max(found) < shards
        loads = [sum(s for s, f in zip(sizes, found) if f == k) for k in range(shards)]
        assert max(loads) == sharding.smallest_capacity(sizes, shards) == best(sizes, shards)


def test_a_group_above_its_share_gets_its_own_shard():
    sizes = {g: 10 for g in range(100)} | {50: 2000}
    found = sharding.shard_of_groups(sizes, 12)
    assert [g for g in sizes if found[g] == found[50]] == [50]
    loads = [sum(sizes[g] for g in sizes if found[g] == s) for s in range(12) if s != found[50]]
    assert max(loads) - min(loads) <= 10


def test_rows_copies_and_slots(spark):
    texts = odd_texts()
    rows = sharding.shard_documents(documents(spark, texts), shards=5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    shard_of, slots = {}, {}
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
        assert shard_of.setdefault(data, r.shard) == r.shard
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(5))


def test_empty_table_and_repeated_or_null_ids(spark):
    assert sharding.shard_documents(documents(spark, [])).count() == 0
    docs = documents(spark, ["a", "a"]).selectExpr("cast(null as long) doc_id", "text")
    assert sorted(r.slot for r in sharding.shard_documents(docs, 3).collect()) == [0, 1]
