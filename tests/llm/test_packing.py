import random
from collections import defaultdict

from rows import documents

from shelfstat.llm import packing


def plain_best_fit(pieces, capacity, per_source):
    """The same rule, looking at every bin."""
    bins, found = [], []
    for length, source, cluster in pieces:
        fits = [
            b for b in range(len(bins))
            if sum(p[0] for p in bins[b]) + length <= capacity and (cluster < 0 or all(p[2] != cluster for p in bins[b]))
        ]
        fits = [b for b in fits if sum(p[1] == source for p in bins[b]) < per_source] or fits
        if not fits:
            bins.append([])
        b = min(fits, key=lambda b: (capacity - sum(p[0] for p in bins[b]), b), default=len(bins) - 1)
        found.append((b, sum(p[0] for p in bins[b])))
        bins[b].append((length, source, cluster))
    return found


def test_same_bins_as_a_search_of_all():
    r = random.Random(5)
    for _ in range(60):
        pieces = sorted(
            ((r.randint(1, 40), r.randint(0, 3), r.randint(-1, 12)) for _ in range(r.randint(1, 80))), reverse=True
        )
        assert packing.best_fit(pieces, 40, 2) == plain_best_fit(pieces, 40, 2)


def test_every_word_has_its_place(spark):
    r = random.Random(6)
    texts = ["w " * r.randint(0, 50) for _ in range(300)] + ["same text here"] * 90 + [None]
    docs = documents(spark, texts, [None if i % 5 == 0 else "hot" for i in range(len(texts))])
    rows = packing.pack_documents(docs, capacity=20, per_source=3).collect()
    bins, words = defaultdict(list), defaultdict(int)
    for p in rows:
        words[p.doc_id] += p.length
        bins[p.bin].append((p.start, p.start + p.length, p.doc_id))
    assert words == {i: len(t.split()) for i, t in enumerate(texts) if t and t.split()}
    for placed in bins.values():
        placed.sort()
        assert placed[0][0] == 0 and placed[-1][1] <= 20
        assert all(a[1] == b[0] for a, b in zip(placed, placed[1:]))
        assert sum(texts[i] == "same text here" for *_, i in placed) <= 1


def test_many_short_texts_of_one_source_fill_their_sequences(spark):
    texts = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(4000)]
    rows = packing.pack_documents(documents(spark, texts, ["one"] * 4000)).collect()
    assert 10 * 4000 >= 0.95 * 2048 * len({p.bin for p in rows})


def test_empty_table(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0
