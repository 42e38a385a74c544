import random

import numpy as np
from rows import documents, odd_texts

from shelfstat.llm import periodic_runs


def plain_runs(words):
    """Every stretch in which words one period apart are equal, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(12, 2 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in gone]


def repeating_words(r):
    letters = [f"w{i}" for i in range(r.choice([1, 2, 3, 30]))]
    words = [r.choice(letters) for _ in range(r.randint(0, 30))]
    for _ in range(r.randint(0, 4)):
        part = [r.choice(letters) for _ in range(r.choice([1, 2, 5, 6, 7, 14, 15, 31, 60]))]
        words += (part * 8)[: r.randint(len(part), 6 * len(part))] + words[: r.randint(0, 20)]
    return words


def test_same_runs_as_trying_all_periods():
    r = random.Random(31)
    for _ in range(60):
        texts = [[w.encode() for w in repeating_words(r)] for _ in range(r.randint(1, 12))]
        for words, (runs, kept) in zip(texts, periodic_runs.search(texts)):
            assert [tuple(x) for x in runs.tolist()] == plain_runs(words)
            assert kept == collapsed(words, plain_runs(words))


def test_mismatches_match_plain_sums():
    r = np.random.default_rng(32)
    blocks, windows = r.integers(0, 50, (9, 8), np.uint64), r.integers(0, 50, (9, 23), np.uint64)
    wanted = [[((b.astype(int) - w[i : i + 8].astype(int)) ** 2).sum() for i in range(16)] for b, w in zip(blocks, windows)]
    assert periodic_runs.mismatches(blocks, windows).tolist() == wanted


def test_very_long_runs():
    one, period = [b"a"] * 300_000, [str(i).encode() for i in range(70_000)] * 3
    nested = ([b"x"] * 500 + [b"y"]) * 90
    found = [runs.tolist() for runs, _ in periodic_runs.search([one, period, nested])]
    assert found[0] == [[0, 300_000, 1]] and found[1] == [[0, 210_000, 70_000]]
    assert found[2] == sorted([[501 * i, 500, 1] for i in range(90)] + [[0, 501 * 90, 501]], key=lambda x: (x[0], x[2]))


def test_every_row_has_its_runs(spark):
    r = random.Random(33)
    texts = odd_texts(33, 80) + [" \n".join(repeating_words(r)) for _ in range(60)]
    docs = documents(spark, texts)
    rows = periodic_runs.find_runs(docs.union(docs.limit(5)).repartition(3)).collect()
    assert len(rows) == len(texts) + 5
    for row in rows:
        words = (texts[row.doc_id] or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(x) for x in row.runs] == runs and row.collapsed.encode() == b" ".join(collapsed(words, runs))


def test_empty_table(spark):
    assert periodic_runs.find_runs(documents(spark, [])).count() == 0
