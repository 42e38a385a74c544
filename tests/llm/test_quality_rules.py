import random
import re
from collections import Counter

from rows import documents, odd_texts

from shelfstat.llm import quality_rules


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
    return (
        len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)), len(covered),
    )


def test_measures_match_a_plain_count(spark):
    r = random.Random(9)
    texts = odd_texts(9, 80) + [" ".join(r.choice("abc") for _ in range(r.randint(1, 300))) for _ in range(40)]
    texts += ["x y z " * 3000, "l 1\nl 1\n\n\nl 1", "a|b # <c>"]
    rows = quality_rules.judge_quality(documents(spark, texts)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        n = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert not (r.base_failed and r.kept)


def test_votes_are_weighed_by_how_right_the_rules_are():
    r = random.Random(2)
    right = (0.95, 0.9, 0.85, 0.8, 0.55)
    patterns = Counter()
    for _ in range(20_000):
        truth = 1 if r.random() < 0.8 else -1
        patterns[tuple(0 if r.random() < 0.1 else truth if r.random() < p else -truth for p in right)] += 1
    start, added = quality_rules.fit(patterns)
    gain = [a[1] - a[-1] for a in added]
    assert gain[0] > gain[2] > gain[4] > -0.5 and 1.0 < start < 1.8


def test_empty_table(spark):
    assert quality_rules.judge_quality(documents(spark, [])).count() == 0
