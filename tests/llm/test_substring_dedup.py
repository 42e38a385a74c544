import random
import re

from rows import documents, odd_texts

from shelfstat.llm import substring_dedup


def plainly_kept(texts, window=50):
    """The words left, by looking up every window of every text."""
    seen, kept = set(), []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + window)}
        kept.append((len(words), [w for i, w in enumerate(words) if i not in gone]))
        seen.update(windows)
    return kept


def made_up_texts(seed):
    r = random.Random(seed)
    fresh = lambda n: [f"{r.choice('abcdé')}{r.randrange(900)}" for _ in range(n)]
    passages = [fresh(r.choice([49, 50, 51, 70, 120])) for _ in range(6)] + [["x"] * 90, ["p", "q"] * 40]
    texts = odd_texts(seed, 20)
    for _ in range(120):
        words = fresh(r.randint(0, 60))
        for _ in range(r.randint(0, 3)):
            part = list(r.choice(passages))
            if r.random() < 0.4:
                part[r.randrange(len(part))] = "changed"
            at = r.randint(0, len(part) // 3)
            words += part[at:] + fresh(r.randint(0, 3))
        texts.append(r.choice([" ", "\n", "\t "]).join(words))
    return texts + [texts[-1], texts[-2] + " more"]


def test_same_words_as_a_search_of_every_window(spark):
    for seed in (1, 2):
        texts = made_up_texts(seed)
        rows = substring_dedup.remove_repeats(documents(spark, texts).repartition(5)).collect()
        assert len(rows) == len(texts)
        wanted = plainly_kept(texts)
        for r in rows:
            n_words, kept = wanted[r.doc_id]
            assert (r.n_words, r.n_removed, r.kept) == (n_words, n_words - len(kept), " ".join(kept)), r.doc_id


def test_repeated_and_null_ids_and_empty_table(spark):
    text = " ".join(map(str, range(60)))
    rows = [(1, text), (1, text), (None, text), (2, text), (2, "short")]
    found = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0), (2, 60)]
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0
