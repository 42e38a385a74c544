"""Small made-up documents, odd ones included, for tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, size int, _key string, bucket string"
WHITE = " \t\n\x0b\x0c\r"


def documents(spark, texts, sources=None):
    """Documents with ids from 0 and extra columns whose names the operators use inside."""
    rows = [
        (i, t, "en", sources[i] if sources else f"s{i % 3}", 7, "x", None) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed=1, n=60):
    """Texts with copies, odd white space, accents, nulls and empty ones."""
    r = random.Random(seed)
    words = ["a", "bb", "ccc", "é", "дом", "猫", "𝒳", " ", "x.", "#", "\x1f"]
    texts = [None, "", " ", "\n", "a", "a ", " a"]
    while len(texts) < n:
        texts.append("".join(r.choice(words) + r.choice(WHITE) * r.randint(1, 2) for _ in range(r.randint(1, 12))))
        if r.random() < 0.4:
            texts.append(r.choice(texts))
    return texts
