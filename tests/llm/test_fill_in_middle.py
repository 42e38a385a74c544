import hashlib
import random
import re

from pyspark.sql import functions as F
from rows import documents, odd_texts

from shelfstat.llm import fill_in_middle, queries
from shelfstat.llm.fill_in_middle import UnitText

UNIT = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"


def plain_rearrangement(doc_id, text):
    units = re.findall(UNIT, text)
    drawn = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_same_as_cutting_lists_of_units(spark):
    r = random.Random(21)
    texts = odd_texts(21, 150) + ["a <P> b", "<M>", "< P > <<S", "x" * 9000 + " é" * 9000, " " * 5000, "猫 \n" * 30000]
    texts += [" ".join(r.choice(["<", "S>", "M>", "<<", "дом"]) for _ in range(9)) for _ in range(60)]
    docs = documents(spark, texts)
    rows = fill_in_middle.rearrange(docs).withColumn("restored", fill_in_middle.restore(F.col("output"), F.col("form")))
    found = {x.doc_id: tuple(x) for x in rows.collect()}
    assert {x[2] for x in found.values()} == {"plain", "psm", "spm"}
    for i, text in enumerate(texts):
        assert found[i] == (*plain_rearrangement(i, text or ""), text or ""), text


def test_cuts_in_any_block():
    r = random.Random(22)
    for _ in range(60):
        text = "".join(r.choice(["a", "é", "猫", " ", "\n"]) for _ in range(r.randint(0, 70)))
        found, units = UnitText(text.encode(), block=4), re.findall(UNIT, text)
        assert found.n_units == len(units)
        assert [found.points_before(i) for i in range(len(units) + 1)] == [len("".join(units[:i])) for i in range(len(units) + 1)]


def test_rows_without_ids_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a b c"] * 3).withColumn("doc_id", F.lit(None).cast("long"))
    assert len({tuple(r) for r in fill_in_middle.rearrange(docs).collect()}) == 1
    assert fill_in_middle.rearrange(documents(spark, [])).count() == 0


def test_digests_of_whole_table(spark, sf001):
    rows = queries.middles_to_fill(spark, sf001).collect()
    texts = {r.doc_id: r.text or "" for r in queries.table(spark, sf001, "documents").collect()}
    assert len(rows) == len(texts)
    for row in rows:
        *start, output = plain_rearrangement(row.doc_id, texts[row.doc_id])
        assert tuple(row) == (*start, *(hashlib.sha256(t.encode()).hexdigest() for t in (output, texts[row.doc_id])))
