import hashlib
import random

from shelfstat.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, written string, found string"


def test_round_trip_of_hostile_texts(spark):
    # made-up turns that hold marks, halves of marks and escapes
    bits = ["[INST]", "[/INST]", "<s>", "</s>", "[SYS]", "[/SYS]", "[TURN]", "[/TURN]", "[/TU", "RN]", "&amp;", "&lt;",
            "&#91;", "&#10;", "&", "<", "[", "/", "\n", "é𝒳", "ok ", "$1", "\\"]
    r = random.Random(7)
    rows = []
    for conv in range(120):
        for turn in range(r.randint(1, 6)):
            role = r.choice(["user", "assistant", "system", "tool", "a\nb[&#10;", "", None])
            text = r.choice([None, "", "".join(r.choice(bits) for _ in range(r.randint(1, 9)))])
            rows.append((conv, turn, role, text, "x", None))
    rows += [(500, 0, "user", "again", "x", None)] * 2 + [(None, None, "assistant", "no number", "x", None)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: r for r in chat_format.read_back(formatted).collect()}
    assert set(found) == {r[0] for r in rows}
    for conv, got in found.items():
        turns = [(x[2] or "", x[3] or "") for x in rows if x[0] == conv]
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert got.n_turns == len(turns)
        assert got.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        loss = "".join(text for role, text in turns if role == "assistant")
        assert (got.loss_chars, got.loss_sha256) == (len(loss), digest(loss))


def test_plain_texts_are_not_escaped(spark):
    rows = [(1, 0, "user", "a < b & [c]", "", ""), (1, 1, "assistant", "fine", "", "")]
    got = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert got.formatted == "[INST]a < b & [c][/INST]<s>fine</s>"
    assert [(s.start, s.length) for s in got.loss_spans] == [(27, 4)]


def test_single_marks_of_other_roles_are_escaped(spark):
    marks = [m for pair in [*chat_format.MARKS.values(), chat_format.NAMED] for m in pair]
    # made-up turns that each hold one mark
    rows = [(i, 0, role, f"a {m} b", "", "") for i, (role, m) in enumerate((r, m) for r in ("user", "assistant", "tool") for m in marks)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, SCHEMA))
    for got in formatted.collect():
        assert sum(map(got.formatted.count, marks)) == 2, got.formatted
    found = formatted.select(chat_format.parse(formatted["formatted"]).alias("turns"), "conv_id").collect()
    assert {(r.conv_id, *r.turns[0]) for r in found} == {(r[0], r[2], r[3]) for r in rows}


def test_empty_table(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
