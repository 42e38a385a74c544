"""Chat conversations as training text that reads back exactly.

A turn is its role's opening mark, the text and the closing mark. A text that
holds a mark of any role is escaped, which leaves no character that a mark
begins with, so that a tokenizer meets marks only where turns begin and end.
Every other turn is first written with its text as it is and read again by the
parser, and escaped where that does not give back the same single turn, because
the text holds escapes itself. Turns that read back alone also do so one after the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Opening and closing mark by role; other roles are written by name in a ``[TURN]``.
MARKS = {"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
NAMED = ("[TURN]", "[/TURN]")
TURN = r"(?s)\[(SYS|INST|TURN)\].*?\[/\1\]|<s>.*?</s>"
ANY_MARK = r"\[/?(SYS|INST|TURN)\]|</?s>"
#: Characters and how they are escaped, in this order; they are unescaped in reverse.
ESCAPES = (("&", "&amp;"), ("[", "&#91;"), ("<", "&lt;"), ("\n", "&#10;"))
TRAINED_ROLE = "assistant"


def escape(text: Column, line_ends: bool = False) -> Column:
    for plain, escaped in ESCAPES if line_ends else ESCAPES[:-1]:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    for plain, escaped in reversed(ESCAPES):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def opening(role: Column) -> Column:
    mark = F.concat(F.lit(NAMED[0]), escape(role, line_ends=True), F.lit("\n"))
    for name, (start, _) in MARKS.items():
        mark = F.when(role == name, F.lit(start)).otherwise(mark)
    return mark


def closing(role: Column) -> Column:
    mark = F.lit(NAMED[1])
    for name, (_, end) in MARKS.items():
        mark = F.when(role == name, F.lit(end)).otherwise(mark)
    return mark


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text)."""

    def turn(written: Column) -> Column:
        named_role = F.substring_index(F.substr(written, F.lit(len(NAMED[0]) + 1)), "\n", 1)
        role, start, end = unescape(named_role), F.length(named_role) + len(NAMED[0]) + 1, F.lit(len(NAMED[1]))
        for name, marks in MARKS.items():
            this = F.startswith(written, F.lit(marks[0]))
            role = F.when(this, F.lit(name)).otherwise(role)
            start = F.when(this, F.lit(len(marks[0]))).otherwise(start)
            end = F.when(this, F.lit(len(marks[1]))).otherwise(end)
        body = F.substr(written, start + 1, F.length(written) - start - end)
        return F.struct(role.alias("role"), unescape(body).alias("text"))

    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(0)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text for each conversation of ``turns``: conv_id, turn, role, text.

    Returns conv_id, formatted, and loss_spans: where the text of each
    assistant turn lies in it (start from 0, length, in characters), which is
    what a model is trained on. A null role or text counts as empty. Turns of
    one number are put in the order of role and text, and repeated rows each
    give a turn; null numbers come first. Other columns are ignored. A
    conversation is one string, so it must fit into one row.
    """
    clean = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    start, end = opening(F.col("role")), closing(F.col("role"))
    plain = clean.withColumn("written", F.concat(start, "text", end)).withColumn("found", parse(F.col("written")))
    same = (F.size("found") == 1) & (F.get("found", F.lit(0)) == F.struct("role", "text"))
    same &= ~F.rlike("text", F.lit(ANY_MARK))
    written = plain.withColumn("body", F.when(same, F.col("text")).otherwise(escape(F.col("text")))).select(
        "conv_id", "turn", "role", "text",
        F.concat(start, "body", end).alias("written"),
        F.length(start).alias("opening"),
        F.length("body").alias("length"),
    )
    before = (
        Window.partitionBy("conv_id").orderBy("turn", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = written.withColumn("end", F.sum(F.length("written").cast("long")).over(before))
    spans = F.struct(
        (F.col("end") - F.length("written") + F.col("opening")).alias("start"), F.col("length").cast("long").alias("length")
    )
    return (
        placed.groupBy("conv_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("end", F.col("written").alias("written"), (F.col("role") == TRAINED_ROLE).alias("trained"), spans.alias("span"))
                )
            ).alias("turns")
        )
        .select(
            "conv_id",
            F.array_join(F.transform("turns", lambda t: t["written"]), "").alias("formatted"),
            F.transform(F.filter("turns", lambda t: t["trained"]), lambda t: t["span"]).alias("loss_spans"),
        )
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss spans, unescaped and joined."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
        ),
        "",
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations hold, to compare them with their source."""
    parsed = formatted.withColumn("turns", parse(F.col("formatted"))).withColumn(
        "loss", loss_text(F.col("formatted"), F.col("loss_spans"))
    )
    source = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(source, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
