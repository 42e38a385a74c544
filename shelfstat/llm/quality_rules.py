"""Quality rules whose votes are weighed instead of all having to pass.

Each rule votes good or bad or abstains. How often a rule is right is not
given but estimated: expectation-maximisation over the vote patterns fits the
rates at which good and bad texts get each vote. A text's votes then give its
probability of being good. Only the counts of the patterns, at most three to
the power of the number of rules, reach Spark's driver.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstat.llm.words import SPACE, WORD, text_of, words_of
from shelfstat.session import checkpointed

SYMBOLS = "#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, -1, 0
#: A text fails at once below so many words, or with more than this percentage in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: Where the estimation starts: the log-odds of a good text, and what each vote adds. Bad votes are
#: rare on good texts, while most rules find nothing wrong with a bad text, so a bad vote outweighs many good ones.
START, START_ADDED = 1.7, {BAD: -4.0, ABSTAIN: 0.0, GOOD: 0.25}
ROUNDS = 100


def rule(value: Column, good_to: float, bad_from: float) -> Column:
    """Good up to one bound, bad from another, no vote between."""
    return F.when(value <= good_to, GOOD).when(value >= bad_from, BAD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """The votes, from the columns of ``measures``."""
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols": rule(F.col("n_symbols") / words, 0.02, 0.2),
        "symbol_runs": rule(F.col("n_symbol_runs") / words, 0.01, 0.1),
        "repeated_windows": rule(F.col("n_again") / words, 0.05, 0.4),
        "repeated_words": rule(F.col("n_repeat_words") / words, 0.1, 0.5),
        "repeated_lines": rule(F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), 0.2, 0.6),
        "capitals": rule(F.col("n_capitals") / F.greatest("word_chars", F.lit(1)), 0.1, 0.3),
        "shouting": rule(F.col("n_exclaimed") / words, 0.02, 0.2),
        "bare_marks": rule(F.col("n_bare") / words, 0.05, 0.2),
        "word_length": rule(F.abs(F.col("word_chars") / words - 6.5), 3.5, 6.0),
    }


def measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text that the rules judge."""
    split = docs.select("doc_id", text_of().alias("text")).withColumn("words", words_of(F.col("text")))
    # windows of three words by hash; two that end beyond the text are cut off
    windows = F.transform(
        "words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))
    )
    counted = split.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD))).alias("lines"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]{{2,}}")).cast("long").alias("n_symbol_runs"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclaimed"),
        F.regexp_count("text", F.lit(r"(?<![^\x20\x09-\x0D])[!-/:-@\[-`{-~]+(?![^\x20\x09-\x0D])")).cast("long").alias("n_bare"),
        F.slice(windows, F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("windows"),
    )
    # sorted with their places, equal windows lie side by side; most texts have none and skip this
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    ordered = counted.withColumn("placed", F.when(repeats, placed))
    again = F.filter(
        "placed",
        lambda p, i: p["w"].eqNullSafe(F.get("placed", i - 1)["w"])
        | p["w"].eqNullSafe(F.get("placed", i + 1)["w"]),
    )
    covered = F.array_distinct(F.flatten(F.transform(again, lambda p: F.array(p["i"], p["i"] + 1, p["i"] + 2))))
    return ordered.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.when(F.col("placed").isNotNull(), F.size(covered)), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("windows") - F.size(F.array_distinct("windows"))).cast("long").alias("n_again"),
        "n_symbol_runs", "n_capitals", "n_exclaimed", "n_bare",
    )


def fit(patterns: dict[tuple[int, ...], int], rounds: int = ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Log-odds that a text is good before any vote, and what each vote of each rule adds.

    ``patterns`` counts the texts with each combination of votes. An abstention adds nothing.
    """
    if not patterns:
        return 0.0, []
    width = len(next(iter(patterns)))
    start, added = START, [START_ADDED] * width
    total = sum(patterns.values())
    for _ in range(rounds):
        good = {p: n * _probability(start + sum(a[v] for a, v in zip(added, p))) for p, n in patterns.items()}
        all_good = sum(good.values())
        start = log((all_good + 1) / (total - all_good + 1))
        added = []
        for j in range(width):
            count = {v: sum(n for p, n in patterns.items() if p[j] == v) for v in (BAD, GOOD)}
            of_good = {v: sum(g for p, g in good.items() if p[j] == v) for v in (BAD, GOOD)}
            voted, voted_good = sum(count.values()), sum(of_good.values())
            added.append({ABSTAIN: 0.0} | {
                v: log((of_good[v] + 1) / (voted_good + 2)) - log((count[v] - of_good[v] + 1) / (voted - voted_good + 2))
                for v in (BAD, GOOD)
            })
    return start, added


def _probability(log_odds: float) -> float:
    return 1 / (1 + exp(-max(-500.0, min(500.0, log_odds))))


def judge_quality(docs: DataFrame, least_probability: float = 0.5) -> DataFrame:
    """Quality of every row of ``docs`` (``doc_id``, ``text``) from its whole text.

    Returns doc_id, the measures, base_failed (too few words or too many
    repeated ones), good_probability, and kept: not base_failed and probably
    good. A null text counts as empty and fails. Rows that repeat an id are
    judged each; other columns are ignored.
    """
    votes = rules()
    measured = checkpointed(measures(docs).withColumns({f"vote_{k}": v for k, v in votes.items()}))
    names = [f"vote_{k}" for k in votes]
    counts = {tuple(r[n] for n in names): r["count"] for r in measured.groupBy(*names).count().collect()}
    start, added = fit(counts)
    log_odds = F.lit(start)
    for name, by_vote in zip(names, added):
        log_odds += F.when(F.col(name) == GOOD, by_vote[GOOD]).when(F.col(name) == BAD, by_vote[BAD]).otherwise(by_vote[ABSTAIN])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("good_probability", 1 / (1 + F.exp(-log_odds)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= least_probability))
        .drop(*names)
    )
