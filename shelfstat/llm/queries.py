"""Each operator applied to its whole table: functions of (spark, folder of Parquet tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstat.llm import (
    chat_format,
    exact_dedup,
    fill_in_middle,
    language_scores,
    mixing,
    packing,
    periodic_runs,
    quality_model,
    quality_rules,
    sharding,
    similarity_join,
    substring_dedup,
    toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes that keep copies together."""
    return sharding.shard_documents(table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of the sources by weight takes of each document."""
    return mixing.mix_sources(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 words."""
    return packing.pack_documents(table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of equal texts and whether it stays."""
    return exact_dedup.mark_copies(table(spark, folder, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back from the formatted text."""
    return chat_format.read_back(chat_format.format_conversations(turns))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality measures and the verdict of the weighed rules."""
    return quality_rules.judge_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "good_probability",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned without the third of the labels that is held out for tests."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out)
    scored = toxicity.score_toxicity(table(spark, folder, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's perplexity under a model of the texts labelled good, and whether it stays."""
    good = table(spark, folder, "labels").where("quality = 1")
    return quality_model.judge_perplexity(table(spark, folder, "documents"), good)


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of what is left."""
    digests = substring_dedup.remove_repeats(table(spark, folder, "documents"), lambda text: F.sha2(text, 256))
    return digests.withColumnRenamed("kept", "kept_sha256")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of texts that share three quarters of their five-word shingles."""
    return similarity_join.near_duplicates(table(spark, folder, "documents"))


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the output and of the text read back."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle.rearrange(table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(fill_in_middle.restore(output, form), 256).alias("restored_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, with digests of all runs and of the words left without their repeats."""
    runs, best = F.col("runs"), F.col("best")
    longest = F.array_max(F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shortest"))))
    lines = F.transform(runs, lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return periodic_runs.find_runs(docs).withColumn("best", longest).select(
        "doc_id", F.size(runs).cast("long").alias("n_runs"), (-best["before"]).alias("start"), best["length"].alias("length"),
        (-best["shortest"]).alias("period"), F.floor(1000 * best["length"] / -best["shortest"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log-likelihood, by word counts and by a recurrent model that a fifth of the documents is held out from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = language_scores.score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
