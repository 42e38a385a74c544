"""From raw documents to packed training sequences, in five stages.

Each stage gets all rows that the one before it kept and returns a DataFrame,
which ``run`` stores as Parquet in the shared work folder before the next stage
reads it. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfstat.llm import exact_dedup, mixing, packing, quality_model, similarity_join
from shelfstat.llm.queries import table
from shelfstat.session import work_path


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rejects texts that a language model of the texts labelled good finds unlikely."""
    good = table(spark, sf_dir, "labels").where("quality = 1")
    return quality_model.without_unlikely(docs, good)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return similarity_join.without_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents by its weight; some come twice, some not at all."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", good_texts),
    ("exact dedup", without_exact_copies),
    ("n-gram Jaccard join", without_near_copies),
    ("mixing sources to target weights", mixed_by_source),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents table in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), work_path(spark, "corpus", fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
