"""Spark session settings for running the jobs, and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfstat.sources.store import hadoop_path


def build_session(master: str | None = None, app: str = "shelfstat", **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    On a cluster leave ``master`` unset so the submitter decides; size
    ``spark.sql.shuffle.partitions`` for the data (adaptive execution then
    coalesces small partitions and splits skewed join partitions).
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # keep small shuffles spread over the cores instead of one task
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.session.timeZone": "UTC",
        **conf,
    }
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder: ``spark.checkpoint.dir``, else a folder in the warehouse.

    Both are places that every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work").rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared work folder, with its lineage cut.

    Spark removes the files with the frame when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared work folder as Parquet and read from there.

    For large frames: it takes less room than a checkpoint, and readers fetch
    only the columns they need. The files go when the application ends.
    """
    path = scratch_path(df.sparkSession, "frames")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_path(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A path under the shared work folder; ``fresh`` appends a unique run id."""
    tail = list(parts) + ([uuid.uuid4().hex] if fresh else [])
    return "/".join([checkpoint_root(spark), "shelfstat", *tail])


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new path under the shared work folder; what is written there is removed when the application ends."""
    path = work_path(spark, *parts, fresh=True)
    files, folder = hadoop_path(spark, path)
    files.mkdirs(folder.getParent())
    files.deleteOnExit(folder)
    return path


def folder_key(path: str) -> str:
    """A short stable name for a folder, to keep work of different inputs apart."""
    return hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
