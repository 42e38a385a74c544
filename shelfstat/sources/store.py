"""Stored tables: each table is a folder of immutable versions.

Writing a table never touches its current version: the new rows go to a
hidden staging folder (``_staging-<run>``), and only when the write has
committed is that folder renamed to ``v-<run>``. Readers take the greatest
``v-`` folder, so a reader sees either the old or the new table, never a
half-written one, and a job stopped mid-write leaves only a hidden staging
folder that later runs ignore. Run ids sort by time. Old versions are kept;
pruning them is left to the operator.

Folder renames are atomic on HDFS and local file systems. On object stores
without atomic rename, point ``root`` at a file system that has it.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSION_PREFIX = "v-"
STAGING_PREFIX = "_staging-"


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path``, and the path as a Hadoop ``Path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, root: str, table: str) -> str | None:
    """Path of the table's current version, or None when it has never been stored."""
    fs, p = hadoop_path(spark, f"{root}/{table}")
    if not fs.exists(p):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    versions = sorted(n for n in names if n.startswith(VERSION_PREFIX))
    return f"{root}/{table}/{versions[-1]}" if versions else None


def read_stored(spark: SparkSession, root: str, table: str, schema: StructType | None = None) -> DataFrame | None:
    path = current_version(spark, root, table)
    if path is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def is_filled(spark: SparkSession, root: str, table: str) -> bool:
    """True when the table has a current version holding at least one row."""
    df = read_stored(spark, root, table)
    return df is not None and not df.isEmpty()


def stage(df: DataFrame, root: str, table: str, run_id: str) -> str:
    """Write ``df`` to a fresh hidden staging folder of the table; returns its path."""
    path = f"{root}/{table}/{STAGING_PREFIX}{run_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def version_exists(spark: SparkSession, root: str, table: str, run_id: str) -> bool:
    fs, p = hadoop_path(spark, f"{root}/{table}/{VERSION_PREFIX}{run_id}")
    return bool(fs.exists(p))


def publish(spark: SparkSession, staged: str, root: str, table: str, run_id: str) -> str:
    """Make the staged folder the table's version ``run_id`` (one rename).

    Returns the version path. When that version already exists (a replayed
    micro-batch, say) the staged copy is left unpublished and the existing
    version stands.
    """
    dst = f"{root}/{table}/{VERSION_PREFIX}{run_id}"
    fs, s = hadoop_path(spark, staged)
    _, d = hadoop_path(spark, dst)
    if fs.exists(d):
        return dst
    if not fs.rename(s, d):
        raise RuntimeError(f"could not publish {staged} as {dst}")
    return dst


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    fs, p = hadoop_path(spark, path)
    fs.delete(p, True)


def write_table(spark: SparkSession, df: DataFrame, root: str, table: str, run_id: str | None = None) -> str:
    """Stage and publish in one step: the table is replaced all or nothing."""
    run_id = run_id or new_run_id()
    return publish(spark, stage(df, root, table, run_id), root, table, run_id)
