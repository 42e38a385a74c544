"""Releases: versions of several tables that are published at once.

The tables of a release are written to folders of their own. A manifest, itself
a small stored table, then names those folders, and publishing it is a single
rename. Until then the release does not exist for readers; afterwards all its
tables do. A published release is never changed, so earlier ones stay readable.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfstat.sources import store

MANIFESTS = "releases"


def is_published(spark: SparkSession, root: str, release: str) -> bool:
    return store.version_exists(spark, root, MANIFESTS, release)


def publish_release(
    spark: SparkSession, root: str, release: str, tables: dict[str, DataFrame], check: Callable[[dict[str, str]], None]
) -> None:
    """Writes all ``tables``, has ``check`` look at their paths, and publishes them together.

    A failure, or a stop at any point, publishes nothing; what was written is then ignored.
    """
    run_id = store.new_run_id()
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = {name: f"{root}/{name}/{release}-{run_id}" for name in tables}
        for write in [pool.submit(df.write.parquet, paths[name]) for name, df in tables.items()]:
            write.result()
    check(paths)
    manifest = spark.createDataFrame(list(paths.items()), "table_name string, path string").coalesce(1)
    store.publish(spark, store.stage(manifest, root, MANIFESTS, run_id), root, MANIFESTS, release)


def read_release(spark: SparkSession, root: str, release: str) -> dict[str, DataFrame]:
    """The tables of a published release by name."""
    manifest = spark.read.parquet(f"{root}/{MANIFESTS}/{store.VERSION_PREFIX}{release}")
    return {row.table_name: spark.read.parquet(row.path) for row in manifest.collect()}
