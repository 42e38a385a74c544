"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstat.session import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; ``links`` has two columns of node numbers (longs).

    A component is named by its smallest node. Each round hangs a node's
    larger neighbours, then its smaller ones, on the smallest of them, until each
    hangs on its component's smallest node; the rounds grow with the logarithm of the graph. A node with
    a large share of all links is joined under a shuffle of its own, which lets Spark split it.
    Each round is written as Parquet, whose size Spark knows: its estimate for a
    checkpoint is that of the joins before it, which multiplies from round to round.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    while not settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = with_least(both, F.min(F.least("u", "v"))).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("v"))
        smaller = with_least(larger, F.min("v")).where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.unionByName(least).distinct())
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def settled(edges: DataFrame) -> bool:
    """Whether each node ``u`` of ``edges`` (u, v) hangs on one node only, which hangs on none itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs")).union(edges.select("v", F.lit(0)))
    found = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.count("node").alias("ends"))
    return found.where("hangs > 0 AND ends > 1").count() == 0


def with_least(edges: DataFrame, least) -> DataFrame:
    """``edges`` (u, v) with an aggregate over those of the same ``u`` as ``m``."""
    found = edges.groupBy("u").agg(least.alias("m"))
    # the key is computed anew (its bits inverted twice), as the aggregate's own partitions could not be split
    return edges.join(found.withColumn("u", F.bitwise_not(F.bitwise_not("u"))), "u")
