"""Connected components of a graph given by its edges, computed by Spark.

Two steps alternate until nothing changes.  In the first, every node points its larger
neighbours to the smallest node it knows; in the second, its smaller ones.  Each step
keeps the components and shortens the paths, so that the number of rounds grows with the
logarithm of the longest path, and every component ends as a star around its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import ensure_checkpoint_dir


def _point_to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's larger (or smaller) neighbours to the smallest node beside it."""
    if larger:
        edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    joined = edges.join(smallest, "a")
    moved = joined.where(F.col("b") > F.col("a")) if larger else joined
    pairs = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        pairs = pairs.union(smallest.select("a", F.col("m").alias("b")))
    return pairs.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected to) of all nodes but those.

    ``edges`` holds two columns of one orderable type; loops and repeated edges are harmless
    and edges with a null are ignored.  A component's smallest node has no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first, second = (F.col(name) for name in edges.columns[:2])
    # From here on an edge leads from its larger node a to its smaller node b.
    edges = (
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
        .where(first.isNotNull() & second.isNotNull() & (F.col("a") != F.col("b")))
        .distinct()
        .checkpoint()
    )
    state = None
    while True:
        edges = _point_to_smallest(_point_to_smallest(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
