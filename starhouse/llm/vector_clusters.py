"""Clusters of embedding vectors around centroids, by k-means on small integers.

Components are scaled to integers, so that sums, means and distances are exact and every run
gives the same clusters.  Distances come from tables over the integers that occur (see
``value_blocks``); each round sends only sums per centroid to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.llm.value_blocks import Block, group_sums, moved, scaled, usable, value_blocks
from starhouse.session import saved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, dimensions: int = 64, seed: int = 2,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """The vectors with their clusters, and the clusters.

    The first result holds each vector's columns as ``vector``, its ``cluster`` and ``distance`` (squared, in
    scaled integers); the second one row per cluster with members: ``cluster``, ``centroid``, ``members`` and
    ``inertia``, the sum of its distances.  The vectors whose ids have the smallest hashes are the
    first centroids; equal ids are ordered by their vectors, and rows without an id come last.  A
    centroid without vectors stays where it is.  Vectors of another length and those with a null
    or non-finite component are left out; without vectors both results are empty.
    """
    kept = vectors.where(usable(F.col(vector_column), dimensions)).select(
        F.struct("*").alias("kept"), scaled(F.col(vector_column), scale).alias("integers")
    )
    blocks = value_blocks(kept)
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(f"kept.{id_column}").cast("string")), 256)
    first = kept.orderBy(hashed.asc_nulls_last(), "integers").limit(clusters).select("integers").collect()
    centroids = np.array([row.integers for row in first], dtype="int64").reshape(-1, dimensions)
    every = range(dimensions)
    for _ in range(rounds):
        def members(block: Block, centroids=centroids) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            yield block.nearest(centroids, every)[0], block.integers()

        centroids = moved(centroids, group_sums(blocks, members, len(centroids), dimensions))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(*(batch[name][k].as_py() for name in ("codes", "values", "sizes")))
                cluster, distance = block.nearest(centroids, every)
                yield pa.RecordBatch.from_pydict({"vector": batch["kept"][k].values, "cluster": cluster.astype("int32"), "distance": distance})

    schema = StructType().add("vector", vectors.schema).add("cluster", "integer").add("distance", "long")
    assigned = saved(blocks.mapInArrow(assign, schema), "vector-clusters")
    places = vectors.sparkSession.createDataFrame(
        [(number, row) for number, row in enumerate(centroids.tolist())], "cluster int, centroid array<long>"
    )
    sizes = assigned.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("distance").alias("inertia"))
    return assigned, places.join(sizes, "cluster")
