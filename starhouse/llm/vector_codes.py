"""Short codes for embedding vectors: each part of a vector becomes the number of a codebook entry.

The components are scaled to integers and cut into equal parts.  Every part position has a codebook
of its own, fitted by rounds of assigning parts to their nearest entries and moving the entries
to the means.  Distances are sums of table rows over the values that occur (see ``value_blocks``).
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


def encode_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096, dimensions: int = 64,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The vectors with their codes, and the codebooks.

    The result holds each vector's columns as ``vector``, its ``code`` (a byte per part) and ``error``, the squared
    distance in scaled integers between the vector and the entries that stand for it.  The codebooks
    are an array by part, entry and component; they start as the parts of the vectors with the smallest
    ids, equal ids in the order of their vectors.  Unused entries stay where they are.  Vectors of
    another length and those with a null or non-finite component are left out.
    """
    kept = vectors.where(usable(F.col(vector_column), dimensions)).select(
        F.struct("*").alias("kept"), scaled(F.col(vector_column), scale).alias("integers")
    )
    blocks = value_blocks(kept)
    width = dimensions // parts
    spans = [range(start, start + width) for start in range(0, dimensions, width)]
    first = kept.orderBy(F.col(f"kept.{id_column}").asc_nulls_last(), "integers").limit(entries).select("integers").collect()
    start = np.array([row.integers for row in first], dtype="int64").reshape(-1, parts, width)
    books = start.transpose(1, 0, 2)
    used = books.shape[1]
    for _ in range(rounds):
        def members(block: Block, books=books) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            integers = block.integers()
            for part, span in enumerate(spans):
                yield part * used + block.nearest(books[part], span)[0], integers[:, span.start : span.stop]

        totals = group_sums(blocks, members, parts * used, width)
        books = moved(books.reshape(-1, width), totals).reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = Block(*(batch[name][k].as_py() for name in ("codes", "values", "sizes")))
                codes, errors = zip(*(block.nearest(book, span) for book, span in zip(books, spans)))
                code = np.stack(codes, axis=1).astype("u1").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "vector": batch["kept"][k].values,
                    "code": [code[at : at + parts] for at in range(0, len(code), parts)],
                    "error": sum(errors),
                })

    schema = StructType().add("vector", vectors.schema).add("code", "binary").add("error", "long")
    return saved(blocks.mapInArrow(encode, schema), "vector-codes"), books
