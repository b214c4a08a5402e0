"""Integer vectors in blocks, each dimension as codes into a dictionary of its values.

Squared distances to a few centres then need no arithmetic per vector: for every value that a
dimension takes in a block, its squared differences to all centres are tabulated once, and each
vector's distances are sums of table rows gathered by its codes.  Blocks are written once and
read again in every round of a fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from starhouse.session import saved

#: Vectors of one block: codes then fit into two bytes.
BLOCK_ROWS = 16_384

#: Vectors whose distances are summed up at a time, so that the sums stay in the processor's cache.
CHUNK_ROWS = 1_024

#: Larger integers count as this one, so that squared distances fit into 64 bits.
LARGEST = 1 << 26


def usable(vector: Column, dimensions: int) -> Column:
    """True for vectors of ``dimensions`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down."""
    limit = F.lit(LARGEST).cast("long")
    return F.transform(vector, lambda x: F.greatest(-limit, F.least(limit, F.floor(x.cast("double") * scale))))


def value_blocks(vectors: DataFrame) -> DataFrame:
    """Blocks of the vectors in column ``integers``; ``kept`` is a struct that stays with each vector.

    A block holds ``kept`` as an array, the codes of all vectors, dimension by dimension, the values
    that they stand for and the number of values in each dimension.
    """
    schema = StructType().add("kept", ArrayType(vectors.schema["kept"].dataType)).add("codes", "binary").add("values", "binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                integers = block["integers"].flatten().to_numpy(zero_copy_only=False).reshape(block.num_rows, -1)
                values, codes = zip(*(np.unique(column, return_inverse=True) for column in integers.T))
                yield pa.RecordBatch.from_pydict({
                    "kept": pa.ListArray.from_arrays(pa.array([0, block.num_rows], "int32"), block["kept"]),
                    "codes": [np.stack(codes).astype("<u2").tobytes()],
                    "values": [np.concatenate(values).astype("<i4").tobytes()],
                    "sizes": pa.array([[len(column) for column in values]], pa.list_(pa.int32())),
                })

    return saved(vectors.select("kept", "integers").mapInArrow(encode, schema.add("sizes", ArrayType(IntegerType()))), "vector-blocks")


class Block:
    """One block read back: ``codes`` and ``values`` by dimension."""

    def __init__(self, codes: bytes, values: bytes, sizes: list[int]):
        self.codes = np.frombuffer(codes, dtype="<u2").reshape(len(sizes), -1)
        self.values = np.split(np.frombuffer(values, dtype="<i4").astype("int64"), np.cumsum(sizes)[:-1])

    def integers(self) -> np.ndarray:
        """The vectors themselves, a row each."""
        return np.stack([values[codes] for values, codes in zip(self.values, self.codes)], axis=1)

    def nearest(self, centres: np.ndarray, dimensions: range) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centre, the first of equally near ones, and the squared distance.

        ``centres`` has a row per centre with the components of these dimensions.
        """
        tables = [(self.values[d][:, None] - centres[None, :, k]) ** 2 for k, d in enumerate(dimensions)]
        if sum(int(table.max(initial=0)) for table in tables) < 1 << 31:
            tables = [table.astype("int32") for table in tables]
        number = self.codes.shape[1]
        best, distance = np.empty(number, dtype="int64"), np.empty(number, dtype="int64")
        for start in range(0, number, CHUNK_ROWS):
            rows = slice(start, start + CHUNK_ROWS)
            total = sum(table.take(self.codes[d, rows], axis=0) for table, d in zip(tables, dimensions))
            best[rows] = total.argmin(axis=1)
            distance[rows] = total.min(axis=1)
        return best, distance


def group_sums(blocks: DataFrame, groups_of, number: int, width: int) -> dict[int, tuple[int, list[int]]]:
    """Vectors in each group and the sums of their components, from all blocks.

    ``groups_of(block)`` yields pairs of group numbers below ``number`` and rows of ``width`` integers.
    Each task sums up what it reads, so that at most ``number`` rows a task are shuffled and
    ``number`` rows reach the driver.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(number, dtype="int64"), np.zeros((number, width), dtype="int64")
        for batch in batches:
            for row in batch.to_pylist():
                for groups, integers in groups_of(Block(**row)):
                    counts += np.bincount(groups, minlength=number)
                    by_group = np.argsort(groups, kind="stable")
                    present, first = np.unique(groups[by_group], return_index=True)
                    sums[present] += np.add.reduceat(integers[by_group], first, axis=0)
        used = np.nonzero(counts)[0]
        yield pa.RecordBatch.from_pydict({"number": used, "members": counts[used], "sums": list(sums[used])}, SUMS)

    parts = blocks.select("codes", "values", "sizes").mapInArrow(tally, "number long, members long, sums array<long>")
    totals = parts.groupBy("number").agg(F.sum("members"), F.array(*(F.sum(F.col("sums")[k]) for k in range(width))))
    return {row[0]: (row[1], row[2]) for row in totals.collect()}


SUMS = pa.schema([("number", pa.int64()), ("members", pa.int64()), ("sums", pa.list_(pa.int64()))])


def moved(centres: np.ndarray, totals: dict[int, tuple[int, list[int]]]) -> np.ndarray:
    """The centres after a round: the mean of their vectors, rounded down, or unchanged without any."""
    means = {number: [total // members for total in sums] for number, (members, sums) in totals.items()}
    return np.array([means.get(number, centre) for number, centre in enumerate(centres.tolist())], dtype="int64").reshape(centres.shape)
