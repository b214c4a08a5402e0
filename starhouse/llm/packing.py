"""Packing of tokenized documents into fixed windows with whole pieces where possible.

Every document is cut into full windows and a remainder.  The remainders are packed by
their lengths: combinations of up to three lengths that fill a window exactly are
enumerated, non-negative least squares finds how often to repeat each of them so that
together they use up the histogram of lengths, and the rounded counts are filled with
pieces.  What is left over is packed greedily and cut where a window ends.

Each Spark task packs the documents that it reads, in blocks of bounded size, so no
token is shuffled.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from starhouse.llm.subwords import byte_level_encoder

#: Remainders that one least-squares problem covers; each holds less than a window.
BLOCK_PIECES = 16_384

#: Steps of the least-squares solver; the histogram is met within a few per cent by then.
SOLVER_STEPS = 150

#: Bytes of token ids in one Arrow batch of results.
BATCH_BYTES = 16_000_000


def window_combinations(lengths: np.ndarray, window: int) -> np.ndarray:
    """Rows of one to three of the given lengths that sum to ``window``, padded with zeros."""
    lengths = np.sort(lengths)
    pairs = [(a, window - a, 0) for a in lengths if a <= window - a and window - a in set(lengths.tolist())]
    known = np.zeros(window + 1, dtype=bool)
    known[lengths] = True
    first, second = np.meshgrid(lengths, lengths, indexing="ij")
    third = window - first - second
    fits = (first <= second) & (second <= third)
    fits[fits] = known[third[fits]]
    triples = np.stack([first[fits], second[fits], third[fits]], axis=1)
    return np.concatenate([np.array(pairs, dtype="int64").reshape(-1, 3), triples])


def repeat_counts(combinations: np.ndarray, histogram: np.ndarray, steps: int = SOLVER_STEPS) -> np.ndarray:
    """Non-negative x minimising |A x - histogram|, where A counts lengths by combination.

    Multiplicative updates keep x non-negative and never raise the error.
    """
    uses = combinations > 0
    rows, columns = combinations[uses], np.nonzero(uses)[0]
    gather = lambda values: np.bincount(columns, values[rows], minlength=len(combinations))
    wanted = gather(histogram.astype("float64"))
    x = np.full(len(combinations), histogram.sum() / max(1, len(rows)))
    for _ in range(steps):
        x *= wanted / np.maximum(gather(np.bincount(rows, x[columns], minlength=len(histogram))), 1e-9)
    return x


def pack_lengths(lengths: np.ndarray, window: int) -> tuple[list[list[int]], list[int]]:
    """Groups of piece numbers that fill a window exactly, and the numbers left over."""
    histogram = np.bincount(lengths, minlength=window + 1)
    pieces = defaultdict(list)
    for number, length in enumerate(lengths.tolist()):
        pieces[length].append(number)
    combinations = window_combinations(np.nonzero(histogram)[0], window)
    groups = []
    if len(combinations):
        counts = repeat_counts(combinations, histogram)
        likely = np.argsort(-counts, kind="stable")
        for combination, count in zip(combinations[likely].tolist(), np.rint(counts[likely]).astype(int).tolist()):
            if not count:
                break
            parts = [length for length in combination if length]
            for _ in range(count):
                if any(len(pieces[length]) < parts.count(length) for length in parts):
                    break
                groups.append([pieces[length].pop() for length in parts])
        # Rounding leaves some pieces whose partners are still there.
        for length in sorted(pieces):
            while pieces[length] and pieces.get(window - length) and len(pieces[length]) > (2 * length == window):
                groups.append([pieces[length].pop(), pieces[window - length].pop()])
    return groups, sorted(number for left in pieces.values() for number in left)


class Packer:
    """Assigns pieces of token ids to sequences, block by block.

    A piece is (document row, start, ids, tokens of the document).
    """

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.waiting: list[tuple] = []

    def place(self, pieces: list[tuple]) -> Iterator[tuple]:
        """One new sequence with the given pieces."""
        offset = 0
        for piece in pieces:
            yield *piece, self.sequence, offset
            offset += len(piece[2])
        self.sequence += 1

    def add(self, row: int, ids: np.ndarray) -> Iterator[tuple]:
        full = len(ids) - len(ids) % self.window
        for start in range(0, full, self.window):
            yield from self.place([(row, start, ids[start : start + self.window], len(ids))])
        rest = ids[full:]
        if len(rest) and len(rest) & (len(rest) - 1) == 0:  # a power of two needs no padding
            yield from self.place([(row, full, rest, len(ids))])
        elif len(rest):
            self.waiting.append((row, full, rest.copy(), len(ids)))
        if len(self.waiting) >= BLOCK_PIECES:
            yield from self.pack_waiting()

    def pack_waiting(self) -> Iterator[tuple]:
        pieces, self.waiting = self.waiting, []
        groups, left = pack_lengths(np.array([len(piece[2]) for piece in pieces], dtype="int64"), self.window)
        for group in groups:
            yield from self.place([pieces[number] for number in group])
        yield from self.fill([pieces[number] for number in left])

    def fill(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Greedy packing: the longest piece that still fits, else a piece cut to fit.

        The last sequence is cut at powers of two, which need no padding.
        """
        heap = [(-len(piece[2]), number) for number, piece in enumerate(pieces)]
        heapq.heapify(heap)
        total = sum(len(piece[2]) for piece in pieces)
        sequence, room = [], self.next_size(total)
        while heap:
            _, number = heapq.heappop(heap)
            row, start, ids, tokens = pieces[number]
            if len(ids) > room:
                pieces[number] = (row, start + room, ids[room:], tokens)
                heapq.heappush(heap, (room - len(ids), number))
                ids = ids[:room]
            sequence.append((row, start, ids, tokens))
            room -= len(ids)
            total -= len(ids)
            if not room:
                yield from self.place(sequence)
                sequence, room = [], self.next_size(total)

    def next_size(self, total: int) -> int:
        """A window, or the largest power of two that the remaining tokens fill."""
        return self.window if total >= self.window else 1 << max(0, total.bit_length() - 1)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    ranks: str,
    window: int = 1024,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens, a power of two.

    A document's tokens are those of ``tokenizer`` (whose vocabulary ``ranks`` holds as merge
    ranks), then ``end_id``; a null text has only that one.  Returns a row per piece: the id
    column, ``start`` (the document's tokens before the piece), ``length``, ``ids`` (unsigned
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the
    sequence.  Repeated ids are separate documents.  Every sequence is full or as long as a
    power of two, so none needs padding.  Sequence ids count up from the task's number times
    2^33, so they are unique and a repeated task gives the same ones.
    """
    id_type = documents.select(id_column).schema[0].dataType
    schema = StructType(
        [StructField(id_column, id_type)]
        + [StructField(name, LongType(), False) for name in ("start", "length")]
        + [StructField("ids", BinaryType(), False)]
        + [StructField(name, LongType(), False) for name in ("doc_tokens", "sequence_id", "offset")]
    )

    def batch_of(pieces: list[tuple], ids: dict, kind: pa.DataType) -> pa.RecordBatch:
        rows, starts, tokens, totals, sequences, offsets = zip(*pieces)
        columns = [
            pa.array([ids[row] for row in rows], type=kind),
            pa.array(starts, type=pa.int64()),
            pa.array([len(part) for part in tokens], type=pa.int64()),
            pa.array([part.tobytes() for part in tokens], type=pa.binary()),
            *(pa.array(values, type=pa.int64()) for values in (totals, sequences, offsets)),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer, ranks)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype="<u4")
        ids: dict[int, object] = {}  # of documents with pieces that wait
        done: list[tuple] = []
        row = size = 0
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for document, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids[row] = document
                for piece in packer.add(row, np.concatenate([encoder.ids(text.as_py()), end])):
                    done.append(piece)
                    size += 4 * len(piece[2])
                    if size >= BATCH_BYTES:
                        yield batch_of(done, ids, kind)
                        done, size = [], 0
                row += 1
                if len(ids) > 4 * BLOCK_PIECES:
                    if done:
                        yield batch_of(done, ids, kind)
                        done, size = [], 0
                    ids = {piece[0]: ids[piece[0]] for piece in packer.waiting}
        done.extend(packer.pack_waiting())
        if done:
            yield batch_of(done, ids, kind)

    return documents.select(
        F.col(id_column).alias(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).mapInArrow(pack, schema)
