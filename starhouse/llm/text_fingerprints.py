"""Document fingerprints whose agreement estimates how much text two documents share.

A document is a bag of words, each weighted by the characters it covers.  Improved
consistent weighted sampling draws one word per component of the signature: gamma and
uniform variates that depend on the word and the component alone quantise its weight, and
the smallest sample wins.  Two documents agree on a component with a probability equal to
their generalised Jaccard similarity: the sum of the smaller weights over that of the larger.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

#: Components of a signature; the standard error of a similarity is at most 0.5 / sqrt(COMPONENTS).
COMPONENTS = 64

#: Different values of a component, kept as one byte.
VALUES = 256

#: Words whose variates a worker remembers (under 1 kB each) before it starts afresh.
REMEMBERED = 60_000

#: Ranges of ids per shuffle partition; neighbours are found within a range.
RANGES_PER_PARTITION = 4


def _uniform(seeds: np.ndarray, stream: int) -> tuple[np.ndarray, np.ndarray]:
    """Two uniform variates in (0, 1) per seed and component, from the halves of a mixing hash."""
    with np.errstate(over="ignore"):
        x = seeds[:, None] + np.arange(1, COMPONENTS + 1, dtype="u8") * np.uint64(0x9E3779B97F4A7C15 + (stream << 40))
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    halves = x.view("u4").astype("float32")
    halves += np.float32(0.5)
    halves *= np.float32(2**-32 * (1 - 2**-20))
    return halves[:, ::2], halves[:, 1::2]


class WeightedSampler:
    """Signatures of weighted words, with the variates of recent words at hand."""

    def __init__(self):
        self.rows: dict[bytes, int] = {}
        self.hashes = np.zeros(REMEMBERED, dtype="u8")
        self.r, self.c, self.beta = (np.zeros((REMEMBERED, COMPONENTS), dtype="float32") for _ in range(3))

    def learn(self, words: list[bytes]) -> None:
        from xxhash import xxh64_intdigest

        start = len(self.rows)
        seeds = np.array([xxh64_intdigest(word) for word in words], dtype="u8")
        at = slice(start, start + len(words))
        self.hashes[at] = seeds
        self.r[at] = -np.log(np.multiply(*_uniform(seeds, 1)))  # Gamma(2, 1)
        self.c[at] = np.log(-np.log(np.multiply(*_uniform(seeds, 2))))  # logarithm of Gamma(2, 1)
        self.beta[at] = _uniform(seeds, 3)[0]
        self.rows.update(zip(words, range(start, start + len(words))))

    def best(self, words: list[bytes], weights: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Smallest sample and its value for every component."""
        new = [word for word in words if word not in self.rows]
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows.clear()
            new = words
        if new:
            self.learn(new)
        rows = np.fromiter(map(self.rows.__getitem__, words), dtype="int64", count=len(words))
        r, beta = self.r.take(rows, 0), self.beta.take(rows, 0)
        level = np.log(np.array(weights, dtype="float32"))[:, None] / r
        level += beta
        np.floor(level, out=level)
        sample = level - beta
        sample += 1
        sample *= r
        np.subtract(self.c.take(rows, 0), sample, out=sample)
        winner, component = sample.argmin(axis=0), np.arange(COMPONENTS)
        with np.errstate(over="ignore"):
            value = self.hashes[rows[winner]] + level[winner, component].astype("i8").view("u8")
            value = (value ^ (value >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        return sample[winner, component], (value >> np.uint64(56)).astype("u1")

    def signature(self, text: str) -> np.ndarray:
        """One byte per component; zeros for a text without words.  A-Z count as a-z."""
        counts = Counter(text.encode("utf-8").lower().split())
        if not counts:
            return np.zeros(COMPONENTS, dtype="u1")
        words = list(counts)
        weights = [counts[word] * len(word) for word in words]
        block = REMEMBERED // 4
        parts = [self.best(words[i : i + block], weights[i : i + block]) for i in range(0, len(words), block)]
        samples, values = (np.stack(x) for x in zip(*parts))
        return values[samples.argmin(axis=0), np.arange(COMPONENTS)]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated similarity of two signatures, without agreement by chance."""
    chance = 1 / VALUES
    return max(0.0, (float((a == b).mean()) - chance) / (1 - chance))


@lru_cache(maxsize=1)
def sampler() -> WeightedSampler:
    return WeightedSampler()


def beside_next(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents dealt out by ranges of ids, sorted, with each range's successor as its last row.

    Columns: ``range``, ``guard`` (true for the successor), ``id`` and ``text``.  The text is
    shuffled once; apart from it, each range's first id is all that is looked up.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / ranges for k in range(1, ranges)]
    bounds = np.unique(rows.select("id").approxQuantile("id", shares, 1 / (4 * ranges)))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:  # a null id sorts before all others
        return pd.Series(np.searchsorted(bounds, ids.to_numpy("float64", na_value=-np.inf), side="right").astype("i4"))

    ranged = rows.withColumn("range", range_of("id"))
    smallest = ranged.select("range", "id").groupBy("range").agg(F.min_by("id", F.struct(F.col("id").isNotNull(), "id")).alias("id"))
    firsts = sorted(smallest.collect())
    before = {row["range"]: firsts[k - 1]["range"] for k, row in enumerate(firsts)}
    first = {row["range"]: row["id"] for row in firsts}

    @F.pandas_udf("int")
    def also_in(ids: pd.Series, own: pd.Series) -> pd.Series:
        return pd.Series(
            [before[k] if first[k] == i or first[k] is None and pd.isna(i) else None for i, k in zip(ids, own)], dtype="Int32"
        )

    own = F.struct(F.col("range"), F.lit(False).alias("guard"))
    copy = F.struct(F.col("copy").alias("range"), F.lit(True).alias("guard"))
    placed = ranged.withColumn("copy", also_in("id", "range")).select(
        F.inline(F.when(F.col("copy").isNull(), F.array(own)).otherwise(F.array(own, copy))), "id", "text"
    )
    return placed.repartition("range").sortWithinPartitions("range", "guard", F.asc_nulls_first("id"), "text")


def fingerprint_edits(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every document, of an edited version of it, and of the next document.

    The edited text is the document with its last quarter (rounded down, in code points)
    replaced by as many characters from the start of the next document in order of ids; the
    first one follows the last.  Returns the id column, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (two hexadecimal digits per component),
    ``near_edited`` and ``near_next``: the document's estimated similarity to the other two.
    Null texts count as empty.  Rows with the same id follow each other in order of their text.
    """
    schema = StructType(
        [StructField(id_column, LongType()), StructField("n_chars", LongType())]
        + [StructField(name, StringType()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [StructField(name, DoubleType()) for name in ("near_edited", "near_next")]
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sign = sampler().signature
        last = None  # range, guard, id, text and signature of the row before
        for batch in batches:
            rows = []
            for where, guard, document, text in zip(batch["range"], batch["guard"], batch["id"], batch["text"]):
                own = sign(text)
                if last is not None and last[0] == where and not last[1]:
                    _, _, previous, before, signature = last
                    cut = len(before) // 4
                    edited = before[: len(before) - cut] + text[:cut]
                    changed = sign(edited)
                    rows.append((
                        None if pd.isna(previous) else int(previous), len(before),
                        hashlib.sha256(edited.encode("utf-8")).hexdigest(), signature.tobytes().hex(), changed.tobytes().hex(),
                        similarity(signature, changed), similarity(signature, own),
                    ))
                last = where, guard, document, text, own
            result = pd.DataFrame(rows, columns=schema.names)
            yield result.astype({id_column: "Int64"})

    return beside_next(documents, id_column, text_column).mapInPandas(compare, schema)
