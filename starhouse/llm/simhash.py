"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most two bits share at least six of their eight
bytes, each at its position.  An inverted index over positional bytes therefore finds all
of them.  Single bytes would make posting lists that grow with the corpus, so an entry is
made of six positions and their bytes: two fingerprints reach the guaranteed six matches
exactly if they meet in an entry.  A posting list then varies in two bytes only and holds
65,536 different fingerprints at most, whatever the size of the corpus.

Equal fingerprints are one entry, so copies never meet pair by pair.  In a posting list
each fingerprint looks up its possible neighbours, whose number is fixed, and only the
smallest one of a linked group is reported, so groups of any size give linear output.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.components import connected_components
from starhouse.session import ensure_checkpoint_dir, saved

#: Shingles whose hashes are summed up at a time.
BLOCK = 65_536

#: Seed of the shingles' XXH64 hashes.
SEED = 42


def fingerprint(text: str, shingle: int = 3) -> int:
    """SimHash of a text's word shingles: bit k is set if over half of their hashes have it.

    A-Z count as a-z.  A text of fewer words is one shingle; without words the result is 0.
    """
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    number = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype="int64")
    for start in range(0, number, BLOCK):
        hashes = np.array(
            [xxh64_intdigest(b" ".join(words[i : i + shingle]), SEED) for i in range(start, min(number, start + BLOCK))],
            dtype="<u8",
        )
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="int64")
    return int(np.packbits(2 * ones > number, bitorder="little").view("<u8")[0])


def _masks(max_bits: int) -> list[int]:
    """Bit masks of the positional bytes that make an index entry."""
    byte = [0xFF << (8 * position) for position in range(8)]
    return [sum(byte[p] for p in kept) for kept in combinations(range(8), 8 - max_bits)]


def _link_list(members: np.ndarray, free: int, max_bits: int) -> np.ndarray:
    """For each fingerprint of a sorted posting list the smallest one it is linked to, directly or not.

    ``free`` has the bits in which the members may differ.
    """
    bits = [1 << k for k in range(64) if free >> k & 1]
    flips = [sum(flip) for n in range(1, max_bits + 1) for flip in combinations(bits, n)]
    if len(members) <= len(flips):
        near = np.bitwise_count(members[:, None] ^ members[None, :]) <= max_bits
        left, right = np.nonzero(np.triu(near, 1))
    else:
        found = [np.searchsorted(members, members ^ np.uint64(flip)) for flip in flips]
        found = [np.minimum(at, len(members) - 1) for at in found]
        pairs = [(np.nonzero(members[at] == members ^ np.uint64(flip))[0], at) for at, flip in zip(found, flips)]
        left = np.concatenate([own for own, _ in pairs])
        right = np.concatenate([at[own] for own, at in pairs])
    label = np.arange(len(members))
    while True:
        before = label.copy()
        np.minimum.at(label, left, label[right])
        np.minimum.at(label, right, label[left])
        label = label[label]
        if (label == before).all():
            return label


def _links(entries: Iterator[pd.DataFrame], masks: list[int], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links within the posting lists of a partition that is sorted by entry and fingerprint."""
    waiting = None
    for batch in entries:
        batch = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
        which, prints = batch["which"].to_numpy(), batch["fingerprint"].to_numpy().view("u8")
        keys = prints & np.array(masks, dtype="u8")[which]
        starts = np.nonzero(np.r_[True, (which[1:] != which[:-1]) | (keys[1:] != keys[:-1])])[0]
        waiting = batch.iloc[starts[-1] :]
        yield _linked(which, prints, starts, masks, max_bits)
    if waiting is not None:
        which, prints = waiting["which"].to_numpy(), waiting["fingerprint"].to_numpy().view("u8")
        yield _linked(which, prints, np.array([0, len(waiting)]), masks, max_bits)


def _linked(which: np.ndarray, prints: np.ndarray, starts: np.ndarray, masks: list[int], max_bits: int) -> pd.DataFrame:
    """Links in the posting lists between successive starts."""
    a, b = [], []
    for k in np.nonzero(np.diff(starts) > 1)[0]:
        members = np.unique(prints[starts[k] : starts[k + 1]])
        label = _link_list(members, ~masks[which[starts[k]]] & (1 << 64) - 1, max_bits)
        moved = label != np.arange(len(label))
        a.append(members[moved])
        b.append(members[label[moved]])
    none = [np.zeros(0, dtype="u8")]
    return pd.DataFrame({"a": np.concatenate(a or none).view("i8"), "b": np.concatenate(b or none).view("i8")})


def near_fingerprints(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links that connect all fingerprints differing in at most ``max_bits`` bits.

    ``fingerprints`` has one column of different 64-bit integers.  Every such pair is linked in
    the result, directly or through others that are.
    """
    masks = _masks(max_bits)
    print_column = F.col(fingerprints.columns[0]).alias("fingerprint")
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    entries = (
        fingerprints.select(print_column, F.explode(F.array(*map(F.lit, range(len(masks))))).alias("which"))
        .withColumn("entry", F.col("fingerprint").bitwiseAND(F.get(F.array(*map(F.lit, signed)), F.col("which"))))
        .repartition("which", "entry")
        .sortWithinPartitions("which", "entry", "fingerprint")
        .select("which", "fingerprint")
    )
    return entries.mapInPandas(lambda batches: _links(batches, masks, max_bits), "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group of near-duplicates of every document.

    Returns the id column, ``fingerprint`` (a signed 64-bit integer) and ``component_id``, the
    smallest id among the documents that are connected by fingerprints differing in at most
    ``max_bits`` bits.  Null and blank texts have fingerprint 0 and are linked like others.
    """

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(text, shingle) for text in texts], dtype="u8").view("i8"))

    ensure_checkpoint_dir(documents.sparkSession)
    marked = documents.select(
        F.col(id_column).alias("id"), prints(F.coalesce(F.col(text_column), F.lit(""))).alias("fingerprint")
    ).checkpoint()
    groups = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    found = connected_components(near_fingerprints(groups.select("fingerprint"), max_bits))
    # A component's smallest fingerprint has no row of its own.
    members = found.union(found.select("component", "component").distinct())
    firsts = members.join(groups, members.node == groups.fingerprint).groupBy("component").agg(F.min("first").alias("linked"))
    linked = members.join(firsts, "component").select(F.col("node").alias("fingerprint"), "linked")
    named = groups.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("linked", "first").alias("component_id"))
    # Written first, so that the join can split a fingerprint that very many documents share.
    return marked.join(saved(named, "fingerprints"), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_first_copies(documents: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id, with its columns unchanged.

    Rows are told apart by numbers of their own: of rows that repeat an id or have none, each stays or
    goes by its own text.  Rows without an id give way to those with one.
    """
    numbered = saved(
        documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents"
    )
    identity = F.col(f"document.{id_column}")
    rows = numbered.select(F.struct(identity.isNull().alias("unnamed"), identity.alias("id"), "row").alias("key"), F.col(f"document.{text_column}").alias("text"))
    copies = near_duplicates(rows, shingle, max_bits, "key", "text").where("key <> component_id").select("key.row")
    return numbered.join(copies, "row", "left_anti").select("document.*")
