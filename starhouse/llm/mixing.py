"""Sampling of documents so that sources, languages and topics reach target shares of tokens.

Documents are first summed up by cell, a combination of source, language and topic.
Iterative proportional fitting rakes the cells' token weights to the target share of each
source, then of each language, then of each topic, and again, until all three fit.  No cell's
weight may ask for more tokens than the cell has.  A document is kept with the probability that
its cell's weight asks for, decided by a hash of its id, so the same documents are chosen each time.

How much is kept follows from the targets: as much as lets every value reach its share, and
everything if the documents meet their targets already.  Values so rare that they would shrink
the sample below ``LEAST_KEPT`` are kept whole instead, and ``shortfalls`` reports them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.session import saved

#: Exponent that flattens the natural shares: 1 keeps them, 0 makes all values equal.
FLATTENING = 0.9

#: Rounds of raking over all three marginals, at most.
ROUNDS = 30

#: Raking ends when no share is further than this from its target.
TOLERANCE = 0.0005

#: Least share of all tokens that a sample holds, unless the caller asks for less.
LEAST_KEPT = 0.5

#: Cells are broadcast up to this many bytes, and joined by key beyond it.
BROADCAST_BYTES = 8_000_000

DIMENSIONS = ("source", "language", "topic")


def topic_of(text: Column) -> Column:
    """A coarse topic by what the text shows: licences, contact data, tables, mark-up or prose."""
    lower = F.lower(text)
    shows = lambda *parts: reduce(or_, (F.contains(lower, F.lit(part)) for part in parts))
    address = shows("@") & text.rlike(r"\w@[\w-]+\.")
    return (
        F.when(shows("license", "licence", "copyright"), "licences")
        .when(shows("http://", "https://") | address, "contacts")
        .when(shows(" | "), "tables")
        .when(text.rlike(r"[#$%&<>{}]{2}"), "mark-up")
        .otherwise("prose")
    )


def tokens_of(text: Column) -> Column:
    """Size in tokens, estimated as words and punctuation marks."""
    return F.regexp_count(text, F.lit(r"[^\s\p{Punct}]+|\p{Punct}+")).cast("long")


def with_cells(documents: DataFrame, source: Column, language: Column, topic: Column, tokens: Column) -> DataFrame:
    """The documents as column ``document`` with their cell and tokens; nulls share a value ''."""
    named = zip(DIMENSIONS, (source, language, topic))
    return documents.select(
        F.struct("*").alias("document"),
        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"),
        *(F.coalesce(column.cast("string"), F.lit("")).alias(name) for name, column in named),
    )


def target_shares(cells: DataFrame, dimension: str, wanted: Mapping[str, float] | float) -> DataFrame:
    """Target token share of each value of a dimension.

    ``wanted`` is an exponent that flattens the natural shares, or shares by value; values
    without one then divide what those leave, in proportion to their tokens.
    """
    sums = cells.groupBy(dimension).agg(F.sum("tokens").cast("double").alias("size"))
    share, rest = F.lit(None).cast("double"), 1.0
    if isinstance(wanted, Mapping):
        for value, part in wanted.items():
            share = F.when(F.col(dimension) == value, F.lit(float(part))).otherwise(share)
        rest = max(0.0, 1.0 - sum(wanted.values()))
        sums = sums.withColumn("size", F.when(share.isNull(), F.col("size")))
    else:
        sums = sums.withColumn("size", F.pow("size", F.lit(float(wanted))))
    total = sums.agg(F.sum("size")).first()[0] or 1.0
    return sums.select(dimension, F.coalesce(share, rest * F.col("size") / total).alias("target"))


def kept_share(cells: DataFrame, total: int, wanted: Mapping[str, DataFrame]) -> float:
    """The largest share of all tokens that can be kept while every value reaches its target, ``LEAST_KEPT`` at least."""
    reach = [
        cells.groupBy(name).agg(F.sum("tokens").alias("size")).join(target, name).where("target > 0")
        .agg(F.min(F.col("size") / total / F.col("target"))).first()[0]
        for name, target in wanted.items()
    ]
    return max(LEAST_KEPT, min([1.0, *(share for share in reach if share is not None)]))


def reachable(cells: DataFrame, total: int, name: str, target: DataFrame, kept: float) -> DataFrame:
    """The targets of a dimension, none above what its value can fill; the others share out the rest.

    The common factor of those others is interpolated between points of a grid, all sized in one aggregate.
    """
    limits = cells.groupBy(name).agg((F.sum("tokens") / total / kept).alias("limit")).join(target, name)
    grid = [1.02**k for k in range(250)]
    sizes = limits.agg(F.array(*(F.sum(F.least("limit", F.col("target") * factor)) for factor in grid))).first()[0]
    factor = float(np.interp(1.0, sizes, grid)) if sizes[0] is not None else 1.0
    return saved(limits.select(name, F.least("limit", F.col("target") * factor).alias("target")), "targets")


def _raked(cells: DataFrame, total: int, wanted: Mapping[str, DataFrame], rounds: int, kept: float | None) -> DataFrame:
    """Cells with weights that meet the wanted shares, within what the cells can fill of a sample of ``kept``."""
    limit = F.col("tokens") / total / kept if kept else F.lit(float("inf"))
    raked, gap = cells.withColumn("weight", F.col("tokens") / total), float("inf")
    for _ in range(rounds):
        for name, target in wanted.items():
            sums = raked.groupBy(name).agg(F.sum("weight").alias("now")).join(target, name)
            factors = sums.select(name, F.when(F.col("now") > 0, F.col("target") / F.col("now")).otherwise(0.0).alias("factor"))
            weight = F.least(limit, F.col("weight") * F.col("factor")).alias("weight")
            # Each step reads the weights twice, so its result is written before the next one.
            raked = saved(raked.join(factors, name).select(*cells.columns, weight), "raked")
        gaps = [
            raked.groupBy(name).agg(F.sum("weight").alias("now")).join(target, name).select(F.abs(F.col("now") - F.col("target")).alias("gap"))
            for name, target in wanted.items()
        ]
        before, gap = gap, reduce(DataFrame.union, gaps).agg(F.max("gap")).first()[0] or 0.0
        if gap < TOLERANCE or gap > 0.98 * before:  # targets that contradict each other never fit
            break
    return raked


def _prepared(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float]) -> tuple[DataFrame, int, dict[str, DataFrame]]:
    """The cells, their tokens and the target shares, written so that every round reads them anew."""
    cells = saved(cells, "cells")
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    return cells, total, {name: saved(target_shares(cells, name, target), "targets") for name, target in targets.items()}


def rake(cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float], rounds: int = ROUNDS) -> DataFrame:
    """Cells with ``weight``: token shares that meet the targets of all dimensions.

    ``cells`` holds the dimensions and ``tokens``.  Every weight starts from the cell's own
    tokens, so the result is the closest one to the natural mixture.
    """
    return _raked(*_prepared(cells, targets), rounds, None)


def calibrated(
    cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float], kept_tokens: float | None = None, rounds: int = ROUNDS
) -> DataFrame:
    """Cells with ``weight`` and ``probability``, the share of the cell's tokens that its weight asks for."""
    cells, total, wanted = _prepared(cells, targets)
    kept = kept_share(cells, total, wanted) if kept_tokens is None else kept_tokens
    wanted = {name: reachable(cells, total, name, target, kept) for name, target in wanted.items()}
    asked = F.least(F.lit(1.0), F.col("weight") * kept * total / F.col("tokens"))
    return _raked(cells, total, wanted, rounds, kept).withColumn("probability", F.when(F.col("tokens") > 0, asked).otherwise(1.0))


def shortfalls(calibrated_cells: DataFrame, targets: Mapping[str, Mapping[str, float] | float], tolerance: float = 0.002) -> DataFrame:
    """Values that the sample can't bring to their target: ``dimension``, ``value``, ``target`` and ``share``."""
    sampled = F.col("tokens") * F.col("probability")
    total = calibrated_cells.agg(F.sum(sampled)).first()[0] or 1.0
    parts = [
        calibrated_cells.groupBy(name).agg((F.sum(sampled) / total).alias("share"))
        .join(target_shares(calibrated_cells, name, target), name)
        .select(F.lit(name).alias("dimension"), F.col(name).alias("value"), "target", "share")
        for name, target in targets.items()
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("target") - F.col("share") > tolerance)


def mix(
    documents: DataFrame,
    targets: Mapping[str, Mapping[str, float] | float] | None = None,
    kept_tokens: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    language_column: str = "lang",
    topic: Column | None = None,
    seed: int = 7,
) -> DataFrame:
    """The sampled documents as column ``document``, with cell, tokens, weight and probability.

    ``targets`` gives a dimension's target shares (see ``target_shares``); by default the
    natural shares of source, language and topic are flattened.  ``kept_tokens`` is the share of all
    tokens to keep, by default what the targets allow.  Null sources and languages
    count as one value.  Rows with the same id are kept or left out together.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = with_cells(
        documents, F.col(source_column), F.col(language_column), topic_of(text) if topic is None else topic, tokens_of(text)
    )
    cells = placed.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens"))
    shares = calibrated(cells, targets or dict.fromkeys(DIMENSIONS, FLATTENING), kept_tokens)
    shares = shares.select(*DIMENSIONS, "weight", "probability")
    size = shares.agg(F.sum(40 + sum(F.octet_length(name) for name in DIMENSIONS))).first()[0] or 0
    chance = F.pmod(F.xxhash64(F.col(f"document.{id_column}"), F.lit(seed)), F.lit(1 << 32)) / float(1 << 32)
    return placed.join(F.broadcast(shares) if size <= BROADCAST_BYTES else shares, list(DIMENSIONS)).where(
        chance < F.col("probability")
    )


def keep_mixed(documents: DataFrame) -> DataFrame:
    """The documents sampled to the target shares, with their columns unchanged."""
    return mix(documents).select("document.*")
