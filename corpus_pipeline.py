"""Turns raw documents into packed training sequences, stage by stage.

Each stage reads what the one before it kept, as a Parquet table, and works on all of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.llm.mixing import keep_mixed
from starhouse.llm.quality_rules import keep_good
from starhouse.llm.queries import packed_pieces, training_labels
from starhouse.llm.simhash import keep_first_copies
from starhouse.llm.toxicity import fit_toxicity, keep_civil
from starhouse.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, fitted on labelled ones, doesn't reject."""
    return keep_civil(docs, fit_toxicity(docs, training_labels(spark, folder)))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: fingerprints of 3-word shingles within 2 bits."""
    return keep_first_copies(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics come near their target shares."""
    return keep_mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of 1,024-token sequences with their token ids."""
    return packed_pieces(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces.

    What each stage keeps is written to the folder for checkpoints, so a lost executor
    costs no earlier stage.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
