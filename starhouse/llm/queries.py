"""The operators of this package applied to the tables of a data folder.

Each function takes the session and the folder and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.decontamination import find_passages
from starhouse.llm.licence_scan import scan_licences
from starhouse.llm.mixing import mix
from starhouse.llm.packing import pack_documents
from starhouse.llm.page_text import extract_main_text
from starhouse.llm.quality_rules import score_quality
from starhouse.llm.simhash import near_duplicates
from starhouse.llm.subwords import tokenizer_path
from starhouse.llm.text_fingerprints import fingerprint_edits
from starhouse.llm.token_counts import count_tokens
from starhouse.llm.toxicity import fit_toxicity, score_column
from starhouse.llm.vector_clusters import cluster_vectors
from starhouse.llm.vector_codes import encode_vectors
from starhouse.session import saved


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document for a lower-casing word tokenizer, to plan context sizes."""
    return count_tokens(read(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page without menus, adverts and markup."""
    return extract_main_text(read(spark, folder, "pages"))


def packed_pieces(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """The documents as pieces of 1,024-token training sequences."""
    return pack_documents(documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("byte_bpe_50k.tiktoken"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of the documents lies in the packed sequences, with a checksum per piece."""
    return packed_pieces(spark, read(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts, distances from the language's references and the verdict for every document."""
    return score_quality(read(spark, folder, "documents"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(read(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return scan_licences(read(spark, folder, "documents"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to flattened shares of source, language and topic, with their probabilities."""
    return mix(read(spark, folder, "documents")).select(
        "document.doc_id", "source", "language", "topic", "tokens", "weight", "probability"
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how near both and the next document are."""
    return fingerprint_edits(read(spark, folder, "documents"))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels to learn from; a fifth of the documents, by a checksum of their ids, stays out for testing."""
    return read(spark, folder, "labels").where(~held_out(5, 0))


def held_out(parts: int, part: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learned from labelled documents."""
    documents = read(spark, folder, "documents")
    model = fit_toxicity(documents, training_labels(spark, folder))
    return documents.select("doc_id", held_out(5, 0).alias("held_out"), score_column(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and of which, to keep tests out of training."""
    found = find_passages(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "document.doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding vector with its distance, and how tight the clusters are."""
    vectors, clusters = cluster_vectors(read(spark, folder, "embeddings"))
    total = clusters.agg(F.sum("inertia")).first()[0]
    digests = clusters.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(total).cast("long").alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"),
    )
    return vectors.join(F.broadcast(digests), "cluster").select(
        "vector.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """A short code for every embedding vector, with what it loses, alone and summed over equal labels."""
    vectors, books = encode_vectors(read(spark, folder, "embeddings"))
    sums = saved(vectors.groupBy(F.col("vector.label").alias("same")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return vectors.join(sums, F.col("vector.label").eqNullSafe(F.col("same"))).select(
        "vector.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )
