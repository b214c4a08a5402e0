"""Exact token counts of whole texts without shuffling their words.

The tokenizer used here never joins tokens across white space, so a text's count
is the sum over its white-space separated pre-tokens.  Lengths are looked up in two
tiers: a compact table of frequent pre-tokens, broadcast to all workers, and for the
others a cache in each worker that asks the tokenizer once per pre-token.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.subwords import MAX_CHUNK_LENGTH, ChunkTable, load_tokenizer

#: Entries of the broadcast table: at most 32,768 x (64 + 8) bytes, about 2 MB.
FREQUENT_PRE_TOKENS = 32_768

#: Documents whose words decide which lengths are broadcast.  They decide nothing
#: else: a pre-token that is not in the table is encoded where it occurs.
TABLE_DOCUMENTS = 1_000

#: Characters of each of them that reach the driver, however long the text is.
TABLE_CHARACTERS = 10_000


def _length_of(path: str):
    tokenizer = load_tokenizer(path)
    return lambda word: len(tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids)


def frequent_lengths(documents: DataFrame, path: str, text_column: str = "text") -> dict[bytes, int]:
    """Token counts of the pre-tokens that are frequent in the first documents read."""
    seen = Counter()
    for (text,) in documents.select(F.substring(text_column, 1, TABLE_CHARACTERS)).head(TABLE_DOCUMENTS):
        seen.update(word for word in pre_tokens(text or "") if len(word) <= MAX_CHUNK_LENGTH)
    length = _length_of(path)
    return {word: length(word) for word, _ in seen.most_common(FREQUENT_PRE_TOKENS)}


#: One table per tokenizer file, kept by the Python worker from task to task.
_tables: dict[str, ChunkTable] = {}


def pre_tokens(text: str) -> list[bytes]:
    """White-space separated pieces; the tokenizer ignores case, special strings apart."""
    encoded = text.encode("utf-8")
    return (encoded if b"<|" in encoded else encoded.lower()).split()


def _worker_table(path: str, frequent: Broadcast) -> ChunkTable:
    if path not in _tables:
        _tables[path] = ChunkTable(_length_of(path), frequent.value)
    return _tables[path]


def count_tokens(
    documents: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text", limit: int = 2048
) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it exceeds ``limit`` tokens.

    Returns the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  A
    null or blank text has no tokens.  Rows are kept as they are: repeated ids stay
    repeated, and other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(documents, path, text_column))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        length = _worker_table(path, frequent).__getitem__
        for texts in batches:
            yield pd.Series([sum(map(length, pre_tokens(text))) for text in texts], dtype="int64")

    return documents.select(
        F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)
