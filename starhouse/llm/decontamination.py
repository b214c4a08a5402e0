"""Benchmark passages inside training documents, found with an FM-index of each shard.

Every run of ``window`` consecutive words of a benchmark item is a phrase (an item of fewer
words is one phrase).  The phrases travel to the documents: tasks cut what they read into shards,
index each shard (see ``passage_index``), look up all phrases in it and merge the places
found into spans to remove.  Documents are never shuffled.

The phrases of at most ``BLOCK_BYTES`` of benchmark text are broadcast at a time.  A larger
benchmark is searched in several passes over the documents, each adding to what was found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Consecutive words that make a passage.
WINDOW = 10

#: Words that one index covers.
SHARD_WORDS = 1 << 20

#: Benchmark text searched in one pass over the documents.
BLOCK_BYTES = 4_000_000

#: Benchmark items are cut into parts of so many phrases, so that blocks can be of equal size.
PART_WORDS = 1_000

#: Bytes of a text that are split into words at a time.
PIECE = 1 << 20

#: Words consist of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in bytes(range(256)).lower()
)

FOUND = "n_words long, n_hit long, starts array<long>, ends array<long>, items array<string>"


class Phrases:
    """The phrases of a block of benchmark items, as numbers of words."""

    def __init__(self, parts: list[tuple[str | None, list[str]]], window: int):
        self.number: dict[bytes, int] = {}
        rows, items = [], []
        for item, words in parts:
            ids = [self.number.setdefault(word.encode("utf-8"), len(self.number) + 1) for word in words]
            for start in range(max(1, len(ids) - window + 1)):
                row = ids[start : start + window]
                rows.append([0] * (window - len(row)) + row)
                items.append(item)
        table, which = np.unique(np.array(rows, dtype="int32").reshape(-1, window), axis=0, return_inverse=True)
        self.table, self.lengths = table, np.count_nonzero(table, axis=1)
        names = sorted({item for item in items if item is not None})
        position = {name: k for k, name in enumerate(names)}
        pairs = sorted({(int(w), position[item]) for w, item in zip(which.ravel(), items) if item is not None})
        self.names = np.array(names, dtype=object)
        self.items = np.array([item for _, item in pairs], dtype="int64")
        self.item_starts = np.searchsorted([w for w, _ in pairs], np.arange(len(table) + 1))

    def items_in(self, texts: np.ndarray, which: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each text with each item that it shares a phrase with, from texts with the phrases found in them."""
        phrase, text = np.unique(np.stack([which, texts]), axis=1)
        counts = self.item_starts[phrase + 1] - self.item_starts[phrase]
        items = self.items[np.arange(counts.sum()) + np.repeat(self.item_starts[phrase] - np.cumsum(counts) + counts, counts)]
        return zip(*(column.tolist() for column in np.unique(np.stack([np.repeat(text, counts), items]), axis=1)))

    def words(self, text: str) -> np.ndarray:
        """The text's words by their numbers, 0 for those that no phrase contains."""
        data = text.encode("utf-8").translate(WORD_BYTES)
        parts, start = [np.zeros(0, dtype="int32")], 0
        while start < len(data):
            end = data.rfind(b" ", start, start + PIECE) + 1 if len(data) - start > PIECE else len(data)
            if not end:  # one word is longer than a piece
                end = data.find(b" ", start + PIECE) + 1 or len(data)
            words = data[start:end].split()
            parts.append(np.fromiter(map(self.number.get, words, repeat(0)), "int32", len(words)))
            start = end
        return np.concatenate(parts) if len(parts) > 2 else parts[-1]


def occurrences(words: np.ndarray, opens: np.ndarray, phrases: Phrases) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Phrase and first word of every occurrence, shard by shard.

    Shards overlap by a phrase less one word; what lies in both is found twice.
    """
    from starhouse.llm.passage_index import PassageIndex

    overlap = phrases.table.shape[1] - 1
    for start in range(0, len(words), SHARD_WORDS):
        shard = slice(start, start + SHARD_WORDS + overlap)
        which, at = PassageIndex(words[shard], opens[shard], len(phrases.number)).find(phrases.table, phrases.lengths)
        yield which, at + start


def search(texts: pd.Series, phrases: Phrases, before: pd.DataFrame | None = None) -> pd.DataFrame:
    """What each text contains, together with what earlier passes found in it."""
    numbers = [phrases.words(text) for text in texts]
    sizes = np.array([len(words) for words in numbers], dtype="int64")
    words = np.concatenate(numbers) if numbers else np.zeros(0, dtype="int32")
    begins = np.cumsum(sizes) - sizes
    opens = np.zeros(len(words) + 1, dtype=bool)
    opens[begins] = True
    change = np.zeros(len(words) + 1, dtype="int64")
    held: list[set[str]] = [set() for _ in numbers]
    if before is not None:
        for text, (starts, ends, items) in enumerate(zip(before["starts"], before["ends"], before["items"])):
            np.add.at(change, begins[text] + np.asarray(starts, dtype="int64"), 1)
            np.add.at(change, begins[text] + np.asarray(ends, dtype="int64"), -1)
            held[text].update(items)
    for which, at in occurrences(words, opens[:-1], phrases):
        change += np.bincount(at, minlength=len(change)) - np.bincount(at + phrases.lengths[which], minlength=len(change))
        for text, item in phrases.items_in(np.searchsorted(begins, at, side="right") - 1, which):
            held[text].add(phrases.names[item])
    hit = np.cumsum(change)[:-1] > 0
    fresh, last = opens[:-1] | ~np.append(False, hit[:-1]), opens[1:] | ~np.append(hit[1:], False)
    starts, ends = np.nonzero(hit & fresh)[0], np.nonzero(hit & last)[0] + 1
    cuts = np.searchsorted(starts, np.append(begins, len(words)))
    hits = np.append(0, np.cumsum(hit))
    return pd.DataFrame({
        "n_words": sizes,
        "n_hit": hits[begins + sizes] - hits[begins],
        "starts": [starts[cuts[k] : cuts[k + 1]] - begins[k] for k in range(len(sizes))],
        "ends": [ends[cuts[k] : cuts[k + 1]] - begins[k] for k in range(len(sizes))],
        "items": [sorted(items) for items in held],
    })


def phrase_blocks(benchmark: DataFrame, window: int, item_column: str, text_column: str) -> Iterator[Phrases]:
    """The benchmark's phrases in blocks of about ``BLOCK_BYTES`` of text; one empty block if it has none."""
    words = F.filter(
        F.split(F.translate(F.col(text_column), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda word: word != ""
    )
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), words.alias("words")).where("size(words) > 0").distinct()
    last = F.greatest(F.size("words") - window, F.lit(0))
    parts = items.select("item", "words", F.explode(F.sequence(F.lit(0), last, F.lit(PART_WORDS))).alias("start")).select(
        "item", F.slice("words", F.col("start") + 1, PART_WORDS + window - 1).alias("words")
    )
    size = parts.agg(F.sum(F.octet_length(F.array_join("words", " ")))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    for block in range(blocks):
        yield Phrases(parts.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect(), window)


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
    text_column: str = "text", item_column: str = "item_id", benchmark_column: str = "text",
) -> DataFrame:
    """The documents as column ``document`` with ``found``: the benchmark passages that each contains.

    ``found`` holds ``n_words``, ``n_hit`` (words inside passages), ``starts`` and ``ends`` (the merged
    spans, in words from 0, ends excluded) and ``items`` (ids of the items found, as text, each once).
    A-Z count as a-z.  Null texts have no words; items without words are not searched, and
    those without an id mark words but are not named.  Every document gives one row.
    """
    text = F.coalesce(F.col(f"document.{text_column}"), F.lit(""))
    found = documents.select(F.struct("*").alias("document"))
    for number, phrases in enumerate(phrase_blocks(benchmark, window, item_column, benchmark_column)):
        shared = documents.sparkSession.sparkContext.broadcast(phrases)
        found = found.withColumn("found", searcher(shared, number > 0)(*([text, F.col("found")] if number else [text])))
    return found


def searcher(shared, again: bool):
    """A pandas function that searches texts for a broadcast block of phrases."""
    if again:
        @F.pandas_udf(FOUND)
        def extend(texts: pd.Series, before: pd.DataFrame) -> pd.DataFrame:
            return search(texts, shared.value, before)

        return extend

    @F.pandas_udf(FOUND)
    def begin(texts: pd.Series) -> pd.DataFrame:
        return search(texts, shared.value)

    return begin


def cut_words(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """The text without some spans of words; what stands between two removed words goes with them."""
    words = [match.span() for match in WORD.finditer(text)]
    kept, last = [], 0
    for start, end in zip(starts, ends):
        kept.append(text[last : words[start][0]])
        last = words[end - 1][1]
    return "".join(kept) + text[last:]


def remove_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_column: str = "text") -> DataFrame:
    """The documents with benchmark passages cut out of their texts; the other columns stay as they are."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([text if not len(s) else cut_words(text, s, e) for text, s, e in zip(texts, starts, ends)], dtype=object)

    found = find_passages(documents, benchmark, window, text_column)
    text = cut(F.col(f"document.{text_column}"), F.col("found.starts"), F.col("found.ends"))
    columns = [text.alias(name) if name == text_column else F.col("document")[name].alias(name) for name in documents.columns]
    return found.select(*columns)
