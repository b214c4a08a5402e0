"""Benchmark passages, vector clusters and vector codes against plain versions over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest
from made_up_texts import prose
from pyspark.sql import functions as F

from starhouse.llm import decontamination
from starhouse.llm.decontamination import find_passages, remove_passages
from starhouse.llm.passage_index import PassageIndex, suffix_order
from starhouse.llm.vector_clusters import cluster_vectors
from starhouse.llm.vector_codes import encode_vectors


def words_of(text: str | None) -> list[str]:
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def passages(text: str | None, benchmark: list[tuple], window: int = 10) -> tuple[int, list[bool], list[str]]:
    """Words, whether each is hit, and the items found, by comparing every window with every place."""
    words = words_of(text)
    hit, items = [False] * len(words), set()
    for item, item_text in benchmark:
        phrase_words = words_of(item_text)
        if not phrase_words:
            continue
        length = min(window, len(phrase_words))
        phrases = {tuple(phrase_words[i : i + length]) for i in range(len(phrase_words) - length + 1)}
        for at in range(len(words) - length + 1):
            if tuple(words[at : at + length]) in phrases:
                hit[at : at + length] = [True] * length
                if item is not None:
                    items.add(str(item))
    return len(words), hit, sorted(items)


@pytest.fixture(scope="module")
def benchmark_rows() -> list[tuple]:
    item = prose(50, 40)
    return [
        (7, item), (7, item), (8, prose(51, 12)), (10, "Short item, three"), (9, None), (11, " ... "), (None, prose(52, 15)),
        (12, item.upper()), (2, "again " * 30), (3, "Überall É 漢字"),
    ]


@pytest.fixture(scope="module")
def suspect_texts(odd_texts, benchmark_rows) -> list[str | None]:
    item, other, unnamed = benchmark_rows[0][1], benchmark_rows[2][1], benchmark_rows[6][1]
    return odd_texts + [
        item, f"{prose(60, 30)} {item} {prose(61, 30)}", item[: len(item) // 2], f"{item} {other}\n{item}", unnamed,
        "short ITEM -- three short item four", "again " * 50, "x again again", "überall É 漢字", "Überall É 漢字!",
        " ".join(item.split()[:9]), " ".join(item.split()[5:15]), other.replace(" ", "; "), "short item", "three short",
    ]


def test_suffixes_are_sorted():
    draw = random.Random(1)
    for size in (1, 2, 50, 3_000):
        text = [draw.randint(1, 3) for _ in range(size)] * 2 + [0]
        assert suffix_order(np.array(text)).tolist() == sorted(range(len(text)), key=lambda at: text[at:])


def test_index_finds_every_occurrence():
    draw = random.Random(2)
    words = np.array([draw.randint(0, 4) for _ in range(4_000)])
    starts = np.array([draw.random() < 0.02 for _ in words])
    starts[0] = True
    phrases = np.array([[0] * (4 - n) + [draw.randint(1, 4) for _ in range(n)] for n in (1, 2, 3, 4) for _ in range(9)])
    lengths = np.count_nonzero(phrases, axis=1)
    found = set(zip(*(column.tolist() for column in PassageIndex(words, starts, 5).find(phrases, lengths))))
    expected = {
        (number, at)
        for number, (phrase, length) in enumerate(zip(phrases, lengths))
        for at in range(len(words) - length + 1)
        if (words[at : at + length] == phrase[-length:]).all() and not starts[at + 1 : at + length].any()
    }
    assert found == expected


@pytest.mark.parametrize("small", [False, True])
def test_passages_equal_a_plain_search(spark, suspect_texts, benchmark_rows, monkeypatch, small):
    """Also with shards shorter than the texts, texts split in small pieces and several blocks of phrases."""
    if small:
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", 150)
        monkeypatch.setattr(decontamination, "PART_WORDS", 3)
    documents = spark.createDataFrame(list(enumerate(suspect_texts)), "doc_id long, text string").withColumn("found", F.lit("mine"))
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    rows = find_passages(documents, benchmark).select("document.doc_id", "found.*").collect()
    assert len(rows) == len(suspect_texts)
    for row in rows:
        number, hit, items = passages(suspect_texts[row.doc_id], benchmark_rows)
        covered = [any(a <= at < b for a, b in zip(row.starts, row.ends)) for at in range(number)]
        assert (row.n_words, row.n_hit, row["items"]) == (number, sum(hit), items)
        assert covered == hit


def test_shards_overlap(suspect_texts, benchmark_rows, monkeypatch):
    monkeypatch.setattr(decontamination, "SHARD_WORDS", 17)
    monkeypatch.setattr(decontamination, "PIECE", 40)
    import pandas as pd

    phrases = decontamination.Phrases([(str(item), words_of(text)) for item, text in benchmark_rows[:4] if text], 10)
    texts = [text or "" for text in suspect_texts if len(text or "") < 3_000]
    found = decontamination.search(pd.Series(texts), phrases)
    for text, n_words, n_hit in zip(texts, found["n_words"], found["n_hit"]):
        number, hit, _ = passages(text, benchmark_rows[:4])
        assert (n_words, n_hit) == (number, sum(hit))


def test_removing_passages_keeps_the_rest(spark, benchmark_rows):
    item = benchmark_rows[0][1]
    rows = [(1, f"Before it. {item} And after it.", "a"), (2, None, "b"), (3, "Nothing here.", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, document string")
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    cleaned = {row.doc_id: row for row in remove_passages(documents, benchmark).collect()}
    assert cleaned[1].text == "Before it. . And after it." and cleaned[1].document == "a"
    assert cleaned[2].text is None and cleaned[3].text == "Nothing here."
    assert remove_passages(documents.limit(0), benchmark).count() == 0
    assert remove_passages(documents, benchmark.limit(0)).where("doc_id = 1").first().text == rows[0][1]


def plain_means(groups: list[int], rows: list[list[int]], centres: list[list[int]]) -> list[list[int]]:
    out = []
    for number, centre in enumerate(centres):
        members = [row for group, row in zip(groups, rows) if group == number]
        out.append([sum(column) // len(members) for column in zip(*members)] if members else centre)
    return out


def plain_nearest(row: list[int], centres: list[list[int]]) -> tuple[int, int]:
    distances = [sum((x - y) ** 2 for x, y in zip(row, centre)) for centre in centres]
    return distances.index(min(distances)), min(distances)


@pytest.fixture(scope="module")
def vector_rows() -> list[tuple]:
    draw = random.Random(3)
    rows = [(i, [draw.gauss(i % 5 - 2, 0.3) for _ in range(8)], i % 3) for i in range(300)]
    rows += [(400 + i, rows[7][1], None) for i in range(150)]  # copies
    rows += [(600, None, 1), (601, [0.5] * 7, 1), (602, [0.5] * 7 + [None], 1), (603, [0.5] * 7 + [math.nan], 1),
             (604, [math.inf] + [0.5] * 7, 1), (605, [], 2), (None, [0.25] * 8, 2), (5, [0.5] * 8, 2), (606, [900.0] * 8, None)]
    return rows


def kept_rows(rows: list[tuple]) -> list[tuple]:
    return [row for row in rows if row[1] and len(row[1]) == 8 and all(x is not None and math.isfinite(x) for x in row[1])]


def test_clusters_equal_a_plain_fit(spark, vector_rows):
    table = spark.createDataFrame(vector_rows, "vec_id long, embedding array<double>, cluster int").repartition(3)
    found, clusters = cluster_vectors(table, clusters=12, rounds=3, dimensions=8)
    rows = [(i, [math.floor(256 * x) for x in vector]) for i, vector, _ in kept_rows(vector_rows)]
    named = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), row) for i, row in rows if i is not None)
    centres = [row for _, row in named[:12]]
    for _ in range(3):
        centres = plain_means([plain_nearest(row, centres)[0] for _, row in rows], [row for _, row in rows], centres)
    key = lambda row: tuple(-1 if x is None else x for x in row)
    expected = sorted([(i, *plain_nearest(row, centres)) for i, row in rows], key=key)
    assert sorted([(row.vector.vec_id, row.cluster, row.distance) for row in found.collect()], key=key) == expected
    for row in clusters.collect():
        assert row.centroid == centres[row.cluster]
        assert row.inertia == sum(distance for _, cluster, distance in expected if cluster == row.cluster)


def test_codes_equal_a_plain_fit(spark, vector_rows):
    table = spark.createDataFrame(vector_rows, "vec_id long, embedding array<double>, code int").repartition(3)
    found, books = encode_vectors(table, parts=4, entries=6, rounds=3, dimensions=8)
    rows = [(i, [math.floor(4096 * x) for x in vector]) for i, vector, _ in kept_rows(vector_rows)]
    first = sorted((i, row) for i, row in rows if i is not None)[:6]
    codes = {}
    for part in range(4):
        cut = [row[2 * part : 2 * part + 2] for _, row in rows]
        book = [row[2 * part : 2 * part + 2] for _, row in first]
        for _ in range(3):
            book = plain_means([plain_nearest(row, book)[0] for row in cut], cut, book)
        assert books[part].tolist() == book
        codes[part] = [plain_nearest(row, book) for row in cut]
    expected = sorted((str(i), [codes[p][k][0] for p in range(4)], sum(codes[p][k][1] for p in range(4))) for k, (i, _) in enumerate(rows))
    assert sorted((str(row.vector.vec_id), list(row.code), row.error) for row in found.collect()) == expected


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found, clusters = cluster_vectors(table)
    assert found.count() == clusters.count() == 0
    assert encode_vectors(table)[0].count() == 0
