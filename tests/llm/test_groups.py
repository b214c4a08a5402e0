"""Operators that compare, pack and sample documents."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up_texts import SCHEMA, prose
from pyspark.sql import functions as F

from starhouse.llm import mixing
from starhouse.llm.components import connected_components
from starhouse.llm.mixing import keep_mixed, mix, rake
from starhouse.llm.packing import pack_documents
from starhouse.llm.simhash import fingerprint, keep_first_copies, near_duplicates, near_fingerprints
from starhouse.llm.subwords import load_tokenizer, tokenizer_path
from starhouse.llm.text_fingerprints import fingerprint_edits, sampler, similarity


def grouped(nodes: list, linked) -> dict:
    """Smallest member of each node's component, by trying all pairs."""
    first = {node: node for node in nodes}

    def root(node):
        while first[node] != node:
            node = first[node]
        return node

    for i, a in enumerate(nodes):
        for b in nodes[i + 1 :]:
            if linked(a, b):
                low, high = sorted((root(a), root(b)))
                first[high] = low
    return {node: root(node) for node in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = dict(connected_components(spark.createDataFrame(edges, "x long, y long")).collect())
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 140)} | {201: 200}
    assert found == expected


def test_all_near_fingerprints_are_connected(spark):
    """A dense cloud around one fingerprint, pairs two bits apart, and strangers."""
    draw = random.Random(5)
    center = draw.getrandbits(64)
    prints = {center ^ sum(1 << k for k in draw.sample(range(12), draw.randint(0, 4))) for _ in range(500)}
    for _ in range(100):
        other = draw.getrandbits(64)
        prints |= {other, other ^ (1 << draw.randrange(64)) ^ (1 << draw.randrange(64))}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "p long"))
    found = {p: p for p in signed} | dict(connected_components(links).collect())
    assert found == grouped(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)


def test_near_duplicates_of_documents(odd_documents, no_documents):
    texts = {row.doc_id: row.text or "" for row in odd_documents.collect()}
    prints = {i: fingerprint(text) for i, text in texts.items()}
    expected = grouped(sorted(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    rows = near_duplicates(odd_documents).collect()
    assert {row.doc_id: row.component_id for row in rows} == expected
    kept = keep_first_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates(no_documents).count() == 0


def jaccard(a: str, b: str) -> float:
    a, b = (Counter(text.lower().split()) for text in (a, b))
    size = lambda pick: sum(pick(a[word], b[word]) * len(word) for word in a | b)
    return size(min) / size(max)


def test_signatures_estimate_weighted_jaccard():
    errors = []
    for i in range(150):
        a, b = prose(i, 200), prose(i + 1, 200)
        mixed = a[: 10 * (i % 100)] + b[10 * (i % 100) :]
        errors.append(similarity(sampler().signature(a), sampler().signature(mixed)) - jaccard(a, mixed))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_copies_are_removed_row_by_row(spark):
    """Made-up rows with repeated and missing ids."""
    one, two, three = prose(1, 80), prose(2, 80), prose(3, 80)
    rows = [(5, one), (5, one), (7, one), (None, one), (7, two), (None, three), (None, three), (9, three)]
    table = spark.createDataFrame([(i, text, "en", "s", 0) for i, text in rows], SCHEMA)
    kept = [(row.doc_id, row.text) for row in keep_first_copies(table).collect()]
    assert sorted(kept) == sorted([(5, one), (7, two), (9, three)])


def test_edited_texts_take_the_next_document(odd_documents, no_documents, spark):
    texts = sorted((row.doc_id, row.text or "") for row in odd_documents.collect())
    rows = {row.doc_id: row for row in fingerprint_edits(odd_documents.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for k, (i, text) in enumerate(texts):
        cut, following = len(text) // 4, texts[(k + 1) % len(texts)][1]
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_next <= 1 and (edited != text or rows[i].near_edited == 1)
    assert rows[15].fingerprint == rows[18].fingerprint and rows[15].near_next == 1  # equal texts
    assert fingerprint_edits(no_documents).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(None, "one two three four", "en", "s", 0)], SCHEMA)).collect()
    assert len(alone) == 1 and alone[0].doc_id is None and alone[0].near_next == 1


@pytest.mark.parametrize("window", [16, 1024])
def test_packed_pieces_hold_every_token_once(odd_documents, no_documents, window):
    names = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("byte_bpe_50k.tiktoken")
    tokenizer = load_tokenizer(names[0])
    pieces = pack_documents(odd_documents, *names, window=window).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        documents[piece.doc_id].append((piece.start, bytes(piece.ids)))
        sequences[piece.sequence_id].append((piece.offset, piece.length))
        assert len(piece.ids) == 4 * piece.length
    for row in odd_documents.collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [0]
        whole = b"".join(ids for _, ids in sorted(documents[row.doc_id]))
        assert np.frombuffer(whole, dtype="<u4").tolist() == expected
    for parts in sequences.values():
        parts.sort()
        total = sum(length for _, length in parts)
        assert [offset for offset, _ in parts] == [sum(length for _, length in parts[:k]) for k in range(len(parts))]
        assert total <= window and total & (total - 1) == 0
    assert pack_documents(no_documents, *names).count() == 0


def test_raked_weights_meet_all_targets(spark):
    cells = [("a", "en", "x", 900), ("a", "de", "y", 50), ("b", "en", "y", 30), ("b", "de", "x", 20)]
    table = spark.createDataFrame(cells, "source string, language string, topic string, tokens long")
    targets = {"source": {"a": 0.65}, "language": {"en": 0.7, "de": 0.3}, "topic": 1.0}
    weights = rake(table, targets, rounds=12)
    share = lambda where: weights.where(where).agg(F.sum("weight")).first()[0]
    assert share("source = 'a'") == pytest.approx(0.65, abs=0.01)
    assert share("language = 'en'") == pytest.approx(0.7, abs=0.01)
    assert share("topic = 'x'") == pytest.approx(0.92, abs=0.01)


def test_samples_meet_reachable_targets_and_report_the_others(spark):
    """The sampled tokens themselves, with a cell that can't fill what raking alone would give it."""
    sizes = {("a", "en", 0): 900, ("a", "de", 1): 500, ("b", "en", 1): 260, ("b", "de", 0): 240, ("rare", "en", 0): 2}
    texts = ["plain words " * 5, "plain | words " * 4 + "and | "]
    rows = [(source, language, texts[kind]) for (source, language, kind), size in sizes.items() for _ in range(size * 3)]
    table = spark.createDataFrame([(i, text, language, source, 0) for i, (source, language, text) in enumerate(rows)], SCHEMA)
    targets = {"source": {"a": 0.5, "b": 0.4, "rare": 0.1}, "language": {"en": 0.6, "de": 0.4}, "topic": 1.0}
    sample = mix(table, targets)
    tokens = dict(sample.groupBy("source").agg(F.sum("tokens")).collect())
    share = {source: size / sum(tokens.values()) for source, size in tokens.items()}
    assert share["a"] / share["b"] == pytest.approx(5 / 4, abs=0.1) and tokens["rare"] == 2 * 3 * 10
    cells = mixing.calibrated(mix(table, dict.fromkeys(targets, 1.0)).groupBy("source", "language", "topic").agg(F.sum("tokens").alias("tokens")), targets)
    assert [(row.dimension, row.value) for row in mixing.shortfalls(cells, targets).collect()] == [("source", "rare")]
    # Documents that meet their targets already are all kept.
    assert mix(table, dict.fromkeys(targets, 1.0)).count() == len(rows)


def test_mixture_is_flatter_and_repeatable(spark, odd_documents, no_documents):
    rows = [(i, prose(i % 40, 30), "en", "big" if i % 10 else "small", 0) for i in range(2_000)]
    table = spark.createDataFrame(rows, SCHEMA)
    first = mix(table, kept_tokens=0.5).select("document.doc_id", "source", "probability").collect()
    again = mix(table.repartition(7), kept_tokens=0.5).select("document.doc_id", "source", "probability").collect()
    assert {row.doc_id for row in first} == {row.doc_id for row in again}
    assert 850 < len(first) < 1_150
    assert sum(row.source == "small" for row in first) / len(first) > 0.115
    assert keep_mixed(odd_documents).columns == odd_documents.columns
    assert keep_mixed(no_documents).count() == 0
