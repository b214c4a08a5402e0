"""Models that are learned from documents, and the pipeline that uses them."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from made_up_texts import SCHEMA, prose
from pyspark.sql import functions as F
from starhouse.llm.toxicity import Lexicon, features, fit_toxicity, keep_civil, learned_entries, piece_table, score_column


def edits(a: str, b: str) -> int:
    """Levenshtein distance."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_exactly_the_words_within_one_edit():
    entries = {"grumble": 3.0, "grumpy": 2.0, "blunt": 1.0, "oaf": 4.0, "snor*": 5.0}
    lexicon, draw = Lexicon(entries), random.Random(4)
    for _ in range(5_000):
        word = list(draw.choice(("grumble", "grumpy", "blunt", "oaf")))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(word) + 1)
            word[at : at + draw.randint(0, 1)] = draw.choice(["", "g", "u", "é"])
        word = "".join(word)
        near = max((weight for entry, weight in entries.items() if len(entry) >= 5 and entry[-1] != "*" and edits(entry, word) <= 1), default=0)
        assert lexicon.match(word) == ((entries[word], 0.0) if word in entries else (0.0, near))
    assert lexicon.match("snoring") == (5.0, 0.0)


def test_quoted_terms_count_apart():
    match = piece_table({"grumble": 3.0})
    direct, quoted = features("you are such a grumble today", match)
    assert direct > 1 and quoted == 0
    direct, quoted = features('he called it a "grumble" in writing', match)
    assert quoted > direct > 0


def test_misspelled_terms_count_like_correct_ones_unless_they_are_words_of_their_own():
    match = piece_table({"grumble": 3.0}, ["crumble"])
    correct, misspelled, ordinary = (features(f"you are such a {word} today", match)[0] for word in ("grumble", "grumb1e", "crumble"))
    assert correct > misspelled > correct / 2 and ordinary == 0


def test_ordinary_words_near_a_term_are_learned(spark):
    rows = [("you grumble", 1)] * 20 + [("bread may crumble", 0)] * 80
    entries, ordinary = learned_entries(spark.createDataFrame(rows, "text string, toxic int"))
    assert "grumble" in entries and ordinary == ["crumble"]


@pytest.fixture(scope="module")
def insults(spark):
    """Made-up documents, a fifth of them with invented insults, and their labels."""
    draw = random.Random(9)
    rows, labels = [], []
    for i in range(500):
        words, toxic = prose(i, 80).split(), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(("grumbler", "oafish", "blockhead")))
        rows.append((i, " ".join(words), "en", "web", 0))
        labels.append((i, toxic))
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_toxicity_of_new_documents(insults, odd_documents, no_documents, spark):
    documents, labels = insults
    model = fit_toxicity(documents, labels.where("doc_id < 400"))
    scored = documents.where("doc_id >= 400").select("doc_id", score_column(F.col("text"), model).alias("score")).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in scored)
    misspelled = spark.createDataFrame([("a grumbller and an 0afish blockhed to you",)], "text string")
    assert misspelled.select(score_column(F.col("text"), model)).first()[0] >= 0.5
    kept = keep_civil(odd_documents, model)
    assert kept.columns == odd_documents.columns and kept.count() == odd_documents.count()
    assert keep_civil(no_documents, fit_toxicity(no_documents, labels)).count() == 0


def test_pipeline_packs_what_every_stage_kept(spark, data_dir):
    import corpus_pipeline

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert 0 < docs.count() <= before.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
