"""Toxic documents by a learned lexicon, matched with spelling errors and read in context.

The lexicon holds words, and beginnings of words, that labelled toxic documents use and
clean ones do not.  It is stored as a trie.  For each word of a text, a Levenshtein
automaton walks the trie and follows only the branches within one edit, so "idi0t" and
"morron" are caught as well.  They count like the entry itself, at a discount, unless clean
documents use them as words of their own.  The words around a match tell whether it is said to somebody
or quoted: quotation marks and words such as "called" or "wrote" speak for a quotation.  A
logistic model turns the sums of direct and quoted matches into the probability that a text is toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.subwords import ChunkTable
from starhouse.session import ensure_checkpoint_dir

#: Labelled rows that the model learns from; which ones is decided by a hash of their ids.
TRAINING_ROWS = 20_000

#: Toxic documents that must use an entry, and the least share of them among its documents.
MIN_DOCUMENTS = 4
MIN_PURITY = 0.9

#: Lengths of the beginnings of words that may be entries.
STEM_LENGTHS = (4, 5, 6)

#: Entries from this length on are also matched with one edit.
FUZZY_LENGTH = 5

#: What a match with one edit counts of the entry's weight.
NEAR_DISCOUNT = 0.8

#: Clean documents from which on a word near an entry is a word of its own, not a misspelling.
ORDINARY_DOCUMENTS = 2

#: Words on either side that make the context of a match.
CONTEXT = 6

#: Words that report what somebody said.
REPORTING = frozenset(
    "said says say wrote writes called calls call quoted quote quotes term terms word words slur insult insults "
    "meaning means defined definition example reported alleged nannte schrieb sagte wort écrit dit mot appelé "
    "escribió dijo palabra llamó".split()
)

QUOTES = re.compile(r"[\"“”„«»‹›]")

WORD = r"[\p{L}\p{N}]+"


@dataclass
class Node:
    """A trie node; ``weight`` is set where an entry ends, ``stem`` where a beginning of words does."""

    children: dict[str, Node] = field(default_factory=dict)
    weight: float = 0.0
    stem: float = 0.0
    fuzzy: bool = False


class Lexicon:
    """Entries by word or, ending in ``*``, by the beginning of words, with their weights.

    Words of ``ordinary`` are not taken for misspelled entries.
    """

    def __init__(self, entries: dict[str, float], ordinary: Iterable[str] = ()):
        self.root = Node()
        self.ordinary = frozenset(ordinary)
        self.parts: set[str] = set()
        for entry, weight in entries.items():
            word = entry.rstrip("*")
            node = self.root
            for letter in word:
                node = node.children.setdefault(letter, Node())
            if entry.endswith("*"):
                node.stem = weight
            else:
                node.weight = weight
                node.fuzzy = len(word) >= FUZZY_LENGTH
                if node.fuzzy:
                    # One edit leaves the first or the second half of the word as it is.
                    half = len(word) // 2
                    self.parts.update(("^" + word[:half], word[half:] + "$"))
        self.lengths = sorted({len(part) - 1 for part in self.parts})

    def match(self, word: str) -> tuple[float, float]:
        """Weight of the entry that the word is, and of the best one that is an edit away."""
        node, exact = self.root, 0.0
        for letter in word:
            node = node.children.get(letter)
            if node is None:
                break
            exact = max(exact, node.stem)
        else:
            exact = max(exact, node.weight)
        if exact or len(word) < FUZZY_LENGTH - 1 or word in self.ordinary:
            return exact, 0.0
        near = any("^" + word[:n] in self.parts or word[-n:] + "$" in self.parts for n in self.lengths)
        return 0.0, self.within_one_edit(word) if near else 0.0

    def within_one_edit(self, word: str) -> float:
        """Runs the word's Levenshtein automaton over the trie.

        Bit i of a state says that the word's first i letters are read, without an edit or
        with one.
        """
        places: dict[str, int] = {}
        for i, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 1 << i
        end, full, best = 1 << len(word), (2 << len(word)) - 1, 0.0
        states = [(self.root, 1, 3)]
        while states:
            node, exact, edited = states.pop()
            if node.fuzzy and (exact | edited) & end:
                best = max(best, node.weight)
            for letter, child in node.children.items():
                here = places.get(letter, 0)
                next_exact = (exact & here) << 1
                next_edited = (((edited & here) << 1) | exact | exact << 1 | next_exact << 1) & full
                if next_exact or next_edited:
                    states.append((child, next_exact, next_edited))
        return best


@dataclass
class ToxicityModel:
    """A lexicon with weights per entry, the words near it that are none, and the logistic model's coefficients."""

    entries: dict[str, float]
    ordinary: list[str]
    coefficients: list[float]


def features(text: str, match: ChunkTable) -> tuple[float, float]:
    """Weight of a text's direct and quoted matches, each on a logarithmic scale."""
    pieces = text.lower().split()
    direct = quoted = 0.0
    for i, weight in enumerate(map(match.__getitem__, pieces)):
        if not weight:
            continue
        context = pieces[max(0, i - CONTEXT) : i + CONTEXT + 1]
        marks = len(QUOTES.findall(" ".join(context)))
        reports = sum(piece.strip(".,:;!?") in REPORTING for piece in context)
        quotation = 1 - 1 / (1 + marks / 2 + reports)
        direct += weight * (1 - quotation)
        quoted += weight * quotation
    return math.log1p(direct), math.log1p(quoted)


def piece_table(entries: dict[str, float], ordinary: Iterable[str] = ()) -> ChunkTable:
    """Weights of white-space separated pieces, each looked up once per worker."""
    lexicon = Lexicon(entries, ordinary)
    letters = re.compile(r"[^\W_]+(?:[^\w\s]?[^\W_]+)*")

    def look(piece: str) -> float:
        return max((exact or NEAR_DISCOUNT * near for exact, near in map(lexicon.match, letters.findall(piece))), default=0.0)

    return ChunkTable(look)


@lru_cache(maxsize=1)
def _table_of(entries: tuple[tuple[str, float], ...], ordinary: tuple[str, ...]) -> ChunkTable:
    return piece_table(dict(entries), ordinary)


def _worker_table(entries: dict[str, float], ordinary: list[str]) -> ChunkTable:
    """The table of this worker for a lexicon, kept from task to task."""
    return _table_of(tuple(entries.items()), tuple(ordinary))


def learned_entries(training: DataFrame) -> tuple[dict[str, float], list[str]]:
    """Words and beginnings of words that mark toxic documents, with the logarithm of their odds,
    and the words within one edit of them that clean documents use.

    ``training`` has columns ``text`` and ``toxic``, and at most ``TRAINING_ROWS`` rows, which bound the lexicon.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    stems = [F.transform(F.filter("words", lambda w: F.char_length(w) > n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))
             for n in STEM_LENGTHS]
    size = training.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not size.toxic or size.toxic == size.n:
        return {}, []
    counted = (
        training.select("toxic", words.alias("words"))
        .select("toxic", F.explode(F.array_distinct(F.concat("words", *stems))).alias("entry"))
        .groupBy("entry")
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("bad"))
        .where(F.col("n") >= min(MIN_DOCUMENTS, ORDINARY_DOCUMENTS))
        .checkpoint()
    )
    share = size.toxic / size.n
    odds = F.log((F.col("bad") + 0.5) / (F.col("n") - F.col("bad") + 0.5)) - math.log(share / (1 - share))
    # A rare entry may be in toxic documents only by chance; that chance must be small.
    surprise = F.col("bad") * -math.log(share)
    found = (
        counted.where((F.col("bad") >= MIN_DOCUMENTS) & (F.col("bad") >= MIN_PURITY * F.col("n")) & (surprise > math.log(1e5)))
        .select("entry", odds.alias("weight"))
    )
    entries = {row.entry: row.weight for row in sorted(found.collect(), key=lambda row: (-row.weight, len(row.entry), row.entry))}

    @F.pandas_udf("boolean")
    def near(words: pd.Series) -> pd.Series:
        lexicon = Lexicon(entries)
        return words.map(lambda word: lexicon.match(word)[1] > 0).astype(bool)

    used = counted.where(
        (F.col("n") - F.col("bad") >= ORDINARY_DOCUMENTS) & (F.col("bad") < MIN_PURITY * F.col("n")) & ~F.endswith("entry", F.lit("*"))
    )
    return entries, sorted(row.entry for row in used.where(near("entry")).select("entry").collect())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Coefficients, the constant last, by Newton's method with a penalty on all but the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ beta)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return beta


def score_column(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that a text is toxic."""
    entries, ordinary, (direct, quoted, constant) = model.entries, model.ordinary, model.coefficients

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = _worker_table(entries, ordinary)
        for texts in batches:
            x = np.array([features(text, table) for text in texts]).reshape(-1, 2)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ np.array([direct, quoted]) + constant, -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.  One half of
    them gives the lexicon, the other the logistic model, which thus sees the lexicon's
    matches as they are in new texts.  Rows without a label or a text are ignored.
    """
    labelled = labels.select("doc_id", "toxic", F.xxhash64("doc_id").alias("order")).where("toxic is not null and doc_id is not null")
    # The rows with the smallest hashes lie in the first part of their range, so no task sorts more than twice as many.
    part = min(1.0, 2 * rows / max(1, labelled.count()))
    last = min(2**63 - 1, int(part * 2**64) - 2**63)
    chosen = (
        labelled.where(F.col("order") <= last).orderBy("order", "doc_id").limit(rows)
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"), (F.pmod("order", F.lit(2)) == 0).alias("first"))
    )
    # At most ``rows`` rows of 16 bytes are broadcast, and as many texts written, so the corpus is read once.
    ensure_checkpoint_dir(documents.sparkSession)
    training = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").checkpoint()
    entries, ordinary = learned_entries(training.where("first"))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        table = _worker_table(entries, ordinary)
        return pd.Series([list(features(text, table)) for text in texts])

    seen = training.where("not first").select(described("text").alias("x"), "toxic").toPandas()
    if seen.toxic.nunique() < 2:
        return ToxicityModel(entries, ordinary, [1.0, 0.0, -2.0])
    x, y = np.array(seen.x.tolist()), seen.toxic.to_numpy("float64")
    return ToxicityModel(entries, ordinary, fit_logistic(x, y).tolist())


def keep_civil(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not toxic, with their columns unchanged."""
    return documents.where(score_column(F.col("text"), model) < 0.5)
