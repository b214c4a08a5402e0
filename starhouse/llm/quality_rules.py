"""Quality rules: repetition counts, and divergence from how a language usually looks.

Two histograms describe a text: the shares of its character classes, and the shares of
its language's most common words, which are counted in the corpus.  The average histograms of a
language in the corpus are its references; every value of the language column has its own.  A text whose Jensen-Shannon distance from them is large is mark-up, a
table, shouting or word salad rather than prose.  Short texts have unreliable histograms,
so each distance counts only from a minimum length on.

Everything is an expression of Spark's own, computed where a row is read.  What is gathered from
the corpus is one row per language, joined to the documents by its real size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.session import saved

#: Common words that a language is known by.
COMMON_WORDS = 16

#: A common word makes up at least this share of its language's words, so few words compete for a place.
COMMON_SHARE = 0.001

#: Character classes, taken away one after the other; what is left are symbols.
CHARACTER_CLASSES = (r"[\p{Ll}\p{Lo}\p{M}]+", r"\s+", r"\p{Lu}+", r"""[.,;:!?'"()’-]+""", r"\p{N}+")

#: Characters from which on the distance of character classes counts.
MIN_CHARS = 200

#: Words from which on the distance of common words counts.
MIN_WORDS = 100

#: Largest Jensen-Shannon distances (0 to 1) of a text that is kept.
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.29

#: Words in a window of the repetition count.
WINDOW = 5

SPACES = r"[\x20\x09-\x0D]+"


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACES), "")


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of ``window`` words that the text holds at least twice."""
    n = F.greatest(F.size(words) - (window - 1), F.lit(0))
    hashes = F.transform(
        F.slice(words, F.lit(1), n), lambda word, i: F.xxhash64(word, *(F.get(words, i + k) for k in range(1, window)))
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda rows: F.filter(
                rows, lambda row, k: (row.h == F.get(rows, k - 1).h) | F.coalesce(row.h == F.get(rows, k + 1).h, F.lit(False))
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda row: row.i))
        first = F.struct(F.lit(-window).alias("last"), F.lit(0).cast("long").alias("words"))
        return F.aggregate(
            starts,
            first,
            lambda sum_, start: F.struct(
                start.alias("last"), (sum_.words + F.least(F.lit(window), start - sum_["last"])).alias("words")
            ),
            lambda sum_: sum_.words,
        )

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def class_shares(text: Column) -> Column:
    """Shares of the character classes and of the remaining symbols; zeros for an empty text."""

    def step(rests: Column, pattern: str) -> Column:
        return let(rests, lambda r: F.struct(
            F.regexp_replace(r.rest, pattern, "").alias("rest"),
            F.concat(r.sizes, F.array(F.char_length(r.rest))).alias("sizes"),
        ))

    state = F.struct(text.alias("rest"), F.array().cast("array<int>").alias("sizes"))
    for pattern in CHARACTER_CLASSES:
        state = step(state, pattern)
    return let(state, lambda s: let(F.concat(s.sizes, F.array(F.char_length(s.rest), F.lit(0))), lambda left: F.transform(
        F.slice(left, F.lit(1), F.size(left) - 1),
        lambda size, i: (size - F.get(left, i + 1)) / F.greatest(F.get(left, F.lit(0)), F.lit(1)),
    )))


def common_words(documents: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """``language`` and ``common_words``, the most frequent first, of every language in the documents."""
    words = documents.select(language_of(F.col(language_column)), F.explode(words_of(F.col(text_column))).alias("word"))
    counts = saved(words.groupBy("language", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = saved(counts.groupBy("language").agg(F.sum("n").alias("total")), "word-totals")
    frequent = counts.join(totals, "language").where(F.col("n") >= COMMON_SHARE * F.col("total"))
    # At most 1 / COMMON_SHARE words of a language are left, so one task can rank them.
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.col("n").desc(), "word"))
    ranked = frequent.select("language", F.struct(rank.alias("rank"), "word").alias("ranked")).where(f"ranked.rank <= {COMMON_WORDS}")
    return saved(ranked.groupBy("language").agg(F.sort_array(F.collect_list("ranked")).word.alias("common_words")), "common-words")


def language_of(column: Column) -> Column:
    """The language that a text is compared within; null is one of its own."""
    return F.coalesce(column.cast("string"), F.lit("")).alias("language")


def word_shares(words: Column, common: Column) -> Column:
    """Shares of the common words and of all others."""
    places = F.filter(F.transform(words, lambda word: F.array_position(common, word)), lambda place: place > 0)
    shares = let(places, lambda found: F.transform(
        common, lambda _, i: F.size(F.filter(found, lambda place: place == i + 1)) / F.greatest(F.size(words), F.lit(1))
    ))
    return let(shares, lambda s: F.concat(s, F.array(F.aggregate(s, F.lit(1.0), lambda left, share: left - share))))


def distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, 0 for equal and 1 for disjoint histograms."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(F.lit(0.0))

    parts = F.zip_with(shares, reference, lambda p, q: (part(p, q) + part(q, p)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda sum_, x: sum_ + x), F.lit(0.0)))


def with_histograms(documents: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """The documents as column ``document``, with their words, language and histograms."""
    common = common_words(documents, text_column, language_column)
    text = F.coalesce(F.col(f"document.{text_column}"), F.lit(""))
    return (
        documents.select(F.struct("*").alias("document"), language_of(F.col(language_column)))
        .join(common, "language", "left")
        .select("document", "language", text.alias("whole"), words_of(text).alias("words"),
                F.coalesce("common_words", F.array().cast("array<string>")).alias("common_words"))
        .select("*", F.size("words").cast("long").alias("n_words"), F.char_length("whole").alias("n_chars"),
                class_shares(F.col("whole")).alias("classes"), word_shares(F.col("words"), F.col("common_words")).alias("common"))
    )


def with_repetitions(described: DataFrame) -> DataFrame:
    """Adds the counts that need no reference and a row number, and drops the words.

    A filter that also looks at ``row`` is applied to the finished counts; Spark would otherwise
    copy the expressions into the filter and compute them for every word.
    """
    text = F.col("whole")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return described.select(
        "document", "language", "n_words", "n_chars", "classes", "common", F.monotonically_increasing_id().alias("row"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.col("n_chars") - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
    )


def references_of(described: DataFrame) -> DataFrame:
    """Average histograms per language over all texts that are long enough.

    ``described`` has the columns of ``with_histograms``.
    """
    long_enough = described.where((F.col("n_words") >= MIN_WORDS) & (F.col("n_chars") >= MIN_CHARS))
    average = lambda column, size: F.filter(F.array(*(F.avg(F.get(column, F.lit(i))) for i in range(size))), lambda x: x.isNotNull())
    return saved(long_enough.groupBy("language").agg(
        average("classes", len(CHARACTER_CLASSES) + 1).alias("usual_classes"), average("common", COMMON_WORDS + 1).alias("usual_common")
    ), "references")


def judge(described: DataFrame, references: DataFrame) -> DataFrame:
    """Adds the verdict and the distances from the references of ``references_of``.

    Texts under ten words, and texts with over a fifth of their words in repeated windows, fail
    (``base_failed``).  ``kept`` is true for the others unless a distance is too large.  A language
    without a reference has distance 0.
    """
    far = lambda column, usual: F.coalesce(distance(F.col(column), F.col(usual)), F.lit(0.0))
    return (
        described.join(references, "language", "left")
        .withColumn("class_distance", F.when(F.col("n_chars") >= MIN_CHARS, far("classes", "usual_classes")).otherwise(F.lit(0.0)))
        .withColumn("word_distance", F.when(F.col("n_words") >= MIN_WORDS, far("common", "usual_common")).otherwise(F.lit(0.0)))
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
        .withColumn(
            "kept",
            ~F.col("base_failed")
            & (F.col("class_distance") <= MAX_CLASS_DISTANCE)
            & (F.col("word_distance") <= MAX_WORD_DISTANCE),
        )
    )


def score_quality(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang"
) -> DataFrame:
    """Repetition counts, distances and the verdict for every document.

    A null text counts as empty.  Repeated rows are scored each.  The texts are read twice, first to
    count words; what is then measured is written before the references are taken from it.
    """
    measured = with_repetitions(with_histograms(documents, text_column, language_column))
    measured = saved(measured.withColumn("document", F.col(f"document.{id_column}")), "measured-texts")
    return judge(measured, references_of(measured)).select(
        F.col("document").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance",
    )


def keep_good(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The documents that pass the quality rules, with their columns unchanged."""
    described = with_histograms(documents, text_column, language_column)
    return judge(with_repetitions(described), references_of(described)).where("kept and row >= 0").select("document.*")
