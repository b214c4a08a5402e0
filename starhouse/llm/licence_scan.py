"""Licences named in documents, found by ordered signature rules.

A rule is a regular expression over a text's words, with the licence it proves.  Each has a
keyword, the longest text that all its matches hold, and only rules whose keyword occurs are
tried.  Detections are intervals of words.
Where they overlap, an interval inside another one is dropped, and of equal intervals the
rule that comes first stays, so "GNU Lesser General Public License" is not also the GPL.

All of it runs as Spark expressions on the row that holds the text.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.quality_rules import let

#: Phrases that are always reported, wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Licence and its names, each a regular expression with groups that hold no others.
LICENCES = (
    ("0bsd", "bsd zero clause", "zero clause bsd", "0bsd"),
    ("afl-3.0", "academic free"),
    ("agpl-3.0", "(?:gnu )?affero general public", "(?:gnu )?agpl ?(?:version |v)?3(?: 0)?"),
    ("apache-1.1", "apache (?:software )?(?:licen[cs]e )?(?:version |v)?1 1"),
    ("apache-2.0", "apache (?:software )?(?:licen[cs]e )?(?:version |v)?2(?: 0)?"),
    ("apsl-2.0", "apple public source"),
    ("artistic-2.0", "(?:perl )?artistic(?: 2 0)?"),
    ("blueoak-1.0.0", "blue oak model"),
    ("bsd-2-clause", "simplified bsd", "freebsd", "bsd 2 clause", "2 clause bsd"),
    ("bsd-3-clause", "new bsd", "modified bsd", "revised bsd", "bsd 3 clause", "3 clause bsd"),
    ("bsd-4-clause", "original bsd", "bsd 4 clause", "4 clause bsd"),
    ("bsl-1.0", "boost software"),
    ("busl-1.1", "business source"),
    ("cc0-1.0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "creative commons attribution(?: [1-4] 0)?(?: international)?"),
    ("cc-by-nc", "creative commons attribution non ?commercial(?: [1-4] 0)?(?: international)?"),
    ("cc-by-nd", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] 0)?(?: international)?"),
    ("cc-by-sa", "creative commons attribution share ?alike(?: [1-4] 0)?(?: international)?"),
    ("cddl-1.0", "common development and distribution", "cddl"),
    ("cecill-2.1", "cecill(?: 2 1)?"),
    ("cpl-1.0", "common public"),
    ("ecl-2.0", "educational community"),
    ("epl-2.0", "eclipse public"),
    ("eupl-1.2", "european union public"),
    ("gfdl-1.3", "(?:gnu )?free documentation"),
    ("gpl-2.0", "(?:gnu )?general public(?: licen[cs]e)? (?:version |v)?2(?: 0)?", "(?:gnu )?gpl(?: licen[cs]e)? ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "(?:gnu )?general public(?: licen[cs]e)? (?:version |v)?3(?: 0)?", "(?:gnu )?gpl(?: licen[cs]e)? ?(?:version |v)?3(?: 0)?"),
    ("isc", "isc"),
    ("lgpl-2.1", "(?:gnu )?lesser general public(?: licen[cs]e)? (?:version |v)?2 1", "(?:gnu )?lgpl(?: licen[cs]e)? ?(?:version |v)?2 1"),
    ("lgpl-3.0", "(?:gnu )?lesser general public(?: licen[cs]e)? (?:version |v)?3(?: 0)?", "(?:gnu )?lgpl(?: licen[cs]e)? ?(?:version |v)?3(?: 0)?"),
    ("lgpl", "(?:gnu )?lesser general public", "(?:gnu )?lgpl"),
    ("lgpl-2.0", "(?:gnu )?library general public"),
    ("lppl-1.3c", "latex project public"),
    ("ms-pl", "microsoft public"),
    ("ms-rl", "microsoft reciprocal"),
    ("mit", "mit", "mit x11", "expat"),
    ("mit-0", "mit no attribution"),
    ("mpl-1.1", "mozilla public(?: licen[cs]e)? (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla public(?: licen[cs]e)?(?: 2 0| v2 0| version 2 0)?"),
    ("ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("odbl-1.0", "open database", "odbl"),
    ("ofl-1.1", "(?:sil )?open font"),
    ("openssl", "openssl"),
    ("osl-3.0", "open software"),
    ("postgresql", "postgresql"),
    ("psf-2.0", "python software foundation"),
    ("unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive"),
    ("w3c", "w3c(?: software)?(?: notice and)?"),
    ("wtfpl", "do what the fuck you want to public", "wtfpl"),
    ("zlib", "zlib(?: libpng)?"),
    ("zpl-2.1", "zope public"),
)

#: How texts refer to a licence ("{}" is its name) and how far each form is proof.
FORMS = (
    ("(?:licen[cs]ed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?{}(?: licen[cs]e)?", 1.0),
    ("(?:subject to|terms of|governed by|covered by) (?:the )?{}(?: licen[cs]e)?", 0.9),
    ("{} licen[cs]e", 0.8),
    ("licen[cs]e {}", 0.6),
)

#: Names that are words of another language ("mit" is German for "with"); only the first and third form take them.
ORDINARY_WORDS = frozenset(("mit",))

#: Sentences of licence texts themselves, and metadata fields that name a licence of ``ORDINARY_WORDS``.
CLAUSES = (
    ("mit", "licen[cs]e mit (?:copyright|author|version|or|and)", 0.6),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution and use in source and binary forms with or without modification", 1.0),
    ("apache-2.0", "you may not use this file except in compliance with the license", 1.0),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu", 1.0),
    ("unlicense", "free and unencumbered software released into the public domain", 1.0),
    ("zlib", "provided as is without any express or implied warranty in no event will the authors", 0.9),
    ("public-domain", "(?:released|placed|dedicated) (?:in|into|to) the public domain", 0.8),
    ("proprietary", "all rights reserved", 0.4),
)

#: What separates words, once A-Z are lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def keyword_of(pattern: str) -> str:
    """The longest text that every match of a pattern holds, with the spaces around it."""
    fixed = re.sub(r"\(\?:[^()]*\)\??|\[[^]]*\]\??|.\?", "\n", f" {pattern} ")
    return max(fixed.split("\n"), key=len)


def signature_rules() -> list[tuple[str, str, str, float]]:
    """All rules in order of priority: licence, keyword, pattern, proof."""
    clauses = [(name, keyword_of(clause), clause, proof) for name, clause, proof in CLAUSES]
    identifiers = [
        (name, "spdx licen", f"spdx licen[cs]e identifier {re.sub('[^a-z0-9]+', ' ', name)}(?: only| or later)?", 1.0)
        for name, *_ in LICENCES
    ]
    names = [(licence, name) for licence, *names in LICENCES for name in names]
    named = [(licence, keyword_of(name), form.format(name), proof) for at, (form, proof) in enumerate(FORMS)
             for licence, name in names if name not in ORDINARY_WORDS or at in (0, 2)]
    # An abbreviation with a version, such as GPLv3, means nothing else and needs no form.
    alone = [(licence, keyword_of(name), name, 0.6) for licence, name in names if re.search("gpl.*[0-9]", name)]
    return [*clauses, *identifiers, *named, *alone]


def marked(spaced: Column, pattern: Column) -> Column:
    """Words of a text in which those that begin and end a match carry a mark."""
    whole = F.concat(F.lit("(?<= )("), pattern, F.lit(")(?= )"))
    return F.split(F.regexp_replace(spaced, whole, F.lit("\x01$1\x02")), " ")


def matches(words: Column) -> Column:
    """First and last word of every match in the words of ``marked``; word 0 follows the leading space."""
    begins = F.filter(F.transform(words, lambda w, i: F.when(w.startswith("\x01"), i - 1)), lambda i: i.isNotNull())
    ends = F.filter(F.transform(words, lambda w, i: F.when(w.endswith("\x02"), i - 1)), lambda i: i.isNotNull())
    return F.zip_with(begins, ends, lambda begin, end: F.struct(begin.alias("first"), end.alias("last")))


def detections(spaced: Column) -> Column:
    """Labels and the best proof of the rules that match, after suppression."""
    rules = F.array(*(
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(pattern).alias("pattern"),
                 F.lit(proof).alias("proof"), F.lit(order).alias("priority"))
        for order, (label, keyword, pattern, proof) in enumerate(signature_rules())
    ))
    keywords = F.array(*map(F.lit, sorted({keyword for _, keyword, _, _ in signature_rules()})))
    present = F.filter(keywords, lambda keyword: F.contains(spaced, keyword))
    tried = let(present, lambda found: F.filter(rules, lambda rule: F.array_contains(found, rule.keyword)))
    # Sorted by first word, then longest, then priority.
    intervals = F.sort_array(F.flatten(F.transform(tried, lambda rule: F.transform(
        let(marked(spaced, rule.pattern), matches),
        lambda place: F.struct(place["first"].alias("first"), (-place["last"]).alias("end"), rule.priority.alias("priority"),
                               rule.label.alias("label"), rule.proof.alias("proof")),
    ))))
    nothing = F.struct(F.lit(-1).alias("last"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))
    return F.aggregate(intervals, nothing, lambda kept, found: F.when(
        -found.end > kept["last"],
        F.struct((-found.end).alias("last"), F.array_union(kept.labels, F.array(found.label)).alias("labels"),
                 F.greatest(kept.score, found.proof).alias("score")),
    ).otherwise(kept))


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences of every whole text.

    Returns the id column, ``n_words``, ``n_base`` (places of ``PHRASES``), ``first_word`` and
    ``last_word`` (where the first and the last of them start, counted from 0, else null),
    ``base_labels`` and ``labels`` (with those of the rules), sorted and joined by commas, and
    ``score``, the best proof (0 to 1).  A null text counts as empty.
    """
    text = F.lower(F.coalesce(F.col(text_column), F.lit("")))
    words = F.array_remove(F.split(text, SEPARATORS), "")
    phrased = reduce(or_, (F.contains(F.col("spaced"), F.lit(phrase)) for phrase in PHRASES))
    empty = F.array().cast("array<string>")

    def places(spaced: Column) -> Column:
        found = let(marked(spaced, F.lit("|".join(PHRASES))), lambda w: F.transform(
            matches(w), lambda place: F.struct(place["first"].alias("first"), F.slice(w, place["first"] + 2, F.lit(1)).alias("word"))
        ))
        return found

    label = F.create_map(*(F.lit(x) for phrase, name in PHRASES.items() for x in (phrase.split()[0], name)))
    scanned = (
        documents.select(F.col(id_column).alias("id"), words.alias("words"))
        .select("id", F.size("words").cast("long").alias("n_words"),
                F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")).alias("spaced"))
        .select("id", "n_words",
                F.when(phrased, places(F.col("spaced"))).alias("places"),
                detections(F.col("spaced")).alias("found"))
    )
    base = F.coalesce(F.array_distinct(F.transform(
        "places", lambda place: F.element_at(label, F.regexp_replace(F.get(place.word, F.lit(0)), "\x01", ""))
    )), empty)
    return scanned.select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_base"),
        F.get("places", F.lit(0))["first"].cast("long").alias("first_word"),
        F.element_at(F.when(F.size("places") > 0, F.col("places")), -1)["first"].cast("long").alias("last_word"),
        F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("found.labels", empty))), ",").alias("labels"),
        F.greatest(F.coalesce("found.score", F.lit(0.0)), F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"),
    )
