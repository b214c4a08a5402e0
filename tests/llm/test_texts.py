"""Operators that look at one text at a time, against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from operator import itemgetter

import pytest
from made_up_texts import prose

from starhouse.llm.licence_scan import PHRASES, scan_licences, signature_rules
from starhouse.llm.page_text import extract_main_text, main_text
from starhouse.llm.quality_rules import keep_good, score_quality
from starhouse.llm.subwords import load_tokenizer, tokenizer_path
from starhouse.llm.token_counts import count_tokens


def test_token_counts_are_those_of_the_tokenizer(odd_documents, no_documents):
    path = tokenizer_path("word_bpe_49k.json")
    whole = load_tokenizer(path)
    rows = count_tokens(odd_documents, path, limit=100).collect()
    texts = {row.doc_id: row.text or "" for row in odd_documents.collect()}
    assert len(rows) == len(texts)
    for row in rows:
        expected = len(whole.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(texts[row.doc_id].encode()), expected, expected > 100)
    assert count_tokens(no_documents, path).count() == 0


def repetitions(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_and_verdicts(spark, odd_documents, no_documents):
    texts = {row.doc_id: row.text or "" for row in odd_documents.collect()}
    rows = score_quality(odd_documents).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert counts == repetitions(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert score_quality(no_documents).count() == 0 == keep_good(no_documents).count()


def test_mark_up_is_far_from_prose(spark):
    good = [(i, prose(i, 200), "en") for i in range(30)]
    bad = [(100, " ".join(word + "%%%" for word in prose(50, 200).split()), "en")]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in keep_good(table).collect()) == list(range(30))


def jensen_shannon(p: list[float], q: list[float]) -> float:
    part = lambda a, b: sum(x * math.log2(2 * x / (x + y)) for x, y in zip(a, b) if x)
    return math.sqrt(max(0.0, (part(p, q) + part(q, p)) / 2))


def test_distances_are_those_of_the_histograms(spark):
    """The word distance of one text, from counts made here."""
    texts = [prose(i, 150) for i in range(12)]
    table = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)], "doc_id long, text string, lang string")
    words = [text.split() for text in texts]
    common = [word for word, _ in sorted(Counter(sum(words, [])).items(), key=lambda pair: (-pair[1], pair[0]))[:16]]
    shares = [[own.count(word) / len(own) for word in common] for own in words]
    shares = [own + [1 - sum(own)] for own in shares]
    usual = [sum(column) / len(column) for column in zip(*shares)]
    for row in score_quality(table).collect():
        assert row.word_distance == pytest.approx(jensen_shannon(shares[row.doc_id], usual), abs=1e-9)


def test_rare_languages_are_compared_with_themselves(spark):
    """Made-up word lists stand for texts in two scripts."""
    draw = random.Random(4)
    russian = ["и", "в", "не", "на", *("".join(draw.choices("абвгдежзиклмнопрст", k=6)) for _ in range(200))]
    chinese = ["的", "是", "了", *("".join(draw.choices("中文字学校人大小山水火", k=2)) for _ in range(200))]
    rows = [(i, " ".join(draw.choices(russian, k=220)).capitalize(), "ru") for i in range(200)]
    rows += [(1000 + i, " ".join(draw.choices(chinese, k=220)), "zh") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert keep_good(table).where("lang = 'zh'").count() == 10


def test_licence_phrases_and_rules(spark, odd_documents, no_documents):
    texts = [
        "Use the MIT License; or the mit-license. Apache license", "permit licensee mit  licenses", "license", None,
        "under the GNU Lesser General Public License", "Licensed under the Apache License, Version 2.0.",
        "General Public License " * 50, "SPDX-License-Identifier: MPL 2.0",
    ]
    found = {row.doc_id: row for row in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[a-z0-9]+", (text or "").lower())
        places = sorted(
            (at, label) for phrase, label in PHRASES.items() for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.split()
        )
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert 0 <= row.score <= 1 and set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
    assert found[4].labels == "gpl,lgpl"  # the GPL's own rules are inside the longer match
    assert found[5].labels == "apache,apache-2.0" and found[7].labels == "mpl-2.0"
    assert scan_licences(odd_documents).count() == odd_documents.count() and scan_licences(no_documents).count() == 0


def wording(pattern: str, choose) -> str:
    """A text that a rule's pattern matches; ``choose`` picks one of the choices at each place."""
    while part := re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\]|(.)\?", pattern):
        group, optional, letters, letter = part.groups()
        if letters:
            choices = "1234" if letters == "1-4" else letters
        else:
            choices = [*(group.split("|") if group else [letter]), *([""] if optional or letter else [])]
        pattern = pattern[: part.start()] + choose(choices) + pattern[part.end() :]
    return pattern


def test_every_licence_rule_finds_a_text_of_its_own_words(spark):
    texts, draw = [], random.Random(5)
    for licence, keyword, pattern, _ in signature_rules():
        found = [wording(pattern, choose) for choose in (itemgetter(0), itemgetter(-1), *[draw.choice] * 20)]
        assert all(re.fullmatch(pattern, text) and keyword in f" {text} " for text in found)
        texts += [(licence, text) for text in found[:2]]
    table = spark.createDataFrame([(f"{i} {licence}", text) for i, (licence, text) in enumerate(texts)], "doc_id string, text string")
    missed = [(row.doc_id, texts[int(row.doc_id.split()[0])][1], row.labels) for row in scan_licences(table).collect()
              if row.doc_id.split()[1] not in row.labels.split(",")]
    assert not missed


def test_licences_in_prose(spark):
    expected = {
        "This library is distributed under Apache 2.0": "apache-2.0", "governed by the Open Database License": "odbl-1.0",
        "Expat license": "mit", "Common Development and Distribution License": "cddl-1.0", "The tool is GPLv3.": "gpl-3.0",
        "It is GPL v3 software": "gpl-3.0", "parts are LGPL-2.1": "lgpl-2.1", "permits no limit": "",
        "unter der Apache License mit Ausnahmen": "apache", "subject to MIT review": "", "subject to the MIT license": "mit",
        "License: MIT\nAuthor: A": "mit", "license = MIT, version = 2": "mit",
    }
    rows = scan_licences(spark.createDataFrame([(text, text) for text in expected], "doc_id string, text string")).collect()
    assert {row.doc_id: row.labels for row in rows} == expected


#: A page made up for the test.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><script>var a = "</p><p>no";</script>
<%s><h1>A &amp; B</h1><p>First <b>bold</b>
  part.<br>More</p><p>Short.</p><div class="ad">Buy</div><form><input value=x>Name</form><p>%s</p>
<section class="comments"><p>Reader says</p></section></%s><aside>Side</aside><footer>&copy; 2020</footer>"""


@pytest.mark.parametrize("element", ["article", "main", "div"])
def test_main_text_of_a_page(element):
    body = "Long text of the story. " * 20
    assert main_text(PAGE % (element, body, element)) == f"A & B\nFirst bold part. More\nShort.\n{body.strip()}"


LONG = "A long paragraph of the story goes on and on here. " * 6


@pytest.mark.parametrize("page, expected", [
    # An unmarked list of links inside the article, and a short linked paragraph that belongs to it.
    (f"<main><p>{LONG}</p><p><a href=/s>See more</a></p><p>{LONG}</p><ul>" + "<li><a href=/x>Other page</a></li>" * 6 + "</ul></main>",
     [LONG, "See more", LONG]),
    # Teasers of other articles beside the real one.
    (f"<main><article><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></article>"
     + "<article><h2><a href=/t>Teaser</a></h2><p>Read this too.</p></article>" * 3 + "</main>", ["Title", LONG, LONG]),
    # Names that only look like menus or notices.
    (f"<article><section id='related-work'><h2>Related work</h2><p>{LONG}</p></section><p class='search-methods notice-board'>{LONG}</p>"
     f"<div class='related-posts'>Other</div><div id='comment-list-2'>{LONG}</div></article>", ["Related work", LONG, LONG]),
    # A heading and an introduction outside the element that holds most of the text.
    (f"<div><ul>" + "<li><a href=/x>Menu</a></li>" * 8 + f"</ul></div><h1>Title</h1><p>{LONG}</p><div>" + f"<p>{LONG}</p>" * 12 + "</div>",
     ["Title"] + [LONG] * 13),
])
def test_ratios_choose_the_article(page, expected):
    """Pages made up for the test."""
    assert main_text(f"<html><body>{page}</body></html>").split("\n") == [line.strip() for line in expected]


def test_very_long_pages_and_other_columns(spark):
    page = "<article>" + f"<p>{LONG}</p>" * 5_000 + "</article>"
    rows = extract_main_text(spark.createDataFrame([(1, "u", page, "mine")], "page_id long, url string, html string, text string")).collect()
    assert rows[0].text == "\n".join([LONG.strip()] * 5_000)


def test_pages_without_text_or_end(spark):
    pages = [(1, "u", None), (2, None, ""), (3, "u", "<nav>menu<article><p>kept"), (4, "u", "<p>a<!-- b"), (4, "u", "<p>a<!-- b")]
    rows = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [(row.page_id, row.text, row.n_chars) for row in rows[:3]] == [(1, "", 0), (2, "", 0), (3, "kept", 4)]
    assert len(rows) == 5
