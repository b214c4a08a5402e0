"""Main text of web pages from parser events and text-to-tag ratios.

A streaming parser turns a page into lines, one per block element, and counts each
line's characters and tags.  Running text has many characters per tag; menus and
link lists have few.  The ratios are smoothed with a Gaussian kernel, so that a short
paragraph between long ones counts as text, and split by a threshold.  The part of the page that
holds most of the text above the threshold is the content region; what lies below it and
consists of links is left out also inside an article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Inline elements: their tags count against a line but do not end it.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)

#: Elements that never hold the article's text.
NEVER_TEXT = frozenset(
    "head script style noscript template svg math canvas iframe object audio video select button form nav footer "
    "aside dialog textarea".split()
)

#: Elements that may hold the whole article.
ROOTS = frozenset(("article", "main"))

#: Words in class, id or role that mark menus, adverts, notices and reader comments.
SIDE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|newsletter|subscribe|"
    r"sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|comments?|commentlist|disqus|respond|replies|"
    r"related|recommended|share|sharing|social|popup|modal|overlay|widget|complementary|contentinfo|search|hidden"
)

#: Words that may stand beside them, as in "comment-list"; with others, as in "related-work", a name marks nothing.
FRAME_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container count first form frame group header icons inner item items "
    "last left link links list main outer page panel posts primary right row secondary section site slot stories thread top unit wrap "
    "wrapper".split()
)

HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

#: Standard deviation of the smoothing kernel, in lines.
SMOOTHING = 1.0

#: Share of the text above the threshold that the content region has to hold.
REGION_SHARE = 0.9

#: An article with less than this share of the longest one's text is a teaser.
TEASER_SHARE = 0.3

#: So many lines of links in a row are a list of links, and so much of their text is linked.
LINK_LINES = 3
LINKED_SHARE = 0.8

#: Characters that the parser is given at a time.
FEED = 65_536


@lru_cache(maxsize=4096)
def marks_side(name: str) -> bool:
    """Whether a class, id or role names something beside the article."""
    rest = [part for part in re.split(r"[-_]+", name) if part not in FRAME_WORDS and not part.isdigit()]
    return bool(rest) and all(map(SIDE_WORDS.fullmatch, rest))


class Line(NamedTuple):
    """A block's text, its tags, the elements around it, the characters inside links, and whether it is a heading."""

    text: str
    tags: int
    path: tuple[int, ...]
    linked: int
    heading: bool


class PageLines(HTMLParser):
    """Collects a page's lines."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[tuple[str, int, bool]] = []  # name, number, hidden
        self.count: dict[str, int] = {}
        self.path: tuple[int, ...] = ()
        self.roots: set[int] = set()
        self.articles: set[int] = set()
        self.number = 0
        self.text: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        if line := " ".join("".join(self.text).split()):
            heading = bool(self.open) and any(self.count.get(name) for name in HEADINGS)
            self.lines.append(Line(line, self.tags, self.path, self.linked, heading))
        self.text, self.tags, self.linked = [], 0, 0

    def hidden(self) -> bool:
        return bool(self.open) and self.open[-1][2]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ROOTS and not self.is_side(attrs):
            while self.hidden():  # a menu that was never closed ends where the article starts
                self.leave()
        self.tags += 1
        if tag == "br":
            self.text.append("\n")
        if tag in VOID:
            if tag == "hr":
                self.end_line()
            return
        hidden = self.hidden() or tag in NEVER_TEXT
        if tag not in INLINE:
            self.end_line()
            self.tags = 1
        if tag not in ("html", "body", *ROOTS, *HEADINGS) or tag in ROOTS and self.roots & set(self.path):
            hidden = hidden or self.is_side(attrs)
        if tag == "header" and not self.roots & set(self.path):
            hidden = True
        self.number += 1
        self.open.append((tag, self.number, hidden))
        self.count[tag] = self.count.get(tag, 0) + 1
        if tag in ROOTS and not hidden:
            self.roots.add(self.number)
            if tag == "article":
                self.articles.add(self.number)
        if tag not in INLINE and tag != "p":
            self.path += (self.number,)

    @staticmethod
    def is_side(attrs: list[tuple[str, str | None]]) -> bool:
        names = [name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()]
        return any(k == "hidden" for k, _ in attrs) or any(map(marks_side, names))

    def leave(self) -> str:
        tag, number, _ = self.open[-1]
        if tag not in INLINE:
            self.end_line()
        self.open.pop()
        self.count[tag] -= 1
        if self.path and self.path[-1] == number:
            self.path = self.path[:-1]
        return tag

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.count.get(tag):
            while self.leave() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self.hidden():
            self.text.append(data)
            if self.count.get("a"):
                self.linked += sum(map(len, data.split()))


def smoothed(ratios: np.ndarray, sigma: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing; at either end the kernel covers the lines there are."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    full = lambda values: np.convolve(values, kernel)[reach : reach + len(values)]
    return full(ratios) / full(np.ones(len(ratios)))


def text_lines(lines: list[Line]) -> np.ndarray:
    """Which lines belong to running text, by their smoothed ratios of characters to tags."""
    ratios = smoothed(np.array([len(line.text) / max(1, line.tags) for line in lines]))
    return ratios >= min(ratios.std(), ratios.max())


def is_linked(line: Line) -> bool:
    return line.linked >= LINKED_SHARE * sum(map(len, line.text.split()))


def without_link_lists(lines: list[Line], above: np.ndarray) -> list[Line]:
    """The lines without runs of links most of which the ratios tell from running text."""
    kept: list[Line] = []
    for linked, run in groupby(zip(lines, above), key=lambda pair: is_linked(pair[0]) and not pair[0].heading):
        block, text = zip(*run)
        if not linked or len(block) < LINK_LINES or 2 * sum(text) > len(text):
            kept += block
    return kept


def without_teasers(lines: list[Line], articles: set[int]) -> list[Line]:
    """The lines without articles that are short beside the longest one."""
    above, sizes = text_lines(lines), dict.fromkeys(articles, 0)
    for line, text in zip(lines, above):
        for element in articles.intersection(line.path) if text else ():
            sizes[element] += len(line.text)
    longest = max(sizes, key=sizes.get)
    around = {element for line in lines if longest in line.path for element in line.path}
    teasers = {element for element, size in sizes.items() if size < TEASER_SHARE * sizes[longest]} - around
    return [line for line in lines if not teasers.intersection(line.path)]


def content_region(lines: list[Line]) -> list[Line]:
    """The innermost element that holds most running text, with the headings and text that adjoin it."""
    above = text_lines(lines)
    sizes = np.where(above, [len(line.text) for line in lines], 0)
    mass: dict[int, int] = {}
    for line, size in zip(lines, sizes):
        for element in line.path:
            mass[element] = mass.get(element, 0) + size
    # Elements are numbered in page order, so the largest number is the innermost.
    region = max((element for element, size in mass.items() if size >= REGION_SHARE * sizes.sum()), default=None)
    inside = [at for at, line in enumerate(lines) if region is None or region in line.path]
    first, last = inside[0], inside[-1]
    belongs = lambda at: (above[at] or lines[at].heading) and not is_linked(lines[at])
    while first and belongs(first - 1):
        first -= 1
    while last + 1 < len(lines) and belongs(last + 1):
        last += 1
    return lines[first : last + 1]


def main_text(html: str) -> str:
    """The article of a page, one line per block.

    Returns an empty string for pages without text.  Elements that hold articles bound the search; in
    pages without any, the ratios alone choose the region.  Inside it only teasers of other
    articles and lists of links are dropped, no other block, however short.
    """
    page = PageLines()
    for start in range(0, len(html), FEED):
        page.feed(html[start : start + FEED])
    page.close()
    page.end_line()
    lines = page.lines
    if inside := [line for line in lines if page.roots.intersection(line.path)]:
        lines = without_teasers(inside, page.articles) if len(page.articles) > 1 else inside
    elif lines:
        lines = content_region(lines)
    return "\n".join(line.text for line in without_link_lists(lines, text_lines(lines))) if lines else ""


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Main text of every page, from its whole HTML.

    Returns the id and url columns, ``text`` and ``n_chars`` (its code points).  A null
    page has an empty text.  Rows are kept as they are and other columns are not read.
    """

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text)

    return pages.select(
        F.col(id_column), F.col(url_column), text(F.coalesce(F.col(html_column), F.lit(""))).alias("text")
    ).withColumn("n_chars", F.char_length("text").cast("long"))
