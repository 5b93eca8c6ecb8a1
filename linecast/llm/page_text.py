"""Main text of web pages from text-to-tag ratios.

A streaming parser cuts a page into blocks (paragraphs, headings, list items,
table rows) and counts the text and the tags of each.  Prose has much text per
tag, menus and link lists have little.  The ratios are smoothed with a Gaussian
along the page, so a short line between paragraphs counts with them, and split
into a low and a high cluster.  The content region is the smallest element that
holds nearly all text of the high cluster; where a page marks its articles, it
is those that hold any.  Elements that say what they are (navigation, footers,
forms, adverts, comments) never belong to it.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecast.llm.common import add_columns, read_table

#: Spread of the smoothing in blocks, and the share of prose that the region must hold.
SIGMA, HELD = 1.0, 0.9
#: A block with more than this share of its text in links is a menu line, unless the page marks its article.
LINKED = 0.8

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that start and end a block; cells of a table row share one.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot
    thead tr ul""".split())
#: Elements whose nesting is followed: regions are made of these.
CONTAINERS = (BLOCKS - frozenset("p hr li dt dd tr h1 h2 h3 h4 h5 h6 body html".split())) | frozenset(["td", "th"])
#: Elements that readers do not see as text.
UNSEEN = frozenset("""script style title template noscript iframe object svg math canvas audio video select datalist
    button textarea""".split())
BOILERPLATE = frozenset("nav aside footer form menu dialog".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
#: Class names and ids of page furniture: the word alone, or first or last in a longer name.
FURNITURE = """ad ads adslot adsense advert adverts advertisement advertising sponsor sponsored promo banner nav navbar
    navigation menu submenu breadcrumb breadcrumbs footer masthead topbar sidebar related recommended share sharing social
    newsletter subscribe subscription signup login search cookie cookies consent gdpr notice notices notification alert
    popup modal paywall comment comments commentlist respond responses replies disqus pagination pager copyright
    disclaimer""".split()
_FURNITURE = re.compile(r"(?:(?!no-|has-|with-|without-)[a-z0-9]+[-_]+)*(?:%s)(?:[-_]+(?:[a-z]+|[0-9]+))?" % "|".join(FURNITURE))
_UNSEEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    if tag in BOILERPLATE or (tag == "header" and not in_article):
        return True
    for name, value in attrs:
        value = value or ""
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value.lower() in ROLES):
            return True
        if name == "style" and _UNSEEN_STYLE.search(value):
            return True
        if name in ("class", "id") and tag not in ("main", "body", "html"):
            if any(_FURNITURE.fullmatch(word) for word in value.lower().split()):
                return True
    return False


@dataclass(frozen=True)
class _Element:
    number: int  # position among the followed elements; those inside it have greater ones
    furniture: bool
    article: int  # the innermost marked article around or at this element; 0: none


@dataclass(frozen=True)
class _Block:
    text: str
    tags: int
    linked: int  # characters inside links
    where: _Element


class _Page(HTMLParser):
    """The blocks of one page in order, and the parent of every followed element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[_Block] = []
        self.parents = [0]
        self._open = [("", _Element(0, False, 0))]
        self._counts: Counter[str] = Counter()
        self._unseen: list[str] = []
        self._text: list[str] = []
        self._tags = self._linked = 0
        self._in_link = False

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append(_Block(text, max(self._tags, 1), self._linked, self._open[-1][1]))
            self._tags = 0
        self._text.clear()
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        if tag == "body":
            self._unseen.clear()  # a title that was never closed
        if self._unseen or tag in UNSEEN:
            if tag in UNSEEN:
                self._unseen.append(tag)
            return
        if tag in BLOCKS:
            self._end_block()
            self._in_link = False
        elif tag in ("br", "td", "th"):
            self._text.append(" ")
        elif tag == "a":
            self._in_link = True
        if tag in VOID:
            return
        around = self._open[-1][1]
        marked = _is_furniture(tag, attrs, around.article > 0)
        if tag in CONTAINERS or marked:
            if marked or tag not in ("td", "th"):
                self._end_block()  # also within a line: furniture may be a span or a table cell
            number = len(self.parents)
            self.parents.append(around.number)
            # a main element is never part of a menu or header, so one around it was left open
            furniture = marked or (around.furniture and tag != "main")
            article = number if tag in ("article", "main") and not furniture else around.article
            self._open.append((tag, _Element(number, furniture, article)))
            self._counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if self._unseen:
            if tag in self._unseen:
                del self._unseen[self._unseen.index(tag):]
            return
        followed = self._counts[tag] > 0
        if tag in BLOCKS or (followed and (self._open[-1][1].furniture or tag not in ("td", "th"))):
            self._end_block()
        elif tag == "a":
            self._in_link = False
        while followed:
            closed, _ = self._open.pop()
            self._counts[closed] -= 1
            followed = closed != tag

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._text.append(data)
            if self._in_link:
                self._linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian average of each ratio with its neighbours; at the ends of the page only those that exist."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    n = len(ratios)
    total = np.convolve(ratios, kernel)[reach : reach + n]
    return total / np.convolve(np.ones(n), kernel)[reach : reach + n]


def split_point(values: np.ndarray) -> float:
    """The threshold between the low and the high cluster: midway between their means once no value changes sides."""
    low, high = float(values.min()), float(values.max())
    while True:
        middle = (low + high) / 2
        upper = values >= middle
        if upper.all() or not upper.any():
            return middle
        means = float(values[~upper].mean()), float(values[upper].mean())
        if means == (low, high):
            return middle
        low, high = means


def _prose_within(page: _Page, high: list[_Block]) -> list[int]:
    """For every followed element the characters of the given blocks inside it."""
    held = [0] * len(page.parents)
    for block in high:
        held[block.where.number] += len(block.text)
    for number in range(len(held) - 1, 0, -1):
        held[page.parents[number]] += held[number]
    return held


def main_text(html: str | None) -> str:
    """The main text of one page, one line per block; empty where there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    usable = np.array([not b.where.furniture for b in page.blocks], dtype=bool)
    marked = np.array([b.where.article > 0 for b in page.blocks], dtype=bool) & usable
    if marked.any():
        usable = marked
    if not usable.any():
        return ""
    ratios = np.log1p(smoothed(np.array([max(len(b.text) - b.linked, 0) / b.tags for b in page.blocks])))
    threshold = min(split_point(ratios), ratios[usable].max())
    held = _prose_within(page, [b for b, high in zip(page.blocks, usable & (ratios >= threshold)) if high])
    if marked.any():
        return "\n".join(b.text for b, use in zip(page.blocks, usable) if use and held[b.where.article])
    region = max(number for number, size in enumerate(held) if size >= HELD * held[0])  # they are nested: the innermost
    inside = [region == 0]
    for number, parent in enumerate(page.parents[1:], 1):
        inside.append(number == region or inside[parent])
    return "\n".join(b.text for b, use in zip(page.blocks, usable)
                     if use and inside[b.where.number] and b.linked <= LINKED * len(b.text))


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    White space within a block becomes one space and blocks are joined by a line
    break.  A null or empty page, and one without any text of its own, gives an
    empty text.  A page without tags is its own text.  Repeated rows are kept;
    input columns with the names of the new ones are replaced.
    """

    @F.pandas_udf("string")
    def text(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    found = pages.select(F.struct("*").alias("row"), text(F.col(html)).alias("found"))
    return found.select(*add_columns("row", pages.columns, {"text": F.col("found"), "n_chars": F.length("found").cast("long")}))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")
