"""The main text of web pages.

Parser events build a page's lines of text, one per block, while menus, forms,
scripts and other parts that never hold an article are left out by element and
by the names in class, id and role. An element that holds most of the page's
text, or its main element, is kept whatever its name. Each remaining line has a
ratio of text to tags; the ratios are smoothed with a Gaussian and split at a
threshold between two clusters. Of the outermost article and main elements, those
whose text is mostly above the threshold are parts of the article, with all their
lines; the one that holds most such text always is.
A page without such an element keeps all lines but those whose own ratio is below
the threshold and that mostly consist of links.

A page without text, and a null page, gives an empty text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never part of an article.
SKIPPED = frozenset("head script style noscript template svg math iframe object nav aside footer form button select textarea dialog menu".split())
#: Names in class, id or role that mark the same; only on elements that group blocks.
SKIPPED_NAMES = frozenset(
    "ad ads alert advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promotion related "
    "search share sharing sidebar social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Names of what readers wrote, which may be longer than the article.
READERS_NAMES = frozenset("comment comments disqus replies reply respond".split())
HEADER_NAMES = frozenset(("header",))
#: Words that are joined to these names without a change of meaning, as in "ad-container" or "site-header".
JOINED_WORDS = frozenset("area block bottom box buttons container links list main page posts section site top wrap wrapper".split())
NAMED = frozenset("div section ul ol dl table p span header details".split())
#: Elements that stand for an article where a page has them.
ARTICLES = frozenset(("article", "main"))
BLOCKS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr html "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends where the next of its kind, or a block in it, begins.
CLOSED_BY_NEXT = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr", "td": "td th", "th": "td th"}

SMOOTHING_LINES = 1.0
#: Clusters of lines whose mean ratios differ by less than this factor count as one.
LEAST_CONTRAST = 2.0
#: A line below the threshold with a larger part of its text in links is left out.
MOST_LINKS = 0.5
_NAME_WORD = re.compile("(?<![0-9a-z])[a-z]+")
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / SMOOTHING_LINES) ** 2)
_KERNEL /= _KERNEL.sum()


def _named(given: list[list[str]], names: frozenset[str]) -> bool:
    """Whether one of the given names, each a list of words, is one of ``names``."""
    return any(not names.isdisjoint(words) and all(w in names or w in SKIPPED_NAMES or w in JOINED_WORDS for w in words) for words in given)


class _Lines(HTMLParser):
    """Collects (region, text, tags, characters in links) of each line.

    Elements are numbered in order; those in ``spared`` are not skipped for their names.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[int, str, int, int]] = []
        self.articles: set[int] = set()
        self.chars = 0
        self.named: dict[int, int] = {}  # characters in each element that is skipped for its names
        self._spared = spared
        self._number = 0
        self._open: list[tuple[str, int, int, int, int]] = []  # tag, skipped, region, number if named, characters before
        self._count: dict[str, int] = {}
        self._text: list[str] = []
        self._tags = self._linked = 0
        self._link = False

    def _skipped(self) -> int:
        """0 in kept elements, 1 in those skipped for their names only, 2 in others."""
        return self._open[-1][1] if self._open else 0

    def _region(self) -> int:
        return self._open[-1][2] if self._open else 0

    def end_line(self) -> None:
        if text := " ".join("".join(self._text).split()):
            self.lines.append((self._region(), text, self._tags, self._linked))
            self._tags = self._linked = 0
        self._text.clear()

    def _close(self, tag: str) -> None:
        if self._count.get(tag):
            while True:
                name, _, _, number, before = self._open.pop()
                self._count[name] -= 1
                if number:
                    self.named[number] = self.chars - before
                if name == tag:
                    return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        self._number += 1
        if tag == "br":
            self._text.append(" ")
        if tag == "a":
            self._link = True
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
            self._link = False
            if tag == "body":
                while self._open:
                    self._close(self._open[-1][0])
            ended = {"p", *CLOSED_BY_NEXT.get(tag, "").split(), *(["span"] if self._count.get("p") else [])}
            while self._open and self._open[-1][0] in ended:
                self._close(self._open[-1][0])
        if tag in VOID or tag not in BLOCKS and tag not in SKIPPED and tag != "span":
            return
        given = dict(attrs)
        names = [_NAME_WORD.findall(n) for k in ("class", "id", "role") for n in (given.get(k) or "").lower().split()] if tag in NAMED or tag == "article" else []
        region = self._region()
        page_header = region not in self.articles and (tag == "header" or tag in NAMED and _named(names, HEADER_NAMES))
        by_name = tag in NAMED and self._number not in self._spared and _named(names, SKIPPED_NAMES)
        skipped = max(self._skipped(), int(by_name))
        if tag in SKIPPED or page_header or "hidden" in given or given.get("aria-hidden") == "true" or _named(names, READERS_NAMES):
            skipped = 2
        if tag == "main" and skipped == 1:
            skipped = 0
        if tag in ARTICLES and not skipped and region not in self.articles:
            region = len(self.articles) + 1
            self.articles.add(region)
        self._open.append((tag, skipped, region, self._number * by_name, self.chars))
        self._count[tag] = self._count.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in SKIPPED:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag == "a":
            self._link = False
        if tag in BLOCKS or tag in SKIPPED:
            self.end_line()
        if tag in BLOCKS or tag in SKIPPED or tag == "span":
            self._close(tag)

    def finish(self) -> None:
        self.close()
        self.end_line()
        while self._open:
            self._close(self._open[-1][0])

    def handle_data(self, data: str) -> None:
        if self._skipped() < 2:
            self.chars += len(data.strip())
        if not self._skipped():
            self._text.append(data)
            if self._link:
                self._linked += len(data)


def threshold(ratios: np.ndarray) -> float:
    """The value halfway between the means of the two clusters that it separates."""
    cut = float(ratios.mean())
    for _ in range(50):
        high = ratios > cut
        if high.all() or not high.any():
            break
        moved = float(ratios[high].mean() + ratios[~high].mean()) / 2
        if abs(moved - cut) < 1e-9:
            break
        cut = moved
    return cut


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """``ratios`` of neighbouring lines under a Gaussian."""
    return np.convolve(np.pad(ratios, 3, mode="edge"), _KERNEL, mode="valid")


def content_regions(lines: list[tuple[int, str, int, int]], ratios: np.ndarray, articles: set[int]) -> set[int]:
    """The ``articles`` whose text is mostly in dense lines, and the one with most text in such lines.

    Ratios are smoothed inside each region, so that a short one does not gain from its neighbours.
    """
    borders = np.flatnonzero(np.diff([line[0] for line in lines])) + 1
    smooth = np.concatenate([smoothed(part) for part in np.split(ratios, borders)])
    dense = smooth >= threshold(smooth)
    if not dense.all() and smooth[dense].mean() < LEAST_CONTRAST * smooth[~dense].mean():
        dense[:] = True
    chars, held = dict.fromkeys(articles, 0), dict.fromkeys(articles, 0)
    for (region, text, _, _), high in zip(lines, dense):
        if region in articles:
            chars[region] += len(text)
            held[region] += int(high) * len(text)
    best = max(articles, key=lambda region: (held[region], chars[region], -region))
    return {region for region in articles if region == best or 2 * held[region] > chars[region]}


def main_text(html: str | None) -> str:
    """The text of a page's article, its blocks joined by one space."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.finish()
    spared = frozenset(number for number, chars in page.named.items() if 2 * chars > page.chars)
    if spared and not page.articles:
        page = _Lines(spared)
        page.feed(html)
        page.finish()
    lines = page.lines
    if not lines:
        return ""
    ratios = np.array([len(text) / (1 + tags) for _, text, tags, _ in lines])
    if page.articles:
        parts = content_regions(lines, ratios, page.articles)
        return " ".join(text for region, text, _, _ in lines if region in parts)
    cut = threshold(smoothed(ratios))
    return " ".join(text for (_, text, _, linked), ratio in zip(lines, ratios) if ratio >= cut or linked <= MOST_LINKS * len(text))


def page_text(html: Column) -> Column:
    """The main text of ``html``, never null."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text)

    return extract(html)
