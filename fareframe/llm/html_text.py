"""Extract the main text of web pages: the article without what surrounds it.

The standard library's parser streams through a page.  Its events cut the page into lines, one for
each block element, and count the tags of each line.  Menus, headers, footers, side bars, notices,
adverts, forms, scripts, styles and reader comments are known by their elements, or by words in
``class``, ``id`` and ``role``.  An article inside a part that is marked by such words, or all of a form,
is content after all when it holds more text than the rest of the page: then the part was a wrapper
around it.

Where a page has articles, they are the content.  On other pages, headers, menus and footers that lie
directly in the page divide it into regions; an advert or notice does not, and the text goes on after
it.  The text-to-tag ratio of the lines is smoothed with a Gaussian, and the regions that rise above
one standard deviation are the content.  Regions are taken whole, so that short lines stay.

Defined cases: a null or empty page, and one without text outside markup, give an empty text; elements
left open end with the element around them; unknown elements count as inline markup; an empty table
gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements that surround the content.
SURROUNDING = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object script select style svg template "
    "textarea title".split()
)
#: Words in class, id or role that mark such parts.
MARKS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice popup promo promotion "
    "related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li "
    "main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements and words of those parts that divide a page when they lie directly in it.
DIVIDING = frozenset("breadcrumb breadcrumbs comments footer header masthead menu nav navbar navigation".split())
#: Those that mark readers' comments, whose articles are never the content.
COMMENTS = frozenset("comment comments discussion disqus replies respond".split())
#: Those that an article itself can have and not be content; others, such as "social", tell its subject.
NOT_ARTICLES = COMMENTS | frozenset("ad ads advert advertisement promo promotion related sponsor sponsored".split())
#: Names that tell how a page is laid out or filed, such as "with-sidebar", and not what the element is.
ABOUT_PAGE = re.compile(r"(?:^|[-_])(?:with|without|has|no)[-_]|^(?:category|tag)-|[-_]layout$")
#: Regions around the content: in the second, articles aren't content either.
AROUND, CLOSED = 0, -1
#: Elements that hold the content too, whatever their class says.
WHOLE = frozenset(("body", "html", "main"))
#: Elements that end when another of the same kind starts.
UNNESTED = frozenset("dd dt li p td th tr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
WORDS = re.compile(r"[a-z]+")
FED = 1 << 16
#: Width of the smoothing, in lines.
SPREAD = 1.0


class LineParser(HTMLParser):
    """Collects ``lines``: text, number of tags and region.  Text around the content is left out."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[tuple[str, int, bool]] = []  # elements, the region after each, and whether it divides the page
        self.region = self.regions = 1
        self.articles: set[int] = set()
        self.wrapped: set[int] = set()  # regions that count only when they hold most of the text

    def end_line(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            self.lines.append((text, self.tags, self.region))
            self.tags = 0
        self.parts = []

    def new_region(self) -> int:
        self.regions += 1
        return self.regions

    def start_region(self, article: bool, wrapped: bool) -> None:
        self.region = self.new_region()
        if article:
            self.articles.add(self.region)
        if wrapped:
            self.wrapped.add(self.region)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        marks = frozenset() if tag in WHOLE else marks_of(attrs)
        if tag == "article":
            marks &= NOT_ARTICLES
        around = tag in SURROUNDING or bool(marks)
        if tag not in BLOCKS and not around:
            self.tags += 1
            if tag == "br":
                self.parts.append(" ")
            return
        self.end_line()
        self.tags += 1
        if tag in EMPTY:
            return
        if tag in UNNESTED and self.open and self.open[-1][0] == tag:
            self.end_element(len(self.open) - 1)
        if tag in ("article", "body", "main"):  # these don't lie in a menu or header, so that was left open
            at = next((at for at, (name, *_) in enumerate(self.open) if name in ("head", "header", "nav", "title")), None)
            if at is not None:
                self.end_element(at)
        on_page = all(name in WHOLE for name, *_ in self.open)
        self.open.append((tag, self.region, on_page and (tag in DIVIDING or not marks.isdisjoint(DIVIDING))))
        if self.region == CLOSED:
            return
        if tag == "form" and not marks:
            if self.region:
                self.start_region(self.region in self.articles, True)
        elif around:
            self.region = CLOSED if tag in SURROUNDING - {"form"} or marks & COMMENTS else AROUND
        elif tag in ("article", "main") and self.region not in self.articles:
            self.start_region(True, tag == "article" and self.region == AROUND)

    def end_element(self, at: int) -> None:
        """End the open element number ``at`` and all within it."""
        self.end_line()
        _, self.region, divides = self.open[at]
        del self.open[at:]
        if divides and self.region > 0 and self.region not in self.articles:
            self.region = self.new_region()

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self.end_element(at)
                return
        if tag in BLOCKS:
            self.end_line()

    def handle_data(self, data: str) -> None:
        if self.region > 0:
            self.parts.append(data)


def marks_of(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """The words in class, id and role which say that an element surrounds the content."""
    found = frozenset()
    for name, value in attrs:
        if value and name in ("class", "id", "role") and not MARKS.isdisjoint(WORDS.findall(value.lower())):
            own = [part for part in value.lower().split() if not ABOUT_PAGE.search(part)]
            found |= MARKS.intersection(WORDS.findall(" ".join(own)))
    return found


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """``ratios`` averaged with their neighbours by Gaussian weights."""
    reach = min(int(3 * SPREAD), len(ratios) - 1)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    return np.convolve(ratios, weights / weights.sum())[reach : reach + len(ratios)]


def main_text(html: str) -> str:
    """The main text of a page: its blocks in page order, joined by a space."""
    parser = LineParser()
    for at in range(0, len(html), FED):
        parser.feed(html[at : at + FED])
    parser.close()
    parser.end_line()
    lines = parser.lines
    wrapped = sum(len(text) for text, _, region in lines if region in parser.wrapped)
    if 2 * wrapped <= sum(len(text) for text, _, _ in lines):
        lines = [line for line in lines if line[2] not in parser.wrapped]
    if parser.articles and any(line[2] in parser.articles for line in lines):
        lines = [line for line in lines if line[2] in parser.articles]
    if not lines:
        return ""
    heights = smoothed(np.array([len(text) / max(tags, 1) for text, tags, _ in lines]))
    content = {region for (_, _, region), height in zip(lines, heights) if height >= heights.std()}
    return " ".join(text for text, _, region in lines if region in content)


def page_text(html: Column) -> Column:
    """The main text of each page in ``html``."""

    @F.pandas_udf("string")
    def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text)

    return extracted(F.coalesce(html, F.lit("")))
