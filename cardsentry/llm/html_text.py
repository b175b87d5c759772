"""Main text of web pages by composite text density.

Every element has a density: its characters per tag, lowered by the share of
them that are links. The element whose children have the largest sum of
densities lies in the main text; the path from it up to the body then tells
how far the article reaches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NO_TEXT = frozenset("head script style template svg canvas".split())
IN_HEAD = frozenset("head title base link meta script style noscript template".split())
# Elements that seldom hold article text, and words of a class or id that say the same; _leave_out() has the last word.
LEFT_OUT = frozenset("noscript nav footer aside button select textarea iframe object dialog menu header".split())
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies consent notice notices alert popup modal newsletter "
    "subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer related share social header".split()
)
# Classes that tell what an element has, not what it is.
STATES = re.compile(r"(?<!\S)(?:(?:has|with|no)-\S+|\S+-(?:open|closed|enabled|disabled))(?!\S)")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
ARTICLE = frozenset(("article", "main"))
# A start tag of the first kind ends an open element of the second, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("body article main section div ul ol dl table blockquote td th".split())


class _Element:
    __slots__ = ("tag", "parent", "doubt", "left_out", "holds", "plain", "in_link", "chars", "link_chars", "tags", "link_tags", "density", "child_sum", "first", "last")

    def __init__(self, tag: str, parent: _Element | None, doubt: str, left_out: bool, first: int) -> None:
        self.tag, self.parent, self.doubt, self.left_out, self.first, self.last = tag, parent, doubt, left_out, first, first
        self.holds = self.plain = 0
        self.in_link = tag == "a" or bool(parent and parent.in_link)
        self.chars = self.link_chars = self.tags = self.link_tags = 0
        self.density = self.child_sum = 0.0


class _Page(HTMLParser):
    """The elements of a page and its text as pieces, each with a flag for a new block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.at = _Element("body", None, "", False, 0)
        self.elements = [self.at]
        self.pieces: list[tuple[str, _Element] | None] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.at.tag == "head" and tag not in IN_HEAD:
            self._close(self.at)  # its end tag may be missing
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self.pieces.append(None)
            self._end_implied(tag)
        if tag in VOID:
            self.pieces.append((" ", self.at))
            self.at.tags += 1
            return
        self.at = _Element(tag, self.at, self._doubt(tag, attrs), self.at.left_out or tag in NO_TEXT, len(self.pieces))
        self.elements.append(self.at)

    def _doubt(self, tag: str, attrs: list) -> str:
        """Why an element may not belong to the article: its tag, its names, or names that tell of comments; empty if nothing says so."""
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        names = set(re.split(r"[^a-z]+", STATES.sub(" ", names))) if names else set()
        if tag in HEADINGS or tag in ARTICLE:
            return "comments" if "comment" in names and tag in ARTICLE else ""
        if not COMMENT_NAMES.isdisjoint(names):
            return "comments"
        if (tag == "header" or "header" in names) and self._inside(ARTICLE):
            names.discard("header")
            tag = "div" if tag == "header" else tag
        if tag in LEFT_OUT:
            return "tag"
        return "names" if tag == "form" or not LEFT_OUT_NAMES.isdisjoint(names) else ""

    def _inside(self, tags: frozenset) -> bool:
        e = self.at
        while e and e.tag not in tags:
            e = e.parent
        return bool(e)

    def _end_implied(self, tag: str) -> None:
        ends = ENDS.get(tag, set()) | {"p"}
        e, last = self.at, None
        while e.parent and (e.tag in ends or e.tag not in CONTAINERS):
            last = e if e.tag in ends else last
            e = e.parent
        if last:
            self._close(last)

    def _close(self, element: _Element) -> None:
        while True:
            e = self.at
            e.last = len(self.pieces)
            self.at = e.parent
            if e is element:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append(None)
        e = self.at
        while e.parent and e.tag != tag:
            if tag in INLINE and e.tag not in INLINE:
                return  # a stray end tag doesn't end the block around it
            e = e.parent
        if e.parent:
            self._close(e)

    def handle_data(self, data: str) -> None:
        if not self.at.left_out:
            self.pieces.append((data, self.at))
            n = len(data) - data.count(" ")
            self.at.chars += n
            self.at.link_chars += n * self.at.in_link

    def parse_html_declaration(self, i: int) -> int:
        """As in HTML, ``<![`` starts a comment that ends at the next ``>``; the parser would refuse unknown sections."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def finish(self) -> None:
        self.close()
        while self.at.parent:
            self._close(self.at)
        self.at.last = len(self.pieces)


def _leave_out(elements: list[_Element]) -> None:
    """Leave out the doubtful elements, except those around the article.

    These hold a main element or most of the page's text outside links. If no
    article element is left then, those that hold one stay too, as do comments
    that are most of the text.
    """
    for e in reversed(elements):
        e.plain += e.chars - e.link_chars
        if e.tag in ARTICLE and not e.doubt:
            e.holds = 2 if e.tag == "main" else max(e.holds, 1)
        if e.parent and not e.left_out:
            e.parent.plain += e.plain
            e.parent.holds = max(e.parent.holds, e.holds)
    half = elements[0].plain / 2
    texts = [e for e in elements[1:] if not e.left_out]
    for least, wrappers in ((2, ("names",)), (1, ("names", "comments"))):
        for e in texts:
            e.left_out = e.parent.left_out or bool(e.doubt) and e.holds < least and not (e.doubt in wrappers and e.plain > half)
        if any(e.tag in ARTICLE and not e.left_out for e in texts):
            return


def _measure(elements: list[_Element]) -> None:
    for e in reversed(elements):  # children come after their parents
        if e.parent and not e.left_out:
            p = e.parent
            p.chars += e.chars
            p.link_chars += e.link_chars
            p.tags += e.tags + 1
            p.link_tags += e.link_tags + (e.tag == "a")
    body = elements[0]
    for e in elements:
        if e.chars and not e.left_out:
            tags, link_chars, link_tags = max(e.tags, 1), max(e.link_chars, 1), max(e.link_tags, 1)
            plain = max(e.chars - e.link_chars, 1)
            base = math.log(e.chars / plain * e.link_chars + body.link_chars / max(body.chars, 1) * e.chars + math.e)
            e.density = e.chars / tags * max(math.log(e.chars / link_chars * tags / link_tags + 1), 0.0) / max(math.log(base + 1), 0.1)
            if e.parent:
                e.parent.child_sum += e.density


def _article(elements: list[_Element]) -> _Element:
    """From the densest element up: its outermost article or main element, else as far as no parent falls below the body's density."""
    _measure(elements)
    body = elements[0]
    top = best = max((e for e in elements if not e.left_out), key=lambda e: e.child_sum)
    path = []
    while best.parent:
        path.append(best)
        best = best.parent
    marked = [e for e in path if e.tag in ARTICLE]
    if marked:
        return marked[-1]
    if not top.child_sum:
        return body
    for e in path:
        if e.density < body.density:
            break
        top = e
    return top


def main_text(html: str) -> str:
    """The article of a page, a line a block; empty when the page has no text."""
    page = _Page()
    page.feed(html)
    page.finish()
    _leave_out(page.elements)
    top = _article(page.elements)
    blocks, block = [], []
    for piece in [*page.pieces[top.first : top.last], None]:
        if piece is not None:
            if not piece[1].left_out:
                block.append(piece[0])
        elif block:
            blocks.append(" ".join("".join(block).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch["html"]]
        columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text and n_chars (its code points).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out, unless the article lies in them. Null, empty and tag-only pages have an empty
    text; text without any tag is one block. Rows are independent, so copies
    and rows without an id or url each give their own row.
    """
    columns = pages.select(pages["page_id"].cast("long").alias("page_id"), "url", "html")
    return columns.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
