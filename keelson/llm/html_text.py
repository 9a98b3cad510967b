"""Main text of web pages, chosen by text-to-tag ratio.

A streaming parser turns a page into lines, one for each block of text, and counts the tags
met on the way. The ratio of text to tags, smoothed along the page by a Gaussian, is high in
articles and low in menus and lists of links. Lines above a threshold mark the regions to
keep: an article, or else what stands in one element from its first such line to its last. A
region is kept whole, short paragraphs included.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from keelson.llm.words import column_function

#: Elements whose content is never main text.
SKIPPED = frozenset("button canvas head iframe noscript object script select style svg template textarea".split())
#: Elements beside the main text, unless the article stands in them.
BESIDE = frozenset("aside dialog footer nav".split())
#: Words that, alone or joined to one another, make a class, id or role of menus, adverts, notices, comments and the like.
HINTS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu "
    "modal nav navbar navigation newsletter notice popup promo related share sharing sidebar social sponsor sponsored widget".split()
)
#: Those of them that mark comments, which may well be longer than the text they are about.
COMMENTS = frozenset("comment comments disqus".split())
#: Elements inside a line of text; all others end it.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next of their kind starts.
REPEATED = frozenset("dd dt li option td th tr".split())
WORD = re.compile(r"[a-z]+")
#: Characters a tag from which a line is text for certain; longer ones don't raise the threshold for the others.
CERTAIN = 50


class Line(NamedTuple):
    """Text of a block, the tags since the line before, and where it stands.

    ``article`` is the article around it (0: none), ``part`` the innermost part of the page that
    may be left out (0: none), and ``prose`` counts the characters outside links. ``region`` is
    the number of the element around the line's own.
    """

    text: str
    tags: int
    article: int
    part: int
    prose: int
    region: int


class Part(NamedTuple):
    """An element that looks like no main text, the part around it, and whether it is left out however long it is."""

    around: int
    always: bool


class Block(NamedTuple):
    """An open element, the part and article that its text belongs to, and its number."""

    tag: str
    part: int
    article: int
    number: int


class Page(HTMLParser):
    """Collects the lines of a page as its events arrive."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.texts: list[str] = []
        self.tags = self.prose = 0
        self.linked = False
        self.skipped, self.depth = "", 0
        self.open = [Block("", 0, 0, 0)]
        self.blocks = 0
        self.parts = [Part(0, False)]
        self.articles: list[Block] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.texts.append(" ")
            elif tag not in INLINE:
                self.end_line()
            return
        if self.skipped:
            self.depth += tag == self.skipped
            return
        if tag in INLINE:
            if self.hints(tag, attrs):
                self.skipped, self.depth = tag, 1
            elif tag == "a":
                self.linked = any(name == "href" for name, _ in attrs)
            return
        self.end_line()
        if tag in SKIPPED:
            self.skipped, self.depth = tag, 1
            return
        if self.open[-1].tag == "p" or self.open[-1].tag == tag and tag in REPEATED:
            self.open.pop()
        _, part, article, _ = self.open[-1]
        hints = self.hints(tag, attrs)
        beside = tag in BESIDE or tag == "header" and not article
        if beside or hints or tag == "form":
            self.parts.append(Part(part, beside or bool(hints & COMMENTS)))
            part = len(self.parts) - 1
        elif tag in ("article", "main"):
            self.articles.append(Block(tag, part, article, self.blocks))
            article = article or len(self.articles)
        self.blocks += 1
        self.open.append(Block(tag, part, article, self.blocks))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.skipped:
            self.depth -= tag == self.skipped
            if not self.depth:
                self.skipped = ""
            return
        if tag in INLINE:
            self.linked &= tag != "a"
            return
        self.end_line()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag in ("article", "main") and tag not in ("article", "main"):
                break  # a stray end tag doesn't end the article

    def updatepos(self, i: int, j: int) -> int:
        return j  # nobody asks for line numbers, and counting them takes time

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)  # as browsers read "<![" in HTML

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.texts.append(data)
            if not self.linked:
                self.prose += len(data.strip())

    def hints(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """Words of the names that consist of hints only: "cookie-notice" does, "has-sidebar" doesn't."""
        if tag in ("html", "body", "main"):
            return set()
        known = COMMENTS if tag == "article" else HINTS
        names = [set(WORD.findall(n)) for name, value in attrs if name in ("class", "id", "role") for n in (value or "").lower().split()]
        return set().union(*(words for words in names if words <= known))

    def end_line(self) -> None:
        text = " ".join("".join(self.texts).split())
        self.texts.clear()
        if text:
            _, part, article, _ = self.open[-1]
            self.lines.append(Line(text, self.tags, article, part, self.prose, self.open[-2:][0].number))
            self.tags = 0
        self.prose = 0

    def main_lines(self) -> list[Line]:
        """The lines without the parts that are no main text.

        A part stays if the article stands in it, that is ``main`` or the only ``article``, or if
        it holds most of the page's text; links don't count for that, nor do comments.
        """
        prose = [0] * len(self.parts)
        for line in self.lines:
            prose[line.part] += line.prose
        for i in range(len(self.parts) - 1, 0, -1):
            if not self.parts[i].always:
                prose[self.parts[i].around] += prose[i]
        stays = [not i or not part.always and 2 * prose[i] > prose[0] for i, part in enumerate(self.parts)]
        mains = [block for block in self.articles if block.tag == "main"]
        single = [block for block in self.articles if block.tag == "article" and (block.article or not mains)]
        for block in mains + single * (len(single) == 1):
            i = block.part
            while i:
                stays[i], i = True, self.parts[i].around
        for i, part in enumerate(self.parts):
            stays[i] &= stays[part.around]
        kept, tags = [], 0
        for line in self.lines:
            tags += line.tags
            if stays[line.part]:
                kept.append(line._replace(tags=tags))
                tags = 0
        return kept


def smoothed(ratios: np.ndarray, width: float) -> np.ndarray:
    """Gaussian mean of each ratio and its neighbours."""
    reach = min(int(3 * width) + 1, len(ratios))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / width) ** 2)
    total = np.convolve(ratios, kernel)[reach:-reach]
    return total / np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]


def main_text(html: str | None, width: float = 1.0, share: float = 0.5) -> str:
    """Main text of a page, its blocks in order, one a line; empty for null and for pages without text.

    Lines count as content whose smoothed ratio is above ``share`` of the page's deviation, for
    which ratios above ``CERTAIN`` count as that. Of pages that mark articles, the articles with
    such lines are kept whole; of others, all from the first to the last such line of each
    element. If nothing stands out, everything that isn't skipped is kept.
    """
    page = Page()
    page.feed(html or "")
    page.close()
    page.end_line()
    lines = page.main_lines()
    if not lines:
        return ""
    ratios = np.array([len(line.text) / max(line.tags, 1) for line in lines])
    content = smoothed(ratios, width) >= share * smoothed(np.minimum(ratios, CERTAIN), width).std()
    articles = {line.article for line, dense in zip(lines, content) if dense and line.article}
    if articles:
        kept = [line.text for line in lines if line.article in articles]
    else:
        ends: dict[int, list[int]] = {}
        for i in np.flatnonzero(content).tolist():
            ends.setdefault(lines[i].region, [i, i])[1] = i
        change = np.zeros(len(lines) + 1, int)
        for first, last in ends.values():
            change[first] += 1
            change[last + 1] -= 1
        kept = [line.text for line, around in zip(lines, np.cumsum(change)) if around] or [line.text for line in lines]
    return "\n".join(kept)


def with_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, in place of any column of that name."""
    extract = column_function(lambda pages: pa.array([main_text(html) for html in pages.to_pylist()], pa.string()), "string")
    return pages.withColumn("text", extract("html"))
