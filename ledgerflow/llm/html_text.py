"""Main text of web pages by text-to-tag ratios.

The standard library's streaming parser turns a page into blocks of text. Each
block has a ratio of text characters to tags; the ratios are smoothed with a
Gaussian, and blocks above one standard deviation form the content clusters.
The smallest element that holds every cluster is the content region, or the whole
article around it if there is one. All of its blocks are kept, short ones included. Menus, headers, footers, sidebars,
notices, adverts, forms and reader comments are recognised by their elements
and names and never become blocks.
"""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.session import ship_package

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead title tr ul".split())
NEVER_TEXT = frozenset(
    "aside audio button canvas datalist dialog footer form head iframe map menu nav noscript object script select "
    "style svg template textarea title video".split())
NEVER_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search "
                        "toolbar".split())
# Words in class and id names that mark what is not the article.
NOT_ARTICLE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer disqus footer gdpr masthead modal nav navbar navigation newsletter notice notices notification "
    "pagination paywall popup promo promoted promotion replies reply respond response responses sidebar signup sponsor "
    "sponsored subscribe subscription toolbar widget".split())
# Words that also name parts of articles; they count only for elements of links or of little text.
DOUBTFUL = frozenset("discussion menu related share sharing social".split())
LEAST_RATIO = 25  # characters per tag
LAYOUT_WORDS = frozenset("has is no with without".split())  # `no-sidebar` describes the layout, not the element
NAME_WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)
SMOOTHING /= SMOOTHING.sum()


@lru_cache(maxsize=4096)
def names_any(names: str, marks: frozenset) -> bool:
    for name in names.split():
        words = [w.lower() for w in NAME_WORDS.findall(name)]
        if words and words[0] not in LAYOUT_WORDS and not marks.isdisjoint(words):
            return True
    return False


class BlockParser(HTMLParser):
    """Collects (text, tags, element number, inside an article) per block."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, int, bool]] = []
        self.ends: list[int] = [-1]           # per element: the first element opened after it closed
        self.parents: list[int] = [0]
        self.stack: list[tuple[str, int, bool, bool]] = []  # tag, element, skipped, inside an article
        self.open: dict[str, int] = {}
        self.articles: set[int] = set()
        self.doubtful = False                 # whether the last tag's names are
        self.doubted: list[int] = []          # elements with such names
        self.in_link = False
        self.link_text = 0
        self.links: list[int] = []            # characters in links, per block
        self.parts: list[str] = []
        self.tags = 0

    def _state(self) -> tuple[int, bool, bool]:
        return self.stack[-1][1:] if self.stack else (0, False, False)

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            element, _, in_article = self._state()
            self.blocks.append((text, max(self.tags, 1), element, in_article))
            self.links.append(self.link_text)
            self.tags = 0
        self.link_text = 0
        self.parts.clear()

    def _not_article(self, tag: str, attrs: list, in_article: bool) -> bool:
        if tag in NEVER_TEXT or tag == "header" and not in_article:
            return True
        if not attrs:
            return False
        found = {k: v or "" for k, v in attrs if k in ("class", "id", "role", "hidden", "aria-hidden", "style")}
        if not found:
            return False
        if "hidden" in found or found.get("aria-hidden") == "true" or found.get("role", "").lower() in NEVER_ROLES:
            return True
        if "display:none" in found.get("style", "").replace(" ", "").lower():
            return True
        if tag in ("html", "body", "main", "article"):
            return False
        names = found.get("class", "") + " " + found.get("id", "")
        self.doubtful = names_any(names, DOUBTFUL)
        return names_any(names, NOT_ARTICLE) or self.doubtful and tag == "a"

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        self.in_link = tag == "a" or self.in_link
        if tag in BLOCKS:
            if self.open.get("p"):  # a block ends an open paragraph
                self._close("p")
            self._end_block()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            return
        element, skipped, in_article = self._state()
        begins_article = tag in ("article", "main")
        if skipped and begins_article and not self._not_article(tag, attrs, in_article) and all(
                t in ("form", "div", "section") for t, _, s, _ in self.stack if s) and self.open.get("form"):
            skipped = False  # some pages wrap everything in one form
        self.doubtful = False
        other = skipped or self._not_article(tag, attrs, in_article)
        if tag in BLOCKS or other:
            if tag in BLOCKS and not other:
                self.parents.append(element)
                self.ends.append(-1)
                element = len(self.ends) - 1
                if self.doubtful:
                    self.doubted.append(element)
                if begins_article:
                    self.articles.add(element)
            self.stack.append((tag, element, other, in_article or begins_article and not other))
            self.open[tag] = self.open.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def _close(self, tag: str) -> None:
        self._end_block()
        while self.stack:
            name, element, other, _ = self.stack.pop()
            self.open[name] -= 1
            if not other:
                self.ends[element] = len(self.ends)
            if name == tag:
                break

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        self.in_link = self.in_link and tag != "a"
        if self.open.get(tag):
            self._close(tag)
        elif tag in BLOCKS:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1][2]):
            self.parts.append(data)
            if self.in_link:
                self.link_text += len(data.strip())

    def finish(self) -> None:
        self.close()
        self._end_block()
        self.ends = [len(self.ends) if end < 0 else end for end in self.ends]
        if self.doubted and self.blocks:
            self._drop_doubted()

    def _drop_doubted(self) -> None:
        """Drops elements with doubtful names that are mostly links or have little text for their tags."""
        length, tags, element = np.array([(len(text), tags, element) for text, tags, element, _ in self.blocks]).T
        links, kept = np.array(self.links), np.ones(len(element), bool)
        for e in self.doubted:
            inside = (e <= element) & (element < self.ends[e])
            text = length[inside].sum()
            if 2 * links[inside].sum() > text or text < LEAST_RATIO * tags[inside].sum():
                kept &= ~inside
        self.blocks = [b for b, keep in zip(self.blocks, kept) if keep]


def page_text(html: str | None) -> str:
    """The article of one page, one line per block."""
    if not html:
        return ""
    parser = BlockParser()
    parser.feed(html)
    parser.finish()
    blocks = [b for b in parser.blocks if b[3]] or parser.blocks
    if not blocks:
        return ""
    ratios = np.array([len(text) / tags for text, tags, _, _ in blocks])
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), SMOOTHING, "valid")
    content = np.flatnonzero(smooth >= min(smooth.std(), smooth.max()))
    region = blocks[content[0]][2]
    for i in content[1:]:
        element = blocks[i][2]
        while not region <= element < parser.ends[region]:  # up to the element that holds both
            region = parser.parents[region]
    while blocks[0][3] and region and region not in parser.articles:
        region = parser.parents[region]
    return "\n".join(text for text, _, element, _ in blocks if region <= element < parser.ends[region])


@F.pandas_udf(T.StringType())
def main_text(html: pd.Series) -> pd.Series:
    return html.map(page_text, na_action=None)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Main text of each page: page_id, url, text, n_chars (code points).

    A null or empty page, and one without any article text, gives an empty
    text. Unclosed, misnested and cut-off markup is read as far as it goes.
    Every input row gives one output row, repeated rows included; other columns
    are ignored.
    """
    ship_package(pages.sparkSession)
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint"))
