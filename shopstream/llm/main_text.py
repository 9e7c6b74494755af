"""Main text of web pages by maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Words score by the kind of element they
stand in, tags score negative, and one linear scan finds the contiguous region with the
greatest sum.  The weights come from pages that mark their article: how much more often
words of a kind of element are inside it than outside, and the cost of a tag that gives
the marked text back best.  Menus, adverts and the like inside the region are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.samples import least_hashed

TRAINING_PAGES = 400
TRAINING_CHARS = 50_000
TAG_COSTS = (0.5, 0.25, 0.1, 0.02)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr br".split())
ARTICLE = frozenset("article main".split())
#: Elements and roles that never hold the article's text, and words of classes and ids that seldom do.
OTHER_TAGS = frozenset("head title script style noscript template nav aside footer form button select option textarea iframe object svg canvas dialog".split())
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer disqus footer gdpr login menu modal "
    "nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply search share sharing sidebar "
    "signup skip social sponsor sponsored subscribe toolbar widget".split())
#: These are site furniture only outside the article.
HEADER_NAMES = frozenset("header masthead topbar".split())
#: A class or id names site furniture if it has no other words than those above and these.
FILLER_NAMES = frozenset(
    "area bar block body bottom box buttons button container field fixed form group icons inner item items left links list message outer overlay panel popup posts primary right secondary section "
    "site slot small top unit wrap wrapper x".split())
#: Their classes describe the page or the article, not furniture.
WHOLE = frozenset("html body article main".split())
_NAME = re.compile(r"[a-z]+")
_ZEROS, _TOO_HIGH = re.compile(r"&#0+(?=[0-9])"), re.compile(r"&#[0-9]{8,};?")


def _furniture(names: str, kinds: frozenset[str]) -> bool:
    """Whether a class or id, taken whole, is one of ``kinds``: "cookie-notice" is, "no-sidebar" is not."""
    words = [set(_NAME.findall(x)) for x in names.split()]
    return any(x & kinds and x <= kinds | FILLER_NAMES for x in words)


@dataclass
class Element:
    """``never``: by its tag or role it is outside the article.  ``named``: it is called like furniture.  ``other``: it counts as outside."""

    tag: str
    kind: str
    article: bool = False
    never: bool = False
    named: bool = False
    parent: Element | None = None
    marked: bool = False
    words: int = 0
    other: bool = False


@dataclass
class Part:
    """Text between two tags, or a tag if ``kind`` is empty."""

    kind: str = ""
    block: int = 0
    text: str = ""
    words: int = 0
    article: bool = False
    other: bool = False


@dataclass
class Weights:
    words: dict[str, float] = field(default_factory=dict)
    tag_cost: float = 0.1


class _Reader(HTMLParser):
    """Splits a page into parts; markup that is never closed, or closed twice, is no error."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts: list[Part] = []
        self.elements = [Element("", "body")]
        self.open = self.elements[:]
        self.places: list[Element | None] = []
        self.block = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tag(tag)
        if tag in VOID:
            return
        if tag not in INLINE and self.open[-1].tag == "p":
            self.open.pop()  # a paragraph ends where the next block begins
        parent, values = self.open[-1], dict(attrs)
        called = f"{values.get('class') or ''} {values.get('id') or ''}".lower()
        marked = tag in ARTICLE or values.get("role") == "main" or values.get("itemprop") == "articleBody"
        article = parent.article or marked
        never = tag in OTHER_TAGS or (tag == "header" and not article) or values.get("role") in OTHER_ROLES or "hidden" in values
        named = tag not in WHOLE and not marked and _furniture(called, OTHER_NAMES if article else OTHER_NAMES | HEADER_NAMES)
        kind = parent.kind if tag in INLINE else ".".join([tag, *sorted(set(_NAME.findall(called)))])
        never = never or (parent.never and (parent.article or not article))
        self.open.append(Element(tag, kind, article, never, named, parent, marked))
        self.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        self._tag(tag)
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if tag in INLINE and self.open[i].tag not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        words = len(data.split())
        at.words += 0 if at.never else words
        self._add(Part(at.kind, self.block, data, words, at.article), at)

    def _tag(self, tag: str) -> None:
        if tag == "br":
            self._add(Part("br", self.block, " ", 0, self.open[-1].article), self.open[-1])
        else:
            self.block += tag not in INLINE
            self._add(Part(), None)

    def _add(self, part: Part, at: Element | None) -> None:
        self.parts.append(part)
        self.places.append(at)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Odd declarations such as ``<![if x]>`` are comments, as in browsers."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Tell what is outside the article, once it is known how the page's words are spread."""
        if self.rawdata.startswith("<!"):
            self.rawdata = ""  # a comment that is never closed reaches to the end
        super().close()
        page, *inner = self.elements
        for e in reversed(inner):
            e.parent.words += e.words
            e.parent.marked |= e.marked
        for e in inner:
            # What holds most of the words is no furniture, unless the article is marked elsewhere.
            most = 2 * e.words > page.words and (e.marked or e.article or not page.marked)
            # An advert that was never closed does not swallow the article after it.
            e.other = e.never or (e.named and not most) or (e.parent.other and (e.parent.article or not e.article))
        for part, at in zip(self.parts, self.places, strict=True):
            part.other = at is not None and at.other


def page_parts(html: str) -> list[Part]:
    reader = _Reader()
    # Numbers beyond all characters stand for an unknown one.
    reader.feed(_TOO_HIGH.sub("\ufffd", _ZEROS.sub("&#", html)))
    reader.close()
    return reader.parts


def best_region(scores: Iterator[float]) -> tuple[int, int]:
    """Start and end of the run with the greatest sum above 0; the first, if there are several."""
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(parts: list[Part], weights: Weights) -> str:
    """The region's text: white space in a block is one space, and blocks are joined by an empty line."""
    start, end = best_region(0.0 if p.other else weights.words.get(p.kind, 1.0) * p.words if p.kind else -weights.tag_cost for p in parts)
    return _joined(p for p in parts[start:end] if not p.other)


def _joined(parts: Iterator[Part]) -> str:
    blocks: dict[int, list[str]] = {}
    for p in parts:
        if p.kind:
            blocks.setdefault(p.block, []).append(p.text)
    texts = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n\n".join(x for x in texts if x)


def fit_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> Weights:
    """Weights from at most ``most`` pages that mark their article, of at most ``TRAINING_CHARS`` characters.

    The sample is the distinct pages of least hashes.  Without such pages every word scores 1.
    """
    marked = pages.where((F.length("html") <= TRAINING_CHARS) & F.col("html").rlike(r"(?i)<article|<main|role=.main|articleBody"))
    rows = least_hashed(marked.select(F.lit("page").alias("label"), F.xxhash64("html").alias("draw"), "html"), most).collect()
    read = [page_parts(r["html"]) for r in sorted(rows, key=lambda r: r["draw"])]
    inside, outside = Counter(), Counter()
    for part in (p for parts in read for p in parts if p.kind and not p.other):
        (inside if part.article else outside)[part.kind] += part.words
    words = {k: float(np.clip(np.log((inside[k] + 1) / (outside[k] + 1)), -3, 3)) for k in inside | outside}
    wanted = [_joined(p for p in parts if p.article and not p.other) for parts in read]
    right = {c: sum(main_text(parts, Weights(words, c)) == text for parts, text in zip(read, wanted, strict=True)) for c in TAG_COSTS}
    return Weights(words, max(TAG_COSTS, key=lambda c: right[c]) if read else Weights().tag_cost)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` of the whole page and its length ``n_chars``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null or
    empty page, or one without article text, gives an empty text.  Repeated rows give
    equal results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, len(batch), 500)):
                texts = [main_text(page_parts(html or ""), weights) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
