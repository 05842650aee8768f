"""The main text of web pages, found by where in the markup text gathers.

Every block of text has a tag path, from the root of the page to the element that
holds it.  Per path, the length of its text and its punctuation are averaged over
its blocks: running text is long and punctuated, menus are neither.  Each path's
score is smoothed with that of the element around it.  The paths that are not far
below the best one show where the article is: in the article or main element that
holds most of their text, else in the smallest element that holds all of it.  All of
that element is kept, short items, cells and headings too, but not what the markup
itself calls a menu, form, advert and the like.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold main text, and those whose content is no markup.
SKIPPED = frozenset("nav footer aside form button select dialog menu head object audio video canvas".split())
_RAW = "script|style|noscript|template|textarea|title|svg|iframe"
#: Words in a class, id or role that mark an element as no part of the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice popup modal"
    " sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead share social related recommended"
    " newsletter subscribe signup login comment comments disqus replies complementary contentinfo".split()
)
#: Words that may stand beside those in one name, such as site-footer or ad-slot.
#: Names with other words, such as has-sidebar or ad-free, say something else.
BESIDE_NAMES = frozenset(
    "site page post posts article articles main primary secondary global mobile top bottom left right sticky fixed gdpr google"
    " list item items links area section box block bar slot unit container wrapper widget widgets inner buttons form thread".split()
)
_COMMENTS = frozenset("comment comments disqus replies".split())
#: Skipped elements that can wrap a page's text by way of its layout.
_WRAPPERS = frozenset("form aside header".split())
#: Elements inside a line of text, which start no new block.
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr img".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open one of the same kind.
_SELF_CLOSING = frozenset("p li dt dd tr td th option".split())

#: Running text has paths of at least this share of the best path's score.
LEAST_SHARE = 0.1

_ATTRIBUTES = r"""[^>"']*(?:"[^"]*"[^>"']*|'[^']*'[^>"']*)*"""
_TOKENS = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_RAW})\b{_ATTRIBUTES}>.*?(?:</(?:{_RAW})\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>{_ATTRIBUTES})>|</?[a-z!?][^>]*(?:>|\Z)|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[^\W_]")
_PUNCTUATION = re.compile(r"[.,;:!?。，！？、]")


def _skipped_as(tag: str, attributes: str, path: list[str]) -> str:
    """What marks an element as no part of the article: "tag", "name" or "comments";
    empty if nothing does."""
    if tag in SKIPPED or tag == "header" and not {"article", "main"} & set(path):
        return "name" if tag in _WRAPPERS else "tag"
    if "=" not in attributes or tag in ("html", "body", "article", "main"):
        return ""
    for name in " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(attributes)))).lower().split():
        words = {w for w in re.split(r"[_-]+", name) if w and not w[0].isdigit()}
        if words & SKIPPED_NAMES and words <= SKIPPED_NAMES | BESIDE_NAMES:
            return "comments" if words & _COMMENTS else "name"
    return ""


class _Element(NamedTuple):
    parent: int  # place in the list of elements, where it comes before its children
    tag: str
    path: int  # number of its tag path
    skipped: str


class _Block(NamedTuple):
    element: int
    text: str
    plain: int  # characters outside links
    only_links: bool


def _parse(page: str) -> tuple[list[_Element], list[_Block]]:
    """All elements of a page but inline ones, the page itself first, and all blocks."""
    elements, blocks = [_Element(0, "", 0, "")], []
    numbers: dict[tuple[int, str], int] = {}
    path, inside, pieces, unlinked = [], [0], [], []
    linked = in_link = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            only_links = linked > 0 and not _WORD.search(html.unescape("".join(unlinked)))
            blocks.append(_Block(inside[-1], text, max(len(text) - linked, 0), only_links))
        pieces.clear()
        unlinked.clear()
        linked = 0

    for token in _TOKENS.finditer(page):
        text = token["text"]
        if text:
            pieces.append(text)
            if in_link:
                linked += len(text)
            else:
                unlinked.append(text)
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE and not (not token["end"] and _skipped_as(tag, token["attributes"], path)) and tag not in path:
            in_link = (0 if token["end"] else 1) if tag == "a" else in_link
            continue
        close_block()
        if tag in VOID:
            continue
        if token["end"] or tag in _SELF_CLOSING and path and path[-1] == tag:
            if tag in path:
                depth = len(path) - 1 - path[::-1].index(tag)
                del path[depth:], inside[depth + 1 :]
            if token["end"]:
                continue
        number = numbers.setdefault((elements[inside[-1]].path, tag), len(numbers) + 1)
        elements.append(_Element(inside[-1], tag, number, _skipped_as(tag, token["attributes"], path)))
        path.append(tag)
        inside.append(len(elements) - 1)
    close_block()
    return elements, blocks


def _held(elements: list[_Element], blocks: list[_Block]) -> list[int]:
    """Characters outside links that each element holds, at any depth."""
    held = [0] * len(elements)
    for block in blocks:
        held[block.element] += block.plain
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i].parent] += held[i]
    return held


def _hidden(elements: list[_Element], blocks: list[_Block]) -> list[bool]:
    """Whether each element is skipped or within a skipped one.  What holds a main
    element, the largest article or most of the page's text is not skipped, whatever
    it is called; only comments can outgrow the article they belong to."""
    held = _held(elements, blocks)
    articles = [i for i, e in enumerate(elements) if e.tag == "article"]
    kept = {0}
    for i in [i for i, e in enumerate(elements) if e.tag == "main"] + sorted(articles, key=lambda i: -held[i])[:1]:
        while i not in kept:
            kept.add(i)
            i = elements[i].parent
    beside_article = len(kept) > 1
    hidden = [False] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        most = 2 * held[i] > held[0] and (e.skipped == "name" or e.skipped == "comments" and not beside_article)
        hidden[i] = hidden[e.parent] or bool(e.skipped) and i not in kept and not most
    return hidden


def _article(elements: list[_Element], blocks: list[_Block]) -> int:
    """The element that holds the article, of which ``blocks`` are the running text."""
    held = _held(elements, blocks)
    for i, e in enumerate(elements):
        if e.tag in ("article", "main") and 2 * held[i] > held[0]:
            return i
    # Elements that hold all of it lie within each other; the last is the smallest.
    return max(i for i, n in enumerate(held) if n == held[0])


def main_text(page: str | None) -> str:
    """The main text of one page; empty for null, empty and text-free pages."""
    elements, blocks = _parse(page or "")
    hidden = _hidden(elements, blocks)
    blocks = [b for b in blocks if not hidden[b.element]]
    length, marks, count = defaultdict(float), defaultdict(int), defaultdict(int)
    above = {e.path: elements[e.parent].path for e in elements}
    for block in blocks:
        path = elements[block.element].path
        length[path] += block.plain
        marks[path] += len(_PUNCTUATION.findall(block.text))
        count[path] += 1
    ratio = {p: length[p] / n * (1 + marks[p] / n) for p, n in count.items()}
    around = defaultdict(float)
    for path, value in ratio.items():
        around[above[path]] = max(around[above[path]], value)
    score = {p: (v + around[above[p]]) / 2 for p, v in ratio.items()}
    least = LEAST_SHARE * max(score.values(), default=0)
    running = [score[elements[b.element].path] >= least for b in blocks]
    article = _article(elements, [b for b, runs in zip(blocks, running) if runs])
    within = [False] * len(elements)
    for i, e in enumerate(elements):
        within[i] = i == article or within[e.parent]
    # Outside of an article or main element, a block of nothing but links is a menu's.
    marked = elements[article].tag in ("article", "main")
    return " ".join(b.text for b, runs in zip(blocks, running) if runs or within[b.element] and (marked or not b.only_links))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The pages' other columns with ``text``, the main text of their html: its
    blocks in page order joined by a space, white space within each made single
    spaces, character references decoded.  Pages without text, and null ones,
    get an empty text; broken markup is read as far as it makes sense."""
    kept = [c for c in pages.columns if c not in (html_col, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py()) for page in batch["_html"]), pa.string())
            yield pa.record_batch([*(batch[c] for c in kept), texts], [*kept, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.select(*kept).schema) + ", text string"
    return pages.select(*kept, F.col(html_col).alias("_html")).mapInArrow(extract, schema)
