"""Main text of web pages from flat blocks of text and a small decision tree.

A page is read as a flat series of text blocks, as its block elements part them.
Each block has its number of words, the share of them inside links, and what kind of
element it stands in; so do the blocks before and after it.  A decision tree, grown on
the labelled blocks below, tells article text from the rest.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.batches import map_rows

# Comments and declarations, elements without readable text, tags.  What is left open runs to the end of the text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|select|svg|iframe|object|head)\b[^>]*(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements and names that say where a block stands: beside the article, or in it.
BESIDE = frozenset("nav header footer aside form menu dialog button fieldset".split())
BESIDE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|copyright|disqus|footer|header|login|menu"
    r"|modal|nav\w*|newsletter|notice|pagination|popup|promo\w*|related|replies|reply|search|share|sharing|sidebar|signup"
    r"|social|sponsor\w*|subscribe|tags|toolbar|widget|navigation|contentinfo|complementary)(?:$|[\s_-])", re.I)
ARTICLE_NAME = re.compile(
    r"(?:^|[\s_-])(?:article|story|entry|post)[\s_-]?(?:body|content|text)(?:$|[\s_-])|^main(?:-?content)?$", re.I)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
PAGE_WIDE = 0.9  # share of a page's unlinked words from which on an element is the page itself
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

# Labelled blocks: words and link density of the block, of the one before and of the one after,
# whether it stands in an <article> or <main>, whether it stands beside the article, and 1 for article text.
LABELLED = """
  1 1.0   0 0.0   1 1.0  0 1  0
  1 1.0   1 1.0   1 1.0  0 1  0
  2 1.0   2 1.0   9 0.0  0 1  0
  9 0.0   1 1.0   8 0.0  0 1  0
 12 0.0   2 1.0  40 0.0  0 1  0
 60 0.0   9 0.0  70 0.0  0 1  0
 14 0.1  55 0.0   0 0.0  0 1  0
  8 0.0  80 0.0   0 0.0  0 1  0
 30 0.0  60 0.0   3 0.0  0 1  0
 35 0.0  30 0.0  40 0.0  0 1  0
 50 0.0  35 0.0   0 0.0  0 1  0
 22 0.0   8 0.0  33 0.0  0 1  0
 16 0.0  16 0.0  80 0.1  0 1  0
 45 0.1  30 0.0  25 0.0  1 1  0
 28 0.0  45 0.0  60 0.0  1 1  0
 12 0.0  12 0.0  12 0.0  1 1  0
 70 0.0   6 0.0  15 0.0  1 1  0
  5 0.0  50 0.0   4 1.0  1 1  0
  3 1.0   4 1.0   3 1.0  1 1  0
  1 0.0  40 0.0   0 0.0  1 1  0
120 0.0  90 0.0 110 0.0  0 1  1
150 0.0 120 0.0  95 0.1  0 1  1
100 0.1 110 0.0 130 0.0  0 1  1
110 0.8  90 0.7 100 0.9  0 1  0
  8 0.0   9 0.0  30 0.0  1 0  1
  3 0.0   6 0.0  60 0.0  1 0  1
  1 0.0   9 0.0   9 0.0  1 0  1
  1 0.0  90 0.0  70 0.0  1 0  1
 40 0.0   8 0.0  55 0.0  1 0  1
 70 0.1  40 0.0   2 0.0  1 0  1
200 0.0  70 0.0   9 0.0  1 0  1
  5 0.0   2 1.0   4 0.0  1 0  1
  3 0.0   3 1.0  50 0.0  1 0  1
  2 0.0   2 1.0   9 0.0  1 0  1
  1 0.0   4 1.0  30 0.1  1 0  1
 80 0.0   5 0.0   0 0.0  1 0  1
  7 0.0   7 0.0   7 0.0  1 0  1
  4 0.0   9 0.0   2 1.0  1 0  1
  1 0.0   0 0.0   1 0.0  1 0  1
  9 0.0   0 0.0   0 0.0  1 0  1
 25 0.0   4 0.0   6 0.1  1 0  1
 33 0.2   2 1.0   1 1.0  1 0  1
 12 0.4  60 0.0  50 0.0  1 0  1
  6 0.0  55 0.0  12 0.1  1 0  1
  2 1.0  60 0.0  45 0.0  1 0  1
  3 1.0   3 1.0   3 1.0  1 0  0
  2 1.0   2 1.0   4 1.0  1 0  0
  4 1.0   5 1.0   0 0.0  1 0  0
  6 0.0   2 1.0  50 0.0  0 0  1
 45 0.0   6 0.0  60 0.0  0 0  1
 60 0.1  45 0.0  30 0.0  0 0  1
 25 0.0  60 0.0  50 0.0  0 0  1
  4 0.0  60 0.0  70 0.0  0 0  1
 30 0.2  25 0.0   5 0.0  0 0  1
 40 0.0  35 0.0   1 0.0  0 0  1
 20 0.0   5 0.0   8 0.0  0 0  1
 90 0.0   0 0.0   0 0.0  0 0  1
 15 0.0  22 0.1   2 1.0  0 0  1
 12 0.0  15 0.0   3 0.0  0 0  1
  1 0.0  20 0.0   1 0.0  0 0  1
  2 0.0  35 0.0   0 0.0  0 0  1
  2 1.0   3 1.0   2 1.0  0 0  0
  5 0.9   2 1.0   6 0.9  0 0  0
  8 0.8  40 0.0   7 0.9  0 0  0
  4 0.0   2 1.0   3 1.0  0 0  0
  3 0.0   4 1.0   2 0.0  0 0  0
  5 0.0   6 0.5   0 0.0  0 0  0
 18 0.7  12 0.8  15 0.8  0 0  0
  1 1.0   0 0.0   2 1.0  0 0  0
  2 1.0   2 1.0   0 0.0  0 0  0
  3 1.0   4 1.0   0 0.0  0 0  0
  2 1.0   2 1.0  60 0.0  0 0  0
  2 1.0  60 0.0   2 1.0  0 0  0
"""


def _grow(x: np.ndarray, y: np.ndarray, depth: int):
    """A decision tree by Gini impurity: a label, or (feature, limit, tree up to it, tree above it)."""
    majority = int(2 * y.sum() >= len(y))
    if depth == 0 or y.min() == y.max():
        return majority
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[1:] + values[:-1]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.sum() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(limit)
    if best is None:
        return majority
    low = x[:, best[1]] <= best[2]
    return best[1], best[2], _grow(x[low], y[low], depth - 1), _grow(x[~low], y[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree(depth: int = 6):
    """The tree for the labelled blocks."""
    rows = np.array([line.split() for line in LABELLED.strip().splitlines()], float)
    return _grow(rows[:, :-1], rows[:, -1], depth)


def _is_article(tree, features: tuple) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if features[feature] <= limit else high
    return bool(tree)


def _place(name: str, attributes: str) -> tuple[bool, bool, bool]:
    """Whether an element holds the article, stands beside it, and only seems to by its name or as a form."""
    names = ["".join(m) for m in ATTRIBUTE.findall(attributes)] if "=" in attributes else []
    article = name in ("article", "main") or any(ARTICLE_NAME.search(n) for n in names)
    beside = name in BESIDE and name != "form" or bool(attributes) and bool(HIDDEN.search(attributes))
    named = name not in ("html", "body") and any(BESIDE_NAME.search(n) for n in names)
    return article, beside, name == "form" or named and (not article or name in ("article", "main"))


@dataclass(slots=True)
class Open:
    """An open element: what holds for blocks in it, those around it included."""
    name: str
    article: bool = False
    beside: bool = False
    seeming: int = 0  # the innermost element that only seems beside the article, as its number; 0: none


def _settled(found: list[tuple], around: list[int]) -> list[tuple[str, int, float, int, int]]:
    """Blocks with their final mark: an element around nearly all unlinked words of a page is not beside anything.

    ``around`` has, for each element that seems beside the article, the next such one around it.
    """
    held = [0.0] * len(around)
    total = 0.0
    for _, n, density, _, beside, seeming in found:
        if not beside:
            total += n * (1 - density)
            held[seeming] += n * (1 - density)
    for number in range(len(around) - 1, 0, -1):  # inner elements have larger numbers
        held[around[number]] += held[number]
    small = [False] * len(around)
    for number in range(1, len(around)):
        small[number] = small[around[number]] or held[number] < PAGE_WIDE * total
    return [(text, n, density, int(article), int(beside or small[seeming])) for text, n, density, article, beside, seeming in found]


def blocks_of(html: str) -> list[tuple[str, int, float, int, int]]:
    """Text blocks in page order: text, words, link density, in an article, beside it."""
    out: list[tuple] = []
    parts: list[str] = []
    opened, names, around = [Open("")], Counter(), [0]
    linked, link_at = 0, None

    def words(some: list[str]) -> int:
        return len(unescape("".join(some)).split())

    def end_block() -> None:
        nonlocal parts, linked, link_at
        if parts:
            if link_at is not None:
                linked += words(parts[link_at:])
                link_at = 0
            found = unescape("".join(parts)).split()
            if found:
                out.append((" ".join(found), len(found), min(1.0, linked / len(found)),
                            opened[-1].article, opened[-1].beside, opened[-1].seeming))
        parts, linked = [], 0

    at = 0
    for token in TOKEN.finditer(html):
        if token.start() > at:
            parts.append(html[at:token.start()])
        at = token.end()
        closing, name, attributes = token[2], (token[3] or "").lower(), token[4] or ""
        if token[1]:
            if token[1].lower() == "head":
                end_block()
            continue
        if not name:
            continue
        if name == "a":
            if link_at is not None:
                linked += words(parts[link_at:])
            link_at = None if closing else len(parts)
        if name not in INLINE:
            end_block()
        elif not closing and not attributes:
            continue
        if name in VOID:
            continue
        if closing:
            # A close tag ends its element and whatever was left open in it; one that opens nothing is ignored.
            while names[name] and (ended := opened.pop().name):
                names[ended] -= 1
                if ended == name:
                    break
        elif name in INLINE:
            continue
        else:
            if name in ("p", "li", "td", "tr", "option", "dt", "dd") and opened[-1].name == name:
                names[opened.pop().name] -= 1
            article, beside, seems = _place(name, attributes)
            outer, seeming = opened[-1], opened[-1].seeming
            if name in ("article", "main"):
                # One without a telling name of its own ends what the elements around it seem to be.
                seeming = seeming if seems else 0
            elif seems:
                around.append(seeming)
                seeming = len(around) - 1
            opened.append(Open(name, outer.article or article, outer.beside or beside, seeming))
            names[name] += 1
    parts.append(html[at:])
    end_block()
    return _settled(out, around)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, with an empty line between them; empty if there is none."""
    blocks = blocks_of(html or "")
    tree, none = block_tree(), ("", 0, 0.0, 0, 0)
    kept = []
    for i, (text, n, density, article, beside) in enumerate(blocks):
        before, after = blocks[i - 1] if i else none, blocks[i + 1] if i + 1 < len(blocks) else none
        if _is_article(tree, (n, density, before[1], before[2], after[1], after[2], article, beside)):
            kept.append(text)
    return "\n\n".join(kept)


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for each row of ``pages`` (page_id, url, html); a null html has no text."""
    def row(page_id, url, html):
        text = main_text(html)
        yield page_id, url, text, len(text)

    return map_rows(pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url",
                                     "cast(html as string) html"), lambda: row,
                    "page_id long, url string, text string, n_chars long")
