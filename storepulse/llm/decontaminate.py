"""Find benchmark passages in documents with one Aho-Corasick scan of the normalised text.

Text is cut into words of letters and digits, in lower case for A-Z.  A passage is a run of
``window`` consecutive words of a benchmark item, or a whole item that has fewer.  Wherever
a passage begins, it holds one of the stretches of half its length into which its item is
cut, so these are the patterns: the automaton grows with the length of the benchmark, not
with the number of its passages.  A stretch that is found is compared word by word with
its item to either side.  Hits are mapped back to character offsets of the original.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import ahocorasick
from pyspark.sql import Column, DataFrame

from storepulse.llm.batches import map_rows, text_function

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_KEPT = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_NORMAL = bytes(b if b in _KEPT else 32 for b in bytes(range(256)).lower())

HITS = "array<struct<first_word:long,last_word:long,start:long,end:long>>"


def normalised(text: str | None) -> str:
    """The words of a text with one space before, between and after them; empty without words."""
    words = (text or "").encode("utf-8").translate(_NORMAL).split()
    return f" {b' '.join(words).decode('utf-8')} " if words else ""


def words_of(plain: str) -> list[str]:
    """The words of a normalised text; no-break, ideographic and other such spaces are part of a word."""
    return plain.strip(" ").split(" ")


class Passages:
    """The passages of ``items`` (item_id, normalised text), ready to be looked for."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        known: dict[str, str] = {}  # one string for each different word
        self.items = [(item_id, [known.setdefault(w, w) for w in words_of(text)]) for item_id, text in items]
        self.window = window
        places: dict[str, list] = {}
        for number, (_, words) in enumerate(self.items):
            length = len(words) if len(words) < window else (window + 1) // 2
            for at in range(0, len(words) - length + 1, length):
                places.setdefault(f" {' '.join(words[at:at + length])} ", []).append((number, at, length))
        self.automaton = ahocorasick.Automaton()
        self.automaton.add_word("\n", [])  # never in normalised text; an automaton without patterns cannot search
        for pattern, found in places.items():
            self.automaton.add_word(pattern, found)
        self.automaton.make_automaton()

    def runs(self, plain: str):
        """(first word, last word, item_id) of each run of words that a normalised text shares with an item."""
        words, ends, seen = None, None, {}
        for end, places in self.automaton.iter(plain) if plain else ():
            if words is None:  # only for texts with a hit
                words = words_of(plain)
                ends = list(accumulate(len(w) + 1 for w in words))
            after = bisect_right(ends, end)
            for number, at, length in places:
                item_id, item = self.items[number]
                first, last, shift = after - length, after, at - after + length
                if seen.get((number, shift), 0) >= last:
                    continue  # within a run that is known
                while first and first + shift and words[first - 1] == item[first + shift - 1]:
                    first -= 1
                while last < len(words) and last + shift < len(item) and words[last] == item[last + shift]:
                    last += 1
                seen[number, shift] = last
                if last - first >= min(self.window, len(item)):
                    yield first, last - 1, item_id


@lru_cache(maxsize=2)
def _passages(items: tuple, window: int) -> Passages:
    return Passages(items, window)


def _merge(runs: list[tuple]) -> list[tuple]:
    """Unite runs of words that overlap or touch."""
    out: list[tuple] = []
    for first, last, start, end in sorted(runs):
        if out and first <= out[-1][1] + 1:
            a, b, c, d = out[-1]
            out[-1] = (a, max(b, last), c, max(d, end))
        else:
            out.append((first, last, start, end))
    return out


def _scanner(items: tuple, window: int):
    passages = _passages(items, window)

    def scan(doc_id, text):
        plain = normalised(text)
        found = list(passages.runs(plain))
        spans = [m.span() for m in WORD.finditer(text)] if found else []
        runs = _merge([(first, last, spans[first][0], spans[last][1]) for first, last, _ in found])
        yield doc_id, text, max(0, plain.count(" ") - 1), \
            [dict(zip(("first_word", "last_word", "start", "end"), r)) for r in runs], \
            sorted({item_id for *_, item_id in found if item_id is not None})

    return scan


def _normalised_items(items: DataFrame) -> tuple:
    """The items that have words.  A benchmark goes whole to every task: about 40 bytes of automaton for each character."""
    rows = items.selectExpr("cast(item_id as string) item_id", "cast(text as string) text").toLocalIterator()
    return tuple((r.item_id, plain) for r in rows if (plain := normalised(r.text)))


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Where passages of ``items`` (item_id, text) occur in ``docs`` (doc_id, text).

    Returns for each row of ``docs``: doc_id, text, n_words, hits (runs of words
    inside passages, with character offsets into the text) and item_ids (as
    strings, sorted).  Texts without words have no hits; items without words match
    nothing; passages of an item without an id are hits, but are not listed.
    """
    known = _normalised_items(items)
    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), lambda: _scanner(known, window),
                    f"doc_id long, text string, n_words long, hits {HITS}, item_ids array<string>")


def holds_passage(items: DataFrame, text: Column, window: int = 10) -> Column:
    """Whether a text holds any passage of ``items``, as ``find_passages`` finds them."""
    known = _normalised_items(items)

    def make():
        passages = _passages(known, window)
        return lambda t: any(True for _ in passages.runs(normalised(t)))

    return text_function(make, "boolean")(text)
