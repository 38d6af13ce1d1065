"""Score toxicity after undoing disguised spelling.

Readers see through ``1d10t``, ``i d i o t`` and ``idiiiot``; so does a noisy-channel
decoder.  Each run of equal characters of a disguised word may stand for one of several
letters, once or twice, or for nothing, and each gap of a spaced-out text may part two
words or not.  A Viterbi search finds the most likely letters and gaps under a character
model.  The restored words are then scored with terms learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame

from storepulse.llm.batches import text_function
from storepulse.llm.ngrams import count_triples
from storepulse.llm.samples import fit_logistic, labelled_texts, logistic

# Which letters a digit or sign is used for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¥": "y"}
# Log-probabilities of the channel: a sign put in between letters, a letter written twice, a lookalike.
INSERTED, DOUBLED, LOOKALIKE = -3.0, -1.0, -0.5

SPACED_OUT = re.compile(r"(?<!\S)(?:[^\s]{1,2}[ \t]){2,}[^\s]{1,2}(?!\S)")
DISGUISED = re.compile(r"[a-z][^a-z]+[a-z]|([a-z])\1|[" + re.escape("".join(LOOKALIKES)) + "]")
REPEATED = re.compile(r"(.)\1+")
PLAIN_NUMBER = re.compile(r"[\d\s.,:/%()+$€£¥-]+")
_EDGES = ".,;:?\"'()[]{}<>…»«“”‘’*#%&~_-="
_N = 28  # a space, 26 letters and any other letter
_CODE = bytes(b - 96 if 97 <= b <= 122 else 27 if b > 127 else 0 for b in bytes(range(256)).lower())


def letter_codes(text: str) -> np.ndarray:
    """A code for each triple of letters, with single spaces between words."""
    words = text.encode("utf-8").translate(_CODE).split(b"\x00")
    b = np.frombuffer(b"\x00" + b"\x00".join(filter(None, words)) + b"\x00", np.uint8).astype(np.int64)
    return (b[:-2] * _N + b[1:-1]) * _N + b[2:]


def lower(word: str) -> str:
    """Lower case, each accented letter as one character."""
    word = word.lower()
    return word if word.isascii() else unicodedata.normalize("NFC", word)


def fold(word: str) -> str:
    """Lower case without accents."""
    word = word.lower()
    return word if word.isascii() else "".join(
        c for c in unicodedata.normalize("NFKD", word) if not unicodedata.combining(c))


def squeeze(word: str) -> str:
    """A word with each run of equal characters as one."""
    return REPEATED.sub(r"\1", word)


def terms_of(word: str) -> list[str]:
    """What a restored word is looked up by: itself and its beginnings, which inflected forms share."""
    return [word + "$", *(word[:n] for n in range(4, min(len(word), 8) + 1))]


@dataclass(frozen=True)
class ToxicityModel:
    terms: dict[str, float]
    log_letters: np.ndarray  # log-probability of the third letter of each triple
    weights: tuple[float, ...]


def restore(word: str, log_letters: list[float]) -> str:
    """The most likely plain spelling of a disguised word; a space in it may part two words or not."""
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
    before = ""
    for char, run in groupby(word):
        length = len(list(run))
        if char == " ":
            options = [("", 0.0), (" ", 0.0)]
        elif char.isalpha():
            options = [(char, 0.0)] if length == 1 else [(char, DOUBLED), (char * 2, 0.0 if length == 2 else DOUBLED)]
            if char == before:  # doubled across a gap
                options.append(("", DOUBLED))
        else:
            options = [("", INSERTED)]
            for letter in LOOKALIKES.get(char, ""):
                options += [(letter, LOOKALIKE)] + [(letter * 2, LOOKALIKE)] * (length > 1)
        if char != " ":
            before = char
        coded = [(letters, letters.encode("utf-8").translate(_CODE), cost) for letters, cost in options]
        reached: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, text) in paths.items():
            for letters, codes, cost in coded:
                x, y, total = a, b, score + cost
                for z in codes:
                    total += log_letters[(x * _N + y) * _N + z]
                    x, y = y, z
                if (x, y) not in reached or total > reached[x, y][0]:
                    reached[x, y] = total, (text, letters) if letters else text
        paths = reached
    _, text = max(((score + log_letters[(a * _N + b) * _N], text) for (a, b), (score, text) in paths.items()),
                  key=lambda path: path[0])
    parts = []
    while text:
        text, letters = text
        parts.append(letters)
    return "".join(reversed(parts))


class Reader:
    """Finds the weight of the worst term in each word; remembers words it has seen."""

    def __init__(self, terms: dict[str, float], log_letters: np.ndarray, remembered: int = 300_000):
        self.terms, self.log_letters, self.remembered = terms, log_letters.tolist(), remembered
        # A word can only hold a term if it begins like one; repeated letters aside, so does its restored spelling.
        self.starts = {start[:4] for t in terms for start in (t, t.rstrip("$"))}
        self.squeezed = {squeeze(start) for start in self.starts}
        self.weights: dict[str, float] = {}
        self.runs: dict[str, list[str]] = {}

    def spellings(self, word: str) -> set[str]:
        """A word in lower case as it is written and as it is meant.

        Accents may be part of the spelling or a disguise, so the word is read with and without them.
        """
        found = set()
        for form in {lower(word).strip(_EDGES), fold(word).strip(_EDGES)}:
            bare = form.rstrip("!")
            found.add(bare)
            if not DISGUISED.search(bare) or PLAIN_NUMBER.fullmatch(bare):
                continue
            if bare.isalpha():
                plain = squeeze(bare)  # its restored spelling only differs in how often letters repeat
                if not any(plain[:n] in self.squeezed for n in range(1, 5)):
                    continue
            found.add(restore(bare if bare.isalpha() else form, self.log_letters))
        return found

    def spaced_out(self, run: str) -> list[str]:
        """The words of a text whose letters are set apart."""
        found = self.runs.get(run)
        if found is None:
            if len(self.runs) >= self.remembered:
                self.runs.clear()
            plain = " ".join(lower(run).split())
            found = [] if PLAIN_NUMBER.fullmatch(plain) else restore(plain, self.log_letters).split()
            self.runs[run] = found
        return found

    def weight(self, word: str) -> float:
        found = self.weights.get(word)
        if found is None:
            if len(self.weights) >= self.remembered:
                self.weights.clear()
            found = max((self.terms.get(t, 0.0) for w in self.spellings(word) if w[:4] in self.starts for t in terms_of(w)),
                        default=0.0)
            self.weights[word] = found
        return found

    def features(self, text: str) -> tuple[float, float, float]:
        """Weight of the worst term, number of different toxic words, and their share."""
        words = set(text.split())
        for match in SPACED_OUT.finditer(text):
            words.update(self.spaced_out(match[0]))
        hits, known = [], self.weights
        for word in words:
            weight = known.get(word)
            if weight is None:
                weight = self.weight(word)
            if weight > 0:
                hits.append(weight)
        return max(hits, default=0.0), math.log1p(len(hits)), math.sqrt(len(hits) / (len(words) + 1))


def _toxic_terms(rows: list[tuple[int, str]]) -> dict[str, float]:
    """Terms that toxic texts have too often for chance, with their log-odds.

    A term counts once for each text, and lines that several texts share do not
    count.  The limit takes into account how many terms are tried.
    """
    rows = list({t: (y, t) for y, t in rows}.values())
    lines = Counter(line for _, t in rows for line in set(t.split("\n")))
    seen: tuple[Counter, Counter] = (Counter(), Counter())
    for label, text in rows:
        words = {lower(w).strip(_EDGES + "!") for line in text.split("\n") if lines[line] == 1 for w in line.split()}
        seen[label].update({t for w in words if w.isalpha() for t in terms_of(w)})
    n_toxic = sum(y for y, _ in rows)
    n_clean = len(rows) - n_toxic
    if not n_toxic or not n_clean:
        return {}
    share, tried, out = n_toxic / len(rows), len(seen[1]), {}
    for term, toxic in seen[1].items():
        clean = seen[0][term]
        # Chance that at least this many of the texts with the term are toxic, bounded from above.
        rate = toxic / (toxic + clean)
        if rate <= share:
            continue
        log_chance = -(toxic * math.log(rate / share)
                       + (clean * math.log((1 - rate) / (1 - share)) if clean else 0.0))
        odds = math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))
        if log_chance < math.log(0.01 / tried) and odds > 2:
            out[term] = odds
    # A short beginning says nothing of other words if one much longer term accounts for it (path, pathetic).
    for term in list(out):
        word = term.rstrip("$")
        for n in range(4, len(word)):
            if n < 0.7 * len(word) and seen[1][term] >= 0.9 * seen[1][word[:n]]:
                out.pop(word[:n], None)
    return out


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, label: 1 toxic, 0 not) and the texts of ``docs`` (doc_id, text).

    At most ``per_label`` texts of each label give the terms and the calibration.
    The character model counts the letters of all of ``docs``; half of its weight
    goes to the toxic terms, since those are what people disguise.
    """
    rows = [(int(y), t) for y, t in labelled_texts(docs, labels, per_label)]
    terms = _toxic_terms([r for i, r in enumerate(rows) if i % 3])
    corpus = count_triples(docs.selectExpr("'all' AS grp", "text"), letter_codes, _N ** 3).get("all", np.zeros(_N ** 3))
    hidden = np.zeros(_N ** 3)
    for term in terms:
        np.add.at(hidden, letter_codes(term.rstrip("$"))[:None if term.endswith("$") else -1], 1)
    shares = []
    for counts in (corpus, hidden):
        grid = counts.reshape(_N * _N, _N) + 0.01
        shares.append(grid / grid.sum(axis=1, keepdims=True))
    log_letters = np.log(shares[0] / 2 + shares[1] / 2).ravel()
    held = [r for i, r in enumerate(rows) if i % 3 == 0]
    if len({y for y, _ in held}) < 2:
        return ToxicityModel(terms, log_letters, (1.0, 0.0, 0.0, -3.0))
    reader = Reader(terms, log_letters)
    weights = fit_logistic(np.array([reader.features(t) for _, t in held]), np.array([y for y, _ in held], float), 0.1)
    return ToxicityModel(terms, log_letters, tuple(map(float, weights)))


def score(model: ToxicityModel, text: Column) -> Column:
    """The probability that a text is toxic, from the whole text; null is an empty text."""
    def make():
        reader, weights = Reader(model.terms, model.log_letters), np.array(model.weights)
        return lambda t: logistic(weights, reader.features(t))

    return text_function(make, "double")(text)
