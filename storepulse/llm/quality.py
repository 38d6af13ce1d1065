"""Score text quality by how well dictionaries of good and of bad text compress it.

Two Zstandard dictionaries are trained, on good and on bad labelled text.  A text is
cut into blocks and each block is compressed with both.  Text like the good examples
comes out smaller with the good dictionary.  The size difference, normalised by the
sum, is calibrated to a probability, together with how far the text shrinks at all,
which tells endless repetition, and its length.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from storepulse.llm.batches import text_function
from storepulse.llm.samples import fit_logistic, labelled_texts, logistic

BLOCK_BYTES = 1024
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]
    means: tuple[float, ...]


def _own_lines(rows: list[tuple[int, str]]) -> list[tuple[int, str]]:
    """Each text once, without the lines that other texts share: a notice on many pages says nothing of quality."""
    rows = list({t: (q, t) for q, t in rows}.values())
    seen = Counter(line for _, t in rows for line in set(t.split("\n")))
    return [(q, "\n".join(line for line in t.split("\n") if seen[line] == 1)) for q, t in rows]


def _dictionary(texts: list[str], size: int = 65_536) -> bytes:
    """Trained on blocks taken evenly from all of the texts; few texts serve as the dictionary themselves."""
    blocks = [b[i:i + 512] for t in texts for b in [t.encode("utf-8")] for i in range(0, len(b), max(512, len(b) // 4))]
    try:
        return zstandard.train_dictionary(min(size, sum(map(len, blocks)) // 4), blocks).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(blocks)[-size:]


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if shared:
        shared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_content_size=False, write_dict_id=False)


def _features(good: bytes, bad: bytes, text: str) -> tuple[float, float, float, float]:
    """Normalised size difference (also weighted by length), log compression ratio and log length."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    data = text.encode("utf-8")
    a = b = 0
    for start in range(0, max(1, len(data)), BLOCK_BYTES):
        block = data[start:start + BLOCK_BYTES]
        a += len(with_good.compress(block))
        b += len(with_bad.compress(block))
    length = math.log(len(data) + 20)
    difference = (b - a) / (a + b)
    return difference * 10, difference * length, math.log((a + b) / 2 / (len(data) + 20)), length


def fit(docs: DataFrame, labels: DataFrame, per_label: int = 4000) -> QualityModel:
    """Learn from ``labels`` (doc_id, label: 1 good, 0 bad) and the texts of ``docs`` (doc_id, text).

    At most ``per_label`` texts of each label are used: two thirds for the
    dictionaries, the rest for the calibration.  Without examples every text scores
    the share of good ones seen, or 0.5.
    """
    rows = [(int(q), t) for q, t in labelled_texts(docs, labels, per_label)]
    train, held = [r for i, r in enumerate(rows) if i % 3], [r for i, r in enumerate(rows) if i % 3 == 0]
    train = _own_lines(train)
    good, bad = (_dictionary([t for q, t in train if q == label]) for label in (1, 0))
    if not held:
        return QualityModel(good, bad, (0.0,) * 5, (0.0,) * 4)
    x = np.array([_features(good, bad, t) for _, t in held])
    means = x.mean(axis=0)
    weights = fit_logistic(x - means, np.array([q for q, _ in held], float))
    return QualityModel(good, bad, tuple(map(float, weights)), tuple(map(float, means)))


def score(model: QualityModel, text: Column) -> Column:
    """The probability that a text is good, from the whole text; null is an empty text."""
    def make():
        weights, means = np.array(model.weights), np.array(model.means)
        return lambda t: logistic(weights, np.array(_features(model.good, model.bad, t)) - means)

    return text_function(make, "double")(text)
