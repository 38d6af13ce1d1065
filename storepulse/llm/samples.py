"""Bounded samples of labelled texts, and the small logistic model that calibrates scores."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 50_000_000) -> list[tuple]:
    """(label, whole text) of at most ``per_label`` documents for each label, chosen by a hash of doc_id.

    Documents are taken in the order of the hash while those of a label have at most
    ``max_chars`` characters together; one that would exceed this is passed over.

    ``labels`` has (doc_id, label); rows with a null in either, and null texts, are
    left out.  Only ids are sorted and only the chosen texts reach the driver, so the
    sample costs the same memory for any size of ``docs``.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").select("doc_id", "label")
    # Thin out by the same hash first, so that no task has to sort a large label.
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    ids = (labels.join(F.broadcast(sizes), "label")
           .where(F.expr(f"pmod(xxhash64(doc_id), 1000000007) < 1000000007L * {2 * per_label + 100} / n"))
           .withColumn("place", F.expr("row_number() OVER (PARTITION BY label ORDER BY pmod(xxhash64(doc_id), 1000000007), doc_id)"))
           .where(F.col("place") <= per_label).select(F.col("doc_id").alias("id"), "label", "place"))
    texts = docs.where("text IS NOT NULL").select(F.col("doc_id").alias("id"), "text")
    chosen, room = [], {}
    for r in sorted(texts.join(F.broadcast(ids), "id").groupBy("id", "label", "place").agg(F.sum(F.length("text")).alias("n")).collect(),
                    key=lambda r: r.place):
        if r.n <= room.setdefault(r.label, max_chars):
            room[r.label] -= r.n
            chosen.append((r.id, r.label))
    if not chosen:
        return []
    chosen = docs.sparkSession.createDataFrame(chosen, ids.select("id", "label").schema)
    rows = texts.join(F.broadcast(chosen), "id").collect()
    # In an order without a pattern, since callers split the sample by position.
    return [(r.label, r.text) for r in sorted(rows, key=lambda r: (zlib.crc32(str(r.id).encode()), r.id, r.text))]


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression (the last one is the intercept), by Newton's method."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)),
                               x.T @ (labels - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(weights: np.ndarray, features) -> float:
    z = float(np.dot(weights[:-1], features) + weights[-1])
    return float(1 / (1 + np.exp(-min(max(z, -30.0), 30.0))))
