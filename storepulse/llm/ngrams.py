"""Counts of character triples over a whole corpus, added up inside the tasks first."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_triples(texts: DataFrame, codes: Callable[[str], np.ndarray], n_codes: int) -> dict[str, np.ndarray]:
    """For each value of ``grp``, how often each code occurs in the texts of ``texts`` (grp, text).

    ``codes`` turns a text into numbers below ``n_codes``.  Every row is counted; a
    task sends one number for each group and code at most, so neither the shuffle of
    a task nor the result depends on the length of the texts.
    """
    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if text:
                    found = codes(text)
                    total = totals.setdefault(group, np.zeros(n_codes, np.int64))
                    if len(found) < n_codes // 8:
                        np.add.at(total, found, 1)
                    else:
                        total += np.bincount(found, minlength=n_codes)
        for group, total in totals.items():
            kept = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"grp": pa.array([group] * len(kept), pa.string()),
                                              "code": pa.array(kept.astype(np.int32)), "n": pa.array(total[kept])})

    rows = (texts.selectExpr("cast(grp as string) grp", "cast(text as string) text")
            .mapInArrow(count, "grp string, code int, n long")
            .groupBy("grp", "code").agg(F.sum("n").alias("n")).toArrow())
    out: dict[str, np.ndarray] = {}
    groups = np.array(rows.column("grp").to_pylist(), object)
    code, n = rows.column("code").to_numpy(), rows.column("n").to_numpy()
    for group in sorted(set(groups)):
        out[group] = np.zeros(n_codes)
        out[group][code[groups == group]] = n[groups == group]
    return out
