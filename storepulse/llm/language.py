"""Which languages a document is written in, and in what shares.

Each language has a model of byte triples.  A document is a mixture: every word comes
from one of the languages, and expectation-maximisation estimates the shares from the
likelihoods of the words.  Languages leave the mixture while the penalised likelihood
does not suffer, so a stray word does not make a text bilingual.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from storepulse.llm.batches import map_rows
from storepulse.llm.ngrams import count_triples

N_CODES = 1 << 16
# Everything in ASCII but letters separates words; bytes of other characters belong to them.
_SPACED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
UNDETERMINED = "und"


def _bytes(text: str) -> np.ndarray:
    """Words in lower case with one space around each, as numbers."""
    words = text.lower().encode("utf-8").translate(_SPACED).split()
    return np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)


def triple_codes(text: str) -> np.ndarray:
    """A code for each byte triple of a text."""
    b = _bytes(text)
    return ((b[:-2] * 0x9E3779B1 + b[1:-1] * 0x85EBCA6B + b[2:] * 0xC2B2AE35) >> 16).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_likelihoods: np.ndarray  # one row for each triple code, one column for each language


def fit(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``docs`` (lang, text); rows with a null in either teach nothing."""
    counts = count_triples(docs.where("lang IS NOT NULL AND text IS NOT NULL").selectExpr("lang AS grp", "text"),
                           triple_codes, N_CODES)
    table = [np.log((c + smoothing) / (c.sum() + smoothing * N_CODES)) for c in counts.values()]
    return LanguageModel(tuple(counts), np.array(table, np.float32).T if table else np.zeros((N_CODES, 0), np.float32))


def _shares(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Mixture shares by expectation-maximisation until they settle, and the log-likelihood at the last step."""
    shares = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        joint = likelihoods * shares
        total = joint.sum(axis=1)
        updated = (joint / total[:, None]).mean(axis=0)
        done = np.abs(updated - shares).max() < 1e-3
        shares = updated
        if done:
            return shares, float(np.log(total).sum())


def mixture(text: str | None, model: LanguageModel, penalty: float = 2.0) -> dict[str, float]:
    """The languages of a text with their shares, largest first; empty without a letter or without languages.

    A language is dropped if that costs less log-likelihood than ``penalty`` times
    the logarithm of the number of words.
    """
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return {}
    codes = triple_codes(text)
    if not len(codes):
        return {}
    starts = np.flatnonzero(_bytes(text)[:-2] == 32)
    words = np.add.reduceat(model.log_likelihoods[codes], starts, axis=0).astype(np.float64)
    likelihoods = np.exp(np.maximum(words - words.max(axis=1, keepdims=True), -50))
    kept = np.arange(len(model.languages))
    shares, fit_now = _shares(likelihoods)
    while len(kept) > 1:
        # What is next to nothing can go at once; the rest one by one.
        small = shares < 0.5 / len(words)
        drop = small if small.any() and not small.all() else np.arange(len(kept)) == shares.argmin()
        fewer = likelihoods[:, kept[~drop]]
        shares_fewer, fit_fewer = _shares(fewer) if fewer.shape[1] > 1 else (np.ones(1), float(np.log(fewer).sum()))
        if fit_now - fit_fewer > penalty * drop.sum() * np.log(len(words) + 1):
            break
        kept, shares, fit_now = kept[~drop], shares_fewer, fit_fewer
    order = np.argsort(-shares, kind="stable")
    return {model.languages[kept[i]]: float(min(1.0, shares[i])) for i in order}


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): languages with their shares, the main one and its share.

    Texts that are null or have no letter are ``und`` with share 0.
    """
    def make():
        def row(doc_id, text):
            found = mixture(text, model)
            main = next(iter(found), UNDETERMINED)
            yield doc_id, list(found.items()), main, found.get(main, 0.0)
        return row

    return map_rows(docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text"), make,
                    "doc_id long, languages map<string,double>, main string, share double")
