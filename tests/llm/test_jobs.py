"""The jobs over whole tables return the digests that plain Python gives; the tables are made up for the test."""

from __future__ import annotations

import base64
import os
import struct
import tempfile
import zlib
from hashlib import sha256

import pytest
import tiktoken

from storepulse.llm import jobs
from tests.llm.test_operators import ODD, plain_hits, prose

DOCS = [d for d in ODD[:9]] + [(i, prose(i, 30) + (" %%% $$$" * 9 if i % 2 else "")) for i in range(100, 160)] + [
    (200, "x " + prose(1, 30)), (201, "Short, only " + prose(3, 12) + " end"), (None, prose(3, 12))]
ITEMS = [("b10", prose(1, 30)), ("b9", prose(3, 12)), ("c", "short only"), ("d", None)]


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="tables-")
    spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None) for i, t in DOCS], "doc_id long, text string, lang string") \
        .write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, i % 2) for i, _ in DOCS[9:69]], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_benchmark_overlap(spark, folder):
    found = {r.doc_id: tuple(r)[1:] for r in jobs.benchmark_overlap(spark, folder).collect()}
    for doc_id, text in DOCS:
        n, hit, owners = plain_hits(text, ITEMS, 10)
        assert found[doc_id] == (n, len(hit), len(owners), sha256(",".join(owners).encode()).hexdigest(), bool(hit))
    assert found[201][2] == 2 and found[200][4]


def test_token_digests(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    plain = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in jobs.token_digests(spark, folder).collect()}
    for doc_id, text in DOCS:
        ids, r = plain.encode_ordinary(text or ""), found[doc_id]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), sha256((text or "").encode()).hexdigest())


@pytest.mark.parametrize("job, folds, fold", [(jobs.quality_scores, 3, 1), (jobs.toxicity_scores, 5, 0), (jobs.document_languages, 5, 0)])
def test_held_out_documents(spark, folder, job, folds, fold):
    rows = job(spark, folder).collect()
    assert len(rows) == len(DOCS)
    for r in rows:
        if r.doc_id is not None:
            assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold)
        assert 0 <= r.score <= 1 and ("predicted" not in r or r.predicted == int(r.score >= 0.5))
