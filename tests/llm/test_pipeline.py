"""The corpus pipeline on the smallest tables: each stage keeps part of its predecessor's rows whole."""

from __future__ import annotations

import corpus_pipeline
from storepulse.llm.jobs import read_table
from storepulse.session import new_run_dir


def test_stages(spark, smoke_dir):
    docs = read_table(spark, smoke_dir, "documents")
    columns, folder = docs.columns, new_run_dir(spark, "test-corpus")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, smoke_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert 0 < docs.count() <= before, name
        assert docs.columns == columns or number == len(corpus_pipeline.STAGES) - 1
    assert docs.where("NOT exact").count() == 0


def test_one_of_equal_rows_stays(spark):
    docs = spark.createDataFrame([(1, "one two three", "a")] * 3 + [(2, "one two three", "b"), (4, "four", "c"), (4, "five", "c"),
                                  (None, "one two three", "a"), (None, "six", "a"), (None, "six", "a")],
                                 "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_first_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=lambda r: (r.doc_id or 9, r.text)) == [(1, "one two three", "a"), (4, "five", "c"), (4, "four", "c"), (None, "six", "a")]


def test_empty_documents(spark, smoke_dir):
    docs = read_table(spark, smoke_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, smoke_dir)
    assert docs.count() == 0
