"""The operators applied to whole tables: each job takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (bpe, centroids, collocations, decontaminate, extract, fingerprint, hashtree, hosts, language,
                            nearcopies, quality, toxicity, warc)
from storepulse.session import new_run_dir


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def archive_pages(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Archive every page as WARC, read the archives back and list their records."""
    folder = folder or new_run_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of the benchmark, and of which items."""
    found = decontaminate.find_passages(read_table(spark, tables_dir, "documents"),
                                        read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words",
        F.expr("aggregate(hits, 0L, (n, h) -> n + h.last_word - h.first_word + 1)").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.read_ranks(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document and return digests of its ids and of the decoded text."""
    return bpe.digest_documents(read_table(spark, tables_dir, "documents"), rank_file(tokenizer_dir))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in 40 shards, and its shard when one more is added."""
    return hashtree.shard_documents(read_table(spark, tables_dir, "documents"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: by the remainder of a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _with_prediction(docs: DataFrame, score: Column, folds: int, fold: int) -> DataFrame:
    return (docs.select("doc_id", _held_out(folds, fold).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels.where(~_held_out(3, 1)))
    return _with_prediction(docs, quality.score(model, F.col("text")), 3, 1)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from four fifths of the documents with a known one."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.fit(docs.where(~_held_out(5, 0)))
    return language.identify(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("main").alias("lang_pred"), F.col("share").alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(docs, labels.where(~_held_out(5, 0)))
    return _with_prediction(docs, toxicity.score(model, F.col("text")), 5, 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract.extract_pages(read_table(spark, tables_dir, "pages"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return nearcopies.link_near_copies(read_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document and how it bears an edit of a third of the text."""
    return fingerprint.fingerprint_with_edits(read_table(spark, tables_dir, "documents"))


# Which sites to take pages from: the longest rule that fits a page decides.
SITE_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
              ("allow", "com/fr/"), ("block", "com/de/")]


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to take each page, by rules and by the reputation of its host."""
    return hosts.judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES)


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most telling phrases of each language."""
    return collocations.find_collocations(read_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of the right length."""
    return centroids.cluster_vectors(read_table(spark, tables_dir, "embeddings"))
