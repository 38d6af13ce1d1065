"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage is a function of ``(spark, docs, tables_dir)``.  ``run`` writes what a stage
keeps as Parquet and hands the written table to the next one, so a lost executor never
costs more than one stage.  All stages but the last keep the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import bpe, decontaminate, nearcopies, quality, toxicity
from storepulse.llm.batches import broadcast_if_small
from storepulse.llm.jobs import rank_file, read_table
from storepulse.session import new_run_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that compress like text marked as good."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.score(quality.fit(docs, labels), F.col("text")) >= 0.5)


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without toxic language, disguised or not."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return docs.where(toxicity.score(toxicity.fit(docs, labels), F.col("text")) < 0.5)


def keep_first_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest doc_id; of its equal rows, one.

    Documents without a doc_id stay only if no document with one is a copy of theirs.
    """
    folder, columns = new_run_dir(spark, "later-copies"), docs.columns
    docs = docs.withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", nearcopies.document_number())
    (nearcopies.link_near_copies(docs).groupBy("doc_id")
     .agg(F.min("component_id").alias("component_id"), F.count(F.lit(1)).alias("n"))
     .where("doc_id <> component_id OR n > 1").write.parquet(folder))
    found = spark.read.parquet(folder)
    later = found.where("doc_id <> component_id").select("doc_id")
    kept = docs.join(broadcast_if_small(later), "doc_id", "left_anti")
    kept = nearcopies.without_repeats(kept, found.where("doc_id = component_id").select("doc_id"))
    return kept.withColumn("doc_id", F.col("_given_id")).select(columns)


def keep_unseen(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return docs.where(~decontaminate.holds_passage(read_table(spark, tables_dir, "benchmark"), F.col("text")))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    return bpe.encode_checked(docs, rank_file())


STAGES = [
    ("quality", keep_good),
    ("toxicity", keep_civil),
    ("near copies", keep_first_copies),
    ("decontamination", keep_unseen),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
