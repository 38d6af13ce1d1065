"""Append-only state tables fed from micro-batches, and the stream runner."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.operators.facts import LINE_COLS
from storepulse.plans.warehouse import warehouse_schema
from storepulse.schemas import LOAD_MONTH, SPECS
from storepulse.session import shared_dir

# Columns that identify a row of each source: headers and lines repeat only as
# identical copies of these keys; coupons and readings are compared whole.
ROW_KEYS = {"bills_head": ["bill_id"], "bills_item": ["bill_id", "line_no"]}
KIND = "_source_table"
BATCH = "_batch_id"
# Rows of a micro-batch that one task compares with the rows held.
ROWS_PER_TASK = 500_000


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether the folder exists, on any file system that Spark knows; a storage fault is raised."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


class StateTable:
    """Distinct rows of one source table received so far, partitioned by ``load_month``.

    Rows with a null business date are kept (in the null partition) unless
    ``drop_null_keys`` is set.  Each row carries the number of the micro-batch that
    brought it, so a batch that is run again after a stop finds its own rows.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, drop_null_keys: bool = False):
        self.spark, self.path, self.name = spark, path, name
        self.spec = SPECS[name]
        self.drop_null_keys = drop_null_keys
        self.columns = self.spec.schema.names

    def read(self, months: list | None = None) -> DataFrame:
        return self._read(months).select(*self.columns)

    def _read(self, months: list | None) -> DataFrame:
        """Rows held so far; with ``months``, only those ``load_month`` partitions (None = null date)."""
        if not _exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.spec.schema).withColumn(BATCH, F.lit(0).cast("long"))
        df = self.spark.read.schema(warehouse_schema(self.name).add(BATCH, "long")).parquet(self.path)
        if months is not None:
            known = [m for m in months if m is not None]
            cond = F.col(LOAD_MONTH).isin(known) if known else F.lit(False)
            if any(m is None for m in months):
                cond = cond | F.col(LOAD_MONTH).isNull()
            df = df.where(cond)
        return df.select(*self.columns, BATCH)

    def _without(self, rows: DataFrame, held: DataFrame) -> DataFrame:
        """Those of ``rows`` that ``held`` lacks, compared by key or, without one, by all columns."""
        keys = ROW_KEYS.get(self.name)
        if keys:
            return rows.join(held.select(*keys), keys, "left_anti")
        return rows.join(held, reduce(lambda a, b: a & b, [rows[c].eqNullSafe(held[c]) for c in self.columns]), "left_anti")

    def _dealt(self, rows: DataFrame) -> DataFrame:
        """A long batch dealt by its keys into tasks of bounded size; the rows held are dealt the same way."""
        tasks = -(-rows.count() // ROWS_PER_TASK)
        if tasks <= int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            return rows
        return rows.repartition(tasks, *ROW_KEYS.get(self.name, self.columns))

    def merge(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Append the batch's rows not yet held; returns all rows that this batch brought.

        A batch may run again after a stop, at which any part of its files may have been
        in place already: a write moves them there one by one.  Only the rows that are
        still missing are appended then, and all its rows are returned as before.
        """
        key = F.col(self.spec.partition_key)
        rows = batch.select(*self.columns)
        if self.drop_null_keys:
            rows = rows.where(key.isNotNull())
        # Copies of a row share its business date, so only the months the batch
        # touches (and the null-date partition) can hold them: prune the rest.
        held = self._read(months_of(rows, self.spec.partition_key))
        rows = self._dealt(rows).distinct()
        own = F.col(BATCH).eqNullSafe(F.lit(batch_id))
        shared_dir(self.spark)
        new = (self._without(rows, held.where(~own))
               .withColumns({BATCH: F.lit(batch_id).cast("long"), LOAD_MONTH: F.trunc(key, "month")}).checkpoint())
        missing, earlier = new, held.where(own)
        if earlier.limit(1).count():
            missing = self._without(new, earlier.drop(BATCH)).checkpoint()
        missing.write.mode("append").partitionBy(LOAD_MONTH).parquet(self.path)
        return new.select(*self.columns)


class ReceiptSums:
    """Amount, units and number of lines of each receipt, from the lines that each micro-batch brings.

    Lines are added up once, when they arrive: a day computed anew reads a row or two for each
    of its receipts instead of all their lines.
    """

    def __init__(self, spark: SparkSession, path: str, lines: StateTable):
        self.spark, self.path, self.lines = spark, path, lines

    def add(self, new_lines: DataFrame, batch_id: int) -> DataFrame:
        """Add up the lines of a batch, as :meth:`StateTable.merge` returns them; a repeated batch replaces its sums."""
        numbered = _sums(new_lines.where("bill_id IS NOT NULL AND line_no IS NOT NULL"))
        replace_partitions(numbered.withColumn(BATCH, F.lit(batch_id).cast("long")), self.path, BATCH)
        return self.read(batch_id)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """``bill_id, amount, qty, lines``, of one batch or of all; a receipt has a row for each batch that brought lines."""
        # Copies of a line without a number are held once for each batch, so these lines are compared here.
        sums = _sums(self.lines.read().where("bill_id IS NOT NULL AND line_no IS NULL"))
        if not _exists(self.spark, self.path):
            return sums
        held = self.spark.read.schema(sums.schema.add(BATCH, "long")).parquet(self.path)
        return (held if batch_id is None else held.where(F.col(BATCH) == batch_id)).drop(BATCH).unionByName(sums)


def _sums(lines: DataFrame) -> DataFrame:
    return (lines.select(*LINE_COLS).distinct().groupBy("bill_id")
            .agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"), F.count("*").alias("lines")))


def months_of(rows: DataFrame, column: str) -> list:
    """The distinct months of a date column; a micro-batch touches a few."""
    return [r["m"] for r in rows.select(F.trunc(column, "month").alias("m")).distinct().collect()]


def within_receipts(rows: DataFrame, receipts_df: DataFrame) -> DataFrame:
    """Cut ``rows`` to the range of receipt numbers in ``receipts_df``, which Parquet files are skipped by."""
    ends = receipts_df.agg(F.min("bill_id").alias("low"), F.max("bill_id").alias("high")).first()
    return rows.where(F.col("bill_id").between(ends["low"], ends["high"])) if ends["low"] is not None else rows.limit(0)


def tagged_stream(spark: SparkSession, sources: dict[str, str], max_files_per_trigger: int = 1) -> DataFrame:
    """One stream over several source folders; each row carries its table name in ``_source_table``."""
    streams = [spark.readStream.schema(SPECS[name].schema)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
               .withColumn(KIND, F.lit(name))
               for name, path in sources.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), streams)


def rows_of(batch: DataFrame, name: str) -> DataFrame:
    return batch.where(F.col(KIND) == name).select(*SPECS[name].schema.names)


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``, then stop."""
    query = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite the ``column`` partitions present in ``rows``; others stay."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))
