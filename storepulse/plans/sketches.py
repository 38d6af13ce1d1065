"""Distinct products over any days, from one stored summary for each store and day.

A summary (a HyperLogLog sketch of some kilobytes) can be united with others, unlike a
count.  After the summaries are stored, no question about a range reads a receipt again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, to_date
from storepulse.operators.facts import receipts, store_lines

# 2**14 registers: the standard error of an estimate is 0.8 %, and up to some thousand products counts are nearly exact.
PRECISION = 14


def store_day_sketches(spark: SparkSession, bills_head: DataFrame, bills_item: DataFrame, path: str,
                       start: DateLike = None, end: DateLike = None) -> None:
    """Write a summary of the products on the receipts of each store and day of the range, replacing these days."""
    lines = store_lines(bills_item, receipts(bills_head, start, end))
    (lines.groupBy("mart_date", "store_id").agg(F.hll_sketch_agg("product_id", PRECISION).alias("products"))
     .repartition("mart_date").write.partitionBy("mart_date").mode("overwrite")
     .option("partitionOverwriteMode", "static" if start is None and end is None else "dynamic").parquet(path))


def rolling_assortment(spark: SparkSession, path: str, start: DateLike, end: DateLike, days: int = 28) -> DataFrame:
    """Estimated number of different products that each store sold in the ``days`` days up to each date of the range.

    Only the summaries at ``path`` are read.  The calendar is cut into blocks of ``days``
    days.  A window is the end of one block and the beginning of the next, so two running
    unions within each block answer every window: each summary is united a few times
    instead of once for each of its windows.
    """
    lo, hi = to_date(start), to_date(end)
    first = F.date_sub(F.lit(lo), days - 1)
    stored = (spark.read.schema("store_id string, products binary, mart_date date").parquet(path)
              .where((F.col("mart_date") >= first) & (F.col("mart_date") <= F.lit(hi))))
    every_day = stored.select("store_id").distinct().select("store_id", F.explode(F.sequence(first, F.lit(hi))).alias("mart_date")) \
        if lo <= hi else stored.select("store_id", "mart_date").limit(0)
    block = f"PARTITION BY store_id, unix_date(mart_date) div {days} ORDER BY mart_date"
    united = (every_day.join(stored, ["store_id", "mart_date"], "left")
              .withColumn("begun", F.expr(f"if(count(products) OVER ({block}) > 0, hll_union_agg(products) OVER ({block}), NULL)"))
              .withColumn("ending", F.expr(f"if(count(products) OVER ({block} DESC) > 0, hll_union_agg(products) OVER ({block} DESC), NULL)"))
              .withColumn("earlier", F.expr(f"lag(ending, {days - 1}) OVER (PARTITION BY store_id ORDER BY mart_date)"))
              .withColumn("sold", F.expr("CAST(hll_sketch_estimate(coalesce(hll_union(begun, earlier), begun, earlier)) AS double)")))
    return (united.where((F.col("mart_date") >= F.lit(lo)) & (F.col("sold") > 0))
            .select("mart_date", "store_id", F.col("sold").alias("products_est")))


# --- DuckDB twin (exact counts; placeholders start/end) --------------------------------------------

ROLLING_ASSORTMENT_SQL = """
WITH l AS (SELECT DISTINCT h.calday, h.store_id, i.product_id FROM bills_item i JOIN bills_head h ON h.bill_id = i.bill_id
           WHERE h.store_id IS NOT NULL),
d AS (SELECT CAST(unnest(generate_series(DATE '{start}', DATE '{end}', INTERVAL 1 DAY)) AS DATE) AS mart_date)
SELECT d.mart_date, l.store_id, count(DISTINCT l.product_id) AS products
FROM d JOIN l ON l.calday BETWEEN d.mart_date - 27 AND d.mart_date GROUP BY ALL"""
