"""Per store and day aggregates of each fact: sales, receipts, footfall, coupons.

Each is the input of one group of mart measures and can be checked against
the mart on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.operators.coupons import MATCHED_COUPONS_SQL, matched_coupons
from storepulse.operators.facts import STORE_LINES_SQL, distinct_traffic, receipts, sql_receipts, store_lines

KEYS = ["mart_date", "store_id"]


def per_receipt_sales(lines: DataFrame) -> DataFrame:
    """Lines rolled up per receipt (``mart_date, store_id, bill_id``).

    Grouping by ``bill_id`` first reuses the partitioning of the line/receipt
    join, so only one small row per receipt crosses the network afterwards.
    """
    return (lines.groupBy("mart_date", "store_id", "bill_id")
            .agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"), F.count("*").alias("lines")))


def sales_of_lines(receipts_df: DataFrame, bills_item: DataFrame) -> DataFrame:
    """The given receipts with the sums of their distinct lines; receipts without lines drop out."""
    return per_receipt_sales(store_lines(bills_item, receipts_df))


def daily_store_sales(bills_head: DataFrame, bills_item: DataFrame,
                      start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Turnover, units, lines and receipts with lines per receipt day and store."""
    return store_day_sales(sales_of_lines(receipts(bills_head, start, end), bills_item))


def store_day_sales(per_receipt: DataFrame) -> DataFrame:
    """Sales per day and store from the sums of each receipt (see :func:`per_receipt_sales`)."""
    return (per_receipt.groupBy(*KEYS)
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("turnover"),
                 F.sum("qty").alias("items_sold"),
                 F.sum("lines").alias("lines"),
                 F.count("*").alias("receipts_with_lines")))


def daily_store_bills(bills_head: DataFrame, bills_item: DataFrame,
                      start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Receipts per day and store, and how many of them have no line at all.

    Line receipt numbers are cut to the range's receipts before they are
    de-duplicated, so a short range does not shuffle every line.
    """
    r = receipts(bills_head, start, end)
    with_lines = (bills_item.select("bill_id").join(r.select("bill_id"), "bill_id", "left_semi")
                  .distinct().withColumn("has_lines", F.lit(True)))
    return (r.join(with_lines, "bill_id", "left")
            .groupBy(*KEYS)
            .agg(F.count("*").alias("bills"),
                 F.count(F.when(F.col("has_lines").isNull(), 1)).alias("bills_without_lines")))


def daily_store_traffic(traffic: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Visitors, usable readings and counters per day and store.

    De-duplication and the per-counter step aggregate partially inside each
    task before shuffling, so a store or day with a great many readings never
    gathers its raw rows in one task.
    """
    per_counter = (distinct_traffic(traffic, start, end)
                   .groupBy("date", "store_id", "counter_id")
                   .agg(F.sum("visitors").alias("visitors"), F.count("visitors").alias("readings")))
    return (per_counter.groupBy(F.col("date").alias("mart_date"), "store_id")
            .agg(F.coalesce(F.sum("visitors"), F.lit(0)).cast("bigint").alias("visitors"),
                 F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("readings"),
                 F.count("*").alias("counters")))


def daily_store_coupons(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                        bills_head: DataFrame, bills_item: DataFrame,
                        start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Matched redemptions and their discount per day and store, split by kind."""
    value = F.col("coupon_value")
    per_promo = (matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end)
                 .groupBy(*KEYS, "promo_id")
                 .agg(F.count("*").alias("n"), F.sum(value).alias("v"),
                      F.sum(F.when(F.col("promo_kind") == "fixed", value).otherwise(0)).alias("fv"),
                      F.sum(F.when(F.col("promo_kind") == "percent", value).otherwise(0)).alias("pv")))
    return (per_promo.groupBy(*KEYS)
            .agg(F.sum("n").alias("promo_items"),
                 F.sum("v").cast("decimal(18,2)").alias("coupon_discount"),
                 F.sum("fv").cast("decimal(18,2)").alias("fixed_discount"),
                 F.sum("pv").cast("decimal(18,2)").alias("percent_discount"),
                 F.count("*").alias("promos")))


# --- DuckDB twins (placeholders start/end) -----------------------------------

DAILY_STORE_SALES_SQL = "WITH " + sql_receipts() + ",\n" + STORE_LINES_SQL + """
SELECT mart_date, store_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS turnover,
       CAST(sum(qty) AS BIGINT) AS items_sold, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT bill_id) AS BIGINT) AS receipts_with_lines
FROM store_lines GROUP BY mart_date, store_id"""

DAILY_STORE_BILLS_SQL = "WITH " + sql_receipts() + """
SELECT mart_date, store_id, CAST(count(*) AS BIGINT) AS bills,
       CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bills_item i WHERE i.bill_id = r.bill_id)) AS BIGINT)
         AS bills_without_lines
FROM receipts r GROUP BY mart_date, store_id"""

DAILY_STORE_TRAFFIC_SQL = """
SELECT date AS mart_date, store_id, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
       CAST(count(visitors) AS BIGINT) AS readings, CAST(count(DISTINCT counter_id) AS BIGINT) AS counters
FROM (SELECT DISTINCT * FROM traffic WHERE date BETWEEN DATE '{start}' AND DATE '{end}') t
GROUP BY date, store_id"""

DAILY_STORE_COUPONS_SQL = "WITH " + MATCHED_COUPONS_SQL + """
SELECT mart_date, store_id, CAST(count(*) AS BIGINT) AS promo_items,
       CAST(sum(coupon_value) AS DECIMAL(18,2)) AS coupon_discount,
       CAST(coalesce(sum(coupon_value) FILTER (WHERE promo_kind = 'fixed'), 0) AS DECIMAL(18,2)) AS fixed_discount,
       CAST(coalesce(sum(coupon_value) FILTER (WHERE promo_kind = 'percent'), 0) AS DECIMAL(18,2)) AS percent_discount,
       CAST(count(DISTINCT promo_id) AS BIGINT) AS promos
FROM matched_coupons GROUP BY mart_date, store_id"""
