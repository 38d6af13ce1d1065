"""The daily store mart: one row per business day and store code.

Measures per store and day:
    turnover         sum of line amounts of the day's receipts (cancellations negative)
    coupon_discount  value of matched coupon redemptions on those receipts
    items_sold       sum of line quantities
    bills            receipts, with or without lines
    visitors         sum of entrance counter readings dated that day
    promo_items      matched coupon redemptions (one coupon discounts one unit)

A store-day appears when any fact has a row for it; absent measures are 0.
Building a range is one job: the union over its days of single-day builds,
since every receipt, coupon and reading belongs to exactly one day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.operators.coupons import MATCHED_COUPONS_SQL, matched_coupons
from storepulse.operators.daily import KEYS, per_receipt_sales
from storepulse.operators.dimensions import with_store_attrs
from storepulse.operators.facts import STORE_LINES_SQL, distinct_traffic, receipts, sql_receipts, store_lines
from storepulse.schemas import MART, MEASURES


_MEASURE_TYPES = {"turnover": "decimal(28,2)", "coupon_discount": "decimal(28,2)", "items_sold": "bigint",
                  "bills": "bigint", "visitors": "bigint", "promo_items": "bigint"}


def _measures(**given: str) -> list[str]:
    """Select items putting the given columns into the six measure slots, 0 elsewhere."""
    return [f"CAST({given.get(m, '0')} AS {t}) AS {m}" for m, t in _MEASURE_TYPES.items()]


def build_mart(bills_head: DataFrame, bills_item: DataFrame, coupons: DataFrame, traffic: DataFrame,
               stores: DataFrame, promos: DataFrame, promo_types: DataFrame,
               start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Store mart rows for every day in ``[start, end]`` (either bound may be None)."""
    r = receipts(bills_head, start, end)
    if start is not None or end is not None:
        # Only the range's receipt numbers: files are ordered by them, so most of the lines are never read.
        ends = r.agg(F.min("bill_id").alias("low"), F.max("bill_id").alias("high")).first()
        bills_item = bills_item.where(F.col("bill_id").between(ends["low"], ends["high"])
                                      if ends["low"] is not None else F.lit(False))
    lines = store_lines(bills_item, r)
    sales = (per_receipt_sales(lines)
             .groupBy(*KEYS).agg(F.sum("amount").alias("t"), F.sum("qty").alias("q")))
    bills = r.groupBy(*KEYS).agg(F.count("*").alias("b"))
    cpn = (matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end,
                           receipts_df=r, lines_df=lines)
           .groupBy(*KEYS).agg(F.count("*").alias("n"), F.sum("coupon_value").alias("d")))
    trf = (distinct_traffic(traffic, start, end)
           .groupBy(F.col("date").alias("mart_date"), "store_id")
           .agg(F.sum("visitors").alias("v")))
    parts = (sales.selectExpr(*KEYS, *_measures(turnover="t", items_sold="q"))
             .unionByName(bills.selectExpr(*KEYS, *_measures(bills="b")))
             .unionByName(cpn.selectExpr(*KEYS, *_measures(coupon_discount="d", promo_items="n")))
             .unionByName(trf.selectExpr(*KEYS, *_measures(visitors="v"))))
    mart = parts.groupBy(*KEYS).agg(*[F.expr(f"coalesce(sum({m}), 0) AS {m}") for m in MEASURES])
    return (with_store_attrs(mart, stores, "store_name")
            .selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in MART.fields]))


# --- DuckDB twin (placeholders start/end) -------------------------------------

MART_CTES_SQL = sql_receipts() + ",\n" + STORE_LINES_SQL + ",\n" + MATCHED_COUPONS_SQL + """,
m_sales AS (SELECT mart_date, store_id, sum(amount) AS t, sum(qty) AS q FROM store_lines GROUP BY 1, 2),
m_bills AS (SELECT mart_date, store_id, count(*) AS b FROM receipts GROUP BY 1, 2),
m_cpn AS (SELECT mart_date, store_id, count(*) AS n, sum(coupon_value) AS d FROM matched_coupons GROUP BY 1, 2),
m_trf AS (SELECT date AS mart_date, store_id, sum(visitors) AS v
          FROM (SELECT DISTINCT * FROM traffic WHERE date BETWEEN DATE '{start}' AND DATE '{end}') x GROUP BY 1, 2),
m_keys AS (SELECT mart_date, store_id FROM m_sales UNION SELECT mart_date, store_id FROM m_bills
           UNION SELECT mart_date, store_id FROM m_cpn UNION SELECT mart_date, store_id FROM m_trf),
mart AS (
  SELECT k.mart_date, k.store_id, s.store_name,
         CAST(coalesce(m_sales.t, 0) AS DECIMAL(18,2)) AS turnover,
         CAST(coalesce(m_cpn.d, 0) AS DECIMAL(18,2)) AS coupon_discount,
         CAST(coalesce(m_sales.q, 0) AS BIGINT) AS items_sold,
         CAST(coalesce(m_bills.b, 0) AS BIGINT) AS bills,
         CAST(coalesce(m_trf.v, 0) AS BIGINT) AS visitors,
         CAST(coalesce(m_cpn.n, 0) AS BIGINT) AS promo_items
  FROM m_keys k
  LEFT JOIN m_sales USING (mart_date, store_id) LEFT JOIN m_bills USING (mart_date, store_id)
  LEFT JOIN m_cpn USING (mart_date, store_id) LEFT JOIN m_trf USING (mart_date, store_id)
  LEFT JOIN stores s ON s.store_id = k.store_id)"""

STORE_DAY_MART_SQL = "WITH " + MART_CTES_SQL + "\nSELECT * FROM mart"
