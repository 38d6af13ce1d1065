"""Coupon valuation: what each redemption is worth and whether it earns a discount.

A redemption earns its discount ("matches") when its receipt exists with a
store code, its promotion exists with kind ``fixed`` or ``percent``, it names
a product, and that product is on the receipt.  One coupon discounts one
unit: a ``fixed`` promotion takes its value in roubles, a ``percent``
promotion takes that percent of the product's highest unit price on the
receipt, rounded half up to kopecks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.operators.dimensions import PROMO_KINDS_SQL, promo_kinds
from storepulse.operators.facts import line_prices, receipts

COUPON_COLS = ["coupon_id", "store_id", "bill_id", "promo_id", "product_id", "calday", "redeemed_at"]
VALUATION_COLS = ["coupon_id", "bill_id", "promo_id", "product_id", "redeemed_at", "promo_kind",
                  "unit_price", "coupon_value", "matched", "mart_date", "store_id"]


def _value(matched: F.Column) -> F.Column:
    pct_value = F.round(F.col("discount_value") * F.col("unit_price") / F.lit(100), 2)
    return (F.when(~matched, F.lit(0))
            .when(F.col("promo_kind") == "fixed", F.col("discount_value"))
            .otherwise(pct_value)
            .cast("decimal(18,2)"))


def value_coupons(coupons: DataFrame, heads: DataFrame, promos: DataFrame, promo_types: DataFrame,
                  prices: DataFrame, how: str = "left") -> DataFrame:
    """Value distinct coupon rows against ``heads`` (``bill_id, store_id, mart_date``).

    ``prices`` holds ``bill_id, product_id, unit_price, on_receipt`` per product
    on a receipt (see :func:`storepulse.operators.facts.line_prices`).
    ``how="left"`` keeps every coupon (unmatched ones valued 0); ``how="inner"``
    keeps only coupons of the given receipts, so a one-day build touches only
    that day's coupons.  Coupons are spread by ``bill_id`` like receipts and
    prices, so the joins to both reuse one partitioning.
    """
    receipts = heads.select("bill_id", F.col("store_id").alias("receipt_store"), "mart_date",
                            F.lit(True).alias("has_receipt"))
    c = (coupons.select(*COUPON_COLS)
         .join(receipts, "bill_id", how)
         .distinct())
    kinds = promo_kinds(promos, promo_types).drop("product_id")
    p = prices.select(F.col("bill_id").alias("_bill"), F.col("product_id").alias("_product"), "unit_price", "on_receipt")
    # Within coalesce() the product is no join key: with two keys Spark would deal coupons and prices anew.
    same_product = F.coalesce(F.col("product_id") == F.col("_product"), F.lit(False))
    v = (c.join(kinds, "promo_id", "left")
         .join(p, (F.col("bill_id") == F.col("_bill")) & same_product, "left"))
    matched = (F.coalesce(F.col("has_receipt"), F.lit(False))
               & F.col("receipt_store").isNotNull()
               & F.coalesce(F.col("promo_kind").isin("fixed", "percent"), F.lit(False))
               & F.col("product_id").isNotNull()
               & F.coalesce(F.col("on_receipt"), F.lit(False)))
    return (v.withColumn("matched", matched)
            .withColumn("coupon_value", _value(F.col("matched")))
            .select("coupon_id", "bill_id", "promo_id", "product_id", "redeemed_at", "promo_kind",
                    "unit_price", "coupon_value", "matched", "mart_date",
                    F.col("receipt_store").alias("store_id"), F.col("calday").alias("coupon_calday"),
                    F.coalesce("has_receipt", F.lit(False)).alias("has_receipt"),
                    F.coalesce("on_receipt", F.lit(False)).alias("on_receipt")))


def coupon_prices(coupons: DataFrame, lines: DataFrame) -> DataFrame:
    """The prices that ``coupons`` need: those of all products on the receipts that they name.

    The semi join is keyed by ``bill_id`` alone, so lines that are dealt by it stay where they
    are.  Keyed by the product as well, it would shuffle all lines once more, into a fixed
    number of tasks that grow with the extract.
    """
    return line_prices(lines.join(coupons.select("bill_id"), "bill_id", "left_semi"))


def all_coupon_values(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                      bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Every distinct redemption valued against all receipt headers, with the match flags."""
    heads = bills_head.select("bill_id", "store_id", F.col("calday").alias("mart_date")).distinct()
    couponed = bills_item.join(coupons.select("bill_id", "product_id"), ["bill_id", "product_id"], "left_semi")
    return value_coupons(coupons, heads, promos, promo_types, line_prices(couponed))


def coupon_valuation(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                     bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Every distinct redemption with its kind, unit price, value and match flag."""
    return all_coupon_values(coupons, promos, promo_types, bills_head, bills_item).select(*VALUATION_COLS)


def unmatched_coupons(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                      bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Redemptions that earn no discount, each with the first reason that applies."""
    v = all_coupon_values(coupons, promos, promo_types, bills_head, bills_item).where(~F.col("matched"))
    reason = (F.when(~F.col("has_receipt"), "no_receipt")
              .when(F.col("store_id").isNull(), "null_store")
              .when(~F.coalesce(F.col("promo_kind").isin("fixed", "percent"), F.lit(False)), "unknown_promo")
              .when(F.col("product_id").isNull(), "null_product")
              .otherwise("not_on_receipt"))
    return v.select("coupon_id", "bill_id", "promo_id", "product_id", F.col("coupon_calday").alias("calday"),
                    "redeemed_at", reason.alias("reason"))


def matched_coupons(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                    bills_head: DataFrame, bills_item: DataFrame,
                    start: DateLike = None, end: DateLike = None,
                    receipts_df: DataFrame | None = None, lines_df: DataFrame | None = None) -> DataFrame:
    """Matched redemptions whose receipt day is in ``[start, end]``.

    Callers that already hold the range's receipts and lines pass them in so
    the plan reads and shuffles them once.  Without them only the columns that prices need are
    read, and repeated lines stay: they cannot change a highest price.
    """
    r = receipts_df if receipts_df is not None else receipts(bills_head, start, end)
    lines = (lines_df if lines_df is not None
             else bills_item.select("bill_id", "product_id", "price").join(r.select("bill_id"), "bill_id", "left_semi"))
    return (value_coupons(coupons, r, promos, promo_types, coupon_prices(coupons, lines), how="inner")
            .where(F.col("matched")))


# --- DuckDB twins -----------------------------------------------------------

COUPON_VALUES_SQL = PROMO_KINDS_SQL + """,
heads_all AS (SELECT DISTINCT bill_id, store_id, calday FROM bills_head),
line_prices AS (SELECT bill_id, product_id, max(price) AS unit_price FROM bills_item GROUP BY bill_id, product_id),
coupon_flags AS (
  SELECT c.coupon_id, c.bill_id, c.promo_id, c.product_id, c.redeemed_at, c.calday AS coupon_calday,
         k.promo_kind, k.discount_value, lp.unit_price, h.calday AS mart_date, h.store_id,
         (h.bill_id IS NOT NULL AND h.store_id IS NOT NULL AND coalesce(k.promo_kind IN ('fixed', 'percent'), false)
          AND c.product_id IS NOT NULL AND lp.bill_id IS NOT NULL) AS matched
  FROM (SELECT DISTINCT * FROM coupons) c
  LEFT JOIN heads_all h ON c.bill_id = h.bill_id
  LEFT JOIN kinds k ON c.promo_id = k.promo_id
  LEFT JOIN line_prices lp ON c.bill_id = lp.bill_id AND c.product_id = lp.product_id),
coupon_values AS (
  SELECT *, CAST(CASE WHEN NOT matched THEN 0
                      WHEN promo_kind = 'fixed' THEN discount_value
                      ELSE round(discount_value * unit_price * CAST(0.01 AS DECIMAL(3,2)), 2) END
                 AS DECIMAL(18,2)) AS coupon_value
  FROM coupon_flags)"""

COUPON_VALUATION_SQL = "WITH " + COUPON_VALUES_SQL + """
SELECT coupon_id, bill_id, promo_id, product_id, redeemed_at, promo_kind,
       CAST(unit_price AS DECIMAL(18,2)) AS unit_price, coupon_value, matched, mart_date, store_id
FROM coupon_values"""

# Matched redemptions with their receipt day in range (placeholders start/end).
MATCHED_COUPONS_SQL = COUPON_VALUES_SQL + """,
matched_coupons AS (SELECT * FROM coupon_values
                    WHERE matched AND mart_date BETWEEN DATE '{start}' AND DATE '{end}')"""

UNMATCHED_COUPONS_SQL = "WITH " + COUPON_VALUES_SQL + """
SELECT v.coupon_id, v.bill_id, v.promo_id, v.product_id, v.coupon_calday AS calday, v.redeemed_at,
  CASE WHEN NOT EXISTS (SELECT 1 FROM bills_head h WHERE h.bill_id = v.bill_id) THEN 'no_receipt'
       WHEN v.store_id IS NULL THEN 'null_store'
       WHEN v.promo_kind IS NULL OR v.promo_kind NOT IN ('fixed', 'percent') THEN 'unknown_promo'
       WHEN v.product_id IS NULL THEN 'null_product'
       ELSE 'not_on_receipt' END AS reason
FROM coupon_values v WHERE NOT v.matched"""
