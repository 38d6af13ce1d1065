"""What promotions do to the rest of the assortment: categories, baskets, lost sales, empty shelves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import SQL_MAX_DATE, SQL_MIN_DATE, DateLike, in_range, to_date
from storepulse.functions.ratios import percent, rounded_ratio, sql_percent, sql_ratio
from storepulse.operators.coupons import MATCHED_COUPONS_SQL, matched_coupons
from storepulse.operators.facts import LINE_COLS, STORE_LINES_SQL, dealt, receipts, sql_receipts, store_lines, task_count
from storepulse.operators.promos import MONEY, RECEIPT_SUMMARY_SQL, receipt_summary


def category_promo_report(products: DataFrame, coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                          bills_head: DataFrame, bills_item: DataFrame,
                          start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Sales, coupon use and coupon discounts per product category.

    Products that the dimension does not know, or without a category, share the null category.

    A receipt counts for a category by its first line there, which is found where the
    receipt's lines are.  A distinct count would send every line to a fixed number of tasks.
    """
    category = products.select("product_id", "category").distinct()
    r = receipts(bills_head, start, end)
    # Named before they join their receipts, lines stay dealt by receipt.
    named = bills_item.select(*LINE_COLS).join(dealt(category, task_count(bills_head), "product_id"), "product_id", "left")
    place = F.row_number().over(Window.partitionBy("bill_id", "category").orderBy("line_no"))
    per_product = (named.join(r, "bill_id").distinct().withColumn("place", place)
                   .groupBy("category", "product_id")
                   .agg(F.count(F.when(F.col("place") == 1, 1)).alias("receipts"), F.sum("amount").alias("amount"),
                        F.sum("qty").alias("qty")))
    sales = (per_product.groupBy("category")
             .agg(F.count("product_id").alias("products"), F.sum("receipts").alias("receipts"),
                  F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("turnover"),
                  F.sum("qty").cast("bigint").alias("items_sold")))
    used = (matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end, r)
            .join(category, "product_id", "left").groupBy(F.col("category").alias("_category"))
            .agg(F.count("*").alias("n"), F.sum("coupon_value").alias("d")))
    return (sales.join(used, F.col("category").eqNullSafe(F.col("_category")), "left")
            .withColumn("promo_items", F.coalesce("n", F.lit(0)).cast("bigint"))
            .withColumn("coupon_discount", F.coalesce("d", F.lit(0)).cast(MONEY))
            .select("category", "products", "receipts", "turnover", "items_sold", "promo_items", "coupon_discount",
                    (F.col("turnover") - F.col("coupon_discount")).cast(MONEY).alias("net_turnover"),
                    percent(F.col("promo_items"), F.col("items_sold"), 1).alias("promo_share_pct")))


def coupon_basket_comparison(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame, bills_head: DataFrame,
                             bills_item: DataFrame, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Receipts with and without a matched coupon in each store: units, value and averages.

    Receipts without lines are left out, since nothing was bought on them.
    """
    baskets = (receipt_summary(coupons, promos, promo_types, bills_head, bills_item)
               .where(in_range(F.col("calday"), start, end) & F.col("store_id").isNotNull() & (F.col("lines") > 0)))
    sums = (baskets.groupBy("store_id", (F.col("coupons") > 0).alias("with_coupon"))
            .agg(F.count("*").alias("receipts"), F.sum("units").cast("bigint").alias("units"),
                 *[F.sum(c).cast(MONEY).alias(c) for c in ("gross_amount", "coupon_discount", "net_amount")]))
    averages = {"avg_units": "units", "avg_gross": "gross_amount", "avg_net": "net_amount"}
    return sums.select("*", *[rounded_ratio(F.col(c), F.col("receipts"), 2).alias(name) for name, c in averages.items()])


def _valid_within(promos: DataFrame, start, end) -> DataFrame:
    """Promotions with a valid day in ``[start, end]``, with their first and last day there."""
    return (promos.select("promo_id", "product_id", F.greatest("valid_from", F.lit(start)).alias("first_day"),
                          F.least(F.coalesce("valid_to", F.lit(end)), F.lit(end)).alias("last_day"))
            .where("first_day <= last_day"))


def promo_cannibalisation(products: DataFrame, promos: DataFrame, bills_head: DataFrame, bills_item: DataFrame,
                          start: DateLike, end: DateLike) -> DataFrame:
    """Units that the never promoted products of a promotion's category lost while it ran.

    Their daily units on the other days of the range are what they would have sold.
    A gain is negative; a promotion that fills the range has nothing to compare with.
    """
    lo, hi = to_date(start), to_date(end)
    running = _valid_within(promos, lo, hi)
    category = products.where("category IS NOT NULL").select("product_id", "category").distinct()
    calm = category.join(running.select("product_id"), "product_id", "left_anti")
    daily = (store_lines(bills_item, receipts(bills_head, lo, hi)).groupBy("product_id", "mart_date").agg(F.sum("qty").alias("q"))
             .join(calm, "product_id").groupBy("category", "mart_date").agg(F.sum("q").alias("q")))
    during = F.col("mart_date").between(F.col("first_day"), F.col("last_day"))
    days = F.datediff("last_day", "first_day").cast("bigint") + 1
    found = (running.join(category, "product_id").join(daily, "category", "left")
             .groupBy("promo_id", "category", days.alias("promo_days"))
             .agg(F.coalesce(F.sum(F.when(during, F.col("q"))), F.lit(0)).cast("bigint").alias("promo_units"),
                  F.coalesce(F.sum(F.when(~during, F.col("q"))), F.lit(0)).cast("bigint").alias("other_units"))
             .withColumn("other_days", F.lit((hi - lo).days + 1).cast("bigint") - F.col("promo_days")))
    lost = F.col("other_units") * F.col("promo_days") - F.col("promo_units") * F.col("other_days")
    return found.select("promo_id", "category", "promo_days", "other_days", "promo_units", "other_units",
                        rounded_ratio(lost, F.col("other_days"), 2).alias("units_lost"))


def promo_stockout_suspects(promos: DataFrame, bills_head: DataFrame, bills_item: DataFrame, start: DateLike,
                            end: DateLike, min_missed: int = 4) -> DataFrame:
    """Runs of trading days on which a store sold none of a promoted product, though it usually does.

    A run counts if the store would have had ``min_missed`` sale days in it at its own pace.
    """
    lo, hi = to_date(start), to_date(end)
    per_day = (store_lines(bills_item, receipts(bills_head, lo, hi)).where("product_id IS NOT NULL")
               .groupBy("store_id", "mart_date", "product_id")
               .agg(F.max(F.col("qty") > 0).alias("sold")))
    # Using ``sold`` here lets Spark reuse the rows of each day; for bare days it would read the lines again.
    trading = (per_day.groupBy("store_id", "mart_date").agg(F.max(F.coalesce("sold", F.lit(False))).alias("sold"))
               .where("sold IS NOT NULL").select("store_id", "mart_date"))
    sales = (per_day.where("sold").join(_valid_within(promos, lo, hi), "product_id")
             .where("mart_date BETWEEN first_day AND last_day")
             .select("promo_id", "product_id", "store_id", "mart_date", "first_day", "last_day"))
    # Only stores that sold the product at all can have missed a sale.
    pairs = sales.groupBy("promo_id", "product_id", "store_id", "first_day", "last_day").agg(F.count("*").alias("sale_days"))
    days = (pairs.join(trading, "store_id").where("mart_date BETWEEN first_day AND last_day")
            .join(sales.select("promo_id", "store_id", "mart_date", F.lit(1).alias("sale")),
                  ["promo_id", "store_id", "mart_date"], "left")
            .selectExpr("*", "count(*) OVER (PARTITION BY promo_id, store_id) AS trading_days",
                        "count(sale) OVER (PARTITION BY promo_id, store_id ORDER BY mart_date) AS run"))
    gaps = (days.where("sale IS NULL").groupBy("promo_id", "store_id", "product_id", "run", "sale_days", "trading_days")
            .agg(F.min("mart_date").alias("gap_from"), F.max("mart_date").alias("gap_to"), F.count("*").alias("gap_days")))
    expected = F.col("gap_days") * F.col("sale_days")
    return (gaps.where(expected >= F.col("trading_days") * min_missed)
            .select("promo_id", "store_id", "product_id", "gap_from", "gap_to", "gap_days", "sale_days", "trading_days",
                    rounded_ratio(expected, F.col("trading_days"), 2).alias("missed_days")))


# --- DuckDB twins (placeholders start/end) --------------------------------------------

_SOLD_SQL = "WITH " + sql_receipts() + ",\n" + STORE_LINES_SQL

CATEGORY_PROMO_REPORT_SQL = _SOLD_SQL + ",\n" + MATCHED_COUPONS_SQL + """,
sold AS (SELECT (SELECT category FROM products p WHERE p.product_id = l.product_id) AS category, l.* FROM store_lines l),
used AS (SELECT (SELECT category FROM products p WHERE p.product_id = c.product_id) AS category, coupon_value
         FROM matched_coupons c),
g AS (SELECT category, count(DISTINCT product_id) AS products, count(DISTINCT bill_id) AS receipts,
             coalesce(sum(amount), 0) AS turnover, CAST(sum(qty) AS BIGINT) AS items_sold,
             (SELECT count(*) FROM used u WHERE u.category IS NOT DISTINCT FROM sold.category) AS promo_items,
             (SELECT coalesce(sum(coupon_value), 0) FROM used u WHERE u.category IS NOT DISTINCT FROM sold.category) AS discount
      FROM sold GROUP BY category)
SELECT category, products, receipts, CAST(turnover AS DECIMAL(38,2)) AS turnover, items_sold, promo_items,
       CAST(discount AS DECIMAL(38,2)) AS coupon_discount, CAST(turnover - discount AS DECIMAL(38,2)) AS net_turnover,
       """ + sql_percent("promo_items", "items_sold", 1) + """ AS promo_share_pct
FROM g"""

COUPON_BASKET_COMPARISON_SQL = "WITH summary AS (" + RECEIPT_SUMMARY_SQL + """),
g AS (SELECT store_id, coupons > 0 AS with_coupon, count(*) AS receipts, CAST(sum(units) AS BIGINT) AS units,
             CAST(sum(gross_amount) AS DECIMAL(38,2)) AS gross_amount,
             CAST(sum(coupon_discount) AS DECIMAL(38,2)) AS coupon_discount,
             CAST(sum(net_amount) AS DECIMAL(38,2)) AS net_amount
      FROM summary WHERE store_id IS NOT NULL AND lines > 0 AND calday BETWEEN DATE '{start}' AND DATE '{end}'
      GROUP BY 1, 2)
SELECT *, """ + ", ".join([sql_ratio("units", "receipts", 2) + " AS avg_units",
                           sql_ratio("gross_amount", "receipts", 2, num_scale=2) + " AS avg_gross",
                           sql_ratio("net_amount", "receipts", 2, num_scale=2) + " AS avg_net"]) + """
FROM g"""

# Every day of the range against every promotion, sales or not.
PROMO_CANNIBALISATION_SQL = _SOLD_SQL + """,
bounds AS (SELECT min(calday) AS lo, max(calday) AS hi FROM bills_head WHERE store_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(
           CASE WHEN DATE '{start}' = DATE '""" + SQL_MIN_DATE + """' THEN lo ELSE DATE '{start}' END,
           CASE WHEN DATE '{end}' = DATE '""" + SQL_MAX_DATE + """' THEN hi ELSE DATE '{end}' END, INTERVAL 1 DAY)) AS DATE) AS day
         FROM bounds),
calm AS (SELECT product_id, category FROM products p WHERE NOT EXISTS (
           SELECT 1 FROM promos o JOIN days ON day >= valid_from AND (valid_to IS NULL OR day <= valid_to)
           WHERE o.product_id = p.product_id)),
units AS (SELECT category, mart_date, sum(qty) AS q FROM store_lines JOIN calm USING (product_id) GROUP BY ALL),
g AS (SELECT o.promo_id, p.category, count(*) FILTER (WHERE on_promo) AS promo_days,
             count(*) FILTER (WHERE NOT on_promo) AS other_days,
             CAST(coalesce(sum(q) FILTER (WHERE on_promo), 0) AS BIGINT) AS promo_units,
             CAST(coalesce(sum(q) FILTER (WHERE NOT on_promo), 0) AS BIGINT) AS other_units
      FROM (SELECT *, day >= valid_from AND (valid_to IS NULL OR day <= valid_to) AS on_promo FROM promos, days) o
      JOIN products p ON p.product_id = o.product_id AND p.category IS NOT NULL
      LEFT JOIN units u ON u.category = p.category AND u.mart_date = o.day GROUP BY ALL)
SELECT *, """ + sql_ratio("other_units * promo_days - promo_units * other_days", "other_days", 2) + """ AS units_lost
FROM g WHERE promo_days > 0"""

# A gap is named by the number of trading days in it and before it less those without a sale.
PROMO_STOCKOUT_SUSPECTS_SQL = _SOLD_SQL + """,
trading AS (SELECT DISTINCT store_id, mart_date FROM store_lines),
sold AS (SELECT DISTINCT store_id, mart_date, product_id FROM store_lines WHERE qty > 0),
days AS (SELECT o.promo_id, o.product_id, t.store_id, t.mart_date, s.product_id IS NOT NULL AS sale
         FROM promos o JOIN trading t ON t.mart_date >= o.valid_from AND (o.valid_to IS NULL OR t.mart_date <= o.valid_to)
         LEFT JOIN sold s ON s.store_id = t.store_id AND s.mart_date = t.mart_date AND s.product_id = o.product_id),
placed AS (SELECT *, row_number() OVER (PARTITION BY promo_id, store_id ORDER BY mart_date)
                     - row_number() OVER (PARTITION BY promo_id, store_id, sale ORDER BY mart_date) AS island,
                  count(*) OVER (PARTITION BY promo_id, store_id) AS trading_days,
                  count(*) FILTER (WHERE sale) OVER (PARTITION BY promo_id, store_id) AS sale_days FROM days),
gaps AS (SELECT promo_id, store_id, product_id, min(mart_date) AS gap_from, max(mart_date) AS gap_to, count(*) AS gap_days,
                sale_days, trading_days FROM placed WHERE NOT sale
         GROUP BY promo_id, store_id, product_id, island, sale_days, trading_days)
SELECT *, """ + sql_ratio("gap_days * sale_days", "trading_days", 2) + """ AS missed_days
FROM gaps WHERE gap_days * sale_days >= {min_missed} * trading_days"""
