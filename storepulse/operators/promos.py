"""Promotion and coupon analytics built on matched coupon redemptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike
from storepulse.functions.ratios import percent, rounded_ratio, sql_percent, sql_ratio
from storepulse.operators.coupons import COUPON_VALUES_SQL, MATCHED_COUPONS_SQL, coupon_prices, matched_coupons, value_coupons
from storepulse.operators.facts import LINE_COLS, STORE_LINES_SQL, distinct_heads, receipts, sql_receipts, store_lines

MONEY = "decimal(38,2)"


def receipt_summary(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                    bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """One row per receipt header: lines, units, gross value, matched coupons, discount, net value."""
    heads = distinct_heads(bills_head.select("bill_id", "store_id", "calday", "bill_ts"))
    sold = bills_item.select(*LINE_COLS).join(heads.select("bill_id"), "bill_id", "left_semi").distinct()
    lines = sold.groupBy("bill_id").agg(F.count("*").alias("lines"), F.sum("qty").alias("units"), F.sum("amount").alias("gross"))
    days = heads.select("bill_id", "store_id", F.col("calday").alias("mart_date"))
    cpn = (value_coupons(coupons, days, promos, promo_types, coupon_prices(coupons, sold), "inner")
           .where(F.col("matched"))
           .groupBy("bill_id").agg(F.count("*").alias("n"), F.sum("coupon_value").alias("d")))
    gross = F.coalesce(F.col("gross"), F.lit(0)).cast(MONEY)
    disc = F.coalesce(F.col("d"), F.lit(0)).cast(MONEY)
    return (heads.join(lines, "bill_id", "left").join(cpn, "bill_id", "left")
            .select("bill_id", "store_id", "calday", "bill_ts",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.col("units").cast("bigint").alias("units"),
                    gross.alias("gross_amount"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("coupons"),
                    disc.alias("coupon_discount"),
                    (gross - disc).cast(MONEY).alias("net_amount")))


def promo_performance(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                      bills_head: DataFrame, bills_item: DataFrame,
                      start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per promotion: matched redemptions, discount, receipts and stores reached."""
    m = matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end)
    per = (m.groupBy("promo_id")
           .agg(F.count("*").alias("coupons"), F.sum("coupon_value").cast(MONEY).alias("coupon_discount"),
                F.countDistinct("bill_id").alias("receipts"), F.countDistinct("store_id").alias("stores")))
    names = (promos.select("promo_id", "promo_name", "promo_type_id")
             .join(promo_types.select("promo_type_id", "promo_kind"), "promo_type_id", "left"))
    return (per.join(names, "promo_id", "left")
            .select("promo_id", "promo_name", "promo_kind", "coupons", "coupon_discount", "receipts", "stores",
                    rounded_ratio(F.col("coupon_discount"), F.col("coupons"), 2).alias("avg_discount")))


def promo_kind_daily(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                     bills_head: DataFrame, bills_item: DataFrame,
                     start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Matched redemptions and discount per day and promotion kind."""
    m = matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end)
    return (m.groupBy("mart_date", "promo_kind")
            .agg(F.count("*").alias("coupons"), F.sum("coupon_value").cast(MONEY).alias("coupon_discount"),
                 F.countDistinct("promo_id").alias("promos")))


def store_promo_redemptions(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                            bills_head: DataFrame, bills_item: DataFrame,
                            start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Matched redemptions per store and promotion, with the promotion's share of the store's coupons."""
    m = matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end)
    pairs = (m.groupBy("store_id", "promo_id")
             .agg(F.count("*").alias("coupons"), F.sum("coupon_value").cast(MONEY).alias("coupon_discount"),
                  F.countDistinct("mart_date").alias("days")))
    store_total = F.sum("coupons").over(Window.partitionBy("store_id"))
    return pairs.select("store_id", "promo_id", "coupons", "coupon_discount", "days",
                        percent(F.col("coupons"), store_total, 2).alias("share_of_store_pct"))


def promo_window_compliance(coupons: DataFrame, promos: DataFrame) -> DataFrame:
    """Redemptions inside and outside their promotion's validity window, per promotion."""
    c = (coupons.dropDuplicates().where(F.col("calday").isNotNull())
         .join(promos.select("promo_id", "valid_from", "valid_to"), "promo_id"))
    early = F.col("calday") < F.col("valid_from")
    late = F.col("valid_to").isNotNull() & (F.col("calday") > F.col("valid_to"))
    per = (c.groupBy("promo_id")
           .agg(F.count(F.when(~(early | late), 1)).alias("inside"),
                F.count(F.when(early | late, 1)).alias("outside"),
                F.count(F.when(early, 1)).alias("early"),
                F.count(F.when(late, 1)).alias("late")))
    return per.select("promo_id", "inside", "outside", "early", "late",
                      percent(F.col("outside"), F.col("inside") + F.col("outside"), 2).alias("outside_pct"))


def promo_product_coupon_rate(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                              bills_head: DataFrame, bills_item: DataFrame,
                              start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Per promoted product: units sold in range, units bought with a coupon, and their ratio."""
    products = promos.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    r = receipts(bills_head, start, end)
    lines = store_lines(bills_item.join(products, "product_id", "left_semi"), r)
    sold = (lines.groupBy("product_id", "bill_id").agg(F.sum("qty").alias("q"))
            .groupBy("product_id").agg(F.sum("q").alias("units_sold"), F.count("*").alias("receipts")))
    # Without the lines of other products, coupons for these match nothing and drop out.
    couponed = (matched_coupons(coupons, promos, promo_types, bills_head, bills_item, start, end, r, lines)
                .groupBy("product_id").agg(F.count("*").alias("coupon_units")))
    both = sold.join(couponed, "product_id", "full")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    cu = F.coalesce(F.col("coupon_units"), F.lit(0)).cast("bigint")
    return (both.select("product_id", units.alias("units_sold"), cu.alias("coupon_units"),
                        F.coalesce(F.col("receipts"), F.lit(0)).cast("bigint").alias("receipts"))
            .where((F.col("units_sold") > 0) | (F.col("coupon_units") > 0))
            .withColumn("coupon_rate_pct",
                        F.when(F.col("units_sold") > 0, percent(F.col("coupon_units"), F.col("units_sold"), 2))))


def promo_overlaps(promos: DataFrame, promo_types: DataFrame) -> DataFrame:
    """Pairs of promotions on one product whose validity windows share a date."""
    kinds = (promos.select("promo_id", "product_id", "valid_from", "valid_to", "promo_type_id")
             .join(promo_types.select("promo_type_id", "promo_kind"), "promo_type_id", "left"))
    a, b = kinds.alias("a"), kinds.alias("b")
    lo = F.greatest(F.col("a.valid_from"), F.col("b.valid_from"))
    hi = F.least(F.col("a.valid_to"), F.col("b.valid_to"))  # least() skips nulls: open ends
    pairs = a.join(b, (F.col("a.product_id") == F.col("b.product_id")) & (F.col("a.promo_id") < F.col("b.promo_id")))
    return (pairs.where(hi.isNull() | (lo <= hi))
            .select(F.col("a.promo_id").alias("promo_a"), F.col("b.promo_id").alias("promo_b"),
                    F.col("a.product_id").alias("product_id"), lo.alias("overlap_from"), hi.alias("overlap_to"),
                    F.col("a.promo_kind").alias("kind_a"), F.col("b.promo_kind").alias("kind_b")))


def promo_peak_overlap(promos: DataFrame) -> DataFrame:
    """For each promoted product, the most promotions valid on one day, and the first stretch of days with so many.

    A sweep over the days on which promotions begin or have ended: their changes are added
    up for each day, then in the order of days.  Days on which as many begin as have ended
    change nothing, so they do not break a stretch.  ``peak_to`` is null if it never ends.
    """
    valid = promos.where("valid_from IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)")
    changes = (valid.select("product_id", F.col("valid_from").alias("day"), F.lit(1).alias("change"))
               .union(valid.where("valid_to IS NOT NULL").select("product_id", F.date_add("valid_to", 1), F.lit(-1)))
               .groupBy("product_id", "day").agg(F.sum("change").alias("change")).where("change <> 0"))
    order = "PARTITION BY product_id ORDER BY day"
    levels = changes.selectExpr("product_id", "day", f"sum(change) OVER ({order}) AS valid",
                                f"date_sub(lead(day) OVER ({order}), 1) AS last")
    # The highest level, then its earliest day.
    peaks = levels.groupBy("product_id").agg(F.max(F.struct("valid", -F.unix_date("day"), "day", "last")).alias("peak"))
    counts = promos.groupBy("product_id").agg(F.count(F.lit(1)).alias("promos"))
    return (counts.withColumnRenamed("product_id", "id").join(peaks, F.col("id").eqNullSafe(F.col("product_id")), "left")
            .select(F.col("id").alias("product_id"), "promos", F.coalesce("peak.valid", F.lit(0)).cast("bigint").alias("peak_promos"),
                    F.col("peak.day").alias("peak_from"), F.col("peak.last").alias("peak_to")))


# --- DuckDB twins -----------------------------------------------------------------

RECEIPT_SUMMARY_SQL = "WITH " + COUPON_VALUES_SQL + """,
h AS (SELECT DISTINCT bill_id, store_id, calday, bill_ts FROM bills_head),
l AS (SELECT bill_id, count(*) AS lines, sum(qty) AS units, sum(amount) AS gross
      FROM (SELECT DISTINCT bill_id, line_no, qty, amount FROM bills_item) x GROUP BY bill_id),
c AS (SELECT bill_id, count(*) AS n, sum(coupon_value) AS d FROM coupon_values WHERE matched GROUP BY bill_id)
SELECT h.bill_id, h.store_id, h.calday, h.bill_ts, CAST(coalesce(l.lines, 0) AS BIGINT) AS lines,
       CAST(l.units AS BIGINT) AS units, CAST(coalesce(l.gross, 0) AS DECIMAL(38,2)) AS gross_amount,
       CAST(coalesce(c.n, 0) AS BIGINT) AS coupons, CAST(coalesce(c.d, 0) AS DECIMAL(38,2)) AS coupon_discount,
       CAST(coalesce(l.gross, 0) - coalesce(c.d, 0) AS DECIMAL(38,2)) AS net_amount
FROM h LEFT JOIN l USING (bill_id) LEFT JOIN c USING (bill_id)"""

PROMO_PERFORMANCE_SQL = "WITH " + MATCHED_COUPONS_SQL + """,
per AS (SELECT promo_id, count(*) AS coupons, CAST(sum(coupon_value) AS DECIMAL(38,2)) AS coupon_discount,
               count(DISTINCT bill_id) AS receipts, count(DISTINCT store_id) AS stores
        FROM matched_coupons GROUP BY promo_id)
SELECT per.promo_id, p.promo_name, t.promo_kind, CAST(per.coupons AS BIGINT) AS coupons, per.coupon_discount,
       CAST(per.receipts AS BIGINT) AS receipts, CAST(per.stores AS BIGINT) AS stores,
       """ + sql_ratio("per.coupon_discount", "per.coupons", 2, num_scale=2) + """ AS avg_discount
FROM per LEFT JOIN promos p ON p.promo_id = per.promo_id LEFT JOIN promo_types t ON t.promo_type_id = p.promo_type_id"""

PROMO_KIND_DAILY_SQL = "WITH " + MATCHED_COUPONS_SQL + """
SELECT mart_date, promo_kind, CAST(count(*) AS BIGINT) AS coupons,
       CAST(sum(coupon_value) AS DECIMAL(38,2)) AS coupon_discount, CAST(count(DISTINCT promo_id) AS BIGINT) AS promos
FROM matched_coupons GROUP BY mart_date, promo_kind"""

STORE_PROMO_REDEMPTIONS_SQL = "WITH " + MATCHED_COUPONS_SQL + """,
p AS (SELECT store_id, promo_id, count(*) AS coupons, CAST(sum(coupon_value) AS DECIMAL(38,2)) AS coupon_discount,
             count(DISTINCT mart_date) AS days FROM matched_coupons GROUP BY store_id, promo_id),
s AS (SELECT p.*, sum(coupons) OVER (PARTITION BY store_id) AS store_total FROM p)
SELECT store_id, promo_id, CAST(coupons AS BIGINT) AS coupons, coupon_discount, CAST(days AS BIGINT) AS days,
       """ + sql_percent("coupons", "store_total", 2) + """ AS share_of_store_pct
FROM s"""

PROMO_WINDOW_COMPLIANCE_SQL = """
WITH c AS (SELECT c.promo_id, (c.calday < p.valid_from) AS early,
                  (p.valid_to IS NOT NULL AND c.calday > p.valid_to) AS late
           FROM (SELECT DISTINCT * FROM coupons WHERE calday IS NOT NULL) c JOIN promos p ON p.promo_id = c.promo_id),
g AS (SELECT promo_id, count(*) FILTER (WHERE NOT (early OR late)) AS inside,
             count(*) FILTER (WHERE early OR late) AS outside, count(*) FILTER (WHERE early) AS early,
             count(*) FILTER (WHERE late) AS late FROM c GROUP BY promo_id)
SELECT promo_id, CAST(inside AS BIGINT) AS inside, CAST(outside AS BIGINT) AS outside, CAST(early AS BIGINT) AS early,
       CAST(late AS BIGINT) AS late, """ + sql_percent("outside", "inside + outside", 2) + """ AS outside_pct
FROM g"""

PROMO_PRODUCT_COUPON_RATE_SQL = "WITH " + sql_receipts() + ",\n" + STORE_LINES_SQL + ",\n" + MATCHED_COUPONS_SQL + """,
pp AS (SELECT DISTINCT product_id FROM promos WHERE product_id IS NOT NULL),
sold AS (SELECT product_id, sum(qty) AS units_sold, count(DISTINCT bill_id) AS receipts FROM store_lines
         WHERE product_id IN (SELECT product_id FROM pp) GROUP BY product_id),
cu AS (SELECT product_id, count(*) AS coupon_units FROM matched_coupons
       WHERE product_id IN (SELECT product_id FROM pp) GROUP BY product_id),
j AS (SELECT coalesce(sold.product_id, cu.product_id) AS product_id, CAST(coalesce(units_sold, 0) AS BIGINT) AS units_sold,
             CAST(coalesce(coupon_units, 0) AS BIGINT) AS coupon_units, CAST(coalesce(receipts, 0) AS BIGINT) AS receipts
      FROM sold FULL JOIN cu ON sold.product_id = cu.product_id)
SELECT product_id, units_sold, coupon_units, receipts,
       CASE WHEN units_sold > 0 THEN """ + sql_percent("coupon_units", "units_sold", 2) + """ END AS coupon_rate_pct
FROM j WHERE units_sold > 0 OR coupon_units > 0"""

PROMO_OVERLAPS_SQL = """
WITH k AS (SELECT p.promo_id, p.product_id, p.valid_from, p.valid_to, t.promo_kind
           FROM promos p LEFT JOIN promo_types t ON t.promo_type_id = p.promo_type_id)
SELECT a.promo_id AS promo_a, b.promo_id AS promo_b, a.product_id,
       greatest(a.valid_from, b.valid_from) AS overlap_from,
       CASE WHEN a.valid_to IS NULL THEN b.valid_to WHEN b.valid_to IS NULL THEN a.valid_to
            ELSE least(a.valid_to, b.valid_to) END AS overlap_to,
       a.promo_kind AS kind_a, b.promo_kind AS kind_b
FROM k a JOIN k b ON a.product_id = b.product_id AND a.promo_id < b.promo_id
WHERE greatest(a.valid_from, b.valid_from) <= coalesce(least(a.valid_to, b.valid_to), a.valid_to, b.valid_to, DATE '9999-12-31')"""

PROMO_PEAK_OVERLAP_SQL = """
WITH last AS (SELECT max(greatest(valid_from, coalesce(valid_to, valid_from))) + 1 AS day FROM promos),
days AS (SELECT unnest(generate_series((SELECT min(valid_from) FROM promos), (SELECT day FROM last), INTERVAL 1 DAY))::DATE AS day),
n AS (SELECT p.product_id, d.day, count(*) AS valid FROM promos p JOIN days d ON d.day >= p.valid_from
      AND (p.valid_to IS NULL OR d.day <= p.valid_to) GROUP BY ALL),
m AS (SELECT product_id, max(valid) AS peak FROM n GROUP BY ALL),
f AS (SELECT n.product_id, m.peak, min(n.day) AS day FROM n JOIN m ON m.product_id = n.product_id AND m.peak = n.valid GROUP BY ALL),
e AS (SELECT f.*, (SELECT min(d.day) FROM days d WHERE d.day > f.day AND NOT EXISTS (SELECT 1 FROM n WHERE n.product_id = f.product_id
                   AND n.day = d.day AND n.valid = f.peak)) AS after FROM f)
SELECT p.product_id, count(*) AS promos, coalesce(any_value(e.peak), 0) AS peak_promos, any_value(e.day) AS peak_from,
       any_value(e.after) - 1 AS peak_to
FROM promos p LEFT JOIN e ON e.product_id = p.product_id GROUP BY p.product_id"""
