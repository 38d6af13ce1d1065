"""Coupon discounts spread over receipt lines, and coupons led back to their receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.operators.coupons import COUPON_COLS, COUPON_VALUES_SQL, coupon_prices, value_coupons
from storepulse.operators.facts import LINE_COLS, dealt, distinct_heads, task_count


def receipt_line_discounts(coupons: DataFrame, promos: DataFrame, promo_types: DataFrame,
                           bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Every line of a known receipt with its part of the receipt's coupon discounts.

    What the coupons of a product take off a receipt goes to the lines of that product in
    proportion to their amounts, by largest remainders: each line first gets its share
    rounded down to kopecks, and the kopecks left over go one each to the lines that lost
    most by rounding (then to the smaller line number).  The parts therefore always add up
    to the whole.  Null and negative amounts weigh nothing; if nothing weighs anything, all
    lines weigh the same.

    All steps after the join to the receipts keep its partitioning by ``bill_id``.
    """
    heads = bills_head.select("bill_id", "store_id", "calday").distinct()
    lines = bills_item.select(*LINE_COLS).join(heads, "bill_id").distinct()
    off = (value_coupons(coupons, heads.withColumnRenamed("calday", "mart_date"), promos, promo_types,
                         coupon_prices(coupons, lines), "inner")
           .where("matched").groupBy("bill_id", "product_id").agg(F.sum("coupon_value").alias("total")))
    group = "PARTITION BY bill_id, product_id"
    return (lines.join(off, ["bill_id", "product_id"], "left")
            .withColumn("kopecks", F.expr("CAST(coalesce(total, 0) * 100 AS decimal(18,0))"))
            .withColumn("weight", F.expr("CAST(greatest(coalesce(amount, 0), 0) * 100 AS decimal(20,0))"))
            .withColumn("weight", F.expr(f"if(sum(weight) OVER ({group}) = 0, CAST(1 AS decimal(20,0)), weight)"))
            .withColumn("weights", F.expr(f"CAST(sum(weight) OVER ({group}) AS decimal(20,0))"))
            .withColumn("rest", F.expr("(kopecks * weight) % weights"))
            .withColumn("share", F.expr("(kopecks * weight) div weights"))
            .withColumn("left_over", F.expr(f"kopecks - sum(share) OVER ({group})"))
            .withColumn("place", F.expr(f"row_number() OVER ({group} ORDER BY rest DESC, line_no)"))
            .withColumn("discount", F.expr("CAST((share + if(place <= left_over, 1, 0)) * 0.01BD AS decimal(38,2))"))
            .selectExpr("bill_id", "line_no", "store_id", "calday", "product_id", "qty", "amount", "discount",
                        "CAST(amount - discount AS decimal(38,2)) AS net_amount"))


def _micros(column: str) -> F.Column:
    """A wall-clock time as a number of microseconds, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")


def coupon_receipt_recovery(coupons: DataFrame, bills_head: DataFrame, bills_item: DataFrame,
                            window_minutes: int = 5) -> DataFrame:
    """For every distinct coupon row, the receipt it most likely belongs to.

    That is the first receipt of the coupon's store, from the scan of the coupon until
    ``window_minutes`` later, that has a line of its product; of receipts at the same time,
    the one with the smaller number.  The recorded receipt number is only compared.

    An as-of join without pairs: coupons and receipts of one store, product and time slot
    are put in one order, from late to early, in which each coupon looks back at the last
    receipt before it.  A slot is as long as the window, so a coupon stands in its own slot
    and in the next one.  Slots also divide a busy store and a popular product.

    Each step is dealt into as many tasks as the receipts need, so a task does not grow
    with the tables.
    """
    slot = window_minutes * 60_000_000
    tasks = task_count(bills_head)
    scanned = coupons.select(*COUPON_COLS).distinct()
    products = dealt(scanned.where("product_id IS NOT NULL").select("product_id").distinct(), tasks, "product_id")
    sold = bills_item.select("bill_id", "product_id").join(products, "product_id", "left_semi")
    heads = distinct_heads(bills_head.where("store_id IS NOT NULL").select("bill_id", "store_id", "bill_ts"))
    receipts = (sold.join(heads, "bill_id").distinct()
                .withColumn("at", _micros("bill_ts"))
                .selectExpr("store_id", "product_id", f"at div {slot} AS slot", "at",
                            "struct(bill_ts, bill_id) AS receipt", "NULL AS coupon"))
    waiting = (scanned.withColumn("at", _micros("redeemed_at"))
               .selectExpr("store_id", "product_id", f"explode(array(at div {slot}, at div {slot} + 1)) AS slot", "at",
                           "NULL AS receipt", f"struct({', '.join(COUPON_COLS)}) AS coupon"))
    found = (dealt(receipts.unionByName(waiting), tasks, "store_id", "product_id", "slot")
             .withColumn("next", F.expr("last(receipt, true) OVER (PARTITION BY store_id, product_id, slot ORDER BY at DESC, "
                                        "receipt.bill_id DESC NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"))
             .where("coupon IS NOT NULL")
             .withColumn("next", F.when(_micros("next.bill_ts") <= F.col("at") + slot, F.col("next"))))
    return (dealt(found.select("coupon", "next"), tasks, "coupon").groupBy("coupon").agg(F.min("next").alias("next"))
            .select("coupon.*", F.col("next.bill_id").alias("likely_bill_id"), F.col("next.bill_ts").alias("likely_bill_ts"))
            .withColumn("agrees", F.expr("coalesce(likely_bill_id = bill_id, false)")))


# --- DuckDB twins ---------------------------------------------------------------------------

RECEIPT_LINE_DISCOUNTS_SQL = "WITH " + COUPON_VALUES_SQL + """,
off AS (SELECT bill_id, product_id, CAST(sum(coupon_value) * 100 AS HUGEINT) AS kopecks FROM coupon_values WHERE matched GROUP BY ALL),
l AS (SELECT DISTINCT i.bill_id, i.line_no, h.store_id, h.calday, i.product_id, i.qty, i.amount
      FROM bills_item i JOIN heads_all h ON h.bill_id = i.bill_id),
w AS (SELECT l.*, coalesce(off.kopecks, 0) AS kopecks, CAST(greatest(coalesce(l.amount, 0), 0) * 100 AS HUGEINT) AS raw
      FROM l LEFT JOIN off ON off.bill_id = l.bill_id AND off.product_id = l.product_id),
v AS (SELECT *, CASE WHEN sum(raw) OVER g = 0 THEN 1 ELSE raw END AS weight FROM w WINDOW g AS (PARTITION BY bill_id, product_id)),
s AS (SELECT *, CAST(sum(weight) OVER g AS HUGEINT) AS weights FROM v WINDOW g AS (PARTITION BY bill_id, product_id)),
r AS (SELECT *, (kopecks * weight) // weights AS share, (kopecks * weight) % weights AS rest FROM s),
p AS (SELECT *, kopecks - sum(share) OVER (PARTITION BY bill_id, product_id) AS left_over,
             row_number() OVER (PARTITION BY bill_id, product_id ORDER BY rest DESC, line_no) AS place FROM r),
d AS (SELECT *, CAST(CAST(share + CASE WHEN place <= left_over THEN 1 ELSE 0 END AS DECIMAL(34,0)) * 0.01 AS DECIMAL(38,2)) AS discount FROM p)
SELECT bill_id, line_no, store_id, calday, product_id, qty, amount, discount, CAST(amount - discount AS DECIMAL(38,2)) AS net_amount
FROM d"""

# Placeholder window_minutes.
COUPON_RECEIPT_RECOVERY_SQL = """
WITH c AS (SELECT DISTINCT coupon_id, store_id, bill_id, promo_id, product_id, calday, redeemed_at FROM coupons),
n AS (SELECT row_number() OVER () AS id, * FROM c),
r AS (SELECT DISTINCT h.bill_id, h.store_id, h.bill_ts, i.product_id FROM bills_head h JOIN bills_item i ON i.bill_id = h.bill_id),
f AS (SELECT n.id, min((r.bill_ts, r.bill_id)) AS likely FROM n JOIN r ON r.store_id = n.store_id AND r.product_id = n.product_id
      AND r.bill_ts BETWEEN n.redeemed_at AND n.redeemed_at + INTERVAL {window_minutes} MINUTE GROUP BY n.id)
SELECT n.* EXCLUDE (id), f.likely[2] AS likely_bill_id, f.likely[1] AS likely_bill_ts, coalesce(f.likely[2] = n.bill_id, false) AS agrees
FROM n LEFT JOIN f USING (id)"""
