"""Coupon misuse scoring and promotion uplift.

Neither has one right answer; both are built from the monitoring questions
the coupon programme raises and expose every signal next to the score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.ratios import percent
from storepulse.operators.coupons import all_coupon_values, matched_coupons
from storepulse.operators.facts import receipts, store_lines

# Weights of the misuse signals in a receipt's score.
WEIGHTS = {"reused_codes": 3, "not_on_receipt": 2, "store_mismatch": 2, "timing_anomalies": 1,
           "outside_window": 1}
# A scan more than this many minutes before the sale, or any time after it, is a timing anomaly.
EARLY_SCAN_MINUTES = 30


def coupon_misuse_scoring(coupons: DataFrame, bills_head: DataFrame, bills_item: DataFrame,
                          promos: DataFrame, promo_types: DataFrame) -> DataFrame:
    """Receipts with at least one misuse signal, scored, with their till's totals.

    Signals per receipt: coupon codes also redeemed on another receipt,
    coupons for a product not on the receipt, coupons scanned at another store
    than the receipt's, scans after the sale or long before it, and
    redemptions outside the promotion's validity window.  Receipts without a
    store code, and coupons whose receipt never arrived, count as one till each.
    """
    distinct = coupons.dropDuplicates()
    reused = (distinct.groupBy("coupon_id").agg(F.countDistinct("bill_id").alias("_receipts"))
              .where(F.col("_receipts") >= 2).select("coupon_id", F.lit(True).alias("_reused")))
    valued = all_coupon_values(coupons, promos, promo_types, bills_head, bills_item)
    heads = bills_head.select("bill_id", F.col("store_id").alias("bill_store"), "pos_no", "bill_ts").distinct()
    windows = promos.select("promo_id", "valid_from", "valid_to")
    c = (distinct.join(reused, "coupon_id", "left")
         .join(heads, "bill_id", "left")
         .join(windows, "promo_id", "left")
         .join(valued.select("coupon_id", "bill_id", "promo_id", "redeemed_at", "on_receipt", "has_receipt")
               .dropDuplicates(["coupon_id", "bill_id", "promo_id", "redeemed_at"]),
               ["coupon_id", "bill_id", "promo_id", "redeemed_at"], "left"))
    early = F.col("redeemed_at") < F.col("bill_ts") - F.expr(f"INTERVAL {EARLY_SCAN_MINUTES} MINUTES")
    flags = c.select(
        "bill_id", "bill_store", "pos_no", "calday",
        F.coalesce("_reused", F.lit(False)).alias("reused_codes"),
        (F.col("product_id").isNotNull() & ~F.coalesce("on_receipt", F.lit(False))).alias("not_on_receipt"),
        (F.col("store_id") != F.col("bill_store")).alias("store_mismatch"),
        ((F.col("redeemed_at") > F.col("bill_ts")) | early).alias("timing_anomalies"),
        ((F.col("calday") < F.col("valid_from")) | (F.col("calday") > F.col("valid_to"))).alias("outside_window"))
    per_bill = (flags.groupBy("bill_id", "bill_store", "pos_no")
                .agg(F.count("*").alias("coupons"), F.min("calday").alias("calday"),
                     *[F.count(F.when(F.col(s), 1)).alias(s) for s in WEIGHTS]))
    score = sum(F.col(s) * w for s, w in WEIGHTS.items())
    scored = per_bill.withColumn("score", score.cast("bigint")).where(F.col("score") > 0)
    tills = (scored.groupBy("bill_store", "pos_no")
             .agg(F.count("*").alias("till_flagged_receipts"), F.sum("score").alias("till_score")))
    tills = tills.select(F.col("bill_store").alias("_store"), F.col("pos_no").alias("_pos"),
                         "till_flagged_receipts", "till_score")
    return (scored.join(tills, F.col("bill_store").eqNullSafe(F.col("_store"))
                        & F.col("pos_no").eqNullSafe(F.col("_pos")))
            .select("bill_id", F.col("bill_store").alias("store_id"), "pos_no", "calday", "coupons",
                    *WEIGHTS, "score", "till_flagged_receipts", "till_score"))


def promo_uplift_estimate(promos: DataFrame, coupons: DataFrame, bills_head: DataFrame,
                          bills_item: DataFrame, promo_types: DataFrame) -> DataFrame:
    """Extra units of each promotion's product sold inside its validity window.

    Baseline: the product's mean daily units on trading days outside the
    window; expected units are that baseline times the window's trading days;
    uplift is actual minus expected.  Trading days are the days with receipts.
    """
    r = receipts(bills_head)
    lines = store_lines(bills_item, r).where("product_id IS NOT NULL")
    units = (lines.groupBy("product_id", "mart_date").agg(F.sum("qty").alias("units")))
    calendar = r.select("mart_date").distinct()
    bounds = calendar.agg(F.min("mart_date").alias("lo"), F.max("mart_date").alias("hi")).first()
    p = promos.select("promo_id", "product_id", "valid_from", "valid_to")
    # A promotion that ended before the first trading day, or began after the last, has no days here.
    inside = ((F.col("valid_from") <= F.lit(bounds["hi"])) & (F.coalesce("valid_to", F.lit(bounds["hi"])) >= F.lit(bounds["lo"]))
              & (F.coalesce("valid_to", F.lit(bounds["hi"])) >= F.col("valid_from")))
    window_days = (p.where(inside).select("promo_id", F.explode(F.sequence(
        F.greatest(F.col("valid_from"), F.lit(bounds["lo"])),
        F.least(F.coalesce(F.col("valid_to"), F.lit(bounds["hi"])), F.lit(bounds["hi"])))).alias("mart_date"))
        .join(calendar, "mart_date"))
    days_in = window_days.groupBy("promo_id").agg(F.count("*").alias("days_in"))
    total_days = calendar.agg(F.count("*").alias("days_all")).first()["days_all"]
    in_units = (window_days.join(p.select("promo_id", "product_id"), "promo_id")
                .join(units, ["product_id", "mart_date"]).groupBy("promo_id").agg(F.sum("units").alias("units_in")))
    all_units = units.groupBy("product_id").agg(F.sum("units").alias("units_all"))
    matched = (matched_coupons(coupons, promos, promo_types, bills_head, bills_item, receipts_df=r, lines_df=lines)
               .groupBy("promo_id").agg(F.count("*").alias("coupon_units")))
    base = (p.join(days_in, "promo_id", "left").join(in_units, "promo_id", "left")
            .join(all_units, "product_id", "left").join(matched, "promo_id", "left")
            .select("promo_id", "product_id",
                    F.coalesce("days_in", F.lit(0)).alias("days_in"),
                    (F.lit(total_days) - F.coalesce("days_in", F.lit(0))).alias("days_out"),
                    F.coalesce("units_in", F.lit(0)).alias("units_in"),
                    (F.coalesce("units_all", F.lit(0)) - F.coalesce("units_in", F.lit(0))).alias("units_out"),
                    F.coalesce("coupon_units", F.lit(0)).alias("coupon_units")))
    baseline = F.when(F.col("days_out") > 0, F.col("units_out").cast("double") / F.col("days_out"))
    expected = baseline * F.col("days_in")
    return (base.withColumn("baseline_daily_units", baseline)
            .withColumn("expected_units", expected)
            .withColumn("uplift_units", F.col("units_in") - F.col("expected_units"))
            .withColumn("uplift_pct", percent(F.col("uplift_units").cast("decimal(38,6)"),
                                              F.col("expected_units").cast("decimal(38,6)"), 1)))
