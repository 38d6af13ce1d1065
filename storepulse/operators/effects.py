"""What a promotion did to the stores that used it, measured against similar stores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, to_date
from storepulse.schemas import MEASURES

# Each ratio of the store report: what is divided by what, and how it is scaled.
RATIOS = {"promo_share_effect": ("promo_items", "items_sold", 100), "items_per_bill_effect": ("items_sold", "bills", 1),
          "conversion_effect": ("bills", "visitors", 100), "avg_bill_effect": ("turnover", "bills", 1),
          "revenue_per_visitor_effect": ("turnover", "visitors", 1)}
SUMS = ["turnover", "items_sold", "bills", "visitors", "promo_items"]
PERIODS = ("before", "after")


def _period_sums(mart: DataFrame, begins: DataFrame, days: int) -> DataFrame:
    """Sums of each store over the days before and after each date of ``begins``, for stores with receipts in both."""
    begin = F.explode(F.sequence(F.date_sub("mart_date", days - 1), F.date_add("mart_date", days))).alias("begin")
    rows = (mart.select("store_id", "mart_date", begin, *MEASURES).join(begins, "begin", "left_semi")
            .withColumn("before", F.col("mart_date") < F.col("begin")))
    return (rows.groupBy("begin", "store_id")
            .agg(*[F.expr(f"coalesce(sum(if(before = {period == 'before'}, {m}, 0)), 0) AS {m}_{period}") for m in SUMS for period in PERIODS])
            .where("bills_before > 0 AND bills_after > 0"))


def promo_effect_similar_stores(mart: DataFrame, promos: DataFrame, redemptions: DataFrame, start: DateLike, end: DateLike,
                                days: int = 28) -> DataFrame:
    """Difference in differences of the KPIs between the users of each promotion and their most similar non-users.

    ``redemptions`` has the matched coupons (promo_id, store_id, mart_date).  Users are the
    stores with one in the ``days`` days from the promotion's first day on.  Each is paired
    with the other store whose turnover in the ``days`` days before came closest.  An effect
    is how much more the users' ratio changed than that of the paired stores.

    All stores of a promotion are put in the order of their earlier turnover; the nearest
    other store is the last one before a user or the first one after it, so no pairs are
    formed.  Promotions whose two periods do not both lie in ``[start, end]`` are left out.
    """
    begun = (promos.select("promo_id", F.col("valid_from").alias("begin"))
             .where((F.date_sub("begin", days) >= F.lit(to_date(start))) & (F.date_add("begin", days - 1) <= F.lit(to_date(end)))))
    stores = _period_sums(mart, begun.select("begin").distinct(), days)
    used = (redemptions.select("promo_id", "store_id", "mart_date").distinct().join(begun, "promo_id")
            .where((F.col("mart_date") >= F.col("begin")) & (F.col("mart_date") < F.date_add("begin", days)))
            .select("promo_id", "store_id").distinct().withColumn("user", F.lit(True)))
    member = F.struct("store_id", *[f"{m}_{period}" for m in SUMS for period in PERIODS])
    rows = (begun.join(stores, "begin").join(used, ["promo_id", "store_id"], "left")
            .select("promo_id", F.col("turnover_before").alias("size"), "store_id", F.coalesce("user", F.lit(False)).alias("user"),
                    member.alias("member")))
    # Of other stores with equal turnover the first in order of store_id counts, in both directions.
    others = rows.where("NOT user").groupBy("promo_id", "size").agg(F.min("member").alias("other"))
    ranked = (rows.where("user").select("promo_id", "size", "member")
              .unionByName(others, allowMissingColumns=True)
              .withColumns({side: F.expr(f"last(if(other IS NULL, NULL, struct(size, other)), true) OVER (PARTITION BY promo_id ORDER BY size {way})")
                            for side, way in (("below", "ASC"), ("above", "DESC"))}).where("member IS NOT NULL"))
    # least() of structs compares the distance first, then the store; it skips a side without a store.
    nearest = F.expr("least(" + ", ".join(f"if({side} IS NULL, NULL, struct(abs(size - {side}.size) AS gap, {side}.other AS other))"
                                          for side in ("below", "above")) + ")")
    pairs = ranked.withColumn("paired", nearest).where("paired IS NOT NULL")
    sums = pairs.groupBy("promo_id").agg(F.count(F.lit(1)).alias("users"), *[
        F.sum(f"{side}.{m}_{period}").cast("double").alias(f"{group}_{m}_{period}")
        for group, side in (("users", "member"), ("paired", "paired.other")) for m in SUMS for period in PERIODS])

    def ratio(group: str, period: str, top: str, bottom: str, scale: int) -> str:
        return f"try_divide({scale} * {group}_{top}_{period}, {group}_{bottom}_{period})"

    return sums.selectExpr("promo_id", "users", *[
        f"({ratio('users', 'after', *r)} - {ratio('users', 'before', *r)}) - "
        f"({ratio('paired', 'after', *r)} - {ratio('paired', 'before', *r)}) AS {name}" for name, r in RATIOS.items()])


# --- DuckDB twin over the CTEs of the mart (placeholders start/end) ----------------------------------

PROMO_EFFECT_SIMILAR_STORES_SQL = """
WITH b AS (SELECT promo_id, valid_from AS v FROM promos WHERE valid_from - 28 >= DATE '{start}' AND valid_from + 27 <= DATE '{end}'),
s AS (SELECT b.promo_id, m.store_id, """ + ", ".join(
    f"coalesce(sum(m.{m}) FILTER (WHERE {test}), 0) AS {m}_{period}" for m in SUMS
    for period, test in (("before", "m.mart_date < b.v"), ("after", "m.mart_date >= b.v"))) + """
      FROM b JOIN mart m ON m.mart_date BETWEEN b.v - 28 AND b.v + 27 GROUP BY ALL HAVING bills_before > 0 AND bills_after > 0),
u AS (SELECT DISTINCT c.promo_id, c.store_id FROM matched_coupons c JOIN b ON b.promo_id = c.promo_id AND c.mart_date BETWEEN b.v AND b.v + 27),
f AS (SELECT s.*, u.store_id IS NOT NULL AS used FROM s LEFT JOIN u ON u.promo_id = s.promo_id AND u.store_id = s.store_id),
p AS (SELECT a.promo_id, a.store_id, o.store_id AS other, row_number() OVER (PARTITION BY a.promo_id, a.store_id
             ORDER BY abs(a.turnover_before - o.turnover_before), o.store_id) AS k
      FROM f a JOIN f o ON o.promo_id = a.promo_id AND a.used AND NOT o.used),
g AS (SELECT p.promo_id, count(*) AS users, """ + ", ".join(
    f"CAST(sum({side}.{m}_{period}) AS DOUBLE) AS {group}_{m}_{period}" for group, side in (("users", "x"), ("paired", "y"))
    for m in SUMS for period in PERIODS) + """
      FROM p JOIN s x ON x.promo_id = p.promo_id AND x.store_id = p.store_id JOIN s y ON y.promo_id = p.promo_id AND y.store_id = p.other
      WHERE k = 1 GROUP BY p.promo_id)
SELECT promo_id, users, """ + ", ".join(
    f"round(({scale} * users_{top}_after / nullif(users_{bottom}_after, 0) - {scale} * users_{top}_before / nullif(users_{bottom}_before, 0))"
    f" - ({scale} * paired_{top}_after / nullif(paired_{bottom}_after, 0) - {scale} * paired_{top}_before / nullif(paired_{bottom}_before, 0)), 6)"
    f" AS {name}" for name, (top, bottom, scale) in RATIOS.items()) + """
FROM g"""
