"""Data-quality checks on the source extracts and the mart.

Each check returns the offending rows or per-table counts, so a load can be
held back or a dashboard figure explained.  Codes and text compare exactly
(case, spaces and Unicode form included) unless a check says otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import month_start
from storepulse.functions.stats import exact_median, sql_exact_median
from storepulse.functions.text import is_nfc, nfc, squeeze_spaces
from storepulse.schemas import TABLE_ORDER
from storepulse.session import shared_dir
from storepulse.operators.facts import distinct_receipts, distinct_traffic


def receipts_without_lines(bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Headers (once each) with no receipt line of the same ``bill_id``, any date."""
    return (distinct_receipts(bills_head)
            .join(bills_item.select("bill_id"), "bill_id", "left_anti")
            .select("bill_id", "store_id", "calday", "bill_ts", "pos_no"))


def orphan_receipt_lines(bills_head: DataFrame, bills_item: DataFrame) -> DataFrame:
    """Lines whose header never arrived, rolled up per receipt number."""
    lines = bills_item.join(bills_head.select("bill_id"), "bill_id", "left_anti").distinct()
    return (lines.groupBy("bill_id")
            .agg(F.count("*").alias("lines"), F.sum("qty").cast("bigint").alias("units"),
                 F.sum("amount").cast("decimal(38,2)").alias("amount"),
                 F.min("calday").alias("first_calday"), F.max("calday").alias("last_calday")))


def reused_coupon_codes(coupons: DataFrame) -> DataFrame:
    """Coupon codes redeemed on two or more receipts (a double scan is not reuse)."""
    return (coupons.dropDuplicates()
            .groupBy("coupon_id")
            .agg(F.countDistinct("bill_id").alias("receipts"), F.count("*").alias("redemptions"),
                 F.countDistinct("store_id").alias("stores"),
                 F.min("redeemed_at").alias("first_redeemed_at"), F.max("redeemed_at").alias("last_redeemed_at"))
            .where(F.col("receipts") >= 2))


def repeated_source_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per source table: rows, distinct rows, repeated copies and keys with conflicting rows.

    Counting distinct rows groups on every column (nulls equal to nulls);
    partial aggregation before the shuffle keeps a hot key from
    concentrating raw rows in one task.
    """
    parts = []
    for name in TABLE_ORDER:
        df = tables[name]
        key = df.columns[0]
        copies = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        per_key = copies.groupBy(key).agg(F.count("*").alias("_variants"), F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.when(F.col("_variants") >= 2, 1)).alias("conflicting_keys")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "rows", "distinct_rows",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated_copies"), "conflicting_keys")


def late_arriving_rows(bills_head: DataFrame, traffic: DataFrame) -> DataFrame:
    """Delay from business date to arrival, per table and month of the business date."""
    def measure(df: DataFrame, name: str, key: str) -> DataFrame:
        rows = df.where(F.col(key).isNotNull())
        delay = F.datediff(F.to_date("loaded_at"), F.col(key))
        next_month = F.add_months(month_start(F.col(key)), 1)
        return (rows.groupBy(month_start(F.col(key)).alias("key_month"))
                .agg(F.count("*").alias("rows"),
                     F.count(F.when(delay >= 1, 1)).alias("delayed"),
                     F.count(F.when(F.col("loaded_at") >= next_month.cast("timestamp_ntz"), 1)).alias("after_close"),
                     F.max(delay).cast("int").alias("max_delay_days"))
                .select(F.lit(name).alias("table_name"), "key_month", "rows", "delayed", "after_close",
                        "max_delay_days"))
    return (measure(distinct_receipts(bills_head), "bills_head", "calday")
            .unionByName(measure(traffic.dropDuplicates(), "traffic", "date")))


def store_days_without_traffic(mart: DataFrame, traffic: DataFrame) -> DataFrame:
    """Mart store-days that sold but have no non-null footfall reading that day."""
    usable = (traffic.where(F.col("visitors").isNotNull() & F.col("date").isNotNull())
              .select(F.col("date").alias("mart_date"), "store_id").distinct())
    counters = traffic.select("store_id").distinct().withColumn("has_counter", F.lit(True))
    return (mart.where(F.col("bills") > 0)
            .join(usable, ["mart_date", "store_id"], "left_anti")
            .join(counters, "store_id", "left")
            .select("mart_date", "store_id", "bills", "turnover",
                    F.coalesce("has_counter", F.lit(False)).alias("has_counter")))


def unknown_store_codes(stores: DataFrame, bills_head: DataFrame, coupons: DataFrame,
                        traffic: DataFrame) -> DataFrame:
    """Store codes used by receipts, coupons or counters but absent from the store dimension."""
    def tag(df, date_col, kind):
        return df.where(F.col("store_id").isNotNull()).select(
            "store_id", F.col(date_col).alias("d"), *[F.lit(int(kind == k)).alias(k) for k in
                                                       ("receipts", "coupons", "readings")])
    used = (tag(distinct_receipts(bills_head), "calday", "receipts")
            .unionByName(tag(coupons.dropDuplicates(), "calday", "coupons"))
            .unionByName(tag(traffic.dropDuplicates(), "date", "readings")))
    return (used.join(stores.select("store_id"), "store_id", "left_anti")
            .groupBy("store_id")
            .agg(*[F.sum(k).cast("bigint").alias(k) for k in ("receipts", "coupons", "readings")],
                 F.min("d").alias("first_date"), F.max("d").alias("last_date")))


OPENING_HOURS = 15  # readings cover hours 8 to 22


def traffic_sensor_gaps(traffic: DataFrame) -> DataFrame:
    """Per counter and day: hours with a reading, hours with only faulty (null) readings, hours missing."""
    per_hour = (distinct_traffic(traffic)
                .groupBy("store_id", "counter_id", "date", "hour")
                .agg(F.count("visitors").alias("ok")))
    return (per_hour.groupBy("store_id", "counter_id", "date")
            .agg(F.count(F.when(F.col("ok") > 0, 1)).cast("int").alias("hours_ok"),
                 F.count(F.when(F.col("ok") == 0, 1)).cast("int").alias("hours_null"),
                 (F.lit(OPENING_HOURS) - F.count("*")).cast("int").alias("hours_missing")))


# A reading is a glitch from this many visitors on, if it is also above this multiple of the counter's median.
GLITCH_VISITORS, GLITCH_FACTOR = 1000, 10


def traffic_glitch_readings(traffic: DataFrame, min_visitors: int = GLITCH_VISITORS, factor: int = GLITCH_FACTOR) -> DataFrame:
    """Readings of at least ``min_visitors`` and over ``factor`` times the counter's median."""
    readings = traffic.dropDuplicates().where(F.col("visitors").isNotNull())
    medians = exact_median(readings, ["store_id", "counter_id"], "visitors", "counter_median")
    return (readings.where(F.col("visitors") >= min_visitors)
            .join(medians, ["store_id", "counter_id"])
            .where(F.col("visitors") > F.col("counter_median") * factor)
            .select("store_id", "counter_id", "date", "hour", "visitors", "counter_median"))


def conversion_outlier_days(mart: DataFrame, min_days: int = 7, threshold: float = 5.0) -> DataFrame:
    """Store-days whose conversion is more than ``threshold`` MADs from the store's median."""
    shared_dir(mart.sparkSession)
    days = (mart.where(F.col("visitors") > 0)
            .select("mart_date", "store_id", "bills", "visitors",
                    ((F.col("bills") * 100).cast("double") / F.col("visitors")).alias("conversion")))
    counts = days.groupBy("store_id").agg(F.count("*").alias("_days")).where(F.col("_days") >= min_days)
    # The store-day rows are read four times below; materialise them once (one row per store and day).
    days = days.join(counts.select("store_id"), "store_id").checkpoint(eager=True)
    med = exact_median(days, ["store_id"], "conversion", "store_median")
    dev = (days.join(med, "store_id")
           .withColumn("_dev", F.abs(F.col("conversion") - F.col("store_median"))))
    mad = exact_median(dev, ["store_id"], "_dev", "store_mad")
    return (dev.join(mad, "store_id")
            .where(F.col("store_mad") > 0)
            .withColumn("score", F.col("_dev") / F.col("store_mad"))
            .where(F.col("score") > threshold)
            .select("mart_date", "store_id", "bills", "visitors", "conversion", "store_median", "store_mad",
                    "score"))


def store_name_anomalies(stores: DataFrame) -> DataFrame:
    """Store names that are missing, badly spaced, not in NFC form, or clash once cleaned."""
    named = stores.select("store_id", "store_name",
                          nfc(F.col("store_name")).alias("_nfc"),
                          is_nfc(F.col("store_name")).alias("_is_nfc"))
    named = named.withColumn("clean_name", squeeze_spaces(F.col("_nfc")))
    folded = F.lower(F.col("clean_name"))
    clashes = (named.where(F.col("clean_name").isNotNull())
               .groupBy(folded.alias("_folded")).agg(F.count("*").alias("_n"))
               .where(F.col("_n") >= 2).select("_folded", F.lit(True).alias("clash")))
    flagged = named.join(clashes, folded == F.col("_folded"), "left")
    issues = F.concat_ws(",",
                         F.when(F.col("store_name").isNull(), F.lit("null_name")),
                         F.when(F.col("_nfc") != F.col("clean_name"), F.lit("spacing")),
                         F.when(~F.col("_is_nfc"), F.lit("unicode_form")),
                         F.when(F.col("clash"), F.lit("clash")))
    return (flagged.where(F.col("store_name").isNull() | (F.col("store_name") != F.col("clean_name"))
                          | F.coalesce(F.col("clash"), F.lit(False)))
            .select("store_id", "store_name", "clean_name", issues.alias("issues")))


# --- DuckDB twins -----------------------------------------------------------------

RECEIPTS_WITHOUT_LINES_SQL = """
SELECT DISTINCT h.bill_id, h.store_id, h.calday, h.bill_ts, h.pos_no FROM bills_head h
WHERE NOT EXISTS (SELECT 1 FROM bills_item i WHERE i.bill_id = h.bill_id)"""

ORPHAN_RECEIPT_LINES_SQL = """
SELECT bill_id, CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount, min(calday) AS first_calday, max(calday) AS last_calday
FROM (SELECT DISTINCT * FROM bills_item i WHERE NOT EXISTS (SELECT 1 FROM bills_head h WHERE h.bill_id = i.bill_id)) l
GROUP BY bill_id"""

REUSED_COUPON_CODES_SQL = """
SELECT coupon_id, CAST(count(DISTINCT bill_id) AS BIGINT) AS receipts, CAST(count(*) AS BIGINT) AS redemptions,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores, min(redeemed_at) AS first_redeemed_at,
       max(redeemed_at) AS last_redeemed_at
FROM (SELECT DISTINCT * FROM coupons) c GROUP BY coupon_id HAVING count(DISTINCT bill_id) >= 2"""


def _repeated_sql(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d) AS BIGINT) AS distinct_rows,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) d) AS BIGINT) AS repeated_copies,
  CAST((SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {name}) d GROUP BY {key}
                              HAVING count(*) >= 2) k) AS BIGINT) AS conflicting_keys
FROM {name}"""


_FIRST_COLUMNS = {"stores": "store_id", "promo_types": "promo_type_id", "promos": "promo_id",
                  "bills_head": "bill_id", "bills_item": "bill_id", "coupons": "coupon_id", "traffic": "store_id"}
REPEATED_SOURCE_ROWS_SQL = "\nUNION ALL\n".join(_repeated_sql(n, _FIRST_COLUMNS[n]) for n in TABLE_ORDER)

LATE_ARRIVING_ROWS_SQL = """
SELECT 'bills_head' AS table_name, CAST(date_trunc('month', calday) AS DATE) AS key_month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - calday >= 1) AS BIGINT) AS delayed,
  CAST(count(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', calday) + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT) AS after_close,
  CAST(max(CAST(loaded_at AS DATE) - calday) AS INTEGER) AS max_delay_days
FROM (SELECT DISTINCT * FROM bills_head WHERE calday IS NOT NULL) h GROUP BY 2
UNION ALL
SELECT 'traffic', CAST(date_trunc('month', date) AS DATE), CAST(count(*) AS BIGINT),
  CAST(count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date >= 1) AS BIGINT),
  CAST(count(*) FILTER (WHERE loaded_at >= CAST(date_trunc('month', date) + INTERVAL 1 MONTH AS TIMESTAMP)) AS BIGINT),
  CAST(max(CAST(loaded_at AS DATE) - date) AS INTEGER)
FROM (SELECT DISTINCT * FROM traffic WHERE date IS NOT NULL) t GROUP BY 2"""

# Over a CTE named ``mart``.
STORE_DAYS_WITHOUT_TRAFFIC_SQL = """
SELECT m.mart_date, m.store_id, m.bills, m.turnover,
       EXISTS (SELECT 1 FROM traffic t WHERE t.store_id = m.store_id) AS has_counter
FROM mart m
WHERE m.bills > 0 AND NOT EXISTS (SELECT 1 FROM traffic t WHERE t.store_id = m.store_id AND t.date = m.mart_date
                                   AND t.visitors IS NOT NULL)"""

UNKNOWN_STORE_CODES_SQL = """
WITH used AS (
  SELECT store_id, calday AS d, 1 AS receipts, 0 AS coupons, 0 AS readings FROM (SELECT DISTINCT * FROM bills_head) h
  UNION ALL SELECT store_id, calday, 0, 1, 0 FROM (SELECT DISTINCT * FROM coupons) c
  UNION ALL SELECT store_id, date, 0, 0, 1 FROM (SELECT DISTINCT * FROM traffic) t)
SELECT store_id, CAST(sum(receipts) AS BIGINT) AS receipts, CAST(sum(coupons) AS BIGINT) AS coupons,
       CAST(sum(readings) AS BIGINT) AS readings, min(d) AS first_date, max(d) AS last_date
FROM used WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)
GROUP BY store_id"""

TRAFFIC_SENSOR_GAPS_SQL = """
SELECT store_id, counter_id, date,
  CAST(count(*) FILTER (WHERE ok > 0) AS INTEGER) AS hours_ok,
  CAST(count(*) FILTER (WHERE ok = 0) AS INTEGER) AS hours_null,
  CAST(15 - count(*) AS INTEGER) AS hours_missing
FROM (SELECT store_id, counter_id, date, hour, count(visitors) AS ok
      FROM (SELECT DISTINCT * FROM traffic WHERE date IS NOT NULL) t GROUP BY 1, 2, 3, 4) h
GROUP BY 1, 2, 3"""

TRAFFIC_GLITCH_READINGS_SQL = """
WITH readings AS (SELECT DISTINCT * FROM traffic WHERE visitors IS NOT NULL),
med AS """ + sql_exact_median("readings", "store_id, counter_id", "visitors", "counter_median") + """
SELECT r.store_id, r.counter_id, r.date, r.hour, r.visitors, m.counter_median
FROM readings r JOIN med m ON m.store_id = r.store_id AND m.counter_id = r.counter_id
WHERE r.visitors >= 1000 AND r.visitors > 10 * m.counter_median"""

# Over a CTE named ``mart``.
CONVERSION_OUTLIER_DAYS_SQL = """
WITH d0 AS (SELECT mart_date, store_id, bills, visitors, CAST(bills * 100 AS DOUBLE) / visitors AS conversion
            FROM mart WHERE visitors > 0),
d AS (SELECT * FROM d0 WHERE store_id IN (SELECT store_id FROM d0 GROUP BY store_id HAVING count(*) >= 7)),
med AS """ + sql_exact_median("d", "store_id", "conversion", "store_median") + """,
dev AS (SELECT d.*, med.store_median, abs(d.conversion - med.store_median) AS dev FROM d JOIN med USING (store_id)),
mad AS """ + sql_exact_median("dev", "store_id", "dev", "store_mad") + """
SELECT dev.mart_date, dev.store_id, dev.bills, dev.visitors, dev.conversion, dev.store_median, mad.store_mad,
       dev.dev / mad.store_mad AS score
FROM dev JOIN mad USING (store_id)
WHERE mad.store_mad > 0 AND dev.dev / mad.store_mad > 5"""

STORE_NAME_ANOMALIES_SQL = r"""
WITH n AS (SELECT store_id, store_name, nfc_normalize(store_name) AS nfc,
                  trim(regexp_replace(nfc_normalize(store_name), '\s+', ' ', 'g')) AS clean_name FROM stores),
c AS (SELECT lower(clean_name) AS folded FROM n WHERE clean_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2)
SELECT store_id, store_name, clean_name,
  concat_ws(',', CASE WHEN store_name IS NULL THEN 'null_name' END,
                 CASE WHEN nfc <> clean_name THEN 'spacing' END,
                 CASE WHEN store_name <> nfc THEN 'unicode_form' END,
                 CASE WHEN lower(clean_name) IN (SELECT folded FROM c) THEN 'clash' END) AS issues
FROM n
WHERE store_name IS NULL OR store_name <> clean_name OR lower(clean_name) IN (SELECT folded FROM c)"""
