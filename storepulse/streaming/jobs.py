"""The stream jobs: receipt ingest and live store-day figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


from storepulse.functions.ratios import percent
from storepulse.operators.daily import daily_store_sales, daily_store_traffic, sales_of_lines, store_day_sales
from storepulse.operators.dimensions import with_store_attrs
from storepulse.operators.facts import receipts
from storepulse.functions.ratios import sql_percent
from storepulse.operators.facts import STORE_LINES_SQL, sql_receipts
from storepulse.plans.warehouse import warehouse_schema
from storepulse.schemas import LOAD_MONTH
from storepulse.streaming.state import (BATCH, ReceiptSums, StateTable, _exists, months_of, replace_partitions, rows_of,
                                        run_to_end, tagged_stream, within_receipts)


def _read_result(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    if not _exists(spark, path):
        return spark.createDataFrame([], schema).select(*columns)
    return spark.read.schema(schema).parquet(path).select(*columns)


# --- receipts ingest -------------------------------------------------------------------

def receipts_stream_ingest(spark: SparkSession, heads_dir: str, items_dir: str, target_root: str,
                           checkpoint_root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Append each distinct header and line once into the month-partitioned warehouse tables."""
    states = {name: StateTable(spark, f"{target_root}/{name}", name, drop_null_keys=True)
              for name in ("bills_head", "bills_item")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        for name, state in states.items():
            state.merge(rows_of(batch, name), batch_id)

    run_to_end(tagged_stream(spark, {"bills_head": heads_dir, "bills_item": items_dir}, max_files_per_trigger),
               handle, f"{checkpoint_root}/ingest")
    parts = []
    for name, state in states.items():
        schema = warehouse_schema(name)
        stored = spark.read.schema(schema).parquet(state.path) \
            if _exists(spark, state.path) else spark.createDataFrame([], schema)
        parts.append(stored.groupBy(LOAD_MONTH).agg(F.count("*").alias("rows"))
                     .select(F.lit(name).alias("table_name"), LOAD_MONTH, "rows"))
    return parts[0].unionByName(parts[1])


# --- store-day sales -------------------------------------------------------------------

SALES = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("turnover", T.DecimalType(18, 2)),
    T.StructField("items_sold", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("receipts_with_lines", T.LongType()), T.StructField("mart_date", T.DateType()),
])
SALES_COLS = ["mart_date", "store_id", "turnover", "items_sold", "lines", "receipts_with_lines"]


def _touched_days(heads: DataFrame, new_heads: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Business days of the receipts that received a header or a line in this batch."""
    touched = new_heads.select("bill_id").unionByName(new_sums.select("bill_id"))
    return (within_receipts(heads, touched).join(touched, "bill_id", "left_semi")
            .select(F.col("calday").alias("mart_date")).distinct().checkpoint())


def _heads_on(state: StateTable, days: DataFrame) -> DataFrame:
    """Headers of the given business days, from the months of these days only."""
    return state.read(months_of(days, "mart_date")).join(days.withColumnRenamed("mart_date", "calday"), "calday", "left_semi")


def summed_receipts(receipts_df: DataFrame, sums: DataFrame) -> DataFrame:
    """Amount, units and lines of each of the given receipts that has lines, from the sums held (``ReceiptSums``)."""
    return (sums.join(receipts_df, "bill_id").groupBy("mart_date", "store_id", "bill_id")
            .agg(F.sum("amount").alias("amount"), F.sum("qty").alias("qty"), F.sum("lines").alias("lines")))


def summed_sales(heads: DataFrame, sums: DataFrame) -> DataFrame:
    """As ``daily_store_sales``, from the sums held for each receipt instead of its lines."""
    return store_day_sales(summed_receipts(receipts(heads), sums))


def _replace_days(rows: DataFrame, path: str) -> None:
    """Replace the days in ``rows``, each as one file: a day has a row for each store."""
    replace_partitions(rows.repartition("mart_date"), path, "mart_date")


def receipts_stream_store_day_sales(spark: SparkSession, heads_dir: str, items_dir: str, state_root: str,
                                    result_path: str, checkpoint_root: str,
                                    max_files_per_trigger: int = 1) -> DataFrame:
    """Daily store sales kept up to date as headers and lines arrive, in any order."""
    heads_state = StateTable(spark, f"{state_root}/bills_head", "bills_head")
    lines_state = StateTable(spark, f"{state_root}/bills_item", "bills_item")
    sums = ReceiptSums(spark, f"{state_root}/receipt_sums", lines_state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_heads = heads_state.merge(rows_of(batch, "bills_head"), batch_id)
        new_sums = sums.add(lines_state.merge(rows_of(batch, "bills_item"), batch_id), batch_id)
        heads = _heads_on(heads_state, _touched_days(heads_state.read(), new_heads, new_sums))
        fresh = summed_sales(heads, within_receipts(sums.read(), heads))
        _replace_days(fresh.select(*SALES.names), result_path)

    run_to_end(tagged_stream(spark, {"bills_head": heads_dir, "bills_item": items_dir}, max_files_per_trigger),
               handle, f"{checkpoint_root}/sales")
    return _read_result(spark, result_path, SALES, SALES_COLS)


# --- store-day footfall ----------------------------------------------------------------

VISITS = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("visitors", T.LongType()),
    T.StructField("readings", T.LongType()), T.StructField("counters", T.LongType()),
    T.StructField("mart_date", T.DateType()),
])


def traffic_stream_store_day_visitors(spark: SparkSession, traffic_dir: str, state_root: str, result_path: str,
                                      checkpoint_root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Daily footfall per store kept up to date from counter readings, however late they are uploaded."""
    state = StateTable(spark, f"{state_root}/traffic", "traffic")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = state.merge(rows_of(batch, "traffic"), batch_id)
        dates = new.where(F.col("date").isNotNull()).select("date").distinct()
        fresh = daily_store_traffic(state.read(months_of(dates, "date")).join(dates, "date", "left_semi"))
        replace_partitions(fresh.select(*VISITS.names), result_path, "mart_date")

    run_to_end(tagged_stream(spark, {"traffic": traffic_dir}, max_files_per_trigger), handle,
               f"{checkpoint_root}/traffic")
    return _read_result(spark, result_path, VISITS, ["mart_date", "store_id", "visitors", "readings", "counters"])


# --- coupon redemptions per promotion and day -------------------------------------------

PROMO_DAY = T.StructType([
    T.StructField("promo_id", T.LongType()), T.StructField("redemptions", T.LongType()),
    T.StructField("codes", T.LongType()), T.StructField("stores", T.LongType()),
    T.StructField("calday", T.DateType()),
])


def coupons_stream_promo_day(spark: SparkSession, coupons_dir: str, state_root: str, result_path: str,
                             checkpoint_root: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Live redemptions, distinct codes and stores per promotion and day from the till stream."""
    state = StateTable(spark, f"{state_root}/coupons", "coupons")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = state.merge(rows_of(batch, "coupons"), batch_id)
        days = new.where(F.col("calday").isNotNull()).select("calday").distinct()
        fresh = (state.read(months_of(days, "calday")).join(days, "calday", "left_semi")
                 .groupBy("calday", "promo_id")
                 .agg(F.count("*").alias("redemptions"), F.countDistinct("coupon_id").alias("codes"),
                      F.countDistinct("store_id").alias("stores")))
        replace_partitions(fresh.select(*PROMO_DAY.names), result_path, "calday")

    run_to_end(tagged_stream(spark, {"coupons": coupons_dir}, max_files_per_trigger), handle,
               f"{checkpoint_root}/coupons")
    return _read_result(spark, result_path, PROMO_DAY, ["calday", "promo_id", "redemptions", "codes", "stores"])


# --- live store-day KPIs ---------------------------------------------------------------

INTRADAY = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("store_name", T.StringType()),
    T.StructField("turnover", T.DecimalType(18, 2)), T.StructField("items_sold", T.LongType()),
    T.StructField("bills", T.LongType()), T.StructField("visitors", T.LongType()),
    T.StructField("conversion_pct", T.DecimalType(38, 2)), T.StructField("mart_date", T.DateType()),
])


def intraday_kpis(heads: DataFrame, lines: DataFrame, traffic: DataFrame, stores: DataFrame, sales=sales_of_lines) -> DataFrame:
    """Turnover, units, receipts, visitors and conversion per store and day (no coupon side).

    ``sales`` gives the sums of some receipts from ``lines``, which are sums already with ``summed_receipts``.
    """
    r = receipts(heads)
    sold = (sales(r, lines).groupBy("mart_date", "store_id")
            .agg(F.sum("amount").alias("t"), F.sum("qty").alias("q")))
    bills = r.groupBy("mart_date", "store_id").agg(F.count("*").alias("b"))
    visits = (traffic.where(F.col("date").isNotNull()).distinct()
              .groupBy(F.col("date").alias("mart_date"), "store_id").agg(F.sum("visitors").alias("v")))
    z = F.lit(0)
    parts = (sold.select("mart_date", "store_id", "t", "q", z.alias("b"), z.alias("v"))
             .unionByName(bills.select("mart_date", "store_id", z.alias("t"), z.alias("q"), "b", z.alias("v")))
             .unionByName(visits.select("mart_date", "store_id", z.alias("t"), z.alias("q"), z.alias("b"), "v")))
    day = (parts.groupBy("mart_date", "store_id")
           .agg(F.coalesce(F.sum("t"), z).cast("decimal(18,2)").alias("turnover"),
                F.coalesce(F.sum("q"), z).cast("bigint").alias("items_sold"),
                F.coalesce(F.sum("b"), z).cast("bigint").alias("bills"),
                F.coalesce(F.sum("v"), z).cast("bigint").alias("visitors")))
    return (with_store_attrs(day, stores, "store_name")
            .withColumn("conversion_pct", percent(F.col("bills"), F.col("visitors"), 2)))


def intraday_store_kpi_stream(spark: SparkSession, heads_dir: str, items_dir: str, traffic_dir: str,
                              stores: DataFrame, state_root: str, result_path: str, checkpoint_root: str,
                              max_files_per_trigger: int = 1) -> DataFrame:
    """Live store-day KPIs from the receipt and counter streams, whichever side arrives first."""
    states = {n: StateTable(spark, f"{state_root}/{n}", n) for n in ("bills_head", "bills_item", "traffic")}
    sums = ReceiptSums(spark, f"{state_root}/receipt_sums", states["bills_item"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = {n: s.merge(rows_of(batch, n), batch_id) for n, s in states.items()}
        new_sums = sums.add(new["bills_item"], batch_id)
        days = (_touched_days(states["bills_head"].read(), new["bills_head"], new_sums)
                .unionByName(new["traffic"].where(F.col("date").isNotNull())
                             .select(F.col("date").alias("mart_date")))
                .distinct())
        heads = _heads_on(states["bills_head"], days)
        traffic = states["traffic"].read(months_of(days, "mart_date")).join(days.withColumnRenamed("mart_date", "date"), "date", "left_semi")
        fresh = intraday_kpis(heads, within_receipts(sums.read(), heads), traffic, stores, summed_receipts)
        _replace_days(fresh.select(*INTRADAY.names), result_path)

    sources = {"bills_head": heads_dir, "bills_item": items_dir, "traffic": traffic_dir}
    run_to_end(tagged_stream(spark, sources, max_files_per_trigger), handle, f"{checkpoint_root}/intraday")
    return _read_result(spark, result_path, INTRADAY,
                        ["mart_date", "store_id", "store_name", "turnover", "items_sold", "bills", "visitors",
                         "conversion_pct"])


# --- on-time sales with a lateness cut-off ------------------------------------------------

ON_TIME = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("turnover", T.DecimalType(18, 2)),
    T.StructField("items_sold", T.LongType()), T.StructField("lines", T.LongType()),
    T.StructField("receipts_with_lines", T.LongType()), T.StructField("late_bills", T.LongType()),
    T.StructField("mart_date", T.DateType()),
])


def is_late(lateness_days: int) -> F.Column:
    """A receipt is late when it reached the source on or after calday + lateness_days at 00:00."""
    cutoff = F.date_add(F.col("calday"), lateness_days).cast("timestamp_ntz")
    return F.col("loaded_at") >= cutoff


def on_time_sales(heads: DataFrame, lines: DataFrame, lateness_days: int, sales=daily_store_sales) -> DataFrame:
    """Sales over on-time receipts and the count of late receipts, per store and day.

    ``sales`` gives the sales of some headers from ``lines``, which are sums per receipt with ``summed_sales``.
    """
    stamped = heads.where(F.col("store_id").isNotNull() & F.col("calday").isNotNull())
    on_time = sales(stamped.where(~is_late(lateness_days)), lines)
    late = (receipts(stamped.where(is_late(lateness_days)))
            .groupBy("mart_date", "store_id").agg(F.count("*").alias("late_bills")))
    both = on_time.join(late, ["mart_date", "store_id"], "full")
    return both.select(
        "mart_date", "store_id",
        F.coalesce("turnover", F.lit(0)).cast("decimal(18,2)").alias("turnover"),
        F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("receipts_with_lines", F.lit(0)).cast("bigint").alias("receipts_with_lines"),
        F.coalesce("late_bills", F.lit(0)).cast("bigint").alias("late_bills"))


def receipts_stream_on_time_sales(spark: SparkSession, heads_dir: str, items_dir: str, state_root: str,
                                  result_path: str, late_path: str, checkpoint_root: str,
                                  lateness_days: int = 2, max_files_per_trigger: int = 1) -> DataFrame:
    """Daily store sales over on-time receipts; late receipts go to the side table at ``late_path``."""
    heads_state = StateTable(spark, f"{state_root}/bills_head", "bills_head")
    lines_state = StateTable(spark, f"{state_root}/bills_item", "bills_item")
    sums = ReceiptSums(spark, f"{state_root}/receipt_sums", lines_state)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_heads = heads_state.merge(rows_of(batch, "bills_head"), batch_id)
        new_sums = sums.add(lines_state.merge(rows_of(batch, "bills_item"), batch_id), batch_id)
        # One partition for each batch, so that a batch that runs again replaces its own late rows.
        replace_partitions(new_heads.where(F.col("store_id").isNotNull() & F.col("calday").isNotNull()
                                           & is_late(lateness_days)).withColumn(BATCH, F.lit(batch_id)), late_path, BATCH)
        heads = _heads_on(heads_state, _touched_days(heads_state.read(), new_heads, new_sums))
        fresh = on_time_sales(heads, within_receipts(sums.read(), heads), lateness_days, summed_sales)
        _replace_days(fresh.select(*ON_TIME.names), result_path)

    run_to_end(tagged_stream(spark, {"bills_head": heads_dir, "bills_item": items_dir}, max_files_per_trigger),
               handle, f"{checkpoint_root}/on_time")
    return _read_result(spark, result_path, ON_TIME,
                        ["mart_date", "store_id", "turnover", "items_sold", "lines", "receipts_with_lines",
                         "late_bills"])




# --- DuckDB twins of the final results (placeholder lateness_days for the last) ----------

RECEIPTS_STREAM_INGEST_SQL = """
SELECT 'bills_head' AS table_name, CAST(date_trunc('month', calday) AS DATE) AS load_month, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM bills_head WHERE calday IS NOT NULL) h GROUP BY 2
UNION ALL
SELECT 'bills_item', CAST(date_trunc('month', calday) AS DATE), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM bills_item WHERE calday IS NOT NULL) l GROUP BY 2"""

COUPONS_STREAM_PROMO_DAY_SQL = """
SELECT calday, promo_id, CAST(count(*) AS BIGINT) AS redemptions, CAST(count(DISTINCT coupon_id) AS BIGINT) AS codes,
       CAST(count(DISTINCT store_id) AS BIGINT) AS stores
FROM (SELECT DISTINCT * FROM coupons WHERE calday IS NOT NULL) c GROUP BY calday, promo_id"""

INTRADAY_STORE_KPI_STREAM_SQL = "WITH " + sql_receipts() + ",\n" + STORE_LINES_SQL + """,
s AS (SELECT mart_date, store_id, sum(amount) AS t, sum(qty) AS q FROM store_lines GROUP BY 1, 2),
b AS (SELECT mart_date, store_id, count(*) AS b FROM receipts GROUP BY 1, 2),
v AS (SELECT date AS mart_date, store_id, sum(visitors) AS v FROM (SELECT DISTINCT * FROM traffic WHERE date IS NOT NULL) x
      GROUP BY 1, 2),
k AS (SELECT mart_date, store_id FROM s UNION SELECT mart_date, store_id FROM b UNION SELECT mart_date, store_id FROM v),
d AS (SELECT k.mart_date, k.store_id, st.store_name, CAST(coalesce(s.t, 0) AS DECIMAL(18,2)) AS turnover,
             CAST(coalesce(s.q, 0) AS BIGINT) AS items_sold, CAST(coalesce(b.b, 0) AS BIGINT) AS bills,
             CAST(coalesce(v.v, 0) AS BIGINT) AS visitors
      FROM k LEFT JOIN s USING (mart_date, store_id) LEFT JOIN b USING (mart_date, store_id)
      LEFT JOIN v USING (mart_date, store_id) LEFT JOIN stores st ON st.store_id = k.store_id)
SELECT mart_date, store_id, store_name, turnover, items_sold, bills, visitors,
       """ + sql_percent("bills", "visitors", 2) + """ AS conversion_pct
FROM d"""

RECEIPTS_STREAM_ON_TIME_SALES_SQL = """
WITH h AS (SELECT DISTINCT bill_id, store_id, calday AS mart_date,
                  loaded_at >= CAST(calday + {lateness_days} AS TIMESTAMP) AS late
           FROM bills_head WHERE store_id IS NOT NULL AND calday IS NOT NULL),
l AS (SELECT DISTINCT i.bill_id, i.line_no, i.qty, i.amount, h.mart_date, h.store_id
      FROM bills_item i JOIN h ON h.bill_id = i.bill_id WHERE NOT h.late),
s AS (SELECT mart_date, store_id, sum(amount) AS t, sum(qty) AS q, count(*) AS n, count(DISTINCT bill_id) AS r
      FROM l GROUP BY 1, 2),
lt AS (SELECT mart_date, store_id, count(*) AS late_bills FROM h WHERE late GROUP BY 1, 2)
SELECT coalesce(s.mart_date, lt.mart_date) AS mart_date, coalesce(s.store_id, lt.store_id) AS store_id,
       CAST(coalesce(s.t, 0) AS DECIMAL(18,2)) AS turnover, CAST(coalesce(s.q, 0) AS BIGINT) AS items_sold,
       CAST(coalesce(s.n, 0) AS BIGINT) AS lines, CAST(coalesce(s.r, 0) AS BIGINT) AS receipts_with_lines,
       CAST(coalesce(lt.late_bills, 0) AS BIGINT) AS late_bills
FROM s FULL JOIN lt ON s.mart_date = lt.mart_date AND s.store_id = lt.store_id"""
