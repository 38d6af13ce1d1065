"""Runnable jobs: each reads the source extracts in a folder and returns its result.

Every function takes ``(spark, source_dir, ...)``; the keyword parameters
default to whole-table runs.  Jobs that write tables put them in a fresh
folder under the session's shared folder (``spark.checkpoint.dir``) unless a
location is given, and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, to_date
from storepulse.operators import (approx, assortment, baskets, counters, daily, discounts, effects, kpis, mart, models, promos,
                                  quality, scoring, tills)
from storepulse.operators import coupons as cpn
from storepulse.plans import marts, sketches, warehouse
from storepulse.schemas import TABLE_ORDER
from storepulse.session import new_run_dir
from storepulse.sources.tables import source_tables

# Day used by the single-day jobs when none is given.
DEFAULT_DAY = "2021-01-15"
# Days that the mart is filled with when no range is given.
MART_RANGE = ("2021-01-01", "2021-02-28")


def _mart(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    t = source_tables(spark, source_dir)
    return mart.build_mart(t.bills_head, t.bills_item, t.coupons, t.traffic, t.stores, t.promos,
                           t.promo_types, start, end)


# --- mart and its inputs ---------------------------------------------------------

def store_day_mart(spark: SparkSession, source_dir: str, day: DateLike = DEFAULT_DAY) -> DataFrame:
    """One business day of the store mart: sales, coupon discounts and footfall per store."""
    return _mart(spark, source_dir, day, day)


def daily_store_sales(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Turnover, units, lines and receipts with lines per receipt day and store."""
    t = source_tables(spark, source_dir)
    return daily.daily_store_sales(t.bills_head, t.bills_item, start, end)


def daily_store_bills(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Receipts per day and store, with those that have no line (voided receipts)."""
    t = source_tables(spark, source_dir)
    return daily.daily_store_bills(t.bills_head, t.bills_item, start, end)


def daily_store_traffic(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Visitors, usable readings and counters per day and store."""
    t = source_tables(spark, source_dir)
    return daily.daily_store_traffic(t.traffic, start, end)


def daily_store_coupons(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Matched coupon redemptions and discounts per day and store, split by promotion kind."""
    t = source_tables(spark, source_dir)
    return daily.daily_store_coupons(t.coupons, t.promos, t.promo_types, t.bills_head, t.bills_item, start, end)


def coupon_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct redemption valued in roubles, with whether it earns its discount."""
    t = source_tables(spark, source_dir)
    return cpn.coupon_valuation(t.coupons, t.promos, t.promo_types, t.bills_head, t.bills_item)


# --- KPI reports -----------------------------------------------------------------

def store_kpi_report(spark: SparkSession, source_dir: str, from_dttm=None, to_dttm=None) -> DataFrame:
    """The per-store KPI report over the mart of every day, bounded by the two optional timestamps."""
    return kpis.store_kpi_report(_mart(spark, source_dir), from_dttm, to_dttm)


def serving_store_kpi_report(spark: SparkSession, serving_path: str, from_dttm=None, to_dttm=None) -> DataFrame:
    """The store report read from a published serving mart; the date bounds prune its day partitions."""
    lo, hi = to_date(from_dttm), to_date(to_dttm)
    return kpis.store_kpi_report(marts.read_mart(spark, serving_path, lo, hi))


def store_kpi_report_labelled(spark: SparkSession, source_dir: str, from_dttm=None, to_dttm=None) -> DataFrame:
    """The store report with the dashboard's column labels."""
    return kpis.with_report_labels(store_kpi_report(spark, source_dir, from_dttm, to_dttm))


def store_daily_kpis(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """The five store KPIs for every store and day of the mart."""
    return kpis.store_daily_kpis(_mart(spark, source_dir, start, end))


def chain_daily_kpis(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Whole-chain sums and KPIs per business day."""
    return kpis.chain_daily_kpis(_mart(spark, source_dir, start, end))


def store_monthly_kpis(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Store sums and KPIs per calendar month."""
    return kpis.store_monthly_kpis(_mart(spark, source_dir, start, end))


def region_kpis(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Sums and KPIs per sales division."""
    return kpis.region_kpis(_mart(spark, source_dir, start, end), source_tables(spark, source_dir).stores)


def format_kpis(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Sums and KPIs per store format."""
    return kpis.format_kpis(_mart(spark, source_dir, start, end), source_tables(spark, source_dir).stores)


def kpi_subtotal_report(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Store KPIs of the chain, its divisions, their formats and every store in one report."""
    return kpis.kpi_subtotal_report(_mart(spark, source_dir, start, end), source_tables(spark, source_dir).stores)


# Default comparison: the first six weeks of the data against the rest.
PERIOD_A = ("2020-12-01", "2021-02-14")
PERIOD_B = ("2021-02-15", "2021-04-30")


def period_over_period_store_kpis(spark: SparkSession, source_dir: str,
                                  a_start: DateLike = PERIOD_A[0], a_end: DateLike = PERIOD_A[1],
                                  b_start: DateLike = PERIOD_B[0], b_end: DateLike = PERIOD_B[1]):
    """Each store's turnover, receipts and conversion in range A against range B."""
    starts, ends = [to_date(a_start), to_date(b_start)], [to_date(a_end), to_date(b_end)]
    lo = None if None in starts else min(starts)
    hi = None if None in ends else max(ends)
    return kpis.period_over_period_store_kpis(_mart(spark, source_dir, lo, hi), a_start, a_end, b_start, b_end)


def weekly_store_turnover_change(spark: SparkSession, source_dir: str, start: DateLike = None,
                                 end: DateLike = None):
    """Weekly turnover per store against the store's previous week."""
    return kpis.weekly_store_turnover_change(_mart(spark, source_dir, start, end))


def month_to_date_store_turnover(spark: SparkSession, source_dir: str, start: DateLike = None,
                                 end: DateLike = None):
    """Running month-to-date turnover, receipts and footfall per store and day."""
    return kpis.month_to_date_store_turnover(_mart(spark, source_dir, start, end))


def store_turnover_rank_in_region(spark: SparkSession, source_dir: str, start: DateLike = None,
                                  end: DateLike = None):
    """Stores ranked by turnover within their sales division."""
    return kpis.store_turnover_rank_in_region(_mart(spark, source_dir, start, end),
                                              source_tables(spark, source_dir).stores)


def hourly_store_conversion(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Receipts, footfall and conversion per store and hour of day."""
    t = source_tables(spark, source_dir)
    return kpis.hourly_store_conversion(t.bills_head, t.traffic, start, end)


# --- coupons and promotions --------------------------------------------------------

def _coupon_inputs(spark: SparkSession, source_dir: str):
    t = source_tables(spark, source_dir)
    return t, (t.coupons, t.promos, t.promo_types, t.bills_head, t.bills_item)


def unmatched_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemptions that earn no discount, each with the first reason it fails."""
    _, args = _coupon_inputs(spark, source_dir)
    return cpn.unmatched_coupons(*args)


def receipt_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per receipt: lines, units, gross value, matched coupons, discount, net value."""
    _, args = _coupon_inputs(spark, source_dir)
    return promos.receipt_summary(*args)


def promo_performance(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Per promotion: matched redemptions, discount, receipts and stores reached."""
    _, args = _coupon_inputs(spark, source_dir)
    return promos.promo_performance(*args, start, end)


def promo_kind_daily(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Matched redemptions and discount per day and promotion kind."""
    _, args = _coupon_inputs(spark, source_dir)
    return promos.promo_kind_daily(*args, start, end)


def store_promo_redemptions(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Matched redemptions per store and promotion, with the promotion's share of the store."""
    _, args = _coupon_inputs(spark, source_dir)
    return promos.store_promo_redemptions(*args, start, end)


def promo_window_compliance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Redemptions inside and outside their promotion's validity window."""
    t = source_tables(spark, source_dir)
    return promos.promo_window_compliance(t.coupons, t.promos)


def promo_product_coupon_rate(spark: SparkSession, source_dir: str, start: DateLike = None,
                              end: DateLike = None):
    """Per promoted product: units sold, units bought with a coupon, and their ratio."""
    _, args = _coupon_inputs(spark, source_dir)
    return promos.promo_product_coupon_rate(*args, start, end)


def promo_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotions on one product whose validity windows overlap."""
    t = source_tables(spark, source_dir)
    return promos.promo_overlaps(t.promos, t.promo_types)


def promo_basket_affinity(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Per promotion, the ten products most often on the receipts of its coupons."""
    _, args = _coupon_inputs(spark, source_dir)
    return baskets.promo_basket_affinity(*args, start, end)


def coupon_penetration(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Share of receipts with at least one matched coupon, per day and store."""
    _, args = _coupon_inputs(spark, source_dir)
    return baskets.coupon_penetration(*args, start, end)


def receipt_line_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupon discounts spread over the receipt lines they belong to."""
    _, args = _coupon_inputs(spark, source_dir)
    return discounts.receipt_line_discounts(*args)


def coupon_receipt_recovery(spark: SparkSession, source_dir: str, window_minutes: int = 5) -> DataFrame:
    """The receipt each coupon most likely belongs to, by store, time and product."""
    t = source_tables(spark, source_dir)
    return discounts.coupon_receipt_recovery(t.coupons, t.bills_head, t.bills_item, window_minutes)


def coupon_sharing_tills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of tills connected by coupon codes redeemed at more than one of them."""
    t = source_tables(spark, source_dir)
    return tills.coupon_sharing_tills(t.coupons, t.bills_head)


def promo_peak_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most promotions valid on one day, for each promoted product."""
    return promos.promo_peak_overlap(source_tables(spark, source_dir).promos)


def promo_effect_similar_stores(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """KPI changes of the stores that used a promotion against those of similar stores that did not."""
    t = source_tables(spark, source_dir)
    start, end = _business_days(t.bills_head, start, end)
    redemptions = cpn.matched_coupons(t.coupons, t.promos, t.promo_types, t.bills_head, t.bills_item, start, end)
    return effects.promo_effect_similar_stores(_mart(spark, source_dir, start, end), t.promos, redemptions, start, end)


# --- baskets ------------------------------------------------------------------------

# Pairs must share at least this many receipts to be reported.
DEFAULT_MIN_RECEIPTS = 5


def frequent_product_pairs(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                           min_receipts: int = DEFAULT_MIN_RECEIPTS):
    """Every product pair bought together on at least ``min_receipts`` receipts."""
    t = source_tables(spark, source_dir)
    return baskets.frequent_product_pairs(t.bills_head, t.bills_item, start, end, min_receipts)


def basket_size_distribution(spark: SparkSession, source_dir: str, start: DateLike = None,
                             end: DateLike = None):
    """How many receipts hold each number of units, per store format."""
    t = source_tables(spark, source_dir)
    return baskets.basket_size_distribution(t.bills_head, t.bills_item, t.stores, start, end)


def top_products_by_store(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """The ten products with the highest turnover in each store."""
    t = source_tables(spark, source_dir)
    return baskets.top_products_by_store(t.bills_head, t.bills_item, start, end)


def daily_cancellations(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Cancelled lines and their value per day and store."""
    t = source_tables(spark, source_dir)
    return baskets.daily_cancellations(t.bills_head, t.bills_item, start, end)


# --- data quality ---------------------------------------------------------------------

def receipts_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipt headers that have no line at all."""
    t = source_tables(spark, source_dir)
    return quality.receipts_without_lines(t.bills_head, t.bills_item)


def orphan_receipt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose receipt header never arrived, per receipt number."""
    t = source_tables(spark, source_dir)
    return quality.orphan_receipt_lines(t.bills_head, t.bills_item)


def reused_coupon_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coupon codes redeemed on more than one receipt."""
    return quality.reused_coupon_codes(source_tables(spark, source_dir).coupons)


def repeated_source_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct rows, repeated copies and conflicting keys of every source table."""
    t = source_tables(spark, source_dir)
    return quality.repeated_source_rows({name: t.get(name) for name in TABLE_ORDER})


def late_arriving_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late receipts and readings arrive, and how many miss their month's reload."""
    t = source_tables(spark, source_dir)
    return quality.late_arriving_rows(t.bills_head, t.traffic)


def store_days_without_traffic(spark: SparkSession, source_dir: str, start: DateLike = None,
                               end: DateLike = None):
    """Store-days that sold but have no usable footfall reading."""
    return quality.store_days_without_traffic(_mart(spark, source_dir, start, end),
                                              source_tables(spark, source_dir).traffic)


def unknown_store_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store codes used by the facts but missing from the store dimension."""
    t = source_tables(spark, source_dir)
    return quality.unknown_store_codes(t.stores, t.bills_head, t.coupons, t.traffic)


def traffic_sensor_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per counter and day: opening hours with a reading, only faulty readings, or none."""
    return quality.traffic_sensor_gaps(source_tables(spark, source_dir).traffic)


def traffic_glitch_readings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Footfall readings far above what the same counter normally reports."""
    return quality.traffic_glitch_readings(source_tables(spark, source_dir).traffic)


def counter_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Footfall counters whose normal level shifted for good."""
    return counters.counter_level_shifts(source_tables(spark, source_dir).traffic)


def conversion_outlier_days(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Store-days whose conversion is far from the store's usual level."""
    return quality.conversion_outlier_days(_mart(spark, source_dir, start, end))


def store_name_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store names that are missing, badly spaced, not NFC, or clash once cleaned."""
    return quality.store_name_anomalies(source_tables(spark, source_dir).stores)


# --- warehouse loads -------------------------------------------------------------------
# Jobs below write.  ``warehouse_root`` / mart paths default to a fresh folder under
# the session's shared folder, so a default run never touches existing tables.

DEFAULT_AS_OF = "2021-01-15"
DEFAULT_MONTH = "2021-01-01"
DEFAULT_LATE_AS_OF = "2021-03-01"
DEFAULT_LATE_SINCE = "2021-02-01 00:00:00"


def _sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    t = source_tables(spark, source_dir)
    return {name: t.get(name) for name in TABLE_ORDER}


def warehouse_table_create(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Create the seven warehouse tables where missing, with the types of their sources, and list their columns."""
    root = warehouse_root or new_run_dir(spark, "warehouse")
    given = {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in TABLE_ORDER}
    return warehouse.create_tables(spark, root, given)


def fact_month_reload(spark: SparkSession, source_dir: str, table: str = "bills_item",
                      month_start: DateLike = DEFAULT_MONTH, warehouse_root: str | None = None) -> DataFrame:
    """Replace one calendar month of one fact table from its source."""
    root = warehouse_root or new_run_dir(spark, "warehouse")
    sources = _sources(spark, source_dir)
    warehouse.create_tables(spark, root, sources)
    return warehouse.reload_month(spark, root, table, sources[table], month_start)


def dimension_full_reload(spark: SparkSession, source_dir: str, table: str = "stores",
                          warehouse_root: str | None = None) -> DataFrame:
    """Replace one dimension table whole from its source."""
    root = warehouse_root or new_run_dir(spark, "warehouse")
    sources = _sources(spark, source_dir)
    warehouse.create_tables(spark, root, sources)
    return warehouse.reload_dimension(spark, root, table, sources[table])


def warehouse_refresh(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                      warehouse_root: str | None = None) -> DataFrame:
    """Nightly load: the as-of month of the four facts, then the three dimensions."""
    root = warehouse_root or new_run_dir(spark, "warehouse")
    return warehouse.refresh(spark, root, _sources(spark, source_dir), as_of)


def late_rows_month_merge(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_LATE_AS_OF,
                          since: str = DEFAULT_LATE_SINCE, warehouse_root: str | None = None) -> DataFrame:
    """Reload every month that received late rows since the previous run, and the current one."""
    root = warehouse_root or new_run_dir(spark, "warehouse")
    return warehouse.merge_late_months(spark, root, _sources(spark, source_dir), as_of, since)


def fact_row_validation(spark: SparkSession, source_dir: str, output_root: str | None = None) -> DataFrame:
    """Pass or quarantine every fact source row with one reason, and count them."""
    root = output_root or new_run_dir(spark, "validation")
    return warehouse.validate_facts(spark, _sources(spark, source_dir), f"{root}/passed", f"{root}/quarantine")


def warehouse_initial_load(spark: SparkSession, source_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Bind the extracts by name and fill the whole warehouse from them."""
    source_tables(spark, source_dir).register_views("_ext")
    return warehouse.initial_load(spark, warehouse_root or new_run_dir(spark, "warehouse"))


# --- stored marts ----------------------------------------------------------------------

def mart_backfill(spark: SparkSession, source_dir: str, start: DateLike = MART_RANGE[0], end: DateLike = MART_RANGE[1],
                  mart_path: str | None = None) -> DataFrame:
    """Build and store the mart for every day of a range in one job."""
    path = mart_path or new_run_dir(spark, "mart") + "/unified"
    return marts.backfill(spark, source_tables(spark, source_dir), path, start, end)


def unified_mart_day_replace(spark: SparkSession, source_dir: str, day: DateLike = DEFAULT_DAY,
                             mart_path: str | None = None) -> DataFrame:
    """Rebuild one day of the unified mart, replacing that day only."""
    path = mart_path or new_run_dir(spark, "mart") + "/unified"
    return marts.replace_day(spark, source_tables(spark, source_dir), path, day)


def store_day_mart_from_warehouse(spark: SparkSession, source_dir: str, day: DateLike = DEFAULT_DAY,
                                  warehouse_root: str | None = None) -> DataFrame:
    """One business day of the mart from the warehouse tables; without a warehouse, fill one first."""
    if warehouse_root is None:
        warehouse_root = new_run_dir(spark, "warehouse")
        warehouse_initial_load(spark, source_dir, warehouse_root)
    return marts.day_from_warehouse(warehouse.warehouse_tables(spark, warehouse_root), day)


def serving_mart_publish(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                         unified_path: str | None = None, serving_path: str | None = None) -> DataFrame:
    """Publish ``[start, end]`` to the serving mart; without a unified mart, backfill one first."""
    run = new_run_dir(spark, "mart")
    if unified_path is None:
        unified_path = run + "/unified"
        marts.backfill(spark, source_tables(spark, source_dir), unified_path, start, end)
    return marts.publish(spark, unified_path, serving_path or run + "/serving", start, end)


def serving_mart_store_report(spark: SparkSession, source_dir: str, start: DateLike = None,
                              end: DateLike = None, from_dttm=None, to_dttm=None) -> DataFrame:
    """Publish the mart of ``[start, end]`` and report from the published copy, as the dashboard does."""
    run = new_run_dir(spark, "mart")
    serving_mart_publish(spark, source_dir, start, end, serving_path=run + "/serving")
    return serving_store_kpi_report(spark, run + "/serving", from_dttm, to_dttm)


def late_mart_days_rebuild(spark: SparkSession, source_dir: str, start: DateLike = MART_RANGE[0],
                           end: DateLike = MART_RANGE[1], since: str = DEFAULT_LATE_SINCE,
                           as_of: str = DEFAULT_LATE_AS_OF, unified_path: str | None = None,
                           serving_path: str | None = None) -> DataFrame:
    """Rebuild and publish only the days that late arrivals touched; without marts, build those of ``since`` first."""
    t = source_tables(spark, source_dir)
    if unified_path is None or serving_path is None:
        run = new_run_dir(spark, "mart")
        unified_path, serving_path = run + "/unified", run + "/serving"
        marts.backfill(spark, marts.loaded_before(t, since), unified_path, start, end)
        marts.publish(spark, unified_path, serving_path, start, end)
    return marts.rebuild_late_days(spark, t, unified_path, serving_path, start, end, since, as_of)


def audited_mart_publish(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                         serving_path: str | None = None) -> DataFrame:
    """Build the mart of a range, publish the days that pass a check and hold back the others."""
    start, end = _business_days(source_tables(spark, source_dir).bills_head, start, end)
    return marts.publish_audited(spark, _mart(spark, source_dir, start, end),
                                 serving_path or new_run_dir(spark, "mart") + "/serving", start, end)


def mart_fact_reconciliation(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                             mart_path: str | None = None) -> DataFrame:
    """Backfill the range (unless a stored mart is given) and compare its totals with the facts."""
    t = source_tables(spark, source_dir)
    if mart_path is None:
        mart_path = new_run_dir(spark, "mart") + "/unified"
        marts.backfill(spark, t, mart_path, start, end)
    return marts.reconcile(marts.read_mart(spark, mart_path, start, end), t, start, end)


def nightly_refresh_and_mart(spark: SparkSession, source_dir: str, as_of: DateLike = DEFAULT_AS_OF,
                             start: DateLike = MART_RANGE[0], end: DateLike = MART_RANGE[1],
                             warehouse_root: str | None = None, mart_root: str | None = None) -> DataFrame:
    """Refresh the warehouse for ``as_of``, then rebuild, store and publish the mart for ``[start, end]``.

    The mart reads the warehouse tables, not the extracts; it starts only
    after every load of the refresh has succeeded.
    """
    run = new_run_dir(spark, "nightly")
    root = warehouse_root or run + "/warehouse"
    mroot = mart_root or run + "/mart"
    warehouse.refresh(spark, root, _sources(spark, source_dir), as_of).collect()
    stored = warehouse.warehouse_tables(spark, root)
    marts.backfill(spark, stored, mroot + "/unified", start, end)
    return marts.publish(spark, mroot + "/unified", mroot + "/serving", start, end)


# --- assortment ---------------------------------------------------------------------------

def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/products.parquet")


def category_promo_report(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Sales, coupon use and coupon discounts per product category."""
    t = source_tables(spark, source_dir)
    return assortment.category_promo_report(_products(spark, source_dir), t.coupons, t.promos, t.promo_types, t.bills_head,
                                            t.bills_item, start, end)


def coupon_basket_comparison(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Receipts with and without coupons in each store."""
    t = source_tables(spark, source_dir)
    return assortment.coupon_basket_comparison(t.coupons, t.promos, t.promo_types, t.bills_head, t.bills_item, start, end)


def _business_days(bills_head: DataFrame, start: DateLike, end: DateLike) -> tuple[DateLike, DateLike]:
    """The range, open ends filled with the first and last day of the receipts that have a store."""
    if start is None or end is None:
        first, last = bills_head.where("store_id IS NOT NULL").agg(F.min("calday"), F.max("calday")).first()
        # Without receipts any day will do: there is nothing to report.
        start, end = start or first or end or DEFAULT_DAY, end or last or start or DEFAULT_DAY
    return start, end


def promo_cannibalisation(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Units that other products of the category lost while a promotion ran."""
    t = source_tables(spark, source_dir)
    return assortment.promo_cannibalisation(_products(spark, source_dir), t.promos, t.bills_head, t.bills_item,
                                            *_business_days(t.bills_head, start, end))


def promo_stockout_suspects(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                            min_missed: int = 4) -> DataFrame:
    """Stores where a promoted product stopped selling for unusually long."""
    t = source_tables(spark, source_dir)
    return assortment.promo_stockout_suspects(t.promos, t.bills_head, t.bills_item,
                                              *_business_days(t.bills_head, start, end), min_missed)


# --- approximate aggregates ---------------------------------------------------------------

def approx_daily_store_bills(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None):
    """Estimated distinct receipts per day and store."""
    return approx.approx_daily_store_bills(source_tables(spark, source_dir).bills_head, start, end)


def approx_distinct_products_per_store(spark: SparkSession, source_dir: str, start: DateLike = None,
                                       end: DateLike = None):
    """Estimated distinct products sold per store, with exact line counts."""
    t = source_tables(spark, source_dir)
    return approx.approx_distinct_products_per_store(t.bills_head, t.bills_item, start, end)


def rolling_assortment(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                       sketch_path: str | None = None) -> DataFrame:
    """Estimated different products of each store in the 28 days up to each date; without stored summaries, write them first."""
    t = source_tables(spark, source_dir)
    start, end = _business_days(t.bills_head, start, end)
    if sketch_path is None:
        sketch_path = new_run_dir(spark, "sketches") + "/products"
        sketches.store_day_sketches(spark, t.bills_head, t.bills_item, sketch_path)
    return sketches.rolling_assortment(spark, sketch_path, start, end)


def approx_receipt_value_quantiles(spark: SparkSession, source_dir: str, start: DateLike = None,
                                   end: DateLike = None):
    """Approximate median, 90th and 99th percentile of receipt value per store."""
    t = source_tables(spark, source_dir)
    return approx.approx_receipt_value_quantiles(t.bills_head, t.bills_item, start, end)


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on the largest share of receipt lines chain-wide."""
    return approx.approx_top_products(source_tables(spark, source_dir).bills_item)


# --- models and scores ---------------------------------------------------------------------

def store_segments(spark: SparkSession, source_dir: str, start: DateLike = None, end: DateLike = None,
                   k: int = 4) -> DataFrame:
    """Stores grouped into k segments of similar trading profile (k-means fixed point)."""
    return models.store_segments(_mart(spark, source_dir, start, end), k)


def daily_visitor_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """March footfall forecast per store from January and February counts."""
    daily_visits = daily.daily_store_traffic(source_tables(spark, source_dir).traffic)
    return models.seasonal_forecast(daily_visits, "visitors")


def store_turnover_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """March turnover forecast per store from January and February sales."""
    t = source_tables(spark, source_dir)
    return models.seasonal_forecast(daily.daily_store_sales(t.bills_head, t.bills_item), "turnover")


def coupon_misuse_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts scored for likely coupon misuse, with their till's totals."""
    t = source_tables(spark, source_dir)
    return scoring.coupon_misuse_scoring(t.coupons, t.bills_head, t.bills_item, t.promos, t.promo_types)


def promo_uplift_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extra units each promotion sold against its product's baseline outside the window."""
    t = source_tables(spark, source_dir)
    return scoring.promo_uplift_estimate(t.promos, t.coupons, t.bills_head, t.bills_item, t.promo_types)
