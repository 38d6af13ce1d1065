"""Category, basket, cannibalisation and shelf-gap reports on hand-worked rows (made up), and late mart days."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storepulse import jobs
from storepulse.functions.sqltext import render
from storepulse.operators import assortment
from storepulse.schemas import SPECS
from tests.conftest import assert_same_rows, duck

START = dt.date(2021, 1, 1)


def frame(spark, name, rows=()):
    return spark.createDataFrame(list(rows), SPECS[name].schema)


def shop(spark, sold, days=12):
    """One receipt a day in store M1; ``sold`` maps a product to its units on each day."""
    heads, items = [], []
    for i in range(days):
        day = START + dt.timedelta(days=i)
        at = dt.datetime.combine(day, dt.time(10))
        heads.append((i, "M1", day, at, 1, at))
        items += [(i, p, p, units[i], D(2), D(2) * units[i], day) for p, units in sold.items() if units[i]]
    return frame(spark, "bills_head", heads), frame(spark, "bills_item", items)


def promo(spark, product, first, last):
    day = START + dt.timedelta(days=first)
    return frame(spark, "promos", [(7, "P", 1, product, D(1), day, START + dt.timedelta(days=last))])


def test_cannibalisation(spark):
    products = spark.createDataFrame([(1, "tea"), (2, "tea"), (3, "soap")], "product_id long, category string")
    heads, items = shop(spark, {1: [9] * 12, 2: [4] * 6 + [1] * 6, 3: [5] * 12})
    (r,) = assortment.promo_cannibalisation(products, promo(spark, 1, 6, 30), heads, items, START,
                                            START + dt.timedelta(days=11)).collect()
    assert (r.category, r.promo_days, r.other_days, r.promo_units, r.other_units) == ("tea", 6, 6, 6, 24)
    assert r.units_lost == D("18.00")


def test_shelf_gaps(spark):
    heads, items = shop(spark, {1: [3] * 6 + [0] * 5 + [3], 2: [1] * 12})
    found = assortment.promo_stockout_suspects(promo(spark, 1, 0, 11), heads, items, START, START + dt.timedelta(days=11), 2)
    (r,) = found.collect()
    assert (r.gap_from, r.gap_to) == (START + dt.timedelta(days=6), START + dt.timedelta(days=10))
    assert (r.gap_days, r.sale_days, r.trading_days, r.missed_days) == (5, 7, 12, D("2.92"))


def test_promotion_reports_cover_all_receipts(spark, smoke_dir):
    con = duck(smoke_dir)
    first, last = con.execute("SELECT min(calday), max(calday) FROM bills_head WHERE store_id IS NOT NULL").fetchone()
    report = jobs.promo_cannibalisation(spark, smoke_dir)
    assert {r.promo_days + r.other_days for r in report.collect()} == {(last - first).days + 1}
    assert_same_rows(report, con, render(assortment.PROMO_CANNIBALISATION_SQL))
    assert_same_rows(jobs.promo_stockout_suspects(spark, smoke_dir, min_missed=1), con,
                     render(assortment.PROMO_STOCKOUT_SUSPECTS_SQL, min_missed=1))


def test_categories_and_baskets(spark):
    products = spark.createDataFrame([(1, "tea")], "product_id long, category string")
    heads, items = shop(spark, {1: [2] * 4, 2: [1] * 4}, days=4)
    used = [("AAAA", "M1", 0, 7, 1, START, dt.datetime(2021, 1, 1, 9, 59))]
    args = (frame(spark, "coupons", used), promo(spark, 1, 0, 3), frame(spark, "promo_types", [(1, "fixed", "x")]), heads, items)
    rows = {r.category: r for r in assortment.category_promo_report(products, *args).collect()}
    assert (rows["tea"].turnover, rows["tea"].items_sold, rows["tea"].net_turnover, rows["tea"].promo_share_pct) == (
        D(16), 8, D(15), D("12.5"))
    assert (rows[None].products, rows[None].receipts, rows[None].promo_items) == (1, 4, 0)
    sides = {r.with_coupon: r for r in assortment.coupon_basket_comparison(*args).collect()}
    assert (sides[True].receipts, sides[True].net_amount, sides[False].receipts, sides[False].avg_units) == (1, D(5), 3, D(3))


def test_category_totals_equal_the_mart(spark, smoke_dir):
    report = jobs.category_promo_report(spark, smoke_dir, *jobs.MART_RANGE)
    mart = jobs.mart_backfill(spark, smoke_dir)
    for column in ("turnover", "items_sold", "promo_items", "coupon_discount"):
        assert report.agg({column: "sum"}).first()[0] == mart.agg({column: "sum"}).first()[0]
