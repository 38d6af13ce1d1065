"""Small cases worked out by hand: the tables are made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storepulse.operators import counters, discounts, effects, promos, tills
from storepulse.plans import history, sketches
from storepulse.schemas import SPECS, MART
from storepulse.sources.tables import SourceTables, source_tables
from tests.conftest import duck, sql_rows

D = dt.date
DAY = D(2021, 1, 5)
NOON = dt.datetime(2021, 1, 5, 12)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].schema)


def at(minute, second=0):
    return NOON + dt.timedelta(minutes=minute, seconds=second)


def head(bill, store="S1", ts=NOON, pos=1):
    return bill, store, DAY, ts, pos, ts


def line(bill, no, product, amount, qty=1, price=None):
    amount = None if amount is None else Decimal(amount)
    return bill, no, product, qty, Decimal(price or "10.00"), amount, DAY


def coupon(code, bill, promo=1, product=7, ts=NOON, store="S1"):
    return code, store, bill, promo, product, DAY, ts


@pytest.fixture(scope="module")
def promo_tables(spark):
    return (table(spark, "promos", [(1, "a", 1, 7, Decimal("10.00"), DAY, None), (2, "b", 1, 7, Decimal("0.01"), DAY, None)]),
            table(spark, "promo_types", [(1, "fixed", "x")]))


def test_discount_adds_up_to_the_kopeck(spark, promo_tables):
    heads = table(spark, "bills_head", [head(1), head(2), head(3, None)])
    items = table(spark, "bills_item", [
        line(1, 1, 7, "10.00"), line(1, 2, 7, "10.00"), line(1, 3, 7, "10.00"), line(1, 4, 8, "50.00"), line(1, 1, 7, "10.00"),
        line(2, 1, 7, None), line(2, 2, 7, "-5.00"), line(3, 1, 7, "9.00"), line(4, 1, 7, "9.00")])
    used = table(spark, "coupons", [coupon("A", 1), coupon("B", 2, promo=2), coupon("C", 3), coupon("D", 4)])
    found = {(r.bill_id, r.line_no): (r.discount, r.net_amount) for r in
             discounts.receipt_line_discounts(used, *promo_tables, heads, items).collect()}
    assert found == {
        (1, 1): (Decimal("3.34"), Decimal("6.66")),  # 10.00 in three parts: the kopeck left over goes to the first line
        (1, 2): (Decimal("3.33"), Decimal("6.67")), (1, 3): (Decimal("3.33"), Decimal("6.67")),
        (1, 4): (Decimal(0), Decimal("50.00")),
        (2, 1): (Decimal("0.01"), None), (2, 2): (Decimal(0), Decimal("-5.00")),  # nothing weighs anything: equal shares
        (3, 1): (Decimal(0), Decimal("9.00"))}  # a receipt without a store earns no discount


def test_coupon_finds_the_next_receipt(spark):
    heads = table(spark, "bills_head", [head(5, ts=at(5)), head(4, ts=at(5)), head(9, ts=at(3)), head(8, "S2", ts=at(0)),
                                        head(7, ts=at(0, -1))])
    items = table(spark, "bills_item", [line(b, 1, 7, "1.00") for b in (4, 5, 7, 8)] + [line(9, 1, 8, "1.00")])
    used = table(spark, "coupons", [coupon("A", 5), coupon("A", 5), coupon("B", 4, ts=at(0, -1)), coupon("C", 4, ts=at(5, 1)),
                                    coupon("D", 9, product=None), coupon("E", 4, ts=at(5)), coupon("F", 4, store="S2")])
    found = discounts.coupon_receipt_recovery(used, heads, items, 5).collect()
    assert {r.coupon_id: (r.likely_bill_id, r.agrees) for r in found} == {
        "A": (4, False), "B": (7, False), "C": (None, False), "D": (None, False), "E": (4, True), "F": (8, False)}
    assert len(found) == 6


def test_tills_are_grouped_through_a_long_chain(spark):
    heads = table(spark, "bills_head", [head(i, f"S{i // 2:02}", pos=i % 2) for i in range(40)] + [head(99, None)])
    chain = [coupon(f"C{i}", bill) for i in range(29) for bill in (i, i + 1)]  # each code at two neighbouring tills
    used = table(spark, "coupons", chain + chain[:3] + [coupon("X", 35), coupon("X", 37), coupon("Y", 38), coupon("Z", 99), coupon("Z", 39)])
    found = {(r.store_id, r.pos_no): tuple(r)[2:] for r in tills.coupon_sharing_tills(used, heads).collect()}
    assert len(found) == 32
    assert found["S00", 0] == ("S00", 0, 30, 1) and found["S14", 1] == ("S00", 0, 30, 1) and found["S07", 0] == ("S00", 0, 30, 2)
    assert found["S17", 1] == found["S18", 1] == ("S17", 1, 2, 1)


def mart_row(day, store, turnover, discount=0, items=0, bills=0, visitors=0, promo_items=0):
    return day, store, store.lower(), Decimal(turnover), Decimal(discount), items, bills, visitors, promo_items


def test_most_promotions_at_once(spark):
    def promo(product, start, end):
        return 0, None, 1, product, None, D(2021, 1, start), end and D(2021, 1, end)

    rows = [promo(1, 1, 10), promo(1, 5, 7), promo(1, 8, 9), promo(1, 20, None),  # 5 to 7 and 8 to 9 join up
            promo(2, 9, 3), promo(3, 9, 3), promo(3, 4, None), promo(4, 2, 2)]
    found = {r.product_id: tuple(r)[1:] for r in promos.promo_peak_overlap(table(spark, "promos", rows)).collect()}
    assert found == {1: (4, 2, D(2021, 1, 5), D(2021, 1, 9)), 2: (1, 0, None, None), 3: (2, 1, D(2021, 1, 4), None),
                     4: (1, 1, D(2021, 1, 2), D(2021, 1, 2))}


def test_level_shift(spark):
    def reading(store, day, visitors, hour=9):
        return store, D(2021, 1, 1) + dt.timedelta(days=day), hour, 1, visitors, NOON

    rows = [reading("up", d, 10 if d < 8 else 20) for d in range(20)] + [reading("up", 3, 99999, 10), reading("up", 3, None, 11)]
    rows += [reading("late", d, 10 if d < 14 else 20) for d in range(20)] + [reading("flat", d, 10 + d % 2) for d in range(20)]
    found = counters.counter_level_shifts(table(spark, "traffic", rows + rows[:5])).collect()
    assert [tuple(r) for r in found] == [("up", 1, D(2021, 1, 9), 8, 12, 10.0, 20.0)]


def test_effect_against_the_nearest_store(spark):
    begin = D(2021, 2, 1)
    days = (D(2021, 1, 20), D(2021, 2, 10))
    # (turnover, items, bills, visitors) before and after; U and V used the promotion.
    stores = {"U": ((100, 10, 10, 100), (200, 30, 10, 50)), "V": ((500, 10, 10, 0), (500, 10, 10, 10)),
              "A": ((90, 10, 10, 100), (90, 10, 10, 100)), "B": ((110, 20, 10, 100), (110, 20, 10, 100)), "C": ((10, 1, 1, 1), (10, 1, 0, 1))}
    mart = spark.createDataFrame([mart_row(day, s, t, 0, i, b, v) for s, both in stores.items() for day, (t, i, b, v) in zip(days, both)], MART)
    promo = table(spark, "promos", [(1, "a", 1, 7, None, begin, None), (2, "b", 1, 7, None, D(2021, 1, 20), None)])
    used = spark.createDataFrame([(1, "U", D(2021, 2, 28)), (1, "V", begin), (1, "A", D(2021, 3, 1)), (1, "B", D(2021, 1, 31))],
                                 "promo_id long, store_id string, mart_date date")
    found = effects.promo_effect_similar_stores(mart, promo, used, "2021-01-01", "2021-03-31").collect()
    # U is as far from A as from B and takes A; V takes B.  Receipts: users 35 and 30 a bill, before and after.
    assert [(r.promo_id, r.users, r.items_per_bill_effect, r.avg_bill_effect, r.conversion_effect) for r in found] == [
        (1, 2, 1.0, 5.0, pytest.approx((2000 / 60 - 20) - 0))]


def test_history_of_stores(spark):
    path = tempfile.mkdtemp(prefix="history-") + "/stores"

    def extract(*rows):
        return table(spark, "stores", [(*r, None, None) for r in rows])

    jan, feb, mar = D(2021, 1, 1), D(2021, 2, 1), D(2021, 3, 1)
    history.take_extract(spark, path, extract(("A", "a", None), ("B", "b", "x"), ("C", "c", "x")), jan)
    for _ in range(2):  # again changes nothing
        history.take_extract(spark, path, extract(("A", "a", None), ("B", "b", "y")), feb)
    history.take_extract(spark, path, extract(("A", "a", None), ("B", "b", "y"), ("C", "c", "x")), mar)
    history.take_extract(spark, path, extract(("Z", "z", "z")), feb)  # an old one again changes nothing either
    kept = history.read_history(spark, path)
    assert sorted((r.store_id, r.store_format, r.valid_from, r.valid_to) for r in kept.collect()) == [
        ("A", None, jan, None), ("B", "x", jan, D(2021, 1, 31)), ("B", "y", feb, None), ("C", "x", jan, D(2021, 1, 31)), ("C", "x", mar, None)]
    with pytest.raises(ValueError, match="comes after"):
        history.take_extract(spark, path, extract(), D(2021, 2, 15))
    sales = spark.createDataFrame([("B", D(2021, 1, 31), 5), ("B", feb, 7), ("C", feb, 9), ("A", D(2020, 12, 31), 3)],
                                  "store_id string, mart_date date, turnover int")
    assert {(r.store_id, r.valid_from): r.turnover for r in history.turnover_by_version(kept, sales).collect()} == {
        ("A", jan): 0, ("B", jan): 5, ("B", feb): 7, ("C", jan): 0, ("C", mar): 0}


def test_rolling_assortment_within_five_percent(spark, odd_dir):
    t = source_tables(spark, odd_dir)
    path = tempfile.mkdtemp(prefix="sketches-") + "/products"
    sketches.store_day_sketches(spark, t.bills_head, t.bills_item, path)
    days = ("2021-01-02", "2021-04-20")
    found = {(r.mart_date, r.store_id): r.products_est for r in sketches.rolling_assortment(spark, path, *days).collect()}
    exact = {(d, s): n for d, s, n in duck(odd_dir).execute(sketches.ROLLING_ASSORTMENT_SQL.format(start=days[0], end=days[1])).fetchall()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
