"""Coupon and basket queries on one small shop whose answers are worked out by hand (all rows made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from storepulse.operators import coupons, promos
from storepulse.schemas import SPECS

d = dt.date.fromisoformat
DAY1, DAY2 = d("2021-01-01"), d("2021-01-02")
AT = dt.datetime(2021, 1, 1, 12)


@pytest.fixture(scope="module")
def shop(spark):
    rows = {
        # Receipt 3 has no store code, receipt 5 no lines.
        "bills_head": [(b, s, day, AT, 1, AT) for b, s, day in (
            (1, "M1", DAY1), (2, "M1", DAY1), (3, None, DAY2), (4, "M2", DAY2), (5, "M1", DAY1))],
        "bills_item": [(b, n, p, q, D(price), q * D(price), DAY1) for b, n, p, q, price in (
            (1, 1, 10, 2, "9.99"), (1, 2, 11, 1, "5"), (1, 3, 10, 1, "10.05"),
            (2, 1, 10, 1, "10"), (2, 2, 11, 1, "5"), (2, 3, 12, -1, "3"), (3, 1, 10, 1, "10"), (4, 1, 12, 1, "3"))],
        "promo_types": [(1, "fixed", ""), (2, "percent", "")],
        "promos": [(100, "P", 1, 10, D(2), DAY1, d("2021-01-31")), (101, "Q", 2, 10, D(15), DAY2, None),
                   (102, "R", 9, 12, D(1), DAY1, DAY2)],
        # The first row comes twice; its code is used again on receipt 2; receipt 9 does not exist.
        "coupons": [(code, "M1", bill, promo, product, day, AT) for code, bill, promo, product, day in (
            ("A", 1, 101, 10, DAY1), ("A", 1, 101, 10, DAY1), ("A", 2, 100, 10, DAY1), ("B", 9, 100, 10, d("2021-02-01")),
            ("C", 3, 100, 10, DAY2), ("D", 4, 102, 12, DAY2), ("E", 2, 100, None, DAY1), ("F", 4, 100, 10, DAY2))],
        "stores": [("M1", "Alpha", "express", "north", None)],
    }
    return {name: spark.createDataFrame(r, SPECS[name].schema) for name, r in rows.items()}


def answer(function, shop, *tables, **params):
    return sorted((tuple(r) for r in function(*[shop[t] for t in tables], **params).collect()), key=repr)


USED = ("coupons", "promos", "promo_types", "bills_head", "bills_item")


def test_coupon_values_take_the_highest_price_on_the_receipt(shop):
    values = {(r.coupon_id, r.bill_id): r.coupon_value
              for r in coupons.coupon_valuation(*[shop[t] for t in USED]).collect() if r.matched}
    assert values == {("A", 1): D("1.51"), ("A", 2): D("2.00")}  # 15 % of 10.05, and 2 off


def test_first_reason_of_each_unmatched_coupon(shop):
    found = coupons.unmatched_coupons(*[shop[t] for t in USED]).collect()
    assert {r.coupon_id: r.reason for r in found} == {
        "B": "no_receipt", "C": "null_store", "D": "unknown_promo", "E": "null_product", "F": "not_on_receipt"}


def test_promotion_windows(shop):
    assert answer(promos.promo_window_compliance, shop, "coupons", "promos") == [
        (100, 4, 1, 0, 1, D("20.00")), (101, 0, 1, 1, 0, D("100.00")), (102, 1, 0, 0, 0, D("0.00"))]
    assert answer(promos.promo_overlaps, shop, "promos", "promo_types") == [
        (100, 101, 10, DAY2, d("2021-01-31"), "fixed", "percent")]
