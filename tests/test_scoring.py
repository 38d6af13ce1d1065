"""Coupon misuse scores and promotion uplift on small hand-built extracts (rows made up for the test)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storepulse.operators.scoring import coupon_misuse_scoring, promo_uplift_estimate
from storepulse.schemas import SPECS

d = dt.date.fromisoformat
ts = dt.datetime.fromisoformat


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].schema)


def test_misuse_signals_and_scores(spark):
    heads = frame(spark, "bills_head", [
        (1, "M1", d("2021-01-10"), ts("2021-01-10 10:00:00"), 1, ts("2021-01-10 10:05:00")),
        (2, "M1", d("2021-01-10"), ts("2021-01-10 11:00:00"), 1, ts("2021-01-10 11:05:00")),
        (3, "M2", d("2021-01-10"), ts("2021-01-10 12:00:00"), 2, ts("2021-01-10 12:05:00")),
        (4, "M2", d("2021-01-10"), ts("2021-01-10 13:00:00"), 2, ts("2021-01-10 13:05:00")),
    ])
    items = frame(spark, "bills_item", [
        (1, 1, 100, 1, D("10.00"), D("10.00"), d("2021-01-10")),
        (2, 1, 100, 1, D("10.00"), D("10.00"), d("2021-01-10")),
        (3, 1, 100, 1, D("10.00"), D("10.00"), d("2021-01-10")),
        (4, 1, 100, 1, D("10.00"), D("10.00"), d("2021-01-10")),
    ])
    promos = frame(spark, "promos", [(7, "P", 1, 100, D("1.00"), d("2021-01-01"), d("2021-01-31")),
                                     (8, "Q", 1, 200, D("1.00"), d("2021-02-01"), None)])
    types = frame(spark, "promo_types", [(1, "fixed", "x")])
    coupons = frame(spark, "coupons", [
        ("AAAA-AAAA-AAAA", "M1", 1, 7, 100, d("2021-01-10"), ts("2021-01-10 09:59:00")),  # code reused on 2
        ("AAAA-AAAA-AAAA", "M1", 2, 7, 100, d("2021-01-10"), ts("2021-01-10 10:59:00")),
        ("BBBB-BBBB-BBBB", "M1", 3, 8, 200, d("2021-01-10"), ts("2021-01-10 11:59:00")),  # wrong store, no line,
        ("CCCC-CCCC-CCCC", "M2", 4, 7, 100, d("2021-01-10"), ts("2021-01-10 13:30:00")),  # scanned after sale
        ("DDDD-DDDD-DDDD", "M2", 4, 7, 100, d("2021-01-10"), ts("2021-01-10 12:59:00")),  # clean
    ])
    got = {r.bill_id: r for r in coupon_misuse_scoring(coupons, heads, items, promos, types).collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1].reused_codes == 1 and got[1].score == 3
    assert (got[3].not_on_receipt, got[3].store_mismatch, got[3].outside_window) == (1, 1, 1)
    assert got[3].score == 2 + 2 + 1
    assert got[4].timing_anomalies == 1 and got[4].score == 1 and got[4].coupons == 2
    assert got[1].till_flagged_receipts == 2 and got[1].till_score == 6


def test_uplift_against_hand_count(spark):
    days = [d("2021-01-01") + dt.timedelta(days=i) for i in range(10)]
    heads, items = [], []
    for i, day in enumerate(days):
        inside = d("2021-01-04") <= day <= d("2021-01-06")
        heads.append((i, "M1", day, ts(f"{day} 10:00:00"), 1, ts(f"{day} 10:01:00")))
        items.append((i, 1, 100, 5 if inside else 2, D("1.00"), D("1.00"), day))
    promos = frame(spark, "promos", [(7, "P", 1, 100, D("1.00"), d("2021-01-04"), d("2021-01-06"))])
    out = promo_uplift_estimate(promos, frame(spark, "coupons", []), frame(spark, "bills_head", heads),
                                frame(spark, "bills_item", items),
                                frame(spark, "promo_types", [(1, "fixed", "x")])).collect()
    (r,) = out
    assert (r.days_in, r.days_out, r.units_in, r.units_out) == (3, 7, 15, 14)
    assert r.baseline_daily_units == 2.0 and r.expected_units == 6.0 and r.uplift_units == 9.0
    assert r.uplift_pct == D("150.0")
