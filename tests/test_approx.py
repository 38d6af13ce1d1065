"""Approximate queries stay inside their error budgets against exact brute-force answers."""

from __future__ import annotations

import math

import pandas as pd

from storepulse import jobs
from tests.conftest import duck


def _exact(con, sql):
    return con.execute(sql).df()


def test_daily_bills_within_five_percent(spark, odd_dir):
    got = jobs.approx_daily_store_bills(spark, odd_dir).toPandas()
    exact = _exact(duck(odd_dir), """SELECT calday AS mart_date, store_id, count(DISTINCT bill_id) AS n
        FROM bills_head WHERE store_id IS NOT NULL AND calday IS NOT NULL GROUP BY 1, 2""")
    got["mart_date"] = got["mart_date"].astype(str)
    exact["mart_date"] = exact["mart_date"].astype(str)
    m = exact.merge(got, on=["mart_date", "store_id"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert ((m["bills_est"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_distinct_products_within_five_percent(spark, odd_dir):
    got = jobs.approx_distinct_products_per_store(spark, odd_dir).toPandas()
    exact = _exact(duck(odd_dir), """
        WITH r AS (SELECT DISTINCT bill_id, store_id FROM bills_head WHERE store_id IS NOT NULL AND calday IS NOT NULL),
        l AS (SELECT DISTINCT i.bill_id, i.line_no, i.product_id, r.store_id FROM bills_item i JOIN r USING (bill_id))
        SELECT store_id, count(DISTINCT product_id) AS n, count(*) AS lines_exact FROM l GROUP BY 1""")
    m = exact.merge(got, on="store_id", how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m["lines"] == m["lines_exact"]).all()
    assert ((m["products_est"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def _exact_quantile(values, p):
    v = sorted(values)
    n = len(v)
    k = max(1, math.ceil(p * n))
    return v[min(max(k, 1), n) - 1]


def test_receipt_quantiles_within_rank_budget(spark, smoke_dir):
    got = jobs.approx_receipt_value_quantiles(spark, smoke_dir).toPandas().set_index("store_id")
    vals = _exact(duck(smoke_dir), """
        WITH r AS (SELECT DISTINCT bill_id, store_id FROM bills_head WHERE store_id IS NOT NULL AND calday IS NOT NULL),
        l AS (SELECT DISTINCT i.bill_id, i.line_no, i.amount, r.store_id FROM bills_item i JOIN r USING (bill_id))
        SELECT store_id, bill_id, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS v FROM l GROUP BY 1, 2""")
    for store, grp in vals.groupby("store_id"):
        row = got.loc[store]
        assert row["receipts"] == len(grp)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lo = _exact_quantile(grp["v"], max(p - 0.01, 0))
            hi = _exact_quantile(grp["v"], min(p + 0.01, 1))
            assert lo - 1e-9 <= row[col] <= hi + 1e-9, (store, col)


def test_top_products_report_heavy_hitters(spark, odd_dir):
    got = jobs.approx_top_products(spark, odd_dir).toPandas()
    exact = _exact(duck(odd_dir), """SELECT product_id, count(*) AS n, sum(count(*)) OVER () AS total
        FROM (SELECT DISTINCT bill_id, line_no, product_id FROM bills_item) l GROUP BY product_id""")
    total = int(exact["total"].iloc[0])
    reported = set(got["product_id"])
    exact["share"] = exact["n"] / total
    assert set(exact.loc[exact["share"] >= 0.01, "product_id"]) <= reported
    assert not (set(exact.loc[exact["share"] < 0.005, "product_id"]) & reported)
    m = got.merge(exact, on="product_id")
    assert ((m["lines_est"] - m["n"]).abs() <= 0.001 * total).all()
    assert isinstance(got, pd.DataFrame)
