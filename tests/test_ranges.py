"""Ranges, warehouse loads by name, and small hand-worked cases of segments, uplift and misuse (rows made up)."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from storepulse import jobs
from storepulse.functions.text import squeeze_spaces
from storepulse.operators.models import store_segments
from storepulse.operators.scoring import coupon_misuse_scoring, promo_uplift_estimate
from storepulse.plans import warehouse
from storepulse.schemas import SPECS
from storepulse.sources.tables import source_tables
from tests.conftest import rows_of

d, ts = dt.date.fromisoformat, dt.datetime.fromisoformat


def frame(spark, name, rows=()):
    return spark.createDataFrame(list(rows), SPECS[name].schema)


def test_serving_report_equals_the_report(spark, smoke_dir):
    got = jobs.serving_mart_store_report(spark, smoke_dir, from_dttm="2021-01-05 00:00:00", to_dttm="2021-01-20 00:00:00")
    assert rows_of(got) == rows_of(jobs.store_kpi_report(spark, smoke_dir, "2021-01-05", "2021-01-20"))


def test_day_from_warehouse_and_load_by_name(spark, smoke_dir):
    root = tempfile.mkdtemp(prefix="wh-")
    loaded = jobs.warehouse_initial_load(spark, smoke_dir, root)
    heads = source_tables(spark, smoke_dir).bills_head
    total = loaded.where("table_name = 'bills_head'").agg({"rows_loaded": "sum"}).first()[0]
    assert total == heads.where("calday IS NOT NULL").count()
    day = jobs.store_day_mart_from_warehouse(spark, smoke_dir, "2021-01-15", root)
    assert rows_of(day) == rows_of(jobs.store_day_mart(spark, smoke_dir, "2021-01-15"))
    with pytest.raises(ValueError, match="stores_none"):
        warehouse.initial_load(spark, root, "_none")


def mart_rows(spark, bills):
    """A store's receipts decide its features here; the rest is alike."""
    rows = [(f"M{i}", D(100), b, 10, 100, 1) for i, b in enumerate(bills)]
    return spark.createDataFrame(rows, "store_id string, turnover decimal(18,2), bills long, items_sold long, "
                                       "visitors long, promo_items long")


def test_segments_with_ties_and_too_few_stores(spark):
    found = store_segments(mart_rows(spark, [1, 1, 1, 50, 50, 90]), k=3).collect()
    assert len({r.segment for r in found}) == 3 and max(r.distance for r in found) < 1e-9
    with pytest.raises(ValueError, match="segments"):
        store_segments(mart_rows(spark, [5, 5, 5]), k=2)


def test_promotion_outside_the_data_has_no_days(spark):
    heads = frame(spark, "bills_head", [(1, "M1", d("2021-01-10"), ts("2021-01-10 10:00:00"), 1, ts("2021-01-10 10:01:00"))])
    items = frame(spark, "bills_item", [(1, 1, 100, 2, D(1), D(2), d("2021-01-10"))])
    promos = frame(spark, "promos", [(7, "P", 1, 100, D(1), d("2020-11-01"), d("2020-11-30"))])
    types, coupons = frame(spark, "promo_types", [(1, "fixed", "x")]), frame(spark, "coupons")
    full = promo_uplift_estimate(promos, coupons, heads, items, types)
    assert [r.days_in for r in full.collect()] == [0]
    empty = promo_uplift_estimate(promos, coupons, frame(spark, "bills_head"), items, types)
    assert empty.columns == full.columns and [r.days_in for r in empty.collect()] == [0]


def test_misuse_keeps_receipts_without_store_and_missing_receipts(spark):
    heads = frame(spark, "bills_head", [
        (1, "M1", d("2021-01-10"), ts("2021-01-10 10:00:00"), 1, ts("2021-01-10 10:01:00")),
        (2, None, d("2021-01-10"), ts("2021-01-10 10:00:00"), 1, ts("2021-01-10 10:01:00"))])
    items = frame(spark, "bills_item", [(i, 1, 100, 1, D(1), D(1), d("2021-01-10")) for i in (1, 2)])
    promos = frame(spark, "promos", [(7, "P", 1, 100, D(1), d("2021-01-01"), None)])
    code = [("AAAA", "M1", bill, 7, 100, d("2021-01-10"), ts("2021-01-10 09:59:00")) for bill in (1, 2, 3)]
    found = coupon_misuse_scoring(frame(spark, "coupons", code), heads, items, promos,
                                  frame(spark, "promo_types", [(1, "fixed", "x")])).collect()
    assert {(r.bill_id, r.reused_codes) for r in found} == {(1, 1), (2, 1), (3, 1)}


def test_created_tables_take_the_types_of_their_sources(spark, smoke_dir):
    folder = tempfile.mkdtemp(prefix="typed-")
    tables = source_tables(spark, smoke_dir)
    for name in SPECS:
        table = tables.get(name).limit(1)
        if name == "stores":
            table = table.withColumn("store_format", table.store_format.cast("binary"))
        table.write.parquet(f"{folder}/{name}.parquet")
    listed = {(r.table_name, r.column_name): r.data_type for r in jobs.warehouse_table_create(spark, folder).collect()}
    assert listed["stores", "store_format"] == "binary" and listed["bills_item", "price"] == "decimal(18,2)"
    assert listed["traffic", "load_month"] == "date" and ("stores", "load_month") not in listed


def test_names_lose_every_kind_of_space(spark):
    name = spark.createDataFrame([("\u00a0 Store\u2003\u00a0One\t",)], "n string")
    assert name.select(squeeze_spaces(name.n)).first()[0] == "Store One"
