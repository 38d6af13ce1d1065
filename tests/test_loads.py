"""Warehouse loads on small hand-built extracts: month replacement, dimensions, reruns, failures."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest

from storepulse.plans import warehouse
from storepulse.schemas import SPECS
from storepulse.sources.csv import read_csv_table

d = dt.date.fromisoformat


def traffic_rows(days, visitors=1):
    return [("M0001", d(x) if x else None, 9, 1, visitors, dt.datetime(2021, 3, 1)) for x in days]


def fresh_root():
    return tempfile.mkdtemp(prefix="warehouse-")


def sources_with(spark, **tables):
    out = {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
    out.update({k: spark.createDataFrame(v, SPECS[k].schema) for k, v in tables.items()})
    return out


def stored_dates(spark, root, name, key):
    return sorted(r[0] for r in warehouse.read_table(spark, root, name).select(key).collect())


def test_month_reload_takes_only_the_month(spark):
    root = fresh_root()
    src = sources_with(spark, traffic=traffic_rows(["2021-01-31", "2021-02-01", "2021-02-28", "2021-03-01", None]))
    warehouse.create_tables(spark, root, src)
    out = warehouse.reload_month(spark, root, "traffic", src["traffic"], "2021-02-01")
    assert stored_dates(spark, root, "traffic", "date") == [d("2021-02-01"), d("2021-02-28")]
    assert sorted((r.key_date, r.rows) for r in out.collect()) == [(d("2021-02-01"), 1), (d("2021-02-28"), 1)]


def test_reload_replaces_month_and_keeps_neighbours(spark):
    root = fresh_root()
    first = sources_with(spark, traffic=traffic_rows(["2021-01-05", "2021-02-03", "2021-02-04"]))
    warehouse.create_tables(spark, root, first)
    for m in ("2021-01-01", "2021-02-01"):
        warehouse.reload_month(spark, root, "traffic", first["traffic"], m)
    second = sources_with(spark, traffic=traffic_rows(["2021-02-10", "2021-02-10"]))
    warehouse.reload_month(spark, root, "traffic", second["traffic"], "2021-02-01")
    warehouse.reload_month(spark, root, "traffic", second["traffic"], "2021-02-01")  # rerun
    assert stored_dates(spark, root, "traffic", "date") == [d("2021-01-05"), d("2021-02-10"), d("2021-02-10")]
    empty = sources_with(spark)
    warehouse.reload_month(spark, root, "traffic", empty["traffic"], "2021-02-01")
    assert stored_dates(spark, root, "traffic", "date") == [d("2021-01-05")]


def test_month_start_must_be_first_day(spark):
    root = fresh_root()
    src = sources_with(spark, traffic=traffic_rows(["2021-02-03"]))
    warehouse.create_tables(spark, root, src)
    with pytest.raises(ValueError):
        warehouse.reload_month(spark, root, "traffic", src["traffic"], "2021-02-02")
    assert stored_dates(spark, root, "traffic", "date") == []


def test_dimension_reload_replaces_whole_table(spark):
    root = fresh_root()
    old = sources_with(spark, stores=[("M1", "Old  name", "f", "r", None), ("M2", "Gone", "f", "r", None)])
    warehouse.create_tables(spark, root, old)
    warehouse.reload_dimension(spark, root, "stores", old["stores"])
    new = sources_with(spark, stores=[("M1", " New name ", "f", "r", None)])
    out = warehouse.reload_dimension(spark, root, "stores", new["stores"]).collect()
    assert [(r.rows_loaded, r.distinct_keys) for r in out] == [(1, 1)]
    assert [tuple(r) for r in warehouse.read_table(spark, root, "stores").collect()] == \
        [("M1", " New name ", "f", "r", None)]


def test_create_tables_leaves_existing_tables(spark):
    root = fresh_root()
    src = sources_with(spark, traffic=traffic_rows(["2021-02-03"]))
    listing = warehouse.create_tables(spark, root, src).collect()
    warehouse.reload_month(spark, root, "traffic", src["traffic"], "2021-02-01")
    warehouse.create_tables(spark, root, src)
    assert stored_dates(spark, root, "traffic", "date") == [d("2021-02-03")]
    parts = [(r.table_name, r.column_name) for r in listing if r.is_partition]
    assert sorted(parts) == sorted((n, "load_month") for n in ("bills_head", "bills_item", "coupons", "traffic"))
    assert [r.data_type for r in listing if r.table_name == "bills_item" and r.column_name == "amount"] == \
        ["decimal(18,2)"]


def test_existing_tables_are_listed_as_stored(spark):
    root = fresh_root()
    src = sources_with(spark, traffic=traffic_rows(["2021-02-03"]))
    warehouse.create_tables(spark, root, src)
    warehouse.reload_month(spark, root, "traffic", src["traffic"], "2021-02-01")
    src["traffic"] = src["traffic"].withColumn("visitors", src["traffic"].visitors.cast("string"))
    listed = [r for r in warehouse.create_tables(spark, root, src).collect() if r.table_name == "traffic"]
    assert {r.column_name: r.data_type for r in listed}["visitors"] == "bigint"
    assert (listed[-1].column_name, listed[-1].data_type, listed[-1].is_partition) == ("load_month", "date", True)


def test_each_row_passes_or_is_quarantined_once(spark, monkeypatch):
    monkeypatch.setattr(warehouse, "CHUNK", 3)  # so that a few copies count as very many
    rows = traffic_rows(["2021-02-03"]) * 12 + traffic_rows(["2021-02-04"]) * 2 + traffic_rows([None, "2021-02-05"], None)
    src = sources_with(spark, traffic=rows, stores=[("M0001", "A", "f", "r", None)])
    passed, bad = warehouse.validate_fact("traffic", src)
    assert sorted(r.date for r in passed.collect()) == [d("2021-02-03"), d("2021-02-04")]
    reasons = sorted((r.reason, str(r.date)) for r in bad.collect())
    assert reasons == [("null_key", "None"), ("null_visitors", "2021-02-05")] + [("repeated_row", "2021-02-03")] * 11 + [
        ("repeated_row", "2021-02-04")]


def test_malformed_csv_fails_and_leaves_target(spark):
    root = fresh_root()
    src = sources_with(spark, bills_item=[(1, 1, 5, 1, D("1.00"), D("1.00"), d("2021-02-02"))])
    warehouse.create_tables(spark, root, src)
    warehouse.reload_month(spark, root, "bills_item", src["bills_item"], "2021-02-01")
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("bill_id,line_no,product_id,qty,price,amount,calday\n")
        fh.write("2,1,5,1,1.00,1.00,2021-02-03\n")
        fh.write("3,1,5,not-a-number,1.00,1.00,2021-02-03\n")  # deliberately malformed line
    bad = read_csv_table(spark, folder, "bills_item")
    with pytest.raises(Exception):
        warehouse.reload_month(spark, root, "bills_item", bad, "2021-02-01")
    assert stored_dates(spark, root, "bills_item", "bill_id") == [1]


def test_refresh_loads_facts_month_and_dimensions(spark, smoke_dir):
    from storepulse.jobs import _sources
    root = fresh_root()
    out = {r.table_name: (r.period_start, r.rows_loaded)
           for r in warehouse.refresh(spark, root, _sources(spark, smoke_dir), "2021-02-17").collect()}
    again = {r.table_name: (r.period_start, r.rows_loaded)
             for r in warehouse.refresh(spark, root, _sources(spark, smoke_dir), "2021-02-17").collect()}
    assert out == again
    assert out["stores"] == (None, 240) and out["bills_head"][0] == d("2021-02-01")


def test_loads_read_sources_bound_by_name(spark, smoke_dir):
    from storepulse.sources.tables import bound_sources, source_tables
    source_tables(spark, smoke_dir).register_views("_ext")
    root = fresh_root()
    sources = bound_sources(spark, "_ext")
    out = {r.table_name: r.rows_loaded for r in warehouse.refresh(spark, root, sources, "2021-01-20").collect()}
    direct = source_tables(spark, smoke_dir).bills_head.where("calday >= '2021-01-01' AND calday < '2021-02-01'")
    assert out["bills_head"] == direct.count() and out["promo_types"] == 2
