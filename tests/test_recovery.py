"""Stream jobs that stop between their state and their result, then run again."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from storepulse.operators.daily import daily_store_sales, daily_store_traffic
from storepulse.sources.tables import read_parquet_table
from storepulse.streaming import jobs
from storepulse.streaming.state import BATCH, StateTable
from tests.conftest import rows_of
from tests.test_streams import write_pieces


@pytest.fixture
def stop_once(monkeypatch):
    """Make the second write of a result fail once."""
    calls, real = [], jobs.replace_partitions

    def failing(rows, path, column):
        if path.endswith("result"):
            calls.append(path)
            if len(calls) == 2:
                raise RuntimeError("stopped")
        real(rows, path, column)

    monkeypatch.setattr(jobs, "replace_partitions", failing)


def run_twice(job, *args, **more):
    with pytest.raises(Exception, match="stopped"):
        job(*args, **more)
    return job(*args, **more)


def feeds(spark, folder, *names):
    run = tempfile.mkdtemp(prefix="recovery-")
    tables = [read_parquet_table(spark, folder, name) for name in names]
    for name, table in zip(names, tables):
        write_pieces(spark, table, f"{run}/{name}", 3)
    return run, [f"{run}/{name}" for name in names], tables


def test_traffic(spark, smoke_dir, stop_once):
    run, paths, (traffic,) = feeds(spark, smoke_dir, "traffic")
    out = run_twice(jobs.traffic_stream_store_day_visitors, spark, *paths, f"{run}/state", f"{run}/result", f"{run}/ck")
    assert rows_of(out) == rows_of(daily_store_traffic(traffic))


def test_sales(spark, smoke_dir, stop_once):
    run, paths, (heads, items) = feeds(spark, smoke_dir, "bills_head", "bills_item")
    out = run_twice(jobs.receipts_stream_store_day_sales, spark, *paths, f"{run}/state", f"{run}/result", f"{run}/ck")
    assert rows_of(out) == rows_of(daily_store_sales(heads, items))


def test_coupons(spark, smoke_dir, stop_once):
    run, paths, (coupons,) = feeds(spark, smoke_dir, "coupons")
    out = run_twice(jobs.coupons_stream_promo_day, spark, *paths, f"{run}/state", f"{run}/result", f"{run}/ck")
    distinct = coupons.where("calday IS NOT NULL").distinct()
    want = distinct.groupBy("calday", "promo_id").agg({"*": "count"})
    assert rows_of(out.select("calday", "promo_id", "redemptions")) == rows_of(want)


def test_live_kpis(spark, smoke_dir, stop_once):
    run, paths, tables = feeds(spark, smoke_dir, "bills_head", "bills_item", "traffic")
    stores = read_parquet_table(spark, smoke_dir, "stores")
    out = run_twice(jobs.intraday_store_kpi_stream, spark, *paths, stores, f"{run}/state", f"{run}/result", f"{run}/ck")
    assert rows_of(out) == rows_of(jobs.intraday_kpis(*tables, stores).select(*out.columns))


def test_late_receipts(spark, smoke_dir, stop_once):
    run, paths, (heads, items) = feeds(spark, smoke_dir, "bills_head", "bills_item")
    out = run_twice(jobs.receipts_stream_on_time_sales, spark, *paths, f"{run}/state", f"{run}/result",
                    f"{run}/late", f"{run}/ck", lateness_days=1)
    assert rows_of(out) == rows_of(jobs.on_time_sales(heads, items, 1))
    late = heads.where("store_id IS NOT NULL AND calday IS NOT NULL").where(jobs.is_late(1)).select("bill_id").distinct()
    assert rows_of(spark.read.parquet(f"{run}/late").select("bill_id")) == rows_of(late)


@pytest.mark.parametrize("name", ["bills_head", "bills_item", "coupons", "traffic"])
def test_batch_whose_files_are_partly_in_place(spark, odd_dir, name):
    """Made up for the test: a stop between two file moves, by taking away some files that a batch wrote."""
    rows = read_parquet_table(spark, odd_dir, name)
    path = tempfile.mkdtemp(prefix="recovery-") + "/state"
    table = StateTable(spark, path, name)
    table.merge(rows.limit(40), 0)
    brought = rows_of(table.merge(rows, 1))
    want = rows_of(table.read())
    written = sorted(glob.glob(f"{path}/*/*.parquet"))
    earlier = [f for f in written if spark.read.parquet(f).where(f"{BATCH} = 0").count()]
    for file in [f for f in written if f not in earlier][::2]:
        os.remove(file)
    spark.catalog.refreshByPath(path)
    assert len(rows_of(table.read())) < len(want)
    assert rows_of(table.merge(rows, 1)) == brought
    assert rows_of(table.read()) == want == rows_of(rows.distinct())
