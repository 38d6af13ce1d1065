"""Stream jobs match their batch counterparts, across restarts and replayed files."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from storepulse.operators.daily import daily_store_sales, daily_store_traffic
from storepulse.schemas import SPECS
from storepulse.sources.tables import read_parquet_table
from storepulse.streaming import jobs as stream_jobs
from storepulse.streaming import state
from tests.conftest import rows_of


def write_pieces(spark, df, folder, pieces, start=0):
    """Append ``df`` as ``pieces`` files in arrival order under ``folder`` (test input)."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    ordered.repartitionByRange(pieces, "_i").sortWithinPartitions("_i").drop("_i") \
        .write.mode("append").parquet(folder)


def test_sales_stream_restarts_and_matches_batch(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="stream-")
    heads = read_parquet_table(spark, odd_dir, "bills_head")
    items = read_parquet_table(spark, odd_dir, "bills_item")
    # Lines arrive first, headers later; the second half arrives after a restart.
    h1, h2 = heads.randomSplit([0.5, 0.5], seed=3)
    write_pieces(spark, items, f"{run}/items", 3)
    write_pieces(spark, h1, f"{run}/heads", 2)
    args = (f"{run}/heads", f"{run}/items", f"{run}/state", f"{run}/result", f"{run}/ck")
    stream_jobs.receipts_stream_store_day_sales(spark, *args, max_files_per_trigger=1)
    write_pieces(spark, h2, f"{run}/heads", 2)
    write_pieces(spark, heads.limit(50), f"{run}/heads", 1)  # repeats of rows already seen
    out = stream_jobs.receipts_stream_store_day_sales(spark, *args, max_files_per_trigger=1)
    assert rows_of(out) == rows_of(daily_store_sales(heads, items))


def test_traffic_stream_counts_repeats_once(spark, odd_dir):
    run = tempfile.mkdtemp(prefix="stream-")
    traffic = read_parquet_table(spark, odd_dir, "traffic")
    write_pieces(spark, traffic, f"{run}/traffic", 3)
    write_pieces(spark, traffic.limit(100), f"{run}/traffic", 1)
    out = stream_jobs.traffic_stream_store_day_visitors(spark, f"{run}/traffic", f"{run}/state",
                                                        f"{run}/result", f"{run}/ck", max_files_per_trigger=2)
    assert rows_of(out) == rows_of(daily_store_traffic(traffic))


def test_ingest_writes_each_distinct_row_once(spark, smoke_dir):
    run = tempfile.mkdtemp(prefix="stream-")
    heads = read_parquet_table(spark, smoke_dir, "bills_head")
    items = read_parquet_table(spark, smoke_dir, "bills_item")
    write_pieces(spark, heads, f"{run}/heads", 2)
    write_pieces(spark, items, f"{run}/items", 2)
    args = (f"{run}/heads", f"{run}/items", f"{run}/wh", f"{run}/ck")
    stream_jobs.receipts_stream_ingest(spark, *args)
    write_pieces(spark, heads, f"{run}/heads", 1)  # everything again, after a restart
    out = {(r.table_name, r.load_month): r.rows for r in stream_jobs.receipts_stream_ingest(spark, *args).collect()}
    want = {}
    for name, df in (("bills_head", heads), ("bills_item", items)):
        for r in (df.where("calday IS NOT NULL").distinct()
                  .groupBy(F.trunc("calday", "month").alias("m")).count().collect()):
            want[(name, r.m)] = r["count"]
    assert out == want


def test_late_receipts_land_once_in_side_table(spark, smoke_dir):
    from storepulse.streaming.jobs import is_late, on_time_sales
    run = tempfile.mkdtemp(prefix="stream-")
    heads = read_parquet_table(spark, smoke_dir, "bills_head")
    items = read_parquet_table(spark, smoke_dir, "bills_item")
    write_pieces(spark, heads, f"{run}/heads", 2)
    write_pieces(spark, items, f"{run}/items", 2)
    args = (f"{run}/heads", f"{run}/items", f"{run}/state", f"{run}/result", f"{run}/late", f"{run}/ck")
    stream_jobs.receipts_stream_on_time_sales(spark, *args, lateness_days=1)
    write_pieces(spark, heads, f"{run}/heads", 1)  # every header again
    out = stream_jobs.receipts_stream_on_time_sales(spark, *args, lateness_days=1)
    late = spark.read.parquet(f"{run}/late")
    want = heads.where("store_id IS NOT NULL AND calday IS NOT NULL").where(is_late(1)).select("bill_id").distinct()
    assert late.count() == late.select("bill_id").distinct().count() == want.count()
    assert rows_of(out) == rows_of(on_time_sales(heads, items, 1))


def test_long_batches_are_dealt_into_more_tasks(spark, smoke_dir, monkeypatch):
    lines = read_parquet_table(spark, smoke_dir, "bills_item")
    monkeypatch.setattr(state, "ROWS_PER_TASK", 500)
    held = state.StateTable(spark, tempfile.mkdtemp(prefix="state-") + "/bills_item", "bills_item")
    assert held._dealt(lines).rdd.getNumPartitions() == -(-lines.count() // 500) > 4
    held.merge(lines.where("line_no < 3"), 0)
    new = held.merge(lines, 1)
    assert rows_of(new) == rows_of(lines.where("line_no >= 3").distinct())
    assert rows_of(held.read()) == rows_of(lines.distinct())


def test_lines_are_added_up_once_for_each_receipt(spark):
    day, at = dt.date(2021, 1, 1), dt.datetime(2021, 1, 1, 12)
    # Made-up receipts: copies within and across batches, also of lines without a number, which no key tells apart.
    heads = spark.createDataFrame([(b, "M1", day, at, 1, at) for b in (1, 2, 3)], SPECS["bills_head"].schema)
    batches = [[(1, 1, 10, 2, 5), (1, 1, 10, 2, 5), (1, None, 11, 1, 3), (1, None, 12, 1, 3), (None, 1, 10, 1, 5)],
               [(1, 1, 10, 2, 5), (1, 2, 10, 1, 5), (1, None, 11, 1, 3), (2, 1, 10, None, None), (9, 1, 10, 1, 5)]]
    lines = [spark.createDataFrame([(b, n, p, q, D(5), None if a is None else D(a), day) for b, n, p, q, a in rows],
                                   SPECS["bills_item"].schema) for rows in batches]
    root = tempfile.mkdtemp(prefix="sums-")
    held = state.StateTable(spark, f"{root}/bills_item", "bills_item")
    sums = state.ReceiptSums(spark, f"{root}/sums", held)
    for batch_id, rows in enumerate(lines):
        for _ in range(2):  # a batch may run again after a stop
            sums.add(held.merge(rows, batch_id), batch_id)
    numbered = spark.read.parquet(f"{root}/sums").where("bill_id = 1")
    assert sorted((r._batch_id, r.amount, r.qty, r.lines) for r in numbered.collect()) == [(0, D(5), 2, 1), (1, D(5), 1, 1)]
    assert rows_of(stream_jobs.summed_sales(heads, sums.read())) == rows_of(daily_store_sales(heads, lines[0].union(lines[1])))
