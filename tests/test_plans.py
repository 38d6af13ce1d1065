"""Physical plans: filters reach the scans, columns are pruned, no Python runs in the mart."""

from __future__ import annotations

import contextlib
import io
import re
import tempfile

import pytest

from storepulse import jobs
from storepulse.operators import facts
from storepulse.sources.tables import source_tables
from tests.conftest import rows_of


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_blocks(text: str, table: str) -> list[str]:
    blocks = text.split("\n\n")
    return [b for b in blocks if "Scan parquet" in b and f"/{table}" in b]


def test_day_filter_reaches_receipt_and_traffic_scans(spark, smoke_dir):
    text = plan_text(jobs.store_day_mart(spark, smoke_dir, "2021-01-15"))
    heads = scan_blocks(text, "bills_head.parquet")
    assert heads and all("LessThanOrEqual(calday,2021-01-15)" in b for b in heads)
    traffic = scan_blocks(text, "traffic.parquet")
    assert traffic and all("GreaterThanOrEqual(date,2021-01-15)" in b for b in traffic)


def test_mart_has_no_python_evaluation(spark, smoke_dir):
    text = plan_text(jobs._mart(spark, smoke_dir, "2021-01-01", "2021-01-31"))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_line_scan_reads_only_needed_columns(spark, smoke_dir):
    text = plan_text(jobs.daily_store_sales(spark, smoke_dir))
    items = scan_blocks(text, "bills_item.parquet")
    assert items and all("calday" not in b.split("ReadSchema:")[1] for b in items)


@pytest.mark.parametrize("job", [
    jobs.receipt_summary, jobs.coupon_basket_comparison, jobs.promo_basket_affinity, jobs.frequent_product_pairs,
    jobs.promo_product_coupon_rate, jobs.promo_uplift_estimate, jobs.promo_stockout_suspects, jobs.receipt_line_discounts])
def test_receipt_lines_are_read_once(spark, smoke_dir, job):
    """Without broadcasts, as for tables too large for them, all parts of a job share one scan of the lines."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert len(scan_blocks(plan_text(job(spark, smoke_dir)), "bills_item.parquet")) == 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_tasks_grow_with_the_receipts(spark, smoke_dir, monkeypatch):
    heads = source_tables(spark, smoke_dir).bills_head
    few = facts.receipts(heads)
    monkeypatch.setattr(facts, "RECEIPTS_PER_TASK", 50)
    many = facts.receipts(heads)
    assert many.rdd.getNumPartitions() == -(-heads.where("store_id IS NOT NULL AND calday IS NOT NULL").count() // 50) > facts.FEW_TASKS
    assert rows_of(many) == rows_of(few)


def test_receipt_summary_is_dealt_like_its_receipts(spark, smoke_dir, monkeypatch):
    few = rows_of(jobs.receipt_summary(spark, smoke_dir))
    monkeypatch.setattr(facts, "RECEIPTS_PER_TASK", 50)
    many = jobs.receipt_summary(spark, smoke_dir)
    assert "REPARTITION_BY_NUM" in plan_text(many)
    assert rows_of(many) == few


@pytest.mark.parametrize("job", [
    jobs.promo_basket_affinity, jobs.coupon_penetration, jobs.daily_store_coupons, jobs.promo_kind_daily,
    jobs.promo_performance, jobs.store_promo_redemptions, jobs.category_promo_report, jobs.promo_product_coupon_rate,
    jobs.receipt_summary])
def test_prices_of_coupons_do_not_deal_the_lines_again(spark, smoke_dir, monkeypatch, job):
    """With Spark's own settings and no broadcasts, lines dealt by receipt are not shuffled by receipt and product."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.requireAllClusterKeysForCoPartition": "true"}
    before = {name: spark.conf.get(name) for name in settings}
    monkeypatch.setattr(facts, "RECEIPTS_PER_TASK", 50)
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        text = plan_text(job(spark, smoke_dir))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert "REPARTITION_BY_NUM" in text
    assert not re.search(r"hashpartitioning\(_?bill\w*#\d+L?, \w*\(?_?product", text)


def test_recovery_tasks_grow_with_the_receipts(spark, smoke_dir, monkeypatch):
    few = rows_of(jobs.coupon_receipt_recovery(spark, smoke_dir))
    monkeypatch.setattr(facts, "RECEIPTS_PER_TASK", 50)
    many = jobs.coupon_receipt_recovery(spark, smoke_dir)
    tasks = -(-source_tables(spark, smoke_dir).bills_head.count() // 50)
    assert tasks > facts.FEW_TASKS
    assert re.search(rf"hashpartitioning\(store_id#\d+, product_id#\d+L, slot#\d+L, {tasks}\)", plan_text(many))
    assert rows_of(many) == few


def test_category_report_counts_receipts_where_their_lines_are(spark, smoke_dir, monkeypatch):
    """Distinct counts over all lines would expand them and gather them in a fixed number of tasks."""
    few = rows_of(jobs.category_promo_report(spark, smoke_dir))
    monkeypatch.setattr(facts, "RECEIPTS_PER_TASK", 50)
    many = jobs.category_promo_report(spark, smoke_dir)
    assert "Expand" not in plan_text(many)
    assert rows_of(many) == few
