"""Segments form a k-means fixed point; forecasts beat the weekday baseline on held-out March."""

from __future__ import annotations

import datetime as dt
import math

from storepulse import jobs
from storepulse.operators import daily, models
from storepulse.sources.tables import source_tables


def test_segments_are_a_fixed_point(spark, smoke_dir):
    rows = [r.asDict() for r in jobs.store_segments(spark, smoke_dir, k=4).collect()]
    z = ["z_avg_bill", "z_items_per_bill", "z_conversion", "z_promo_share"]
    segs = sorted({r["segment"] for r in rows})
    assert segs == [0, 1, 2, 3]
    means = {s: [sum(r[c] for r in rows if r["segment"] == s) / sum(1 for r in rows if r["segment"] == s)
                 for c in z] for s in segs}
    for r in rows:
        dist = {s: math.dist([r[c] for c in z], m) for s, m in means.items()}
        assert dist[r["segment"]] <= min(dist.values()) + 1e-9
        assert abs(r["distance"] - dist[r["segment"]]) < 1e-9
    for c in z:
        vals = [r[c] for r in rows]
        assert abs(sum(vals) / len(vals)) < 1e-9


def test_forecasts_beat_weekday_baseline(spark, test_sf01_dir):
    t = source_tables(spark, test_sf01_dir)
    sales = daily.daily_store_sales(t.bills_head, t.bills_item)
    mine = models.seasonal_forecast(sales, "turnover")
    assert mine.where("forecast < 0").count() == 0
    assert mine.where("forecast_date >= '2021-03-01' AND forecast_date <= '2021-03-31'").count() == mine.count()
    assert models.mean_absolute_error(mine, sales, "turnover") <= \
        models.mean_absolute_error(models.weekday_baseline(sales, "turnover"), sales, "turnover")


def test_visitor_forecast_follows_level_and_weekday(spark):
    # Made-up footfall: 100 visitors a day, 200 on Saturdays, for eight weeks; M2 has too few days.
    days = [dt.date(2021, 1, 4) + dt.timedelta(days=i) for i in range(56)]
    rows = [("M1", day, 200 if day.weekday() == 5 else 100) for day in days] + [("M2", day, 50) for day in days[:10]]
    daily_visits = spark.createDataFrame(rows, "store_id string, mart_date date, visitors long")
    found = {r.forecast_date: r.forecast for r in models.seasonal_forecast(daily_visits, "visitors").collect()}
    assert len(found) == 31
    for day, value in found.items():
        assert abs(value - (200 if day.weekday() == 5 else 100)) < 1e-6
