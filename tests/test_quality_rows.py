"""Data-quality checks on hand-built rows (names and readings made up for the test)."""

from __future__ import annotations

import datetime as dt
import unicodedata

from storepulse.functions.stats import exact_median
from storepulse.operators.quality import store_name_anomalies, traffic_glitch_readings, traffic_sensor_gaps
from storepulse.schemas import SPECS

d = dt.date.fromisoformat


def test_store_name_issues(spark):
    nfd = unicodedata.normalize("NFD", "Ёлка")
    stores = spark.createDataFrame([
        ("M1", "Alpha", "f", "r", None),
        ("M2", "  Beta   Market ", "f", "r", None),
        ("M3", nfd, "f", "r", None),
        ("M4", None, "f", "r", None),
        ("M5", "ALPHA", "f", "r", None),
        ("M6", "Gamma", "f", "r", None),
    ], SPECS["stores"].schema)
    got = {r.store_id: (r.clean_name, r.issues) for r in store_name_anomalies(stores).collect()}
    assert got == {
        "M1": ("Alpha", "clash"),
        "M2": ("Beta Market", "spacing"),
        "M3": ("Ёлка", "unicode_form"),
        "M4": (None, "null_name"),
        "M5": ("ALPHA", "clash"),
    }


def test_sensor_gaps_and_glitches(spark):
    t = dt.datetime(2021, 1, 2)
    rows = [("M1", d("2021-01-01"), h, 1, v, t) for h, v in ((8, 10), (9, None), (9, None), (10, 12))]
    rows += [("M1", d("2021-01-02"), 8, 1, 10, t), ("M1", d("2021-01-02"), 9, 1, 5000, t)]
    rows += [("M1", d("2021-01-02"), 9, 1, 5000, t)]  # identical repeat
    traffic = spark.createDataFrame(rows, SPECS["traffic"].schema)
    gaps = {(r.date, r.hours_ok, r.hours_null, r.hours_missing) for r in traffic_sensor_gaps(traffic).collect()}
    assert gaps == {(d("2021-01-01"), 2, 1, 12), (d("2021-01-02"), 2, 0, 13)}
    glitches = [(r.visitors, r.counter_median) for r in traffic_glitch_readings(traffic).collect()]
    assert glitches == [(5000, 11.0)]


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("a", 10), ("b", 4), ("b", None), ("b", 7),
                                ("b", 5)], "k string, v int")
    got = {r.k: r.median for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": 3.0, "b": 5.0}
