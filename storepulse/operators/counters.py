"""Lasting changes in what a footfall counter normally counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.stats import exact_median, sql_exact_median
from storepulse.operators.quality import GLITCH_FACTOR, GLITCH_VISITORS

COUNTER = ["store_id", "counter_id"]


def counter_level_shifts(traffic: DataFrame, min_days: int = 7, rise: float = 1.25, fall: float = 0.8) -> DataFrame:
    """Counters whose daily level shifted for good, with the first day of the new level.

    A day's level is its visitors per reading, glitches left out.  The sum of the levels'
    distances from their mean drifts away from zero up to a lasting shift and comes back
    after it, so the shift follows the day on which it is farthest away (the first of equally
    far ones).  Reported are shifts with ``min_days`` days on either side, to a mean level of
    more than ``rise`` or less than ``fall`` times the one before.

    Readings are reduced to one row for each counter and day before any window sorts them.
    """
    readings = traffic.distinct().where("visitors IS NOT NULL")
    usual = exact_median(readings, COUNTER, "visitors", "usual")
    levels = (readings.where("date IS NOT NULL").join(usual, COUNTER)
              .where(f"NOT (visitors >= {GLITCH_VISITORS} AND visitors > usual * {GLITCH_FACTOR})")
              .groupBy(*COUNTER, "date").agg((F.sum("visitors") / F.count(F.lit(1))).alias("level")))
    counter = "PARTITION BY store_id, counter_id"
    drifts = (levels.withColumn("mean", F.expr(f"avg(level) OVER ({counter})"))
              .withColumn("day", F.expr(f"row_number() OVER ({counter} ORDER BY date)"))
              .withColumn("days", F.expr(f"count(*) OVER ({counter})"))
              .withColumn("drift", F.expr(f"abs(sum(level - mean) OVER ({counter} ORDER BY date))"))
              .withColumn("farthest", F.expr(f"max(if(day < days, drift, NULL)) OVER ({counter})"))
              .withColumn("last", F.expr(f"min(if(day < days AND drift >= farthest - 1e-9D, day, NULL)) OVER ({counter})")))
    return (drifts.groupBy(*COUNTER)
            .agg(F.expr("min(if(day > last, date, NULL)) AS shift_date"), F.expr("count(if(day <= last, 1, NULL)) AS days_before"),
                 F.expr("count(if(day > last, 1, NULL)) AS days_after"), F.expr("avg(if(day <= last, level, NULL)) AS level_before"),
                 F.expr("avg(if(day > last, level, NULL)) AS level_after"))
            .where(F.expr(f"least(days_before, days_after) >= {min_days} AND (level_after > {rise}D * level_before "
                          f"OR level_after < {fall}D * level_before)")))


# --- DuckDB twin -------------------------------------------------------------------------------

COUNTER_LEVEL_SHIFTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM traffic WHERE visitors IS NOT NULL),
m AS """ + sql_exact_median("t", "store_id, counter_id", "visitors", "usual") + f""",
d AS (SELECT t.store_id, t.counter_id, t.date, CAST(sum(t.visitors) AS DOUBLE) / count(*) AS level
      FROM t JOIN m ON m.store_id = t.store_id AND m.counter_id = t.counter_id
      WHERE t.date IS NOT NULL AND NOT (t.visitors >= {GLITCH_VISITORS} AND t.visitors > m.usual * {GLITCH_FACTOR}) GROUP BY ALL),
x AS (SELECT a.store_id, a.counter_id, a.date, count(b.date) AS days_before, sum(b.level) AS total, avg(b.level) AS level_before
      FROM d a JOIN d b ON b.store_id = a.store_id AND b.counter_id = a.counter_id AND b.date <= a.date GROUP BY ALL),
w AS (SELECT store_id, counter_id, count(*) AS days, sum(level) AS total FROM d GROUP BY ALL),
y AS (SELECT x.*, w.days - days_before AS days_after, (w.total - x.total) / (w.days - days_before) AS level_after,
             abs(x.total - days_before * w.total / w.days) AS drift
      FROM x JOIN w ON w.store_id = x.store_id AND w.counter_id = x.counter_id WHERE days_before < w.days),
z AS (SELECT y.*, row_number() OVER (PARTITION BY store_id, counter_id ORDER BY date) AS k FROM y
      WHERE drift >= (SELECT max(drift) FROM y o WHERE o.store_id = y.store_id AND o.counter_id = y.counter_id) - 1e-9)
SELECT store_id, counter_id, (SELECT min(date) FROM d WHERE d.store_id = z.store_id AND d.counter_id = z.counter_id AND d.date > z.date)
         AS shift_date, days_before, days_after, round(level_before, 6) AS level_before, round(level_after, 6) AS level_after
FROM z WHERE k = 1 AND days_before >= 7 AND days_after >= 7 AND (level_after > 1.25 * level_before OR level_after < 0.8 * level_before)"""
