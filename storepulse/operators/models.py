"""Store segmentation and daily forecasts.

Both work on per-store series that Spark aggregates from the facts; the
model parameters (a few centres, levels and weekday factors per store) are
the only things computed across stores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.functions.dates import to_date
from storepulse.session import shared_dir

FEATURES = [("avg_bill", "z_avg_bill"), ("avg_items_per_bill", "z_items_per_bill"),
            ("conversion_pct", "z_conversion"), ("promo_share_pct", "z_promo_share")]
Z = [z for _, z in FEATURES]


def store_features(mart: DataFrame) -> DataFrame:
    """Unrounded store KPIs from range sums; stores with any undefined KPI are left out."""
    sums = mart.groupBy("store_id").agg(*[F.sum(c).alias(c) for c in
                                          ("turnover", "items_sold", "bills", "visitors", "promo_items")])
    def d(num, den):
        return F.try_divide(num.cast("double"), den.cast("double"))
    feats = sums.select(
        "store_id",
        d(F.col("turnover"), F.col("bills")).alias("avg_bill"),
        d(F.col("items_sold"), F.col("bills")).alias("avg_items_per_bill"),
        d(F.col("bills") * 100, F.col("visitors")).alias("conversion_pct"),
        d(F.col("promo_items") * 100, F.col("items_sold")).alias("promo_share_pct"))
    return feats.dropna()


def standardise(feats: DataFrame) -> DataFrame:
    """z-scores of the four features over the stores (population standard deviation)."""
    stats = feats.agg(*[F.avg(c).alias(f"m_{c}") for c, _ in FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c, _ in FEATURES]).first()
    cols = []
    for c, z in FEATURES:
        sd = stats[f"s_{c}"] or 0.0
        cols.append(((F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(sd if sd > 0 else 1.0)).alias(z))
    return feats.select("store_id", *cols)


def _dist(center: list[float]) -> F.Column:
    return F.sqrt(sum((F.col(z) - F.lit(v)) ** 2 for z, v in zip(Z, center)))


def _nearest(centers: list[list[float]]) -> F.Column:
    dists = [_dist(c) for c in centers]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    seg = F.lit(len(centers) - 1)
    for j in reversed(range(len(centers) - 1)):
        seg = F.when(dists[j] == best, F.lit(j)).otherwise(seg)
    return seg


def _own_distance(means: dict[int, list[float]]) -> F.Column:
    own = F.lit(None).cast("double")
    for segment, center in means.items():
        own = F.when(F.col("segment") == segment, _dist(center)).otherwise(own)
    return own


def _means(assigned: DataFrame, k: int) -> dict[int, list[float]]:
    rows = assigned.groupBy("segment").agg(*[F.avg(z).alias(z) for z in Z]).collect()
    return {r["segment"]: [r[z] for z in Z] for r in rows if 0 <= r["segment"] < k}


def store_segments(mart: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """k segments of stores that form a k-means fixed point in standardised KPI space.

    Spark ML's k-means gives the start; Lloyd rounds then run until no store
    is strictly closer to another segment's mean.  Each move brings stores closer to
    their means, so the rounds end.  An empty segment takes the store farthest from
    its own mean.  Fewer different stores than segments are an error.
    """
    shared_dir(mart.sparkSession)
    # One row per store: materialised once, every later pass reads this copy.
    z = standardise(store_features(mart).checkpoint(eager=True))
    n = z.count()
    if n == 0:
        return z.select("store_id", *Z, F.lit(None).cast("int").alias("segment"),
                        F.lit(None).cast("double").alias("distance"))
    if k < 1 or z.select(*Z).distinct().limit(k).count() < k:
        raise ValueError(f"{n} stores cannot fill {k} different segments")
    vec = VectorAssembler(inputCols=Z, outputCol="features").transform(z)
    model = KMeans(k=k, seed=seed, maxIter=200, tol=0.0, featuresCol="features").fit(vec)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    assigned = z.withColumn("segment", _nearest(centers)).checkpoint(eager=True)
    while True:
        means = _means(assigned, k)
        if len(means) < k:
            empty = next(j for j in range(k) if j not in means)
            far = assigned.withColumn("_d", _own_distance(means)).orderBy(F.desc("_d"), "store_id").first()
            assigned = (assigned.withColumn("segment", F.when(F.col("store_id").eqNullSafe(F.lit(far["store_id"])), empty)
                                            .otherwise(F.col("segment"))).checkpoint(eager=True))
            continue
        centers = [means[j] for j in range(k)]
        nearest = F.least(*[_dist(c) for c in centers]) if k > 1 else _dist(centers[0])
        moved = assigned.withColumn("_new", F.when(nearest < _own_distance(means) - 1e-12, _nearest(centers))
                                    .otherwise(F.col("segment"))).checkpoint(eager=True)
        if moved.where(F.col("_new") != F.col("segment")).limit(1).count() == 0:
            break
        assigned = moved.select("store_id", *Z, F.col("_new").alias("segment"))
    return assigned.select("store_id", *Z, F.col("segment").cast("int").alias("segment"),
                           _own_distance(means).alias("distance"))


# --- forecasts ----------------------------------------------------------------------

TRAIN = ("2021-01-01", "2021-02-28")
HORIZON = ("2021-03-01", "2021-03-31")
LEVEL_DAYS = 28


def seasonal_forecast(daily: DataFrame, value: str, train: tuple = TRAIN, horizon: tuple = HORIZON,
                      min_days: int = 28, level_days: int = LEVEL_DAYS) -> DataFrame:
    """Forecast ``value`` per store and day as recent level x weekday factor.

    ``daily`` has ``store_id, mart_date, <value>``.  Training rows are days in
    ``train`` with a positive value; stores need ``min_days`` of them.  The
    level is the mean of the last ``level_days`` days of training; the weekday
    factor is the store's mean on that weekday over all training weeks divided
    by its overall training mean.  Averaging over every training week damps
    the day-to-day noise that a four-week same-weekday mean carries.
    """
    t0, t1 = to_date(train[0]), to_date(train[1])
    h0, h1 = to_date(horizon[0]), to_date(horizon[1])
    level_from = t1 - dt.timedelta(days=level_days - 1)
    rows = (daily.where((F.col("mart_date") >= F.lit(t0)) & (F.col("mart_date") <= F.lit(t1))
                        & (F.col(value) > 0))
            .select("store_id", "mart_date", F.col(value).cast("double").alias("y"),
                    F.dayofweek("mart_date").alias("dow")))
    per_store = (rows.groupBy("store_id")
                 .agg(F.count("*").alias("n"), F.avg("y").alias("mean_all"),
                      F.avg(F.when(F.col("mart_date") >= F.lit(level_from), F.col("y"))).alias("level"))
                 .where(F.col("n") >= min_days))
    per_dow = rows.groupBy("store_id", "dow").agg(F.avg("y").alias("mean_dow"))
    days = (per_store.select("store_id", F.explode(F.sequence(F.lit(h0), F.lit(h1))).alias("forecast_date"))
            .withColumn("dow", F.dayofweek("forecast_date")))
    f = (days.join(per_store, "store_id").join(per_dow, ["store_id", "dow"], "left")
         .withColumn("factor", F.coalesce(F.col("mean_dow") / F.col("mean_all"), F.lit(1.0)))
         .withColumn("forecast", F.greatest(F.lit(0.0),
                                            F.coalesce(F.col("level"), F.col("mean_all")) * F.col("factor"))))
    return f.select("store_id", "forecast_date", F.col("forecast").cast("double").alias("forecast"))


def weekday_baseline(daily: DataFrame, value: str, train: tuple = TRAIN, horizon: tuple = HORIZON,
                     min_days: int = 28) -> DataFrame:
    """Comparison forecast: the store's mean on the same weekday over the last four training weeks."""
    t0, t1 = to_date(train[0]), to_date(train[1])
    h0, h1 = to_date(horizon[0]), to_date(horizon[1])
    rows = (daily.where((F.col("mart_date") >= F.lit(t0)) & (F.col("mart_date") <= F.lit(t1))
                        & (F.col(value) > 0))
            .select("store_id", "mart_date", F.col(value).cast("double").alias("y"),
                    F.dayofweek("mart_date").alias("dow")))
    per_store = rows.groupBy("store_id").agg(F.count("*").alias("n"), F.avg("y").alias("mean_all")) \
        .where(F.col("n") >= min_days)
    recent = (rows.where(F.col("mart_date") > F.lit(t1 - dt.timedelta(days=28)))
              .groupBy("store_id", "dow").agg(F.avg("y").alias("mean_dow")))
    days = (per_store.select("store_id", F.explode(F.sequence(F.lit(h0), F.lit(h1))).alias("forecast_date"))
            .withColumn("dow", F.dayofweek("forecast_date")))
    return (days.join(per_store, "store_id").join(recent, ["store_id", "dow"], "left")
            .select("store_id", "forecast_date",
                    F.coalesce("mean_dow", "mean_all").cast("double").alias("forecast")))


def mean_absolute_error(forecast: DataFrame, daily: DataFrame, value: str) -> float | None:
    """MAE over forecast rows whose actual value is positive."""
    actual = daily.select("store_id", F.col("mart_date").alias("forecast_date"), F.col(value).cast("double").alias("a"))
    row = (forecast.join(actual, ["store_id", "forecast_date"]).where(F.col("a") > 0)
           .agg(F.avg(F.abs(F.col("forecast") - F.col("a"))).alias("mae")).first())
    return row["mae"]


