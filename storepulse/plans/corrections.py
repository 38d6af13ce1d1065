"""Correct stored mart days by signed changes instead of building them again.

All measures of the mart are sums over receipts and counter readings.  What came late is
added to the stored values and what was withdrawn is taken off, so a correction reads only
the receipts concerned.  The corrected days are first written to a journal and then put
into the mart from there.  A rerun finds the journal and puts the same values in again.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.functions.dates import DateLike, in_range
from storepulse.operators.dimensions import with_store_attrs
from storepulse.operators.mart import build_mart
from storepulse.plans.marts import MART_COLS, put_days, read_mart
from storepulse.schemas import MART, MEASURES
from storepulse.session import complete_folders
from storepulse.sources.tables import SourceTables

KEYS = ["mart_date", "store_id"]


def _moment(value) -> F.Column:
    return F.lit(str(value)).cast("timestamp_ntz")


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*KEYS).agg(*[F.sum(m).cast("bigint" if MART[m].dataType.typeName() == "long" else "decimal(38,2)").alias(m)
                                     for m in MEASURES])


def signed_changes(tables: SourceTables, withdrawn: DataFrame, start: DateLike, end: DateLike, since, as_of) -> DataFrame:
    """What each store-day gains or loses: receipts and readings loaded in ``[since, as_of)``, less earlier ``withdrawn`` ones.

    ``withdrawn`` has the bill_id of receipts that no longer count.
    """
    t, at = tables, F.col("loaded_at")
    late = (at >= _moment(since)) & (at < _moment(as_of))
    gone = t.bills_head.where(at < _moment(since)).join(withdrawn.select("bill_id").distinct(), "bill_id", "left_semi")

    def mart_of(heads: DataFrame, traffic: DataFrame) -> DataFrame:
        return build_mart(heads.select(t.bills_head.columns), t.bills_item, t.coupons, traffic, t.stores, t.promos, t.promo_types,
                          start, end).select(*KEYS, *MEASURES)

    added = mart_of(t.bills_head.where(late), t.traffic.where(late))
    taken = mart_of(gone, t.traffic.limit(0))
    return _summed(added.unionByName(taken.select(*KEYS, *[(-F.col(m)).alias(m) for m in MEASURES])))


def correct_mart(spark: SparkSession, tables: SourceTables, withdrawn: DataFrame, path: str, journal: str,
                 start: DateLike, end: DateLike, since, as_of) -> DataFrame:
    """Bring the mart at ``path``, built from what had arrived by ``since``, up to ``as_of``.

    Returns the store-days with a measure that changed, and by how much.  Store-days that
    keep neither a receipt nor a reading leave the mart; all others keep their rows.
    ``journal`` is a folder for the corrections of this mart, one for each ``as_of``.
    """
    name = f"as_of={str(as_of).replace(':', '').replace(' ', 'T')}"
    entered = complete_folders(spark, f"{journal}/days")
    gains = f"{journal}/changes/{name}"
    if name not in entered:
        signed_changes(tables, withdrawn, start, end, since, as_of).write.mode("overwrite").parquet(gains)
        changes = spark.read.parquet(gains)
        days = changes.select("mart_date").distinct()
        stored = read_mart(spark, path, start, end).join(F.broadcast(days), "mart_date", "left_semi")  # as many rows as days
        sums = (_summed(stored.select(*KEYS, *MEASURES).unionByName(changes))
                .join(stored.select(*KEYS, F.col("store_name").alias("known_as"), F.lit(True).alias("known")), KEYS, "left"))
        read = (tables.traffic.where((F.col("loaded_at") < _moment(as_of)) & in_range(F.col("date"), start, end))
                .select(F.col("date").alias("mart_date"), "store_id").distinct().withColumn("read", F.lit(True)))
        kept = sums.join(read, KEYS, "left").where("bills <> 0 OR read")
        (with_store_attrs(kept, tables.stores, "store_name")
         .withColumn("store_name", F.expr("if(known, known_as, store_name)"))
         .selectExpr(*[f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in MART.fields])
         .write.mode("overwrite").parquet(f"{journal}/days/{name}"))
    changes = spark.read.parquet(gains)
    if name >= max(entered, default=name):  # a newer correction already stands on this one
        put_days(spark, spark.read.schema(MART).parquet(f"{journal}/days/{name}").select(*MART_COLS), path,
                 [r.mart_date for r in changes.select("mart_date").distinct().collect()])
    return changes.where(" OR ".join(f"{m} <> 0" for m in MEASURES))


def without(tables: SourceTables, withdrawn: DataFrame, since) -> SourceTables:
    """The tables without the ``withdrawn`` receipts among those loaded before ``since``."""
    ids = withdrawn.select("bill_id").distinct().withColumn("withdrawn", F.lit(True))
    heads = tables.bills_head.join(ids, "bill_id", "left").where(F.col("withdrawn").isNull() | (F.col("loaded_at") >= _moment(since)))
    return replace(tables, bills_head=heads.select(tables.bills_head.columns))
