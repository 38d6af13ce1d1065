"""A dated history of the store dimension.

The dimension itself keeps only its newest extract.  The history keeps every version of
every store with the days on which it held.  It is stored once for each extract taken in,
as ``<path>/as_of=<date>``, so a stop never harms what is there: an unfinished folder is
ignored, and taking the same extract in again writes it anew from the folder before it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.dates import DateLike, to_date
from storepulse.schemas import STORES
from storepulse.session import complete_folders

HISTORY = T.StructType([*STORES.fields, T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])


def _extracts_taken(spark: SparkSession, path: str) -> list[dt.date]:
    """The extracts whose history is complete, oldest first."""
    return [dt.date.fromisoformat(name.partition("=")[2]) for name in complete_folders(spark, path) if name.startswith("as_of=")]


def read_history(spark: SparkSession, path: str, as_of: DateLike = None) -> DataFrame:
    """The history after the newest extract, or after that of ``as_of``; no rows before the first one."""
    day = to_date(as_of) or max(_extracts_taken(spark, path), default=None)
    return spark.read.schema(HISTORY).parquet(f"{path}/as_of={day}") if day else spark.createDataFrame([], HISTORY)


def take_extract(spark: SparkSession, path: str, extract: DataFrame, day: DateLike) -> DataFrame:
    """Take the store extract of ``day`` into the history at ``path``; returns the history.

    A store whose values all equal those of its open version goes on.  Otherwise its version
    ends the day before, as does that of a store missing from the extract, and a new one
    begins.  Extracts come in order; the newest may come again.
    """
    day, taken = to_date(day), _extracts_taken(spark, path)
    if taken and day < taken[-1]:
        if day in taken:
            return read_history(spark, path)
        raise ValueError(f"the extract of {day} comes after that of {taken[-1]}")
    before = [d for d in taken if d < day]
    known = read_history(spark, path, before[-1]) if before else spark.createDataFrame([], HISTORY)
    stores = extract.select(*STORES.names).distinct()
    still_open = known.where("valid_to IS NULL")
    same = reduce(lambda a, b: a & b, [F.col(f"o.{c}").eqNullSafe(F.col(f"s.{c}")) for c in STORES.names])
    o, s = still_open.alias("o"), stores.alias("s")
    history = (known.where("valid_to IS NOT NULL")
               .unionByName(o.join(s, same, "left_semi"))
               .unionByName(o.join(s, same, "left_anti").withColumn("valid_to", F.lit(day - dt.timedelta(days=1))))
               .unionByName(s.join(o, same, "left_anti").withColumns({"valid_from": F.lit(day), "valid_to": F.lit(None).cast("date")})))
    history.write.mode("overwrite").parquet(f"{path}/as_of={day}")
    return read_history(spark, path)


def turnover_by_version(history: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """Each store version with the turnover of the days on which it held.

    ``daily_sales`` has one row for each store and day, so the join on the store with the
    day between two dates meets few rows whatever a store sells.
    """
    sales = daily_sales.select(F.col("store_id").alias("sold_by"), "mart_date", F.col("turnover").alias("sold"))
    held = ((F.col("store_id") == F.col("sold_by")) & (F.col("mart_date") >= F.col("valid_from"))
            & (F.col("valid_to").isNull() | (F.col("mart_date") <= F.col("valid_to"))))
    return (history.join(sales, held, "left").groupBy(*HISTORY.names)
            .agg(F.coalesce(F.sum("sold"), F.lit(0)).cast("decimal(38,2)").alias("turnover")))
