"""Exact medians that stay safe when one group holds a large share of the rows.

Values are first counted per (group, value); a window then walks each
group's distinct values in order.  Only the value histogram of a group is
ever held together, never its rows, so a counter or store with very many
readings costs no more memory than one with few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, keys: list[str], value: str, out: str = "median") -> DataFrame:
    """Median of ``value`` per ``keys`` (mean of the two middle values for an even count).

    Null values are ignored; groups with no value are absent.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (hist.withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_total", F.sum("_n").over(Window.partitionBy(*keys))))
    lo_pos = F.floor((F.col("_total") + 1) / 2)
    hi_pos = F.floor(F.col("_total") / 2) + 1
    return (ranked.groupBy(*keys)
            .agg(F.min(F.when(F.col("_cum") >= lo_pos, F.col(value))).alias("_lo"),
                 F.min(F.when(F.col("_cum") >= hi_pos, F.col(value))).alias("_hi"))
            .select(*keys, ((F.col("_lo").cast("double") + F.col("_hi").cast("double")) / 2).alias(out)))


def sql_exact_median(source: str, keys: str, value: str, out: str = "median") -> str:
    """DuckDB statement of :func:`exact_median` over relation ``source``."""
    return f"""(SELECT {keys}, (CAST(min({value}) FILTER (WHERE _cum >= floor((_total + 1) / 2)) AS DOUBLE)
          + CAST(min({value}) FILTER (WHERE _cum >= floor(_total / 2) + 1) AS DOUBLE)) / 2 AS {out}
   FROM (SELECT {keys}, {value}, sum(_n) OVER (PARTITION BY {keys} ORDER BY {value}
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum,
               sum(_n) OVER (PARTITION BY {keys}) AS _total
         FROM (SELECT {keys}, {value}, count(*) AS _n FROM {source} WHERE {value} IS NOT NULL
               GROUP BY {keys}, {value}) h) r
   GROUP BY {keys})"""
