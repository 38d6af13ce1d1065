"""storepulse: coupon, sales and footfall analytics for a store chain, on Spark.

The package turns raw receipt, coupon and footfall extracts into a daily
per-store mart and the KPI reports built on it.  Every job is written with
the DataFrame API so Catalyst plans the scans, joins and aggregations.

Layout:
    sources    readers for Parquet, CSV and JDBC extracts with fixed schemas
    functions  column expressions shared by the jobs (ratios, dates, text)
    operators  DataFrame -> DataFrame building blocks (facts, mart, KPIs, ...)
    plans      jobs that write tables (loads, mart backfill, publishing)
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
