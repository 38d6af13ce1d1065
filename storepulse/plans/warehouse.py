"""The warehouse: seven Parquet tables under one root folder, and their loads.

Layout: ``<root>/<table>``.  Fact tables (receipts, lines, coupons, counter
readings) are partitioned by ``load_month`` (first day of the month of their
business date), so a monthly reload rewrites exactly one folder
``<root>/<table>/load_month=YYYY-MM-01`` and leaves the others untouched.
Dimensions are replaced whole.

Every load first materialises its source slice with ``checkpoint()`` into the
cluster's shared checkpoint folder.  A source that cannot be read (a
malformed CSV line, a lost connection) therefore fails before the target is
touched, and the write itself reads only the staged copy, so a rerun after
a stop rewrites the same folders with the same rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storepulse.functions.dates import DateLike, first_of_month, next_month, to_date
from storepulse.schemas import DIMENSIONS, FACTS, LOAD_MONTH, SPECS, TABLE_ORDER
from storepulse.session import shared_dir
from storepulse.sources.tables import SourceTables, bound_sources

COLUMN_LISTING = T.StructType([
    T.StructField("table_name", T.StringType()), T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
    T.StructField("is_partition", T.BooleanType()),
])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def warehouse_schema(name: str, source_schema: T.StructType | None = None) -> T.StructType:
    """Source columns in source order, plus ``load_month`` last for facts."""
    base = source_schema or SPECS[name].schema
    fields = list(base.fields)
    if SPECS[name].is_fact:
        fields.append(T.StructField(LOAD_MONTH, T.DateType()))
    return T.StructType(fields)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a warehouse table (facts with ``load_month`` from the folder names)."""
    return spark.read.schema(schema or warehouse_schema(name)).parquet(table_path(root, name))


def warehouse_tables(spark: SparkSession, root: str):
    """The seven stored tables as a :class:`~storepulse.sources.tables.SourceTables` (facts keep ``load_month``)."""
    return SourceTables(**{name: read_table(spark, root, name) for name in TABLE_ORDER})


def _stored_schema(spark: SparkSession, path: str) -> T.StructType | None:
    """The schema that the files of a table have; None if it has no files yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise


def create_tables(spark: SparkSession, root: str, sources: dict[str, DataFrame]) -> DataFrame:
    """Create each missing table empty, leave existing ones alone, and list every table's columns.

    ``mode("ignore")`` is Spark's create-if-missing: an existing folder is not
    written at all.  A table that holds rows is listed as it is stored, whatever its
    source looks like now.
    """
    listing = []
    for name in TABLE_ORDER:
        schema = warehouse_schema(name, sources[name].schema)
        writer = spark.createDataFrame([], schema).write.mode("ignore")
        if SPECS[name].is_fact:
            writer = writer.partitionBy(LOAD_MONTH)
        writer.parquet(table_path(root, name))
        schema = _stored_schema(spark, table_path(root, name)) or schema
        listing += [(name, i + 1, f.name, f.dataType.simpleString(), f.name == LOAD_MONTH)
                    for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(listing, COLUMN_LISTING)


def _stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def month_slice(source: DataFrame, name: str, month: dt.date) -> DataFrame:
    """Source rows whose partition key falls in the calendar month starting at ``month``."""
    key = F.col(SPECS[name].partition_key)
    return source.where((key >= F.lit(month)) & (key < F.lit(next_month(month))))


def reload_month(spark: SparkSession, root: str, name: str, source: DataFrame,
                 month_start: DateLike) -> DataFrame:
    """Replace one month of fact table ``name`` with the source rows keyed in that month.

    Repeated source rows are kept as often as they occur; rows with a null key
    never load.  Returns loaded rows per key date of the month.
    """
    if not SPECS[name].is_fact:
        raise ValueError(f"{name} is not a fact table")
    month = to_date(month_start)
    if month is None or month.day != 1:
        raise ValueError(f"month_start must be the first day of a month, got {month_start!r}")
    staged = _stage(month_slice(source, name, month).select(*SPECS[name].schema.names))
    staged.write.mode("overwrite").parquet(f"{table_path(root, name)}/{LOAD_MONTH}={month.isoformat()}")
    key = SPECS[name].partition_key
    return (read_table(spark, root, name).where(F.col(LOAD_MONTH) == F.lit(month))
            .groupBy(F.col(key).alias("key_date")).agg(F.count("*").alias("rows"))
            .select(F.lit(name).alias("table_name"), F.lit(month).alias("load_month"), "key_date", "rows"))


def reload_dimension(spark: SparkSession, root: str, name: str, source: DataFrame) -> DataFrame:
    """Replace dimension ``name`` whole with its source; returns rows and distinct keys now held."""
    if SPECS[name].is_fact:
        raise ValueError(f"{name} is not a dimension")
    staged = _stage(source.select(*SPECS[name].schema.names))
    staged.write.mode("overwrite").parquet(table_path(root, name))
    key = SPECS[name].key_column
    return (read_table(spark, root, name)
            .agg(F.count("*").alias("rows_loaded"), F.countDistinct(key).alias("distinct_keys"))
            .select(F.lit(name).alias("table_name"), "rows_loaded", "distinct_keys"))


def month_rows(spark: SparkSession, root: str, name: str, month: dt.date) -> DataFrame:
    return (read_table(spark, root, name).where(F.col(LOAD_MONTH) == F.lit(month))
            .agg(F.count("*").alias("rows")))


def refresh(spark: SparkSession, root: str, sources: dict[str, DataFrame], as_of: DateLike) -> DataFrame:
    """Nightly load: replace the as-of month of the four facts, then the three dimensions whole.

    Returns ``table_name, period_start, rows_loaded`` per target table.
    """
    create_tables(spark, root, sources)
    month = first_of_month(as_of)
    out = []
    for spec in FACTS:
        reload_month(spark, root, spec.name, sources[spec.name], month)
        out.append(month_rows(spark, root, spec.name, month)
                   .select(F.lit(spec.name).alias("table_name"), F.lit(month).alias("period_start"),
                           F.col("rows").alias("rows_loaded")))
    for spec in DIMENSIONS:
        out.append(reload_dimension(spark, root, spec.name, sources[spec.name])
                   .select("table_name", F.lit(None).cast("date").alias("period_start"), "rows_loaded"))
    return reduce(DataFrame.unionByName, out)


def late_months(bills_head: DataFrame, traffic: DataFrame, as_of: DateLike, since) -> list[dt.date]:
    """The as-of month plus every month holding a receipt or reading that arrived in ``[since, as_of)``.

    Only the distinct month list (a handful of dates) reaches the driver.
    """
    cutoff = dt.datetime.combine(to_date(as_of), dt.time())
    since_ts = since if isinstance(since, dt.datetime) else dt.datetime.fromisoformat(str(since))

    def touched(df: DataFrame, key: str) -> DataFrame:
        return (df.where((F.col("loaded_at") >= F.lit(since_ts)) & (F.col("loaded_at") < F.lit(cutoff))
                         & F.col(key).isNotNull())
                .select(F.trunc(F.col(key), "month").alias("m")))
    months = touched(bills_head, "calday").unionByName(touched(traffic, "date")).distinct()
    found = {r["m"] for r in months.collect()}
    return sorted(found | {first_of_month(as_of)})


def load_months(spark: SparkSession, root: str, name: str, source: DataFrame, months: list | None = None) -> DataFrame:
    """Replace several months of a fact table, or all of them, in one pass over its source.

    Returns ``table_name, load_month, rows`` for each month that now has rows.  Months
    asked for that have no source rows are emptied.
    """
    month = F.trunc(F.col(SPECS[name].partition_key), "month")
    rows = source.select(*SPECS[name].schema.names, month.alias(LOAD_MONTH)).where(F.col(LOAD_MONTH).isNotNull())
    if months is not None:
        rows = rows.where(F.col(LOAD_MONTH).isin(months))
    staged = _stage(rows)
    (staged.hint("rebalance", LOAD_MONTH).write.mode("overwrite").partitionBy(LOAD_MONTH)
     .option("partitionOverwriteMode", "static" if months is None else "dynamic").parquet(table_path(root, name)))
    loaded = staged.groupBy(LOAD_MONTH).agg(F.count("*").alias("rows"))
    if months is not None:
        for gone in set(months) - {r[LOAD_MONTH] for r in loaded.collect()}:
            (spark.createDataFrame([], SPECS[name].schema).write.mode("overwrite")
             .parquet(f"{table_path(root, name)}/{LOAD_MONTH}={gone.isoformat()}"))
    return loaded.select(F.lit(name).alias("table_name"), LOAD_MONTH, "rows")


def initial_load(spark: SparkSession, root: str, suffix: str = "_ext") -> DataFrame:
    """Fill the whole warehouse from the relations named after its tables plus ``suffix``.

    All seven are looked up before anything is written.  Returns ``table_name,
    load_month, rows_loaded``: a row for each fact table and month, and one for each dimension.
    """
    missing = [name + suffix for name in TABLE_ORDER if not spark.catalog.tableExists(name + suffix)]
    if missing:
        raise ValueError(f"no source named {', '.join(missing)}")
    sources = bound_sources(spark, suffix)
    out = [load_months(spark, root, spec.name, sources[spec.name]).withColumnRenamed("rows", "rows_loaded")
           for spec in FACTS]
    out += [reload_dimension(spark, root, spec.name, sources[spec.name])
            .select("table_name", F.lit(None).cast("date").alias(LOAD_MONTH), "rows_loaded") for spec in DIMENSIONS]
    return reduce(DataFrame.unionByName, out)


def merge_late_months(spark: SparkSession, root: str, sources: dict[str, DataFrame], as_of: DateLike,
                      since) -> DataFrame:
    """Reload, in all four facts, every month that received late rows since the previous run."""
    create_tables(spark, root, sources)
    months = late_months(sources["bills_head"], sources["traffic"], as_of, since)
    asked = spark.createDataFrame([(spec.name, m) for spec in FACTS for m in months], "table_name string, load_month date")
    loaded = reduce(DataFrame.unionByName, [load_months(spark, root, spec.name, sources[spec.name], months)
                                            for spec in FACTS])
    return asked.join(loaded, ["table_name", LOAD_MONTH], "left").na.fill(0, ["rows"])


# --- row validation before loading ---------------------------------------------------

def _first_reason(name: str, sources: dict[str, DataFrame], rows: DataFrame) -> DataFrame:
    """Tag distinct rows with the first failing check (null for good rows)."""
    key = SPECS[name].partition_key
    flags = [(F.col(key).isNull(), "null_key")]
    if name in ("bills_head", "traffic"):
        known = sources["stores"].select("store_id").distinct().withColumn("_known_store", F.lit(True))
        rows = rows.join(known, "store_id", "left")
        if name == "bills_head":
            flags.append((F.col("store_id").isNull(), "null_store"))
        flags.append((F.col("_known_store").isNull(), "unknown_store"))
        if name == "traffic":
            flags.append((F.col("visitors").isNull(), "null_visitors"))
    if name in ("bills_item", "coupons"):
        heads = sources["bills_head"].select("bill_id").distinct().withColumn("_has_head", F.lit(True))
        rows = rows.join(heads, "bill_id", "left")
        flags.append((F.col("_has_head").isNull(), "orphan_line" if name == "bills_item" else "orphan_coupon"))
        if name == "bills_item":
            flags.append((F.col("amount").isNull(), "null_amount"))
        else:
            promo_ids = sources["promos"].select("promo_id").distinct().withColumn("_known_promo", F.lit(True))
            rows = rows.join(promo_ids, "promo_id", "left")
            flags.append((F.col("_known_promo").isNull(), "unknown_promo"))
            flags.append((F.col("product_id").isNull(), "null_product"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(flags):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return rows.withColumn("reason", reason)


CHUNK = 100_000  # copies of one row that a single task makes at a time


def validate_fact(name: str, sources: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Split a fact source into rows to load and quarantined rows with one reason each.

    Copies are counted per distinct row (partial aggregation, so a row repeated
    many times never gathers in one task); the first copy goes through the
    checks, the others are quarantined as ``repeated_row``.  The checked rows are
    staged, so both parts come from one pass over the source.
    """
    spark, cols = sources[name].sparkSession, SPECS[name].schema.names
    counted = sources[name].groupBy(*cols).agg(F.count("*").alias("_copies"))
    checked = _stage(_first_reason(name, sources, counted).select(*cols, "reason", "_copies"))
    passed = checked.where(F.col("reason").isNull()).select(*cols)
    failed = checked.where(F.col("reason").isNotNull()).select(*cols, "reason")
    chunks = (checked.where(F.col("_copies") > 1)
              .withColumn("_from", F.explode(F.sequence(F.lit(2).cast("long"), F.col("_copies"), F.lit(CHUNK).cast("long")))))
    # The copies of a row that has very many are made by many tasks.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    hot = F.col("_copies") > CHUNK
    repeats = (chunks.where(~hot).union(chunks.where(hot).repartition(tasks, "_from"))
               .select(*cols, F.explode(F.sequence(F.col("_from"), F.least("_copies", F.col("_from") + CHUNK - 1))).alias("_copy"))
               .select(*cols, F.lit("repeated_row").alias("reason")))
    return passed, failed.unionByName(repeats)


def validate_facts(spark: SparkSession, sources: dict[str, DataFrame], passed_root: str,
                   quarantine_root: str) -> DataFrame:
    """Validate the four facts, write passed and quarantined rows, and count rows per table and reason."""
    out = []
    for spec in FACTS:
        passed, quarantined = validate_fact(spec.name, sources)
        passed.write.mode("overwrite").parquet(table_path(passed_root, spec.name))
        quarantined.write.mode("overwrite").parquet(table_path(quarantine_root, spec.name))
        ok = spark.read.schema(spec.schema).parquet(table_path(passed_root, spec.name))
        bad = spark.read.parquet(table_path(quarantine_root, spec.name))
        out.append(ok.agg(F.count("*").alias("rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit("passed").alias("reason"), "rows").where(F.col("rows") > 0))
        out.append(bad.groupBy("reason").agg(F.count("*").alias("rows"))
                   .select(F.lit(spec.name).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, out)


# --- DuckDB twins -------------------------------------------------------------------------

_FACT_KEYS = [(spec.name, spec.partition_key) for spec in FACTS]

# Rows in the as-of month of each fact (placeholders month, next_month) and in each dimension.
WAREHOUSE_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, DATE '{{month}}' AS period_start, CAST(count(*) AS BIGINT) AS rows_loaded "
     f"FROM {n} WHERE {k} >= DATE '{{month}}' AND {k} < DATE '{{next_month}}'" for n, k in _FACT_KEYS]
    + [f"SELECT '{spec.name}', CAST(NULL AS DATE), CAST(count(*) AS BIGINT) FROM {spec.name}" for spec in DIMENSIONS])

# Loaded rows per key date of one month of one fact (placeholders table, key, month, next_month).
FACT_MONTH_RELOAD_SQL = """
SELECT '{table}' AS table_name, DATE '{month}' AS load_month, {key} AS key_date, CAST(count(*) AS BIGINT) AS rows
FROM {table} WHERE {key} >= DATE '{month}' AND {key} < DATE '{next_month}' GROUP BY {key}"""

# Placeholders table, key.
DIMENSION_FULL_RELOAD_SQL = """
SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS rows_loaded, CAST(count(DISTINCT {key}) AS BIGINT) AS distinct_keys
FROM {table}"""

# Placeholders as_of, as_of_month, since.
LATE_ROWS_MONTH_MERGE_SQL = """
WITH months AS (
  SELECT DATE '{as_of_month}' AS m
  UNION SELECT CAST(date_trunc('month', calday) AS DATE) FROM bills_head
        WHERE calday IS NOT NULL AND loaded_at >= TIMESTAMP '{since}' AND loaded_at < TIMESTAMP '{as_of}'
  UNION SELECT CAST(date_trunc('month', date) AS DATE) FROM traffic
        WHERE date IS NOT NULL AND loaded_at >= TIMESTAMP '{since}' AND loaded_at < TIMESTAMP '{as_of}'),
keyed AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{n}' AS table_name, CAST(date_trunc('month', {k}) AS DATE) AS m FROM {n} WHERE {k} IS NOT NULL"
    for n, k in _FACT_KEYS) + """),
targets AS (SELECT t.table_name, months.m FROM (VALUES """ + ", ".join(f"('{n}')" for n, _ in _FACT_KEYS) + """)
            AS t(table_name), months)
SELECT targets.table_name, targets.m AS load_month, CAST(count(keyed.m) AS BIGINT) AS rows
FROM targets LEFT JOIN keyed ON keyed.table_name = targets.table_name AND keyed.m = targets.m
GROUP BY targets.table_name, targets.m"""


# Rows of each fact and month, and of each dimension.
WAREHOUSE_INITIAL_LOAD_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{n}' AS table_name, CAST(date_trunc('month', {k}) AS DATE) AS load_month, count(*) AS rows_loaded "
     f"FROM {n} WHERE {k} IS NOT NULL GROUP BY ALL" for n, k in _FACT_KEYS]
    + [f"SELECT '{spec.name}', NULL, count(*) FROM {spec.name}" for spec in DIMENSIONS])


def _validation_sql(name: str, key: str, checks: list[tuple[str, str]]) -> str:
    cases = " ".join(f"WHEN {cond} THEN '{label}'" for cond, label in [(f"{key} IS NULL", "null_key")] + checks)
    return f"""SELECT '{name}' AS table_name, reason, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT CASE {cases} ELSE 'passed' END AS reason, 1 AS n FROM (SELECT DISTINCT * FROM {name}) d
  UNION ALL SELECT 'repeated_row', c - 1 FROM (SELECT count(*) AS c FROM {name}
                                               GROUP BY {", ".join(SPECS[name].schema.names)}) g WHERE c > 1) r
GROUP BY reason HAVING sum(n) > 0"""


_KNOWN_STORE = "store_id NOT IN (SELECT store_id FROM stores WHERE store_id IS NOT NULL)"
_KNOWN_BILL = "bill_id NOT IN (SELECT bill_id FROM bills_head WHERE bill_id IS NOT NULL)"
FACT_ROW_VALIDATION_SQL = "\nUNION ALL\n".join([
    _validation_sql("bills_head", "calday", [("store_id IS NULL", "null_store"), (_KNOWN_STORE, "unknown_store")]),
    _validation_sql("bills_item", "calday", [(_KNOWN_BILL, "orphan_line"), ("amount IS NULL", "null_amount")]),
    _validation_sql("coupons", "calday", [
        (_KNOWN_BILL, "orphan_coupon"),
        ("promo_id NOT IN (SELECT promo_id FROM promos WHERE promo_id IS NOT NULL)", "unknown_promo"),
        ("product_id IS NULL", "null_product")]),
    _validation_sql("traffic", "date", [(_KNOWN_STORE, "unknown_store"), ("visitors IS NULL", "null_visitors")]),
])
