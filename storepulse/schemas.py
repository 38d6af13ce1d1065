"""Fixed schemas of the seven source tables and their load specs.

Schemas are never inferred: every reader applies these, so a CSV or JDBC
extract yields the same column names and types as the Parquet extract.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

STORES = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_format", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("opened_on", T.DateType()),
])

PROMO_TYPES = T.StructType([
    T.StructField("promo_type_id", T.LongType()),
    T.StructField("promo_kind", T.StringType()),
    T.StructField("description", T.StringType()),
])

PROMOS = T.StructType([
    T.StructField("promo_id", T.LongType()),
    T.StructField("promo_name", T.StringType()),
    T.StructField("promo_type_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("discount_value", T.DecimalType(9, 2)),
    T.StructField("valid_from", T.DateType()),
    T.StructField("valid_to", T.DateType()),
])

BILLS_HEAD = T.StructType([
    T.StructField("bill_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("calday", T.DateType()),
    T.StructField("bill_ts", T.TimestampNTZType()),
    T.StructField("pos_no", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

BILLS_ITEM = T.StructType([
    T.StructField("bill_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("qty", T.LongType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("calday", T.DateType()),
])

COUPONS = T.StructType([
    T.StructField("coupon_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("bill_id", T.LongType()),
    T.StructField("promo_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("calday", T.DateType()),
    T.StructField("redeemed_at", T.TimestampNTZType()),
])

TRAFFIC = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("counter_id", T.LongType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

# Column names of the daily store mart, in table order.
MART = T.StructType([
    T.StructField("mart_date", T.DateType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("turnover", T.DecimalType(18, 2)),
    T.StructField("coupon_discount", T.DecimalType(18, 2)),
    T.StructField("items_sold", T.LongType()),
    T.StructField("bills", T.LongType()),
    T.StructField("visitors", T.LongType()),
    T.StructField("promo_items", T.LongType()),
])

MEASURES = ["turnover", "coupon_discount", "items_sold", "bills", "visitors", "promo_items"]


@dataclass(frozen=True)
class TableSpec:
    """How one warehouse table is loaded.

    ``partition_key`` is the business-date column of a fact table; facts are
    stored partitioned by ``load_month`` (the first day of that date's month)
    so one monthly reload rewrites exactly one partition.  Dimensions have no
    key and are replaced whole.
    """

    name: str
    schema: T.StructType
    partition_key: str | None = None
    key_column: str | None = None

    @property
    def is_fact(self) -> bool:
        return self.partition_key is not None


LOAD_MONTH = "load_month"

FACTS = [
    TableSpec("bills_head", BILLS_HEAD, "calday", "bill_id"),
    TableSpec("bills_item", BILLS_ITEM, "calday", "bill_id"),
    TableSpec("coupons", COUPONS, "calday", "coupon_id"),
    TableSpec("traffic", TRAFFIC, "date", "store_id"),
]
DIMENSIONS = [
    TableSpec("stores", STORES, key_column="store_id"),
    TableSpec("promos", PROMOS, key_column="promo_id"),
    TableSpec("promo_types", PROMO_TYPES, key_column="promo_type_id"),
]
SPECS = {spec.name: spec for spec in FACTS + DIMENSIONS}
# Source order used by reports that list every table.
TABLE_ORDER = ["stores", "promo_types", "promos", "bills_head", "bills_item", "coupons", "traffic"]
