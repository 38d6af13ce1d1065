"""The seven source tables as lazy DataFrames."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.schemas import SPECS


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with the table's fixed schema."""
    return spark.read.schema(SPECS[name].schema).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class SourceTables:
    """Lazy handles on the seven source tables of one extract."""

    stores: DataFrame
    promo_types: DataFrame
    promos: DataFrame
    bills_head: DataFrame
    bills_item: DataFrame
    coupons: DataFrame
    traffic: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self, suffix: str = "") -> None:
        """Expose every table as a temp view ``<name><suffix>`` (e.g. ``_ext``)."""
        for name in SPECS:
            self.get(name).createOrReplaceTempView(f"{name}{suffix}")


def source_tables(spark: SparkSession, base_dir: str) -> SourceTables:
    """Bind the seven Parquet extracts found in ``base_dir``."""
    return SourceTables(**{name: read_parquet_table(spark, base_dir, name) for name in SPECS})


def bound_sources(spark: SparkSession, suffix: str = "_ext") -> dict[str, DataFrame]:
    """The seven sources as registered under ``<table><suffix>`` (views over CSV, JDBC, ...).

    Loads are table-agnostic: each target reads the relation named after it,
    cast to its fixed schema, so any reader can stand behind the name.
    """
    out = {}
    for name, spec in SPECS.items():
        df = spark.table(f"{name}{suffix}")
        out[name] = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    return out
