"""Joins against the small dimension tables (stores, promos, promo_types).

No join is hinted: Spark broadcasts a dimension as long as its real size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

def promo_kinds(promos: DataFrame, promo_types: DataFrame) -> DataFrame:
    """``promo_id, product_id, discount_value, promo_kind`` (kind null when the type is unknown)."""
    types = promo_types.select("promo_type_id", "promo_kind").distinct()
    return (promos.select("promo_id", "promo_type_id", "product_id", "discount_value")
            .join(types, "promo_type_id", "left")
            .drop("promo_type_id"))


def with_store_attrs(df: DataFrame, stores: DataFrame, *cols: str) -> DataFrame:
    """Left-join store attributes by ``store_id``; unknown codes get nulls."""
    dim = stores.select("store_id", *cols).distinct()
    return df.join(dim, "store_id", "left")


PROMO_KINDS_SQL = (
    "kinds AS (SELECT p.promo_id, p.product_id, p.discount_value, t.promo_kind FROM promos p "
    "LEFT JOIN promo_types t ON p.promo_type_id = t.promo_type_id)"
)
