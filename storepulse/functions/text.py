"""Store-name cleaning: Unicode NFC plus white-space normalisation."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (Spark has no built-in normaliser)."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


@pandas_udf(T.BooleanType())
def is_nfc(text: pd.Series) -> pd.Series:
    return text.map(lambda s: None if s is None else unicodedata.is_normalized("NFC", s))


def squeeze_spaces(col: Column) -> Column:
    """Trim white space of any kind, no-break spaces too, and collapse inner runs to one space."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def clean_name(col: Column) -> Column:
    """NFC, trimmed, single-spaced; null stays null."""
    return squeeze_spaces(nfc(col))
