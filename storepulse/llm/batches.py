"""Helpers to run Python text code over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string


def map_rows(df: DataFrame, make: Callable[[], Callable], schema: str, rows_per_batch: int = 1000) -> DataFrame:
    """Apply a row function to every row of ``df`` in Arrow batches.

    ``make`` runs once in each task (to load a model) and returns a function of
    the column values that yields one tuple of output values for each output row.
    Output goes back in small batches, so a task never holds its whole partition.
    """
    spark_schema = _parse_datatype_string(schema)
    assert isinstance(spark_schema, StructType)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows_per_batch):
                columns = [c.to_pylist() for c in batch.slice(start, rows_per_batch).columns]
                rows = [row for values in zip(*columns) for row in row_function(*values)]
                made = list(zip(*rows)) if rows else [[] for _ in arrow_schema]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(made, arrow_schema)], schema=arrow_schema)

    return df.mapInArrow(run, schema)


def text_function(make: Callable[[], Callable], returns: str) -> Callable[[Column], Column]:
    """A column function that applies a Python function to each text; null counts as an empty text.

    ``make`` runs once in each task, to load a model, and returns the function.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        function = make()
        for texts in batches:
            yield pd.Series([function(text if isinstance(text, str) else "") for text in texts], dtype=object
                            if returns == "string" else None)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, returns)


BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a stored table of one or two numbers a row for broadcast up to some 30 MB; else Spark joins by shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
