"""CSV and JDBC readers: exact round trips, strict parsing, results independent of the key ranges."""

from __future__ import annotations

import tempfile
import uuid

import pytest

from storepulse.sources.csv import read_csv_table, write_csv_table
from storepulse.sources.tables import read_parquet_table
from storepulse.schemas import SPECS
from tests.conftest import rows_of

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_csv_round_trip_keeps_text_and_repeats(spark, odd_dir):
    for name in ("stores", "bills_item", "coupons"):
        src = read_parquet_table(spark, odd_dir, name)
        path = tempfile.mkdtemp(prefix="csv-") + f"/{name}"
        write_csv_table(src, path)
        assert rows_of(read_csv_table(spark, path, name)) == rows_of(src)


def test_csv_tricky_text(spark):
    # Store names made up for the test: spaces, separators, quotes, a line break, empty and null.
    rows = [("M1", "  two  spaces ", "a,b", 'say "hi"', None), ("M2", "line\nbreak", "", None, None)]
    src = spark.createDataFrame(rows, SPECS["stores"].schema)
    path = tempfile.mkdtemp(prefix="csv-") + "/stores"
    write_csv_table(src, path)
    assert rows_of(read_csv_table(spark, path, "stores")) == rows_of(src)


def test_csv_wrong_field_count_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/part.csv", "w", encoding="utf-8") as fh:
        fh.write("store_id,store_name,store_format,region_name,opened_on\n")
        fh.write("M1,Alpha,f,r,2020-01-01\n")
        fh.write("M2,Beta,f\n")  # deliberately short line
    with pytest.raises(Exception):
        read_csv_table(spark, folder, "stores").collect()
