"""Readers for the source extracts: Parquet, CSV and JDBC, all with fixed schemas."""

from storepulse.sources.tables import SourceTables, read_parquet_table, source_tables
from storepulse.sources.csv import read_csv_table

__all__ = ["SourceTables", "read_parquet_table", "source_tables", "read_csv_table"]
