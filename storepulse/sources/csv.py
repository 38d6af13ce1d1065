"""CSV extracts: fixed schema, header line, fail on any malformed line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storepulse.schemas import SPECS

# What the parser hands back for an empty unquoted field; it is then read as NULL.
NULL_MARK = "\u0000"


def read_csv_table(spark: SparkSession, path: str, name: str, *, delimiter: str = ",",
                   encoding: str = "UTF-8") -> DataFrame:
    """Read CSV files of source table ``name`` with its fixed schema.

    ``FAILFAST`` makes the read raise on a line with the wrong number of
    fields or a value that does not parse as its column's type, so a bad
    extract never reaches a load.  An empty field is NULL while a quoted empty
    field ``""`` is the empty string; text is kept byte for byte (no trimming).
    The parser reports an empty unquoted field as ``nullValue``, so a marker
    that text never holds (NUL) keeps the two cases apart.
    """
    return (spark.read.schema(SPECS[name].schema)
            .option("header", "true")
            .option("sep", delimiter)
            .option("encoding", encoding)
            .option("quote", '"')
            .option("escape", '"')
            # Only dimensions hold free text, which may have line breaks; fact files can then be split into many tasks.
            .option("multiLine", not SPECS[name].is_fact)
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path))


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` in the CSV layout :func:`read_csv_table` accepts."""
    (df.write.mode("errorifexists")
     .option("header", "true")
     .option("quote", '"')
     .option("escape", '"')
     .option("nullValue", "")
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .csv(path))
