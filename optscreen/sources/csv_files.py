"""Headed CSV files read with a declared schema.

Types come from the schema, never from the values; the header must name
the schema's columns in order (a mismatch is an error). Blank fields are
missing values, ``NaN`` stays NaN, and texts such as ``NA`` or ``TBD``,
lower-case or padded tickers are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",  # check each file's header against the schema
    "mode": "FAILFAST",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files under ``path`` with ``schema``."""
    return spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files that :func:`read_csv_table` reads back exactly."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
