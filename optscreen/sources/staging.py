"""Staging extracted report tables as headed CSV files, one per page.

A page's table is written to ``<dir>/page_id=<id>/`` as one CSV file: the
table's own headers, then one line per row in row order, no index column.
Nulls are empty fields; fields holding a comma, quote or line break are quoted
with quotes doubled; nothing is trimmed. Each file has the columns of its own
table, whatever other pages hold. A later run overwrites the files of the
pages it writes, also with tables without rows, and leaves the others alone.

Files are read back whole, so damage stays within its page: an empty file, or
one with a line of more fields than its header, counts as unreadable.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen.sources.cache_store import path_exists

TABLE = "headers array<string>, cells array<array<string>>, problem string"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _field(value: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), "").when(value.rlike('[",\\r\\n]') | (value == ""), quoted).otherwise(value)


def _line(values: Column) -> Column:
    return F.array_join(F.transform(values, _field), ",")


def csv_text(headers: Column, cells: Column) -> Column:
    """A table as CSV text without the last line break."""
    return F.array_join(F.concat(F.array(_line(headers)), F.transform(cells, _line)), "\n")


def write_files(pages: DataFrame, path: str) -> None:
    """Write ``file``, the text of each ``page_id``, as one file per page, overwriting those pages only."""
    (
        pages.select("page_id", "file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("page_id")
        .text(path)
    )


def stage_tables(pages: DataFrame, path: str) -> None:
    """Stage the tables of pages ``page_id, headers, cells``, one CSV file each."""
    write_files(pages.select("page_id", csv_text(F.col("headers"), F.col("cells")).alias("file")), path)


def _parse(text: str) -> tuple[list | None, list | None, str | None]:
    csv.field_size_limit(sys.maxsize)
    lines = [[v or None for v in line] for line in csv.reader(io.StringIO(text, newline=""))]
    if not any(lines):
        return None, None, "empty"
    # A line without any text is one empty field.
    headers, *cells = [line or [None] for line in lines]
    return headers, cells, "too many fields" if any(len(row) > len(headers) for row in cells) else None


def _parse_files(files: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_parse(text) for text in files], columns=["headers", "cells", "problem"], dtype=object)


def _listed(spark: SparkSession, path: str) -> DataFrame:
    """The files of all pages; each task lists many folders, as starting a task takes longer than listing a folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema("value string, page_id long").text(path, wholetext=True)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Staged files back as ``page_id, headers, cells`` with the ``problem`` of those that are unreadable, else null.

    Pages without a file, or whose file has no bytes at all, have no row.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"page_id long, {TABLE}")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    parse = F.pandas_udf(_parse_files, TABLE)
    files = _listed(spark, path)
    return files.select("page_id", parse("value").alias("read")).select("page_id", "read.*")
