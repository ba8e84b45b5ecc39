"""Readers for the screen's input tables, stored as Parquet under one folder.

Each table is ``<root>/<name>.parquet``. Reads are lazy: Catalyst prunes the
columns and pushes the filters that later operators apply into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    Parsing a page is CPU work on one row; a pages file stored as a few
    large row groups would otherwise be parsed by a few tasks. With enough
    input splits (as at scale) nothing is added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    """Captured report pages, spread for parallel parsing."""
    pages = read_table(spark, root, "report_pages").select(
        F.col("page_id").cast("bigint"), "report", F.col("captured_at").cast("timestamp"), "html"
    )
    return spread(pages)


@dataclass
class ScreenInputs:
    """The five inputs of a daily screen run."""

    unusual_volume: DataFrame
    liquidity: DataFrame
    cache: DataFrame
    provider: DataFrame
    pages: DataFrame

    @staticmethod
    def load(spark: SparkSession, root: str) -> "ScreenInputs":
        from optscreen.sources.cache_store import normalize_cache

        return ScreenInputs(
            unusual_volume=read_table(spark, root, "unusual_volume").select(
                *schemas.UNUSUAL_VOLUME_COLUMNS
            ),
            liquidity=read_table(spark, root, "liquidity"),
            cache=normalize_cache(read_table(spark, root, "fundamentals_cache")),
            provider=read_table(spark, root, "provider_payloads").select(
                "symbol", "payload"
            ),
            pages=read_pages(spark, root),
        )
