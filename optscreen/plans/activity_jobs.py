"""Jobs over the unusual-volume screen itself: dedup, lateness, activity profiles.

Re-delivered lines (same ``line_id``) are identical copies; jobs that count
lines see each line once through :func:`dedup_lines`, which keeps one row
per ``line_id`` with a partial (map-side) aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optscreen.functions.parsing import parse_date_month_first, utc_day
from optscreen.schemas import UNUSUAL_VOLUME_COLUMNS
from optscreen.sources.tables import read_table


def _uv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "unusual_volume").select(*UNUSUAL_VOLUME_COLUMNS)


def dedup_lines(uv: DataFrame) -> DataFrame:
    """One row per ``line_id``; any copy serves since copies are identical."""
    return uv.dropDuplicates(["line_id"])


def unusual_volume_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Unusual-volume lines with re-deliveries removed."""
    return dedup_lines(_uv(spark, root))


def late_rows(spark: SparkSession, root: str, lateness_seconds: int = 3600) -> DataFrame:
    """Lines that arrived more than ``lateness_seconds`` after their snapshot."""
    uv = _uv(spark, root).select("line_id", "symbol", "scan_ts", "ingested_at")
    delay_us = F.unix_micros("ingested_at") - F.unix_micros("scan_ts")
    # Copies of a line are identical, so the few late ones are found before copies are removed.
    return dedup_lines(uv.where(delay_us > F.lit(lateness_seconds * 1_000_000))).select(
        "line_id", "symbol", "scan_ts", "ingested_at", F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")
    )


def type_sizzle_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: lines, lines whose option type disagrees with the sizzle side, share."""
    uv = dedup_lines(_uv(spark, root).select("line_id", "symbol", "type", "sizzle_type"))
    mismatch = ((F.col("type") == "Call") & (F.col("sizzle_type") == "Puts")) | (
        (F.col("type") == "Put") & (F.col("sizzle_type") == "Calls")
    )
    return (
        uv.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(mismatch, 1)).alias("mismatched"))
        .withColumn("share", F.col("mismatched") / F.col("lines"))
    )


def daily_activity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per trading day and ticker: call and put volume, their ratio, peak multiple."""
    uv = dedup_lines(_uv(spark, root)).where(F.col("symbol").isNotNull())
    vol = F.coalesce(F.col("volume"), F.lit(0))
    out = uv.groupBy(utc_day("scan_ts").alias("day"), "symbol").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("type") == "Call", vol).otherwise(0)).cast("bigint").alias("call_volume"),
        F.sum(F.when(F.col("type") == "Put", vol).otherwise(0)).cast("bigint").alias("put_volume"),
        F.max("multiple").alias("max_multiple"),
        F.countDistinct("scan_ts").alias("snapshots"),
    )
    ratio = F.when(F.col("call_volume") != 0, F.col("put_volume") / F.col("call_volume"))
    return out.select("day", "symbol", "lines", "call_volume", "put_volume", ratio.alias("put_call_ratio"), "max_multiple", "snapshots")


def expiry_profile(spark: SparkSession, root: str) -> DataFrame:
    """Expiry text as a date and days to expiry from the screen day."""
    uv = dedup_lines(_uv(spark, root).select("line_id", "scan_ts", "expiry"))
    d = parse_date_month_first("expiry")
    return uv.select(
        "line_id", d.alias("expiry_date"), F.datediff(d, utc_day("scan_ts")).cast("int").alias("days_to_expiry")
    )


def _volume_per_symbol(spark: SparkSession, root: str) -> DataFrame:
    uv = dedup_lines(_uv(spark, root).select("line_id", "symbol", "volume"))
    return uv.where(F.col("symbol").isNotNull() & F.col("volume").isNotNull())


def top_unusual_symbols(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` tickers with the largest total unusual volume (a top-k report).

    Totals are aggregated per ticker first; the ranking window then runs
    over one row per ticker with a group limit of ``k``.
    """
    totals = _volume_per_symbol(spark, root).groupBy("symbol").agg(
        F.sum("volume").cast("bigint").alias("total_volume"), F.count(F.lit(1)).alias("lines")
    )
    w = Window.orderBy(F.col("total_volume").desc(), F.col("symbol").asc())
    return (
        totals.withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("position", "symbol", "total_volume", "lines")
    )


def approx_top_symbols(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Tickers holding at least ``share`` of all lines, with their line counts.

    Counts are combined per ticker before the shuffle, so the exact count
    costs one partial aggregate and no sketch error is needed.
    """
    uv = dedup_lines(_uv(spark, root).select("line_id", "symbol")).where(F.col("symbol").isNotNull())
    per = uv.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).scalar()  # a scalar subquery, evaluated once
    return per.where(F.col("n") >= total * F.lit(share)).select("symbol", F.col("n").cast("double").alias("lines_est"))


def approx_distinct_symbols_daily(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct tickers per day, estimated with HyperLogLog++ (relative error ``rsd``); a day without tickers has 0."""
    uv = _uv(spark, root).select("scan_ts", "symbol")
    return uv.groupBy(utc_day("scan_ts").alias("day")).agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("symbols_est")
    )


def volume_quantiles_per_symbol(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of unusual volume per ticker, from a quantile sketch."""
    v = _volume_per_symbol(spark, root)
    return v.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("volume", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("volume", 0.9, accuracy).cast("double").alias("p90"),
    )
