"""Structured Streaming jobs over arriving unusual-volume lines and report pages.

Sources are folders of Parquet files that grow as data lands; sinks are
Parquet folders. Every query keeps its progress (and its state: seen line
ids, open hourly windows) in a checkpoint folder, so a restart resumes
where it stopped with nothing lost or emitted twice:

* append sinks use Spark's file sink, which commits each micro-batch once;
* ``foreachBatch`` sinks write each batch to a folder named by its batch
  id, overwriting it, so a batch replayed after a failure replaces its own
  output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from optscreen.config import ScreenParams
from optscreen.operators.joins import repeat_rows
from optscreen.operators.universe import price_volume_ok
from optscreen.operators.reports import SPECS, failure_reason
from optscreen.plans.screen import ScreenRun
from optscreen.schemas import REPORT_PAGES, UNUSUAL_VOLUME, UNUSUAL_VOLUME_COLUMNS


def read_lines(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Unusual-volume lines as they land in ``source_dir`` (Parquet files)."""
    return spark.readStream.schema(UNUSUAL_VOLUME).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


def read_pages(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Report pages as they land in ``source_dir`` (Parquet files)."""
    return spark.readStream.schema(REPORT_PAGES).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)


STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# A batch stores its changes only, not whole state files, and ids are written without a look-up that counts them.
ROCKSDB_OPTIONS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store.

    The seen-id state of de-duplication grows with the distinct ids; RocksDB
    holds it on local disk and off the JVM heap, and checkpoints it
    incrementally. The choice is recorded in each query's checkpoint, so it
    must be made before a query first starts.
    """
    if spark.conf.get(STATE_PROVIDER, None) is None:
        spark.conf.set(STATE_PROVIDER, ROCKSDB_PROVIDER)
        for option, value in ROCKSDB_OPTIONS.items():
            if spark.conf.get(option, None) is None:
                spark.conf.set(option, value)


# -- line de-duplication -----------------------------------------------------
def dedup_lines_stream(lines: DataFrame) -> DataFrame:
    """Each ``line_id`` once, however far apart its copies arrive.

    The seen ids are streaming state kept in the checkpoint; copies can
    arrive any time later, so the state has no event-time bound (a RocksDB
    state store keeps it off-heap).
    """
    return lines.dropDuplicates(["line_id"])


def start_append(df: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    prefer_rocksdb_state(df.sparkSession)
    writer = df.writeStream.format("parquet").option("path", sink_dir).option("checkpointLocation", checkpoint_dir).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# -- continuous screen -------------------------------------------------------
def screen_stream(lines: DataFrame, side: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """De-duplicated lines screened against a fixed per-symbol screen side.

    ``side`` is the stored ``(symbol, listings, ebitda)`` table of the run
    (liquid tickers with positive EBITDA at ``as_of``); each passing line is
    repeated once per listing, as in the batch screen. Late lines are kept.
    """
    # Copies of a line are identical, so only ids of lines that pass stay in the state.
    screened = dedup_lines_stream(lines.where(price_volume_ok(params))).join(side, "symbol", "inner")
    return repeat_rows(screened, "listings").select(*UNUSUAL_VOLUME_COLUMNS, "ebitda")


# -- hourly volume -----------------------------------------------------------
def hourly_volume_stream(lines: DataFrame, max_delay: str = "1 day") -> DataFrame:
    """Hourly line counts and volume per ticker by screen time.

    A line counts if it arrives at most ``max_delay`` after its snapshot;
    later lines are dropped by that rule, and the watermark of the same
    width bounds both the window state and the de-duplication state.
    """
    on_time = F.col("ingested_at") <= F.col("scan_ts") + F.expr(f"INTERVAL {max_delay}")
    counted = (
        lines.where(F.col("symbol").isNotNull() & on_time)
        .withWatermark("scan_ts", max_delay)
        .dropDuplicates(["line_id", "scan_ts"])
    )
    return counted.groupBy(F.window("scan_ts", "1 hour").alias("w"), "symbol").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("total_volume")
    ).select(F.col("w.start").alias("window_start"), "symbol", "lines", "total_volume")


def start_upserting(df: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Run an update-mode aggregate, storing each batch's updated keys by batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink_dir}/batch_id={batch_id}")

    prefer_rocksdb_state(df.sparkSession)
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def read_upserted(spark: SparkSession, sink_dir: str, keys: list[str]) -> DataFrame:
    """Latest value per key over the stored update batches."""
    df = spark.read.parquet(sink_dir)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


# -- page publishing ---------------------------------------------------------
def start_page_publisher(run: ScreenRun, pages: DataFrame, sink_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Publish arriving pages, each as its own run against its screen snapshot.

    ``run`` carries the fixed inputs (universe counts and snapshots at
    ``as_of``). Each micro-batch publishes its pages with the report's spec,
    storing rows under ``rows/`` and failed pages with their reason under
    ``quarantine/``, both keyed by batch id.
    """

    run.for_pages(run.inputs.pages)  # builds what all batches share before the first one

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch_run = run.for_pages(batch)
        rows = None
        bad = None
        for name, spec in SPECS.items():
            part = batch_run.publish(spec).select(F.lit(name).alias("report"), "page_id", "id", "symbol")
            rows = part if rows is None else rows.unionByName(part)
            typed = batch_run.typed(spec).where(F.col("failed")).select(
                "page_id", "report", failure_reason().alias("reason")
            )
            bad = typed if bad is None else bad.unionByName(typed)
        unknown = batch.where(~F.col("report").isin(list(SPECS))).select(
            "page_id", "report", F.lit("unknown_report").alias("reason")
        )
        rows.write.mode("overwrite").parquet(f"{sink_dir}/rows/batch_id={batch_id}")
        bad.unionByName(unknown).write.mode("overwrite").parquet(f"{sink_dir}/quarantine/batch_id={batch_id}")

    return pages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write_batch).trigger(availableNow=True).start()


def read_published(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sink_dir}/rows").select("report", "page_id", "id", "symbol")
