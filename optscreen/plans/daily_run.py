"""The daily run: refresh the cache, build the universe, publish three reports.

Steps and their completion markers (under ``<state>/<as_of>/``):

1. ``refresh``  - the cache refreshed at ``as_of`` is written as a new
   snapshot of the cache store.
2. ``publish-<report>`` - one per report: the report's target replaced
   whole, per-page outcomes stored.

A marker is written only after its step's output is complete, so a run that
stops at any point can be started again with the same ``as_of``: completed
steps are skipped, a target left half-written is never visible (targets
switch versions atomically) and is simply written again, and tickers the
stopped run already saved are fresh hits, so the provider is not asked
twice. Per-page outcomes are kept with their run, so running an earlier
``as_of`` again returns that run's counts. Each report is isolated: its failure is recorded and the others go
on.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optscreen.config import DEFAULT_AS_OF, ScreenParams, as_of_timestamp
from optscreen.operators import fundamentals as fund
from optscreen.operators.reports import SPECS, ReportSpec
from optscreen.plans.publish_jobs import publish_report
from optscreen.plans.screen import ScreenRun
from optscreen.sources.cache_store import CacheStore
from optscreen.sources.scratch import scratch_path
from optscreen.sources.tables import ScreenInputs, read_table
from optscreen.sources.targets import Warehouse

log = logging.getLogger("optscreen")

SUMMARY = T.StructType(
    [
        T.StructField("report", T.StringType()),
        T.StructField("pages", T.LongType()),
        T.StructField("failed_pages", T.LongType()),
        T.StructField("published_rows", T.LongType()),
    ]
)


class RunState:
    """Completion markers of one daily run, kept next to its outputs."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self.path = path.rstrip("/")
        self._fs = self._Path(self.path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def done(self, step: str) -> bool:
        return self._fs.exists(self._Path(f"{self.path}/{step}.done"))

    def mark(self, step: str) -> None:
        out = self._fs.create(self._Path(f"{self.path}/{step}.done"), True)
        out.close()


class DailyRun:
    """One daily run over the inputs in ``root`` with its outputs in ``home``.

    ``home`` holds the cache store, the warehouse of published targets, the
    staged CSV files and the run markers.
    """

    def __init__(self, spark: SparkSession, root: str, home: str, as_of=DEFAULT_AS_OF):
        self.spark = spark
        self.root = root
        self.home = home.rstrip("/")
        self.as_of = as_of_timestamp(as_of)
        self.cache_store = CacheStore(spark, f"{self.home}/cache")
        self.warehouse = Warehouse(spark, f"{self.home}/warehouse")
        stamp = self.as_of.strftime("%Y%m%dT%H%M%S")
        self.state = RunState(spark, f"{self.home}/runs/{stamp}")
        self.outcomes = Warehouse(spark, f"{self.home}/runs/{stamp}/outcomes")

    # -- steps ---------------------------------------------------------------
    def refresh(self) -> None:
        """Step 1: refresh the cache at ``as_of`` and store it as a new snapshot."""
        if self.state.done("refresh"):
            return
        inputs = ScreenInputs.load(self.spark, self.root)
        if not self.cache_store.exists():
            self.cache_store.seed(read_table(self.spark, self.root, "fundamentals_cache"))
        current = self.cache_store.table.read()
        keys = ScreenRun(self.spark, inputs).keys
        new = fund.refresh_cache(keys, current, inputs.provider, self.as_of)
        self.cache_store.write(new, label="refresh")
        self.state.mark("refresh")

    def screen(self) -> ScreenRun:
        """Screen against the refreshed cache: its fresh rows answer every key."""
        inputs = ScreenInputs.load(self.spark, self.root)
        inputs.cache = self.cache_store.read()
        return ScreenRun(self.spark, inputs, ScreenParams(as_of=self.as_of))

    def publish_one(self, run: ScreenRun, spec: ReportSpec) -> None:
        """Publish one report; its outcomes stay with this run, whatever later runs publish."""
        publish_report(run, spec, self.warehouse, f"{self.home}/staging", self.outcomes)
        self.state.mark(f"publish-{spec.name}")

    def publish(self, run: ScreenRun) -> dict[str, str]:
        """Step 2: publish every report; a failing report does not stop the others."""
        errors = {}
        for name, spec in SPECS.items():
            if self.state.done(f"publish-{name}"):
                continue
            try:
                self.publish_one(run, spec)
            except Exception as exc:  # isolate reports from each other
                log.error("report %s failed: %s", name, exc)
                errors[name] = str(exc)
        return errors

    def summary(self) -> DataFrame:
        """One row per report: pages, failed pages and published rows; nulls for a report this run did not publish."""
        parts = []
        for name, spec in SPECS.items():
            if not self.state.done(f"publish-{name}"):
                parts.append(self.spark.createDataFrame([(name, None, None, None)], SUMMARY))
                continue
            pages = self.outcomes.read(f"{spec.target}__pages")
            parts.append(
                pages.agg(
                    F.lit(name).alias("report"),
                    F.count(F.lit(1)).alias("pages"),
                    F.count(F.when(F.col("failed"), 1)).alias("failed_pages"),
                    F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("published_rows"),
                )
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def run(self) -> DataFrame:
        self.refresh()
        errors = self.publish(self.screen())
        log.info("daily run at %s completed at %s; failed reports: %s", self.as_of, dt.datetime.now(dt.timezone.utc), errors or "none")
        return self.summary()


def daily_screen_run(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, home: str | None = None) -> DataFrame:
    """Run the daily screen once; returns per-report page and row counts."""
    return DailyRun(spark, root, home or scratch_path(spark, "daily"), as_of).run()

