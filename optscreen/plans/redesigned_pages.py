"""Publishing the pages of a redesigned site, whose columns change over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen.config import DEFAULT_AS_OF, ScreenParams
from optscreen.operators.open_columns import open_rows, publish_open_rows, with_outcome
from optscreen.operators.reports import SPECS, ReportSpec, published_counts
from optscreen.plans.screen import ScreenRun
from optscreen.sources.scratch import scratch_path
from optscreen.sources.staging import stage_tables
from optscreen.sources.tables import read_table, spread
from optscreen.sources.targets import Warehouse, log_run


def publish_open_report(run: ScreenRun, spec: ReportSpec, warehouse: Warehouse, staging_dir: str) -> DataFrame:
    """One report with all its columns: staged as CSV, outcomes stored per page, target replaced last.

    The target holds ``page_id, id, symbol`` and the map ``columns``; failed pages
    are stored with their reason as ``<target>__quarantine``.
    """
    pages = with_outcome(run.typed(spec), spec)
    stage_tables(pages.where("has_table").select("page_id", "headers", F.col("raw_cells").alias("cells")), f"{staging_dir}/{spec.name}")
    rows = open_rows(pages, spec)
    counted = pages.select("page_id", "report", "failed", "reason").join(published_counts(rows, run.counts, spec), "page_id", "left")
    logged = log_run(warehouse, f"{spec.target}__pages", counted.withColumn("rows", F.coalesce("rows", F.lit(0))), run.as_of)
    warehouse.replace(f"{spec.target}__quarantine", logged.where("failed").drop("rows"))
    return warehouse.replace(spec.target, publish_open_rows(rows, run.counts))


def redesigned_pages_publish(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None, staging: str | None = None) -> DataFrame:
    """Every published row of the redesigned pages, one row per column whatever columns its page has."""
    pages = spread(read_table(spark, root, "redesigned_pages").select(F.col("capture_id").alias("page_id"), "report", "captured_at", "html"))
    run = ScreenRun.load(spark, root, ScreenParams.at(as_of)).for_pages(pages)
    target = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))

    def long_form(spec: ReportSpec) -> DataFrame:
        rows = publish_open_report(run, spec, target, staging or f"{target.path}/_staging")
        return rows.select(F.lit(spec.name).alias("report"), F.col("page_id").alias("capture_id"), "id", "symbol", F.explode("columns").alias("name", "value"))

    return reduce(DataFrame.unionByName, [long_form(spec) for spec in SPECS.values()])
