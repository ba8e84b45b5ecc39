"""Restating published pages when lines of their screen arrive late.

A page is published against the screen snapshot before its capture, with the
lines known by then. Lines that arrive later can add rows, or whole snapshots.
Comparing row counts per page and ticker shows which pages that changes; only
those are published again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen.config import DEFAULT_AS_OF, ScreenParams, as_of_timestamp
from optscreen.operators.reports import SPECS, ReportSpec, publish_rows, report_rows
from optscreen.plans.screen import ScreenRun
from optscreen.sources.scratch import materialize, scratch_path
from optscreen.sources.targets import Warehouse

log = logging.getLogger("optscreen")

DEFAULT_KNOWN_AT = "2026-12-15 00:00:00"


def _published(run: ScreenRun, rows: str) -> DataFrame:
    """``report, page_id, symbol`` and the number of rows that the run publishes, as ``rows``."""

    def counted(spec: ReportSpec) -> DataFrame:
        counts = run.counts.select(F.col("scan_ts").alias("snap_ts"), "symbol", "universe_rows")
        held = run.rows(spec).select("report", "page_id", "snap_ts", "symbol").join(counts, ["snap_ts", "symbol"])
        return held.groupBy("report", "page_id", "symbol").agg(F.sum("universe_rows").alias(rows))

    return reduce(DataFrame.unionByName, [counted(spec) for spec in SPECS.values()])


def changed_rows(before: ScreenRun, after: ScreenRun) -> DataFrame:
    """Tickers of pages whose number of published rows differs between two runs, with both numbers."""
    pairs = _published(before, "rows_before").join(_published(after, "rows_after"), ["report", "page_id", "symbol"], "full")
    return pairs.na.fill(0, ["rows_before", "rows_after"]).where("rows_before != rows_after").select("report", "page_id", "symbol", "rows_before", "rows_after")


def late_line_restatement(
    spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, known_at=DEFAULT_KNOWN_AT, warehouse: str | None = None, pages_per_range: int = 1000
) -> DataFrame:
    """Find pages published by ``known_at`` that later lines change, and publish just those again.

    Published rows stand in one table per report, stored by ranges of pages. If
    ``warehouse`` holds none yet, the pages are first published as they were known.
    Returns one row per page and ticker whose number of rows changes.
    """
    known = F.lit(as_of_timestamp(known_at))
    after = ScreenRun.load(spark, root, ScreenParams.at(as_of))
    after.inputs.pages = after.inputs.pages.where(F.col("captured_at") <= known)
    before = after.with_lines(after.inputs.unusual_volume.where(F.col("ingested_at") <= known))
    changes = materialize(changed_rows(before, after), "restated")

    target = Warehouse(spark, warehouse or scratch_path(spark, "restatement"))
    for spec in SPECS.values():
        table = target.pages(f"{spec.target}__history", pages_per_range)
        if not table.ranges():
            table.replace_pages(before.publish(spec), before.typed(spec).where("not failed"))
        pages = changes.where(F.col("report") == spec.name).select("page_id").distinct()
        rows = report_rows(after.typed(spec).join(pages, "page_id", "left_semi"), spec)
        table.replace_pages(publish_rows(rows, after.counts, spec), pages)
        log.info("%s: %d pages published again", spec.name, pages.count())
    return changes
