"""One screen run: the inputs, ``as_of`` and every derived table, built once.

A run computes the fundamentals records of the liquid tickers, the
per-symbol screen side, the universe counts per snapshot and the snapshot
of every page once, stores the small ones in the shared checkpoint folder,
and serves all queries of that run from them.
"""

from __future__ import annotations

import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen.config import ScreenParams
from optscreen.operators import fundamentals as fund
from optscreen.operators import universe as uni
from optscreen.operators.asof import attach_latest_mark
from optscreen.operators.reports import (
    ReportSpec,
    failure_reason,
    publish_rows,
    published_counts,
    report_rows,
    typed_pages,
)
from optscreen.sources.scratch import materialize
from optscreen.sources.tables import ScreenInputs


class ScreenRun:
    def __init__(self, spark: SparkSession, inputs: ScreenInputs, params: ScreenParams = ScreenParams()):
        self.spark = spark
        self.inputs = inputs
        self.params = params

    @staticmethod
    def load(spark: SparkSession, root: str, params: ScreenParams = ScreenParams()) -> "ScreenRun":
        return ScreenRun(spark, ScreenInputs.load(spark, root), params)

    @property
    def as_of(self):
        return self.params.as_of

    # -- fundamentals --------------------------------------------------------
    @cached_property
    def keys(self) -> DataFrame:
        """Distinct liquid tickers, before any price, volume or EBITDA filter.

        Stored once: every cache step reads this one-row-per-ticker table
        instead of scanning the unusual-volume symbols again.
        """
        return materialize(uni.liquid_keys(self.inputs.unusual_volume, self.inputs.liquidity), "keys")

    @cached_property
    def records(self) -> DataFrame:
        """Read-through-cache record per liquid ticker, stored once per run."""
        rec = fund.read_through_cache(self.keys, self.inputs.cache, self.inputs.provider, self.as_of)
        return materialize(rec, "records")

    @cached_property
    def side(self) -> DataFrame:
        return uni.prepared_screen_side(self.inputs.liquidity, self.records, self.params)

    # -- universe ------------------------------------------------------------
    def universe(self) -> DataFrame:
        return uni.screened_universe(self.inputs.unusual_volume, self.side, self.params)

    @cached_property
    def counts(self) -> DataFrame:
        """Universe rows per (snapshot, ticker), stored once for all reports."""
        return materialize(uni.universe_counts(self.inputs.unusual_volume, self.side, self.params), "universe-counts")

    @cached_property
    def snapshots(self) -> DataFrame:
        """Times of the screen snapshots, stored once."""
        return materialize(self.inputs.unusual_volume.select("scan_ts").distinct(), "snapshots")

    def for_pages(self, pages: DataFrame) -> "ScreenRun":
        """The same run over other pages; its counts and snapshots are built once, here at the latest."""
        _ = self.counts, self.snapshots
        other = copy.copy(self)
        other.__dict__ = dict(self.__dict__)
        for name in ("pages", "_typed", "_ideas", "_parsed_by"):
            other.__dict__.pop(name, None)
        other.inputs = copy.copy(self.inputs)
        other.inputs.pages = pages
        return other

    def with_lines(self, lines: DataFrame) -> "ScreenRun":
        """The same run had it seen other lines: its own universe, but the records and parsed pages of this run."""
        _ = self.side
        other = copy.copy(self)
        own = ("counts", "snapshots", "pages", "_typed", "_ideas")
        other.__dict__ = {k: v for k, v in self.__dict__.items() if k not in own} | {"_parsed_by": self}
        other.inputs = copy.copy(self.inputs)
        other.inputs.unusual_volume = lines
        return other

    # -- pages ---------------------------------------------------------------
    @cached_property
    def pages(self) -> DataFrame:
        """Report pages with ``snap_ts``: the latest screen snapshot at or before capture."""
        return attach_latest_mark(self.inputs.pages, "captured_at", self.snapshots, "scan_ts", "snap_ts")

    def typed(self, spec: ReportSpec) -> DataFrame:
        """Typed pages of ``spec``, parsed once per run and stored.

        Publishing, page outcomes and audits all read this table, so the
        markup of a page is parsed once however many consumers there are.
        """
        cache = self.__dict__.setdefault("_typed", {})
        if spec not in cache and "_parsed_by" in self.__dict__:
            parsed = self.__dict__["_parsed_by"].typed(spec).drop("snap_ts")
            cache[spec] = attach_latest_mark(parsed, "captured_at", self.snapshots, "scan_ts", "snap_ts")
        elif spec not in cache:
            cache[spec] = materialize(typed_pages(self.pages, spec), f"typed-{spec.name}")
        return cache[spec]

    def rows(self, spec: ReportSpec) -> DataFrame:
        return report_rows(self.typed(spec), spec)

    def publish(self, spec: ReportSpec, semi_join: bool = False) -> DataFrame:
        """Rows ``spec`` publishes for every page, keyed by ``(page_id, id)``."""
        return publish_rows(self.rows(spec), self.counts, spec, semi_join=semi_join)

    def page_outcomes(self, spec: ReportSpec) -> DataFrame:
        """``(page_id, report, failed, reason, rows)`` for every page of ``spec``.

        ``reason`` says why a page failed and is null for the others; ``rows`` is what the page publishes.
        """
        published = published_counts(self.rows(spec), self.counts, spec)
        pages = self.typed(spec).select("page_id", "report", "failed", failure_reason().alias("reason"))
        return pages.join(published, "page_id", "left").select(
            "page_id", "report", "failed", "reason", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
        )
