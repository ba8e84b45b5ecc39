"""Publishing the three reports, and the audits and table operations around it.

A publish run for one report: stage the extracted rows as CSV per page,
clean and type them, keep the rows whose ticker is in the page's universe
(one copy per universe row), number them per page, replace the target table
whole, and store per-page outcomes (failed pages with their reason).
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optscreen.config import DEFAULT_AS_OF, ScreenParams
from optscreen.functions.parsing import (
    parse_date_month_first,
    parse_percent,
    report_earnings_date,
    report_earnings_session,
    utc_day,
)
from optscreen.operators.html_tables import cell, drop_last_row, explode_cells, positions, truncate_cells
from optscreen.operators.irregular_html import with_any_table
from optscreen.operators.joins import repeat_rows
from optscreen.operators.reports import (
    COVERED_CALLS,
    CREDIT_SPREADS,
    GENERIC,
    SHORT_PUTS,
    SPECS,
    ReportSpec,
    publish_rows,
    published_counts,
    report_rows,
    spec_for,
    typed_tables,
)
from optscreen.operators.sequence import ranked_sequence
from optscreen.plans.screen import ScreenRun
from optscreen.sources.scratch import materialize, scratch_path
from optscreen.sources.staging import read_staged, stage_tables
from optscreen.sources.tables import read_pages, read_table
from optscreen.sources.targets import Warehouse, log_run

log = logging.getLogger("optscreen")


def _run(spark: SparkSession, root: str, as_of) -> ScreenRun:
    return ScreenRun.load(spark, root, ScreenParams.at(as_of))


def _warehouse(spark: SparkSession, path: str | None) -> Warehouse:
    return Warehouse(spark, path or scratch_path(spark, "warehouse"))


def stage_report(run: ScreenRun, spec: ReportSpec, staging_dir: str) -> None:
    """Stage each page's extracted rows (last row dropped, cut to 255) as CSV.

    Reads the run's stored typed pages, so the markup is not parsed again.
    """
    tables = run.typed(spec).where("has_table").select("page_id", "headers", F.col("raw_cells").alias("cells"))
    stage_tables(tables, f"{staging_dir}/{spec.name}")


def publish_staged(run: ScreenRun, spec: ReportSpec, warehouse: Warehouse, staging_dir: str) -> DataFrame:
    """Publish each page from its staged file, or from its extracted rows where that file can't be read.

    Adds ``source``, ``staged`` or ``extracted``, to the published rows. The
    pages whose file is absent or damaged are stored with the problem as
    ``<target>__unreadable``; they change nothing for other pages.
    """
    staged = read_staged(run.spark, f"{staging_dir}/{spec.name}").withColumnsRenamed({"headers": "_headers", "cells": "_cells"})
    pages = run.typed(spec).drop("rows", "failed").join(staged, "page_id", "left")
    readable = F.col("_headers").isNotNull() & F.col("problem").isNull()
    pages = pages.withColumns(
        {
            "headers": F.when(readable, F.col("_headers")).otherwise(F.col("headers")),
            "raw_cells": F.when(readable, F.col("_cells")).otherwise(F.col("raw_cells")),
            "source": F.when(readable, "staged").otherwise("extracted"),
            "problem": F.when(F.col("has_table") & ~readable, F.coalesce("problem", F.lit("absent or without a byte"))),
        }
    )
    typed = materialize(typed_tables(pages.drop("_headers", "_cells"), spec), f"staged-{spec.name}")
    unreadable = warehouse.replace(f"{spec.target}__unreadable", typed.where("problem is not null").select("page_id", "problem"))
    for r in unreadable.groupBy("problem").count().collect():  # a few kinds of problems
        log.warning("%s: %d staged files %s, going on with the extracted rows", spec.name, r["count"], r["problem"])
    return warehouse.replace(spec.target, publish_rows(report_rows(typed, spec), run.counts, spec, keep=("source",)))


def publish_report(
    run: ScreenRun,
    spec: ReportSpec,
    warehouse: Warehouse,
    staging_dir: str | None = None,
    outcomes: Warehouse | None = None,
) -> DataFrame:
    """One report's publish run; returns the published table read back.

    Per-page outcomes go to ``outcomes``, by default the warehouse itself. The
    target is replaced last, so a report that fails at any step leaves it as it was.
    """
    if staging_dir:
        stage_report(run, spec, staging_dir)
    logged = log_run(outcomes or warehouse, f"{spec.target}__pages", run.page_outcomes(spec), run.as_of)
    # Failed pages are set apart with their reason; the others are published.
    warehouse.replace(f"{spec.target}__quarantine", logged.where(F.col("failed")).drop("rows"))
    return warehouse.replace(spec.target, run.publish(spec))


def _publish_job(spark, root, spec, as_of, warehouse, staging):
    run = _run(spark, root, as_of)
    wh = _warehouse(spark, warehouse)
    staging_dir = staging or f"{wh.path}/_staging"
    return publish_report(run, spec, wh, staging_dir)


def credit_spreads_publish(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None, staging: str | None = None) -> DataFrame:
    """Publish every captured credit spread page to ``investing_credit_spread``."""
    return _publish_job(spark, root, CREDIT_SPREADS, as_of, warehouse, staging)


def covered_calls_publish(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None, staging: str | None = None) -> DataFrame:
    """Publish every captured covered call page to ``investing_covered_calls``."""
    return _publish_job(spark, root, COVERED_CALLS, as_of, warehouse, staging)


def short_puts_publish(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None, staging: str | None = None) -> DataFrame:
    """Publish every captured short put page to ``investing_shortput``."""
    return _publish_job(spark, root, SHORT_PUTS, as_of, warehouse, staging)


def publish_all(run: ScreenRun, warehouse: Warehouse) -> DataFrame:
    """Publish all three reports and return the columns that they share, one row per published row.

    ``price`` is the stock's price in each report; ``company`` is null where the
    report has none. Pages that fail are set apart with their reason.
    """

    def shared(spec: ReportSpec) -> DataFrame:
        rows = publish_report(run, spec, warehouse)
        price = "price" if "price" in rows.columns else "stock_price"
        company = F.col("company") if "company" in rows.columns else F.lit(None).cast("string").alias("company")
        return rows.select(F.lit(spec.name).alias("report"), "page_id", "id", "symbol", company, F.col(price).alias("price"), "premium", "earnings_date")

    return reduce(DataFrame.unionByName, [shared(spec) for spec in SPECS.values()])


def generic_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The shared report transform on short put pages, price left as text; nothing written."""
    return _run(spark, root, as_of).publish(GENERIC)


def credit_spreads_semi_join(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Credit spreads kept once per row when the ticker is in the page's universe."""
    return _run(spark, root, as_of).publish(CREDIT_SPREADS, semi_join=True)


def join_universe(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every (report row, universe row) pair of the same ticker in the page's snapshot.

    The pairs are produced from per-(snapshot, ticker) counts: each report
    row joins one count row and is repeated that many times.
    """
    run = _run(spark, root, as_of)
    t = with_any_table(run.pages, None)
    t = t.withColumn("cells", drop_last_row(F.col("cells")))
    rows = positions(t, "cells", "_r", "_row", ["page_id", "snap_ts", "headers"]).select(
        "page_id", "snap_ts", (F.col("_r") + 1).cast("int").alias("row_pos"),
        cell(F.col("headers"), F.col("_row"), "Symbol").alias("symbol"),
    )
    uc = run.counts.select(F.col("scan_ts").alias("snap_ts"), "symbol", "universe_rows")
    joined = rows.join(uc, ["snap_ts", "symbol"], "inner")
    return repeat_rows(joined, "universe_rows").select("page_id", "row_pos", "symbol")


def _pair_counts(run: ScreenRun) -> DataFrame:
    t = with_any_table(run.pages, None).withColumn("cells", drop_last_row(F.col("cells")))
    rows = positions(t, "cells", "_r", "_row", ["page_id", "report", "snap_ts", "headers"]).select(
        "page_id", "report", "snap_ts", (F.col("_r") + 1).cast("int").alias("row_pos"),
        cell(F.col("headers"), F.col("_row"), "Symbol").alias("symbol"),
    )
    uc = run.counts.select(F.col("scan_ts").alias("snap_ts"), "symbol", "universe_rows")
    return rows.join(uc, ["snap_ts", "symbol"], "left")


def fan_out_audit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report rows with more than one universe partner, and how many copies."""
    pairs = _pair_counts(_run(spark, root, as_of))
    return pairs.where(F.col("universe_rows") > 1).select(
        "page_id", "row_pos", "report", "symbol", F.col("universe_rows").cast("bigint").alias("copies")
    )


def sequential_id(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One gap-free number over all published credit spread rows, page then id order.

    A page's ``id`` is already 1..n, so the global number is the page's
    offset (rows of all earlier pages) plus ``id``: no window over rows.
    """
    run = _run(spark, root, as_of)
    rows = run.publish(CREDIT_SPREADS).select("page_id", "id")
    sizes = published_counts(run.rows(CREDIT_SPREADS), run.counts, CREDIT_SPREADS)
    return ranked_sequence(rows, "page_id", "id", "global_id", sizes=sizes.withColumnRenamed("rows", "_n")).select("page_id", "id", "global_id")


def _all_outcomes(run: ScreenRun) -> DataFrame:
    out = None
    for spec in SPECS.values():
        o = run.page_outcomes(spec)
        out = o if out is None else out.unionByName(o)
    return out


def row_count(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows each captured page contributes to its report's publish run."""
    run = _run(spark, root, as_of)
    known = _all_outcomes(run).select("page_id", "rows")
    pages = run.inputs.pages.select("page_id", "report")
    return pages.join(known, "page_id", "left").select(
        "page_id", "report", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def report_match_funnel(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per report: extracted rows, listed tickers, universe matches, published rows."""
    run = _run(spark, root, as_of)
    pairs = _pair_counts(run)
    listed = run.inputs.liquidity.select("symbol").distinct().withColumn("_listed", F.lit(True))
    failed = reduce(DataFrame.unionByName, [run.typed(spec).select("page_id", "failed") for spec in SPECS.values()])
    t = pairs.join(listed, "symbol", "left").join(failed, "page_id", "left")
    in_u = F.col("universe_rows") >= 1
    return t.groupBy("report").agg(
        F.count(F.lit(1)).alias("table_rows"),
        F.count(F.when(F.col("_listed"), 1)).alias("listed"),
        F.count(F.when(in_u, 1)).alias("in_universe"),
        F.count(F.when(in_u & ~F.coalesce(F.col("failed"), F.lit(True)), 1)).alias("published"),
    )


def published_targets_latest(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Final content of the three targets after replaying every run in capture order.

    Each successful run replaces its target whole, so the final content of a
    report's target is the rows of its latest successful page; failed runs
    leave the target as it was. The latest page is found with a per-report
    aggregate instead of replaying the runs one by one.
    """
    run = _run(spark, root, as_of)
    out = None
    for spec in SPECS.values():
        ok = run.typed(spec).where(~F.col("failed")).select("page_id", "report", "captured_at")
        latest = ok.groupBy("report").agg(F.max_by("page_id", F.struct("captured_at", "page_id")).alias("page_id"))
        rows = report_rows(run.typed(spec).join(latest.select("page_id"), "page_id", "left_semi"), spec)
        part = publish_rows(rows, run.counts, spec).select(F.lit(spec.name).alias("report"), "page_id", "id", "symbol")
        out = part if out is None else out.unionByName(part)
    return out


def published_history_merge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """History tables per report, merged page by page from every run.

    Each run's rows replace the history rows of its page; failed runs change
    nothing, and a repeated merge leaves the history as it is. The runs are
    merged as one batch per report.
    """
    run = _run(spark, root, as_of)
    wh = _warehouse(spark, warehouse)
    out = None
    for spec in SPECS.values():
        rows = run.publish(spec).select(F.lit(spec.name).alias("report"), "page_id", "id", "symbol")
        ok_pages = run.typed(spec).where(~F.col("failed")).select("page_id")
        name = f"{spec.target}__history"
        merged = wh.pages(name).replace_pages(rows, ok_pages)
        out = merged if out is None else out.unionByName(merged)
    return out


def earnings_before_expiry(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Published ideas whose ticker reports earnings on or before the option expires.

    An earnings release inside an option's life is the event risk a premium
    seller most wants to see. Every published row of the three reports is
    checked: the expiry (parsed for covered calls and short puts, read
    month first from the credit spread text) against the row's own earnings
    cell. Rows whose earnings cell or expiry does not parse are left out.
    """
    run = _run(spark, root, as_of)
    out = None
    for spec in SPECS.values():
        rows = run.publish(spec)
        expiry = rows.schema["expiry"].dataType
        exp_day = utc_day("expiry") if isinstance(expiry, T.TimestampType) else parse_date_month_first("expiry")
        earn = report_earnings_date("earnings_date")
        part = rows.select(
            F.lit(spec.name).alias("report"), "page_id", "id", "symbol",
            exp_day.alias("expiry_date"), earn.alias("earnings"),
            report_earnings_session("earnings_date").alias("session"),
        ).where(F.col("earnings") <= F.col("expiry_date"))
        part = part.select(
            "report", "page_id", "id", "symbol", "expiry_date", F.col("earnings").alias("earnings_date"), "session",
            F.datediff("expiry_date", "earnings").cast("int").alias("days_after_earnings"),
        )
        out = part if out is None else out.unionByName(part)
    return out


# The quoted yield each report ranks by: report -> output column (percent text).
YIELD_COLUMNS = {"CreditSpreadFile": "prem_width", "coveredCalls": "static_return", "shortPuts": "annualized"}


def top_yield_ideas(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, k: int = 10) -> DataFrame:
    """Per report and UTC capture day, the ``k`` ideas with the highest quoted yield.

    Candidates are the rows each report keeps for its universe, once per
    table row (the membership form of publishing, so fan-out copies do not
    crowd the list). Ties go to the lower ``(page_id, id)``; rows whose
    yield text does not parse are not ranked. The ``row_number() <= k``
    filter lets Spark keep at most ``k`` rows per day in every task before
    the shuffle, so a busy day costs ``k`` rows per partition.
    """
    run = _run(spark, root, as_of)
    out = None
    for spec in SPECS.values():
        col = YIELD_COLUMNS[spec.name]
        kept = run.publish(spec, semi_join=True).select("page_id", "id", "symbol", parse_percent(col).alias("yield_pct"))
        days = run.typed(spec).select("page_id", utc_day("captured_at").alias("day"))
        part = kept.where(F.col("yield_pct").isNotNull()).join(days, "page_id").select(
            F.lit(spec.name).alias("report"), "day", "page_id", "id", "symbol", "yield_pct"
        )
        out = part if out is None else out.unionByName(part)
    w = Window.partitionBy("report", "day").orderBy(F.col("yield_pct").desc(), "page_id", "id")
    return (
        out.where(F.col("day").isNotNull())
        .withColumn("position", F.row_number().over(w).cast("int"))
        .where(F.col("position") <= k)
        .select("report", "day", "position", "page_id", "id", "symbol", "yield_pct")
    )


def table_replace(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, warehouse: str | None = None) -> DataFrame:
    """Replace ``investing_credit_spread`` with the credit spread rows; read it back."""
    run = _run(spark, root, as_of)
    wh = _warehouse(spark, warehouse)
    return wh.replace(CREDIT_SPREADS.target, run.publish(CREDIT_SPREADS))


def staged_report_csv(spark: SparkSession, root: str, staging: str | None = None) -> DataFrame:
    """Stage every page's extracted rows as CSV per report and read them back."""
    path = staging or scratch_path(spark, "staging")
    pages = read_pages(spark, root).select("page_id", "report", "html")
    out = None
    for spec in SPECS.values():
        t = with_any_table(pages.where(F.col("report") == spec.name), spec.name).where("has_table")
        stage_tables(t.withColumn("cells", truncate_cells(drop_last_row(F.col("cells")))), f"{path}/{spec.name}")
        back = read_staged(spark, f"{path}/{spec.name}").withColumn("report", F.lit(spec.name))
        part = explode_cells(back, keep=("report", "page_id"))
        out = part if out is None else out.unionByName(part)
    return out


__all__ = [
    "credit_spreads_publish",
    "covered_calls_publish",
    "short_puts_publish",
    "generic_report",
    "credit_spreads_semi_join",
    "join_universe",
    "fan_out_audit",
    "sequential_id",
    "row_count",
    "report_match_funnel",
    "published_targets_latest",
    "published_history_merge",
    "table_replace",
    "earnings_before_expiry",
    "top_yield_ideas",
    "staged_report_csv",
    "spec_for",
]
