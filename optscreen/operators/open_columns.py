"""Report tables published with every column they hold, declared or not.

A site's columns change over time. The columns that a report checks are still
required and parsed as its spec says; all others travel in one map column by
their normalised names, so pages with different headers share a table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optscreen.functions.parsing import normalize_name_col
from optscreen.operators.html_tables import cell, null_markers_except, positions
from optscreen.operators.reports import ReportSpec, failure_reason, number_copies


def lacks_column(spec: ReportSpec, headers: str = "headers") -> Column:
    """Whether a table has no ticker column or lacks one that its report checks."""
    needed = [spec.symbol_header, *spec.checked_headers]
    return reduce(lambda a, b: a | b, [~F.array_contains(headers, h) for h in needed])


def with_outcome(typed: DataFrame, spec: ReportSpec) -> DataFrame:
    """Typed pages with ``reason``, why a page fails; a page that lacks a needed column fails too."""
    reason = F.when(F.col("has_table") & (F.size("headers") > 0) & lacks_column(spec), "missing_column").otherwise(failure_reason())
    return typed.withColumn("reason", reason).withColumn("failed", F.col("reason").isNotNull())


def _names(spec: ReportSpec) -> Column:
    def name(header: Column) -> Column:
        plain = normalize_name_col(header)
        return reduce(lambda found, old: F.when(plain == old, spec.renames[old]).otherwise(found), spec.renames, plain)

    return F.transform("headers", name)


def open_rows(typed: DataFrame, spec: ReportSpec) -> DataFrame:
    """Rows of the pages that don't fail: ``page_id, snap_ts, row_pos, symbol, columns``.

    ``columns`` maps each normalised header but the ticker's to the cell's text,
    cut and without missing markers. Of equal names the leftmost counts, a column
    without a header text has no name and is left out, and a short row has nulls.
    A column named like one of the report's constants holds the constant.
    """
    symbol = spec.out_name(spec.symbol_header)
    constants = {name: str(value).lower() if isinstance(value, bool) else value for name, value, _ in spec.constants}
    rows = F.when(~F.col("failed"), null_markers_except(F.col("raw_cells"), F.col("headers"), spec.symbol_header))
    keep = ["page_id", "snap_ts", "headers", "_names"]
    found = positions(typed.withColumn("_names", _names(spec)), rows, "_r", "_row", keep)

    def field(name: Column, i: Column) -> Column:
        text = F.try_element_at("_row", i + 1)
        value = reduce(lambda kept, constant: F.when(name == constant, F.lit(constants[constant])).otherwise(kept), constants, text)
        return F.struct(name.alias("name"), value.alias("value"))

    fields = F.filter(F.transform("_names", field), lambda f, i: (f["name"] != symbol) & (F.array_position("_names", f["name"]) == i + 1))
    return found.select(
        "page_id", "snap_ts", (F.col("_r") + 1).cast("int").alias("row_pos"), cell(F.col("headers"), F.col("_row"), spec.symbol_header).alias("symbol"), F.map_from_entries(fields).alias("columns")
    )


def publish_open_rows(rows: DataFrame, universe_counts: DataFrame) -> DataFrame:
    """:func:`open_rows` repeated per universe row of their snapshot and ticker, as ``page_id, id, symbol, columns``."""
    known = universe_counts.select(F.col("scan_ts").alias("snap_ts"), "symbol", F.col("universe_rows").alias("copies"))
    return number_copies(rows.join(known, ["snap_ts", "symbol"])).select("page_id", "id", "symbol", "columns")
