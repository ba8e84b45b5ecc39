"""Extracting report tables from stored HTML pages.

A page is one row, and everything about its table is computed inside that
row with array functions: the table markup, its header texts and a matrix of
cleaned cell texts. Nothing shuffles until rows are exploded and joined.
Regular expressions (JVM side, in whole-stage codegen) read flat tables;
pages with spans, nested tables or unclosed tags go through
:mod:`optscreen.operators.irregular_html` instead.

Cell text: markup removed, entities decoded, white space runs collapsed to
one space and trimmed; an empty text is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optscreen.functions.parsing import null_missing_markers, truncate_text

# Named character references decoded in cell text, as (entity, character).
# ``&amp;`` goes last so that ``&amp;lt;`` stays the text ``&lt;``.
ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&#x27;", "'"),
    ("&apos;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
]


def _up_to(closing: str) -> str:
    """Regex of the text before the next ``closing`` tag, captured; it stops at tags only, not at every character."""
    return rf"([^<]*+(?:<(?!/{closing}>)[^<]*+)*+)</{closing}>"


def _element(tag: str) -> str:
    return rf"(?is)<{tag}\b[^>]*>" + _up_to(tag)


_THEAD, _TBODY, _TFOOT, _TR, _TH, _CELL = map(_element, ("thead", "tbody", "tfoot", "tr", "th", "t[dh]"))
# Words with single spaces between them, without markup or entities.
_PLAIN = r"(?U)^[^<&\s]++(?: [^<&\s]++)*+\z"


def _java_quote(text: Column) -> Column:
    """A regex literal matching ``text`` exactly (``\\Q...\\E``)."""
    return F.concat(F.lit(r"\Q"), F.replace(text, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))


def table_open_pattern(table_id: Column) -> Column:
    """Regex of the opening tag of a ``<table>`` whose id attribute equals ``table_id``."""
    return F.concat(
        F.lit(r"(?s)<(?i:table)\s(?:[^>]*?\s)?(?i:id)\s*=\s*[\"']"),
        _java_quote(table_id),
        F.lit(r"[\"'][^>]*>"),
    )


def table_pattern(table_id: Column) -> Column:
    """Regex of the first ``<table>`` whose id attribute equals ``table_id``."""
    return F.concat(table_open_pattern(table_id), F.lit(_up_to("(?i:table)")))


def clean_cell_text(c: Column) -> Column:
    """Plain text of a cell's inner markup; empty gives null.

    Most cells are plain already, so one search spares them all other steps.
    """
    text = F.regexp_replace(c, r"<[^>]*>", "")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.trim(F.regexp_replace(text, r"(?U)\s+", " "))
    return F.when(c.rlike(_PLAIN), c).otherwise(F.nullif(text, F.lit("")))


def _rows_of(table: Column, section: str) -> Column:
    blocks = F.regexp_extract_all(table, F.lit(section), F.lit(1))
    return F.flatten(F.transform(blocks, lambda b: F.regexp_extract_all(b, F.lit(_TR), F.lit(1))))


def with_table(pages: DataFrame, table_id: str | None = None) -> DataFrame:
    """Add ``has_table``, ``headers`` and ``cells`` (rows x cells) to each page.

    ``table_id`` names the table to read; ``None`` reads each page's own
    ``report`` value. Rows are the ``<tr>`` of ``<tbody>`` then ``<tfoot>``
    in document order; other tables on the page, even earlier ones, are
    ignored. A page without the table has ``has_table`` false and empty
    arrays.
    """
    tid = F.col("report") if table_id is None else F.lit(table_id)
    match = F.call_function("regexp_extract", F.col("html"), table_pattern(tid), F.lit(0))
    # A column of its own, as array functions would extract it again for each section.
    inner = F.regexp_extract(F.col("_match"), r"(?is)^<table\b[^>]*>(.*)</table>$", 1)
    out = pages.withColumn("_match", match).withColumn("_table", inner)
    table = F.col("_table")
    thead = F.regexp_extract(table, _THEAD, 1)
    headers = F.transform(F.regexp_extract_all(thead, F.lit(_TH), F.lit(1)), clean_cell_text)
    rows = F.concat(_rows_of(table, _TBODY), _rows_of(table, _TFOOT))
    cells = F.transform(
        rows, lambda r: F.transform(F.regexp_extract_all(r, F.lit(_CELL), F.lit(1)), clean_cell_text)
    )
    return (
        out.withColumn("has_table", F.col("_match") != "")
        .withColumn("headers", headers)
        .withColumn("cells", cells)
        .drop("_match", "_table")
    )


def drop_last_row(cells: Column) -> Column:
    """All rows but the last, whatever it holds (a footer or a data row)."""
    return F.slice(cells, 1, F.greatest(F.size(cells) - 1, F.lit(0)))


def truncate_cells(cells: Column, n: int = 255) -> Column:
    return F.transform(cells, lambda r: F.transform(r, lambda v: truncate_text(v, n)))


def null_markers_except(cells: Column, headers: Column, keep_header: str = "Symbol") -> Column:
    """Missing markers to null in every column but ``keep_header`` (tickers like NA)."""
    return F.transform(
        cells,
        lambda r: F.transform(
            r,
            lambda v, i: F.when(
                F.coalesce(F.try_element_at(headers, i + 1) == F.lit(keep_header), F.lit(False)), v
            ).otherwise(null_missing_markers(v)),
        ),
    )


def positions(df: DataFrame, array_col, pos: str, value: str, keep: list) -> DataFrame:
    """``posexplode`` of ``array_col``, dropping the rows of empty or null arrays.

    The outer form is used on purpose: for a plain ``posexplode`` the
    optimizer infers a ``size(array) > 0`` filter and pushes it below the
    projections, where it re-derives the whole table extraction a second
    time. Filtering the null position afterwards keeps one derivation.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    out = df.select(*keep, F.posexplode_outer(arr).alias(pos, value))
    return out.where(F.col(pos).isNotNull())


def explode_cells(df: DataFrame, cells: str = "cells", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """Long form: one row per (page, row_pos, col_pos) with its header and value."""
    rows = positions(df, cells, "_r", "_cells", [*keep, "headers"])
    rows = rows.withColumn("row_pos", (F.col("_r") + 1).cast("int"))
    return positions(rows, "_cells", "_c", "value", [*keep, "row_pos", "headers"]).select(
        *keep,
        "row_pos",
        (F.col("_c") + 1).cast("int").alias("col_pos"),
        F.try_element_at(F.col("headers"), (F.col("_c") + 1).cast("int")).alias("header"),
        "value",
    )


def cell(headers: Column, row: Column, header: str) -> Column:
    """The cell of ``row`` under ``header``; null if the table lacks that column."""
    idx = F.array_position(headers, F.lit(header)).cast("int")
    return F.when(idx > 0, F.try_element_at(row, idx))
