"""Report tables with irregular markup: spans, nested tables, unclosed tags.

Regular expressions cannot follow ``rowspan``/``colspan`` or nesting, so
pages whose markup shows any of them are parsed with the standard
library's ``html.parser`` in Arrow batches, one parse per page. All other
pages keep the JVM-side extraction. :func:`with_any_table` reads both kinds.

Span handling follows the HTML table model: a cell with ``colspan=n``
fills n columns, one with ``rowspan=n`` also fills the same columns of the
next n-1 rows of its section; cells of a nested table belong to the nested table only.
Tags the page leaves open (``<td>``, ``<tr>``) close at the next cell, row
or section, as browsers do. Rows outside any section belong to the body, and the
rows of a ``<tfoot>`` come last wherever it stands.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from itertools import groupby
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.operators.html_tables import ENTITIES, table_open_pattern, with_table

_WS = re.compile(r"\s+")
# Markup that regular expressions for flat tables misread: comments and scripts, attributes that hold
# ``>``, table ids without quotes, a footer before the body, and rows outside any section.
_ODD_MARKUP = (
    r"""=\s*(?:"[^">]*|'[^'>]*)>|<(?:!--|script|style|table[^>]*(?:\sid\s*=\s*[^\s"'>]|>\s*<tr\b)"""
    r"""|/(?:tfoot\s*>\s*<tbody|(?:t(?:head|body|foot)|caption|colgroup)\s*>\s*<tr\b))"""
)
MAX_COLSPAN = 1000  # HTML's own definition: larger values count as this one
PAGES_A_PIECE = 50
TABLE = pa.struct({"has_table": pa.bool_(), "headers": pa.list_(pa.string()), "cells": pa.list_(pa.list_(pa.string()))})


def _clean(text: str) -> str | None:
    t = _WS.sub(" ", text).strip()
    return t or None


class _TableParser(HTMLParser):
    """Collects the first table with a given id: header texts and a span-expanded grid."""

    def __init__(self, table_id: str):
        super().__init__(convert_charrefs=True)
        self.table_id = table_id
        self.depth = 0  # nesting depth inside the target table (0 = outside)
        self.found = False
        self.section = None
        self.sections = 0
        self.headers: list[str | None] = []
        self.rows: list[tuple[tuple[bool, int], list[tuple[str, int, int]]]] = []  # with whether their section is a footer, and its number
        self.row: list[tuple[str, int, int]] | None = None
        self.cell: list[str] | None = None
        self.cell_span = (1, 1)
        self.cell_is_th = False

    def _close_cell(self):
        if self.cell is not None and self.row is not None:
            self.row.append(("".join(self.cell), *self.cell_span))
            if self.section == "thead" and self.cell_is_th:
                self.headers += [_clean("".join(self.cell))] * self.cell_span[1]
        self.cell = None

    def _close_row(self):
        self._close_cell()
        if self.row is not None and self.section in ("tbody", "tfoot", None):
            self.rows.append(((self.section == "tfoot", self.sections), self.row))
        self.row = None

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "table":
            if self.depth == 0 and not self.found and a.get("id") == self.table_id:
                self.found = True
                self.depth = 1
                return
            if self.depth:
                self.depth += 1
            return
        if self.depth != 1:
            if self.depth > 1 and self.cell is not None:
                return
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = tag
            self.sections += 1
        elif tag == "tr":
            self._close_row()
            self.row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self.row is None:
                self.row = []
            self.cell = []
            self.cell_is_th = tag == "th"
            self.cell_span = (_number(a.get("rowspan")), min(_number(a.get("colspan")) or 1, MAX_COLSPAN))

    def handle_endtag(self, tag):
        if tag == "table" and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.depth = -1  # done: ignore the rest of the page
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self.depth == 1 and self.cell is not None:
            self.cell.append(data)


def _number(span: str | None) -> int:
    try:
        return max(0, int(span))
    except (TypeError, ValueError):
        return 1


def _grid(rows: list[tuple[tuple[bool, int], list[tuple[str, int, int]]]]) -> list[list[str | None]]:
    """Expand row and column spans into a grid of cleaned texts, footers last.

    A row span ends with its section at the latest; 0 means exactly there.
    """
    out = []
    for _, section in groupby(sorted(rows, key=lambda numbered: numbered[0]), key=lambda numbered: numbered[0]):
        section = [row for _, row in section]
        pending: dict[tuple[int, int], str | None] = {}
        for r, row in enumerate(section):
            line: list[str | None] = []
            for text, down, across in row:
                while (r, len(line)) in pending:
                    line.append(pending.pop((r, len(line))))
                value = _clean(text)
                for below in range(r + 1, min(r + down, len(section)) if down else len(section)):
                    pending.update(((below, len(line) + k), value) for k in range(across))
                line += [value] * across
            while (r, len(line)) in pending:
                line.append(pending.pop((r, len(line))))
            out.append(line)
    return out


def parse_table(markup: str, table_id: str):
    """``(found, headers, grid)`` of the first table with ``table_id`` in ``markup``."""
    p = _TableParser(table_id)
    p.feed(markup)
    p.close()
    p._close_row()
    return p.found, p.headers, _grid(p.rows)


def page_by_page(read: Callable, kind: pa.DataType, markup: pa.Array, *others: pa.Array) -> pa.Array:
    """``read`` of each page's markup and its other columns as an array of ``kind``; null for a page without markup.

    A batch may hold thousands of pages. Only ``PAGES_A_PIECE`` of them exist as
    Python objects at a time; the rest is Arrow data, which is many times smaller.
    """
    pieces = []
    for start in range(0, len(markup), PAGES_A_PIECE):
        piece = [column.slice(start, PAGES_A_PIECE) for column in (markup, *others)]
        if piece[0].null_count == len(piece[0]):
            pieces.append(pa.nulls(len(piece[0]), kind))
        else:
            pages = zip(*(column.to_pylist() for column in piece))
            pieces.append(pa.array([None if page[0] is None else read(*page) for page in pages], kind))
    return pa.concat_arrays(pieces) if pieces else pa.array([], kind)


def _read_table(markup: str, table_id: str | None) -> dict | None:
    return None if table_id is None else dict(zip(("has_table", "headers", "cells"), parse_table(markup, table_id)))


def _parse_tables(markup: pa.Array, table_id: pa.Array) -> pa.Array:
    return page_by_page(_read_table, TABLE, markup, table_id)


def with_any_table(pages: DataFrame, table_id: str | None = None) -> DataFrame:
    """:func:`with_table` for pages of any markup.

    One pass reads each page once: flat tables are extracted first and their
    markup is dropped, so that only irregular pages still carry text when rows
    are handed to Python. The parser is shipped with the task by value, so
    Python workers do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    parse = F.arrow_udf(_parse_tables, "has_table boolean, headers array<string>, cells array<array<string>>")
    tid = F.col("report") if table_id is None else F.lit(table_id)
    flat = with_table(pages.withColumn("_odd", F.when(is_irregular(table_id), F.col("html"))), table_id)
    parsed = flat.drop("html").withColumn("_parsed", parse("_odd", tid))
    read = {c: F.coalesce(F.col("_parsed")[c], F.col(c)) for c in ("has_table", "headers", "cells")}
    return parsed.withColumns(read).drop("_parsed", "_odd")


def _count(text, part: str):
    """How often ``part`` stands in ``text``, by plain string search."""
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def is_irregular(table_id=None, html_col: str = "html"):
    """True for a page with spans, a nested table, unclosed cells, rare entities or odd markup.

    Spans are found by attribute name; a nested table by the next
    ``<table`` after the report table's opening tag coming before the next
    ``</table>``; unclosed cells and rows by unequal counts of opening and
    closing tags. All are plain scans, so regular pages pay a few passes of
    JVM string search and never reach Python.
    """
    html = F.col(html_col)
    tid = F.col("report") if table_id is None else F.lit(table_id)
    low = F.lower(html)
    start = F.call_function("regexp_instr", html, table_open_pattern(tid), F.lit(0))
    next_open = F.call_function("locate", F.lit("<table"), low, start + 1)
    next_close = F.call_function("locate", F.lit("</table"), low, start + 1)
    nested = (start > 0) & (next_open > 0) & (next_open < next_close)
    spans = F.contains(low, F.lit("rowspan")) | F.contains(low, F.lit("colspan"))
    tags = F.regexp_replace(low, r"(</?[a-z]*>?)[^<]*", "$1")  # without texts and attributes, so that counting is cheap
    cells = _count(tags, "<td") + _count(tags, "<th") - _count(tags, "<thead")
    unclosed = (cells != _count(tags, "</td>") + _count(tags, "</th>")) | (_count(tags, "<tr") != _count(tags, "</tr>"))
    known = "|".join(entity[1:-1] for entity, _ in ENTITIES)
    entities = html.rlike(rf"&(?!(?:{known});)[#a-zA-Z]")
    return spans | nested | unclosed | entities | low.rlike(_ODD_MARKUP)
