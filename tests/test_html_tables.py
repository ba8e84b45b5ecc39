"""Table extraction from stored pages: alignment, markup, entities, other tables, footer drop."""

from __future__ import annotations

import datetime as dt
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from optscreen.operators.html_tables import clean_cell_text, drop_last_row, explode_cells, with_table
from optscreen.operators.irregular_html import TABLE, is_irregular, page_by_page, parse_table, with_any_table
from optscreen.operators.reports import SHORT_PUTS, failure_reason, first_bad_cell, typed_pages

# Made-up pages for the test.
PAGE = (
    '<div><table id="summaryStats"><thead><tr><th>Metric</th></tr></thead>'
    "<tbody><tr><td>Ideas</td></tr></tbody></table>"
    '<table id="CreditSpreadFile" class="x"><thead><tr><th>Symbol</th><th>Price</th><th>Company</th></tr></thead>'
    "<tbody><tr><td><a href='#'><b>ABC</b></a></td><td></td><td>Neul &amp; Co</td></tr>"
    "<tr><td>\n  NA \n</td><td>$1,234.50</td><td>  two   words </td></tr></tbody>"
    "<tfoot><tr><th>Symbol</th><th>Price</th><th>Company</th></tr></tfoot></table></div>"
)
ONE_ROW = '<table id="CreditSpreadFile"><thead><tr><th>Symbol</th></tr></thead><tbody><tr><td>X</td></tr></tbody></table>'


def _pages(spark, pages):
    return spark.createDataFrame(pages, "page_id bigint, report string, html string")


def test_cells_align_and_clean(spark):
    df = explode_cells(with_table(_pages(spark, [(1, "CreditSpreadFile", PAGE)])))
    got = {(r.row_pos, r.col_pos): (r.header, r.value) for r in df.collect()}
    assert got[(1, 1)] == ("Symbol", "ABC")
    assert got[(1, 2)] == ("Price", None)
    assert got[(1, 3)] == ("Company", "Neul & Co")
    assert got[(2, 1)] == ("Symbol", "NA")
    assert got[(2, 3)] == ("Company", "two words")
    assert got[(3, 1)] == ("Symbol", "Symbol")  # footer row is a row
    assert len(got) == 9


def test_elements_end_at_their_own_closing_tag(spark):
    # A made-up table with markup inside cells, capitals in tags, and a cell of many short elements.
    many = "<i>x</i>" * 20_000
    table = f'<TABLE id="t"><THEAD><TR><TH>A<sup>1</sup></TH></TR></THEAD><tbody><tr class=a><td>1 &lt; 2<br/></TD><th>b</th></tr><TR><td>{many}</td></TR></tbody></TABLE><td>after</td>'
    row = with_table(_pages(spark, [(1, "t", table)])).first()
    assert (row.has_table, row.headers, row.cells) == (True, ["A1"], [["1 < 2", "b"], ["x" * 20_000]])


def test_columns_are_typed_by_their_header(spark):
    # A made-up page: columns in another order, one twice, the others absent.
    table = '<table id="shortPuts"><thead><tr><th>Expiry</th><th>Symbol</th><th>Strike</th><th>Strike</th></tr></thead><tbody><tr><td>9/1/2026</td><td>NA</td><td>N/A</td><td>7</td></tr><tr><td>9/2/2026</td></tr><tr></tr></tbody></table>'
    rows = typed_pages(_pages(spark, [(1, "shortPuts", table)]), SHORT_PUTS).select("failed", F.expr("transform(rows, r -> struct(r.symbol, r.strike, date(r.expiry), r.company))").alias("rows")).first()
    assert not rows.failed and [tuple(r) for r in rows.rows] == [("NA", None, dt.date(2026, 9, 1), None), (None, None, dt.date(2026, 9, 2), None)]


def test_plain_and_other_cells_are_cleaned_alike(spark):
    # Made-up cell texts.
    texts = {"plain two words": "plain two words", "": None, " ": None, " a": "a", "a ": "a", "a  b": "a b", "a\tb": "a b", "a\u00a0b": "a b", "\u2003": None, "a\n": "a", "<b>a</b>": "a", "1 &lt; 2": "1 < 2", "<br>": None}
    rows = spark.createDataFrame([*texts.items(), (None, None)], "markup string, wanted string").withColumn("got", clean_cell_text(F.col("markup")))
    assert [r.markup for r in rows.where("not got <=> wanted").collect()] == []


def test_the_table_is_taken_from_its_page_once(spark):
    plan = with_table(_pages(spark, [(1, "CreditSpreadFile", PAGE)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("</table>$") == 1


def test_other_table_and_missing_table(spark):
    t = with_table(_pages(spark, [(1, "coveredCalls", PAGE), (2, "CreditSpreadFile", "<p>none</p>")]))
    rows = {r.page_id: (r.has_table, len(r.cells)) for r in t.collect()}
    assert rows == {1: (False, 0), 2: (False, 0)}


def test_drop_last_row(spark):
    t = with_table(_pages(spark, [(1, "CreditSpreadFile", PAGE), (2, "CreditSpreadFile", ONE_ROW)]))
    t = t.withColumn("cells", drop_last_row(F.col("cells")))
    sizes = {r.page_id: len(r.cells) for r in t.collect()}
    assert sizes == {1: 2, 2: 0}


def test_regular_path_matches_python_parser(spark):
    found, headers, grid = parse_table(PAGE, "CreditSpreadFile")
    assert found and headers == ["Symbol", "Price", "Company"]
    spark_rows = explode_cells(with_table(_pages(spark, [(1, "CreditSpreadFile", PAGE)]))).collect()
    py = {(r + 1, c + 1): v for r, line in enumerate(grid) for c, v in enumerate(line)}
    assert {(x.row_pos, x.col_pos): x.value for x in spark_rows} == py


def test_spans_and_nesting(spark):
    page = (  # made up: spans, a nested table and an unclosed cell
        '<table id="shortPuts"><thead><tr><th>Symbol</th><th>A</th><th>B</th></tr></thead><tbody>'
        '<tr><td rowspan="2">X</td><td colspan="2">wide</td></tr>'
        "<tr><td>1<table><tr><td>inner</td></tr></table></td><td>2</tr>"
        "</tbody></table>"
    )
    pages = _pages(spark, [(5, "shortPuts", page), (6, "CreditSpreadFile", PAGE)])
    flags = {r.page_id: r.f for r in pages.select("page_id", is_irregular().alias("f")).collect()}
    assert flags == {5: True, 6: False}
    got = {(r.row_pos, r.col_pos): r.value for r in explode_cells(with_any_table(pages)).where("page_id = 5").collect()}
    assert got == {(1, 1): "X", (1, 2): "wide", (1, 3): "wide", (2, 1): "X", (2, 2): "1", (2, 3): "2"}


def test_any_markup_reaches_typed_rows(spark):
    # Made-up pages: a row span over the section's end, a rare entity, a table of the same id in other
    # case, a table without header, and a price that does not parse.
    head = '<table id="shortputs"><tr><td>decoy</td></tr></table><table id="shortPuts">{}<tbody>'
    titles = "<thead><tr><th>Symbol</th><th>Company</th><th>Stock Price</th></tr></thead>"
    body = "<tr><td rowspan=0>ABC</td><td>A &#8212; &eacute; &amp;lt;</td><td>$1.50</td></tr><tr><td rowspan=5000>B</td><td>$2</td></tr></tbody>"
    foot = "<tfoot><tr><th>Symbol</th><th>Company</th><th>Stock Price</th></tr></tfoot></table>"
    bad = "<tr><td>X</td><td>Y</td><td>$1</td></tr><tr><td>X</td><td>Y</td><td>N/A-</td></tr></tbody>"
    markup = [head.format(titles) + body + foot, head.format("") + body + foot, head.format(titles) + bad + foot, None, "<p>none</p>"]
    pages = _pages(spark, [(i, "shortPuts", m) for i, m in enumerate(markup)])
    typed = typed_pages(pages, SHORT_PUTS).select("page_id", "rows", failure_reason().alias("reason"), first_bad_cell(SHORT_PUTS).alias("cell"))
    got = {r.page_id: r for r in typed.collect()}
    assert [(r.symbol, r.company, r.stock_price) for r in got[0].rows] == [("ABC", "A \u2014 \u00e9 &lt;", 1.5), ("ABC", "B", 2.0)]
    assert [got[i].reason for i in range(3)] == [None, "no_header", "bad_value"] and got[4].reason == "no_table"
    assert tuple(got[2].cell) == ("Stock Price", 2, "N/A-")


def test_both_readers_agree_on_odd_markup(spark):
    """Made-up pages whose rows are written out by hand, each also as a regular page."""
    head = "<thead><tr><th>Symbol</th><th>Price</th></tr></thead>"
    body = "<tbody><tr><td>A</td><td>$1</td></tr><tr><td>B</td><td>$2</td></tr></tbody>"
    foot = "<tfoot><tr><th>Symbol</th><th>Price</th></tr></tfoot>"
    table = '<table id="CreditSpreadFile">{}</table>'
    rows = [["A", "$1"], ["B", "$2"]]
    last = [["Symbol", "Price"]]
    markup = {
        "plain": (table.format(head + body + foot), rows + last),
        "id without quotes": ("<table class=x id=CreditSpreadFile>" + head + body + foot + "</table>", rows + last),
        "id in single quotes": ("<TABLE ID='CreditSpreadFile'>" + head + body + "</TABLE>", rows),
        "footer first": (table.format(head + foot + body), rows + last),
        "footer first, with a span": (table.format(head + foot + body.replace("<td>B</td>", "<td colspan=1>B</td>")), rows + last),
        "no body tag": (table.format(head + body.replace("<tbody>", "").replace("</tbody>", "")), rows),
        "no body tag, open cells": (table.format(head + "<tr><td>A<td>$1<tr><td>B<td>$2"), rows),
        "table in a comment": ("<!-- " + table.format(head + "<tbody><tr><td>old</td><td>$9</td></tr></tbody>") + " -->" + table.format(head + body), rows),
        "attribute with >": (table.format(head + body.replace("<td>A", '<td><a title="x>y">A</a>')), rows),
        "other quotes with >": (table.format(head + body.replace("<td>A", "<td><a title='x>y'>A</a>")), rows),
    }
    pages = _pages(spark, [(i, "CreditSpreadFile", m) for i, (m, _) in enumerate(markup.values())])
    got = {r.page_id: r for r in with_any_table(pages).collect()}
    for i, (name, (text, want)) in enumerate(markup.items()):
        assert (got[i].has_table, got[i].headers, got[i].cells) == (True, ["Symbol", "Price"], want), name
        assert parse_table(text, "CreditSpreadFile") == (True, ["Symbol", "Price"], want), name


def test_parsing_many_pages_holds_few_of_them_as_objects():
    # Made-up pages with open cells; every other page has no markup to read.
    page = '<table id="t"><tbody>' + "<tr><td>some text<td>more text" * 40 + "</table>"
    expected = {"has_table": True, "headers": [], "cells": [["some text", "more text"]] * 40}

    def peak(pages: int) -> int:
        markup = pa.array([page, None] * pages)
        tracemalloc.start()
        parsed = page_by_page(lambda m: dict(zip(expected, parse_table(m, "t"))), TABLE, markup)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert len(parsed) == 2 * pages and parsed[-1].as_py() is None and parsed[-2].as_py() == expected
        return most

    peak(50)
    assert peak(600) < 1.5 * peak(100)
