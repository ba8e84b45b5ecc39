"""Page jobs over every captured page, checked against the standard-library parser."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from optscreen.functions.parsing import normalize_name
from optscreen.operators.irregular_html import parse_table
from optscreen.plans import publish_jobs as pub
from optscreen.plans import tier_model as tm
from optscreen.plans.irregular_pages import report_pages_irregular_markup
from tests.conftest import assert_bag_equal, data_root


def _python_cells(sf_dir, drop_last=False):
    out = []
    for p in pq.read_table(f"{sf_dir}/report_pages.parquet").to_pylist():
        found, headers, grid = parse_table(p["html"], p["report"])
        if not found:
            continue
        if drop_last:
            grid = grid[:-1]
        for r, line in enumerate(grid, 1):
            for c, v in enumerate(line, 1):
                out.append((p["page_id"], r, c, headers[c - 1] if c <= len(headers) else None, v))
    return out


def test_staged_csv_reads_back_what_was_extracted(spark, scratch):
    sf_dir = f"{data_root()}/sf0.01"
    back = pub.staged_report_csv(spark, sf_dir, staging=scratch).select("page_id", "row_pos", "col_pos", "header", "value")
    want = [(p, r, c, h, None if v is None else v[:255]) for p, r, c, h, v in _python_cells(sf_dir, drop_last=True)]
    assert_bag_equal(back.collect(), want)


def test_tier_model_quality(spark, scratch):
    df = tm.liquidity_tier_model(spark, f"{data_root()}/sf0.01", model_dir=scratch)
    quality = json.loads(spark.read.text(f"{scratch}/quality").collect()[0][0])
    assert quality["cv_auc"] >= 0.75
    rows = df.collect()
    assert all(0.0 <= r.p_tier1 <= 1.0 and r.predicted == (1 if r.p_tier1 >= 0.5 else 2) for r in rows)


# Missing-value markers, exactly as the cleanup recognises them.
MARKERS = {"N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>"}


def _page_meta(sf_dir):
    cols = ["page_id", "report", "captured_at"]
    return {p["page_id"]: p for p in pq.read_table(f"{sf_dir}/report_pages.parquet", columns=cols).to_pylist()}


# Headers whose cells the percent and money parsers read.
PERCENT_COLUMNS = {"IV Rank", "Prem/Width", "Return", "Annualized", "Static Return", "If Called"}
MONEY_COLUMNS = {"Price", "Stock Price", "Strike", "Sell Strike", "Buy Strike", "Premium", "Width"}
DIGITS = set("0123456789")


def _plain_number(text):
    """float of a plain decimal (sign, digits, one point); None otherwise."""
    if not text or not set(text) <= DIGITS | set("+-.") or text.count(".") > 1:
        return None
    if text[0] in "+-":
        text = text[1:]
    if not text or not set(text) <= DIGITS | {"."} or text == ".":
        return None
    return float(text)


def _month_first(text):
    import datetime as dt

    if text is None:
        return None
    parts = text.split("/")
    try:
        if len(parts) == 3 and all(p and set(p) <= DIGITS for p in parts) and len(parts[0]) <= 2 and len(parts[1]) <= 2 and len(parts[2]) == 4:
            return dt.datetime(int(parts[2]), int(parts[0]), int(parts[1]))
        y, m, d = text.split("-") if text.count("-") == 2 else (None, None, None)
        if y and len(y) == 4 and len(m) == 2 and len(d) == 2 and set(y + m + d) <= DIGITS:
            return dt.datetime(int(y), int(m), int(d))
    except ValueError:
        return None
    return None


def _int_part_ok(s):
    """Digits, or comma groups of three after a first group of one to three."""
    if not s:
        return False
    if "," not in s:
        return set(s) <= DIGITS
    groups = s.split(",")
    return 1 <= len(groups[0]) <= 3 and all(g and set(g) <= DIGITS for g in groups) and all(len(g) == 3 for g in groups[1:])


def _is_whole(v):
    s = v[1:] if v[:1] in ("+", "-") else v
    return _int_part_ok(s)


def _is_decimal(v):
    s = v[1:] if v[:1] in ("+", "-") else v
    if s.count(".") > 1:
        return False
    whole, _, frac = s.partition(".")
    if "." in s and not set(frac) <= DIGITS:
        return False
    if not whole:
        return "." in s and bool(frac)
    return _int_part_ok(whole)
