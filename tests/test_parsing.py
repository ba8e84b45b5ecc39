"""Edge cases of the cell parsers, freshness and the EBITDA / price filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from optscreen.config import first_fresh_date
from optscreen.functions import parsing as P
from optscreen.operators import fundamentals as fund
from optscreen.operators import universe as uni
from optscreen.schemas import CACHE


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_currency(spark):
    vals = ["$1,234.50", "-$3.10", None, "($3.10)", "N/A"]
    assert _one(spark, vals, P.parse_currency) == [1234.5, -3.1, None, None, None]
    ok = _one(spark, vals, lambda c: P.parsed_ok(c, P.parse_currency(c)))
    assert ok == [True, True, True, False, False]


def test_percent(spark):
    vals = ["14%", "45.9%", "-", None]
    assert _one(spark, vals, P.parse_percent) == [14.0, 45.9, None, None]
    ok = _one(spark, vals, lambda c: P.parsed_ok(c, P.parse_percent(c)))
    assert ok == [True, True, False, True]


def test_expiry_month_first_and_iso(spark):
    vals = ["9/1/2023", "08/02/2024", "2/30/2024", "2026-09-04", "TBD", "13/01/2024", "9/1/23"]
    got = _one(spark, vals, P.parse_expiry)
    assert got[0] == dt.datetime(2023, 9, 1)
    assert got[1] == dt.datetime(2024, 8, 2)
    assert got[2] is None
    assert got[3] == dt.datetime(2026, 9, 4)
    assert got[4:] == [None, None, None]


def test_whole_numbers(spark):
    assert _one(spark, ["1,234", "725", "12.5", "1,23", None], P.parse_whole) == [1234, 725, None, 123, None]


def test_truncate_counts_code_points(spark):
    emoji = "\U0001F600" * 300  # made up for the test: 300 astral-plane characters
    got = _one(spark, [emoji, "Ōtani—Mozo", None], P.truncate_text)
    assert got[0] == "\U0001F600" * 255
    assert got[1] == "Ōtani—Mozo"
    assert got[2] is None


def test_missing_markers(spark):
    vals = ["N/A", "NA", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A", "<NA>", "-", "0", "TBD", "na"]
    got = _one(spark, vals, P.null_missing_markers)
    assert got[:10] == [None] * 10
    assert got[10:] == ["-", "0", "TBD", "na"]


def test_normalize_name_is_idempotent():
    for h in ["Prem/Width", "IV Rank", "Sell Strike", "Earnings Date", "Stock Price"]:
        n = P.normalize_name(h)
        assert P.normalize_name(n) == n
    assert P.normalize_name("Prem/Width") == "prem_width"


def test_freshness_boundary(spark):
    day = dt.date(2024, 1, 29)
    cache = spark.createDataFrame([(1, "AAA", day)], "id bigint, symbol string, fetched_date date")
    at_midnight = dt.datetime(2024, 1, 30, 0, 0, tzinfo=dt.timezone.utc)
    at_noon = dt.datetime(2024, 1, 30, 12, 0, tzinfo=dt.timezone.utc)
    assert fund.filter_fresh(cache, at_midnight).count() == 1
    assert fund.filter_fresh(cache, at_noon).count() == 0
    assert first_fresh_date(at_noon) == dt.date(2024, 1, 30)


def test_nan_ebitda_and_price_are_dropped(spark):
    rows = [(1, "A", float("nan")), (2, "B", 0.0), (3, "C", None), (4, "D", 2.0), (5, "E", -1.0)]
    df = spark.createDataFrame(rows, "id bigint, symbol string, ebitda double")
    assert [r.symbol for r in uni.filter_positive_ebitda(df).collect()] == ["D"]
    uv = spark.createDataFrame(
        [(float("nan"), 5000), (15.0, 1001), (14.99, 5000), (15.0, 1000), (None, 2000), (20.0, None)],
        "price double, volume bigint",
    )
    assert uni.filter_price_volume(uv).count() == 1


def test_cache_schema_columns():
    assert [f.name for f in CACHE.fields][-2:] == ["fetched_date", "industry"]


def test_report_earnings_cell(spark):
    vals = ["01/11/2027 (18) --", "02/02/2027 (46) AM", "02/30/2027 (5) PM", "1/11/2027 (18) --", "01/11/2027 --", "", None]
    assert _one(spark, vals, P.report_earnings_date) == [dt.date(2027, 1, 11), dt.date(2027, 2, 2), None, None, None, None, None]
    assert _one(spark, vals, P.report_earnings_session) == ["--", "AM", None, None, None, None, None]
