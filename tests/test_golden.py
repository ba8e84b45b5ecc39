"""A small made-up screen whose every outcome is worked out by hand.

Covers bag fan-out (a ticker listed twice), the inclusive price and strict
volume bounds, a fresh null EBITDA counting as a hit, a stale row being
refreshed, a failed fetch never falling back to the stale row, and zero
EBITDA failing the screen.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from optscreen.config import ScreenParams, as_of_timestamp
from optscreen.operators import fundamentals as fund
from optscreen.operators.reports import CREDIT_SPREADS
from optscreen.operators.sequence import global_sequence, ranked_sequence
from optscreen.plans.screen import ScreenRun
from optscreen.schemas import CACHE, LIQUIDITY, REPORT_PAGES, UNUSUAL_VOLUME
from optscreen.sources.tables import ScreenInputs

AS_OF = as_of_timestamp("2024-01-30 12:00:00")
SCAN = dt.datetime(2024, 1, 30, 9, 0)
JAN30, JAN29 = dt.date(2024, 1, 30), dt.date(2024, 1, 29)


def _uv(spark):
    rows = [
        ("AAA", 15.0, 1001), ("AAA", 20.0, 5000), ("BBB", 14.99, 5000), ("CCC", 50.0, 1000),
        ("DDD", 50.0, 2000), ("EEE", 50.0, 2000), ("FFF", 50.0, 2000), ("GGG", 50.0, 2000), ("HHH", 50.0, 2000),
    ]
    data = [(i, SCAN, SCAN, s, p, "2/16/2024", 10.0, "Call", v, 3, "Calls") for i, (s, p, v) in enumerate(rows, 1)]
    return spark.createDataFrame(data, UNUSUAL_VOLUME)


def _liq(spark):
    syms = ["AAA", "AAA", "BBB", "CCC", "EEE", "FFF", "GGG", "HHH"]
    return spark.createDataFrame([(s, 1, "Very Liquid", None, None) for s in syms], LIQUIDITY)


def _cache(spark):
    def row(i, s, e, d):
        return (i, s, None, None, None, e, None, None, None, d, None)

    return spark.createDataFrame(
        [row(1, "AAA", 10.0, JAN30), row(2, "EEE", None, JAN30), row(3, "FFF", -5.0, JAN29), row(4, "GGG", 7.0, JAN29)],
        CACHE,
    )


def _provider(spark):
    answers = {"AAA": -1, "BBB": 3, "CCC": 3, "DDD": 3, "EEE": 9, "FFF": 4, "HHH": 0}
    return spark.createDataFrame([(s, json.dumps({"ebitda": e})) for s, e in answers.items()], "symbol string, payload string")


def _page(symbols):
    head = "".join(f"<th>{h.header}</th>" for h in CREDIT_SPREADS.columns)

    def tr(sym):
        cells = {"Symbol": sym, "Price": "$20.00", "IV Rank": "14%"}
        return "<tr>" + "".join(f"<td>{cells.get(h.header, 'x')}</td>" for h in CREDIT_SPREADS.columns) + "</tr>"

    body = "".join(tr(s) for s in symbols)
    return f'<table id="CreditSpreadFile"><thead><tr>{head}</tr></thead><tbody>{body}</tbody><tfoot><tr>{head}</tr></tfoot></table>'


@pytest.fixture()
def run(spark):
    pages = spark.createDataFrame(
        [(1, "CreditSpreadFile", dt.datetime(2024, 1, 30, 9, 30), _page(["FFF", "AAA", "ZZZ", "GGG"]))], REPORT_PAGES
    )
    inputs = ScreenInputs(_uv(spark), _liq(spark), _cache(spark), _provider(spark), pages)
    return ScreenRun(spark, inputs, ScreenParams(as_of=AS_OF))


def test_universe(run):
    got = {}
    for r in run.universe().collect():
        got[r.symbol] = got.get(r.symbol, 0) + 1
    assert got == {"AAA": 4, "FFF": 1}


def test_records(run):
    rec = {r.symbol: (r.source, r.ebitda) for r in run.records.collect()}
    assert rec == {
        "AAA": ("cache", 10.0), "EEE": ("cache", None), "BBB": ("provider", 3.0), "CCC": ("provider", 3.0),
        "FFF": ("provider", 4.0), "HHH": ("provider", 0.0),
    }


def test_publish_numbers_copies(run):
    rows = sorted((r.id, r.symbol) for r in run.publish(CREDIT_SPREADS).collect())
    assert rows == [(1, "FFF"), (2, "AAA"), (3, "AAA"), (4, "AAA"), (5, "AAA")]
    semi = sorted((r.id, r.symbol) for r in run.publish(CREDIT_SPREADS, semi_join=True).collect())
    assert semi == [(1, "FFF"), (2, "AAA")]


def test_refresh_then_again(run, spark):
    keys = run.keys
    new = fund.refresh_cache(keys, run.inputs.cache, run.inputs.provider, AS_OF)
    got = {r.symbol: (r.fetched_date, r.ebitda) for r in new.collect()}
    assert new.count() == 7
    assert got["AAA"] == (JAN30, 10.0) and got["EEE"] == (JAN30, None) and got["GGG"] == (JAN29, 7.0)
    assert {s for s, (d, _) in got.items() if d == JAN30 and s not in ("AAA", "EEE")} == {"BBB", "CCC", "FFF", "HHH"}
    again = fund.refresh_cache(keys, new, run.inputs.provider, AS_OF)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, new.collect()), key=str)


def test_global_sequence_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("page_id"), (F.col("id") / 37).cast("bigint").alias("id"))
    for parts in (1, 3, 11):
        out = global_sequence(df.repartition(parts), "page_id", "id", "g", bucket_size=4)
        rows = sorted((r.page_id, r.id, r.g) for r in out.collect())
        assert [g for _, _, g in rows] == list(range(1, 5001))


def test_ranked_sequence_matches_brute_force(spark):
    # Sparse page ids, one page holding most rows, single-row pages.
    sizes = {3: 1, 10: 2, 11: 4000, 2047: 1, 2048: 7, 5000: 30, 9999: 1}
    data = [(p, i) for p, n in sizes.items() for i in range(1, n + 1)]
    df = spark.createDataFrame(data, "page_id bigint, id bigint")
    want = [(p, i, g) for g, (p, i) in enumerate(sorted(data), 1)]
    for parts in (1, 5):
        for bucket in (1, 4, 1024):
            out = ranked_sequence(df.repartition(parts), "page_id", "id", "g", bucket_size=bucket)
            assert sorted((r.page_id, r.id, r.g) for r in out.collect()) == want


def test_refresh_outcomes_edge_cases(spark):
    from optscreen.schemas import PROVIDER

    def row(i, sym, day, ebitda=1.0):
        return (i, sym, None, None, None, ebitda, None, None, None, day, None)

    old = dt.date(2024, 1, 20)
    cache = spark.createDataFrame(
        [
            row(1, "HIT", JAN30, ebitda=None),  # fresh with no EBITDA still counts as a hit
            row(2, "HIT", old),
            row(3, "TWO", JAN30),
            row(4, "TWO", JAN29),  # saved before noon of the day before: stale
            row(5, "OLD", old),
            row(6, "hit", JAN30),  # case matters: not a key
            row(7, None, JAN30),
        ],
        CACHE,
    )
    provider = spark.createDataFrame(
        [("OLD", '{"ebitda": 5}'), ("OLD", '{"ebitda": 6}'), ("NEW", "{}"), ("HIT", '{"ebitda": 9}')], PROVIDER
    )
    keys = spark.createDataFrame([("HIT",), ("TWO",), ("OLD",), ("NEW",), ("GONE",)], "symbol string")
    got = sorted(tuple(r) for r in fund.refresh_outcomes(keys, cache, provider, AS_OF).collect())
    assert got == [
        ("GONE", "failed", None),
        ("HIT", "cache_hit", JAN30),
        ("NEW", "fetched", JAN30),
        ("OLD", "fetched", JAN30),
        ("TWO", "cache_hit", JAN30),
    ]
