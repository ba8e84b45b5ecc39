"""The outcome model: its quality on later ideas, and features that know nothing learned later."""

from __future__ import annotations

import datetime as dt
import json

from optscreen.plans.outcome_model import SPANS, earlier_prices, idea_features, idea_outcome_model
from tests.conftest import data_root

IDEA = "report string, page_id long, row_pos int, captured_at timestamp, symbol string, expiry_date date, type string, stock_price double, strike double, sell_strike double, buy_strike double, premium double, width double"
LINE = "line_id long, symbol string, ingested_at timestamp, price double"


def test_model_ranks_later_ideas(spark, scratch):
    scored = idea_outcome_model(spark, f"{data_root()}/sf0.01", model_dir=scratch).collect()
    assert json.loads(spark.read.text(f"{scratch}/quality").first()[0])["auc"] >= 0.8
    assert len({(r.page_id, r.row_pos) for r in scored}) == len(scored) > 0
    assert all(0 <= r.p_profit <= 1 and r.expiry_date > dt.date(2026, 12, 31) for r in scored)


def test_features_ignore_what_arrives_later(spark):
    """Made-up ideas and lines, with missing parts and prices of zero."""
    captured, until = dt.datetime(2026, 3, 20, 15), dt.date(2026, 4, 17)
    ideas = [
        ("shortPuts", 1, 1, captured, "A", until, None, 50.0, 45.0, None, None, 1.0, None),
        ("coveredCalls", 2, 1, captured, "A", until, None, 50.0, 55.0, None, None, 1.0, None),
        ("CreditSpreadFile", 3, 1, captured, "B", until, "Call", 50.0, None, 55.0, 60.0, 1.0, 0.0),
        ("CreditSpreadFile", 3, 2, captured, None, until, None, None, None, None, None, None, None),
        ("shortPuts", 4, 1, captured, "C", until, None, 0.0, 45.0, None, None, 1.0, None),
    ]
    at = lambda day, hour=10: dt.datetime(2026, 3, day, hour)
    early = [(1, "A", at(1), 40.0), (1, "A", at(1), 40.0), (2, "A", at(19), 60.0), (3, "A", at(18), None), (4, "B", at(2), float("nan")), (5, "B", at(3), 50.0)]
    late = [(6, "A", at(20, 16), 900.0), (7, "A", at(25), 900.0), (8, "B", at(20, 9), 900.0), (9, "C", at(21), 9.0)]
    table = spark.createDataFrame(ideas, IDEA)
    found = [sorted(map(str, idea_features(table, spark.createDataFrame(lines, LINE)).collect())) for lines in (early, early + late)]
    assert found[0] == found[1] and len(found[0]) == len(ideas) and "nan" not in "".join(found[0]).lower()
    days = spark.createDataFrame([("A", dt.date(2026, 3, 20)), ("A", dt.date(2026, 3, 1)), ("Z", dt.date(2026, 3, 1))], "symbol string, day date")
    means = {(r.symbol, r.day.day): tuple(r[f"mean_{s}"] for s in SPANS) for r in earlier_prices(spark.createDataFrame(early + late, LINE), days).collect()}
    assert means == {("A", 20): (60.0, 50.0, 50.0), ("A", 1): (None,) * 3, ("Z", 1): (None,) * 3}


def test_nothing_expired_gives_even_odds(spark):
    scored = idea_outcome_model(spark, f"{data_root()}/sf0.001", as_of="2026-09-01 00:00:00").collect()
    assert scored and {r.p_profit for r in scored} == {0.5}
