"""Open risk and the threshold sweep against plain counting over all ideas."""

from __future__ import annotations

import datetime as dt

import pytest
from optscreen.plans import idea_risk
from optscreen.plans.sql import load

PARTS = {"CreditSpreadFile": "Width", "shortPuts": "Strike", "coveredCalls": "Stock Price"}


def test_risk_of_odd_ideas(spark):
    """Made-up ideas: over a weekend, expired before capture, without expiry, a missing premium, and a day without any risk."""
    at, on = dt.datetime, dt.date
    rows = [
        ("shortPuts", "A", at(2026, 3, 6, 23), on(2026, 3, 9), 10.0, 1.0), ("shortPuts", "A", at(2026, 3, 9), on(2026, 3, 9), 5.0, None),
        ("shortPuts", "B", at(2026, 3, 9), on(2026, 3, 6), 10.0, 1.0), ("shortPuts", "B", at(2026, 3, 9), None, 10.0, 1.0), ("shortPuts", "C", at(2026, 3, 10), on(2026, 4, 1), None, 1.0),
    ]
    ideas = spark.createDataFrame(rows, "report string, symbol string, captured_at timestamp, expiry_date date, strike double, premium double")
    ideas = ideas.selectExpr("*", "0D as width", "0D as stock_price")
    got = {(r.day.day, r.symbol): (r.ideas, r.at_risk, r.day_share) for r in idea_risk.open_risk(ideas, on(2026, 3, 11)).collect()}
    assert got == {(6, "A"): (1, 9.0, 1.0), (9, "A"): (2, 9.0, 1.0), (10, "C"): (1, 0.0, None), (11, "C"): (1, 0.0, None)}
