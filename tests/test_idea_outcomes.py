"""Activity after capture and profit at expiry against a plain search through all lines."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections import defaultdict

import pyarrow.parquet as pq

from optscreen.operators.intervals import with_activity_between, with_last_price
from optscreen.operators.irregular_html import parse_table
from optscreen.plans import idea_jobs as ideas
from optscreen.plans.sql import load


def _lines(sf_dir):
    found = defaultdict(dict)
    for r in pq.read_table(f"{sf_dir}/unusual_volume.parquet").to_pylist():
        found[r["symbol"]][r["line_id"]] = (r["scan_ts"].replace(tzinfo=None), r["line_id"], r["price"], r["volume"])
    return {s: list(v.values()) for s, v in found.items()}


def test_intervals_of_odd_events(spark):
    """Made-up lines and events: no ticker, no lines, an end before the start, lines on the very bounds."""
    at = lambda day, hour=0, minute=0: dt.datetime(2026, 3, day, hour, minute)
    lines = [(1, "A", at(2, 10), 5, 1.0), (1, "A", at(2, 10), 5, 1.0), (2, "A", at(2, 10), None, 2.0), (3, "A", at(2, 15), 7, float("nan")), (4, "A", at(5, 23, 59), 1, 4.0), (5, "A", at(6), 9, 5.0), (6, None, at(2, 10), 9, 9.0)]
    uv = spark.createDataFrame(lines, "line_id long, symbol string, scan_ts timestamp, volume long, price double")
    events = [
        (1, "A", at(2, 9), at(2).date()), (2, "A", at(2, 10), at(5).date()), (3, "A", at(1), at(9).date()), (4, "A", at(2, 15), at(2).date()), (5, "A", at(5), at(2).date()),
        (6, "B", at(2), at(5).date()), (7, None, at(2), at(5).date()), (8, "A", at(2), None), (9, "A", None, at(5).date()), (10, "A", at(3), at(4).date()),
    ]
    table = spark.createDataFrame(events, "k long, symbol string, since timestamp, until date")
    got = {r.k: (r.lines, r.volume) for r in with_activity_between(table, uv, "since", "until").collect()}
    assert got == {1: (3, 12), 2: (2, 8), 3: (5, 22), 4: (0, 0), 5: (0, 0), 6: (0, 0), 7: (0, 0), 8: (None, None), 9: (None, None), 10: (0, 0)}
    price = {r.k: r.p for r in with_last_price(table, uv, "since", "until", "p").collect()}
    assert price == {1: 2.0, 2: 4.0, 3: 5.0, 4: None, 5: None, 6: None, 7: None, 8: None, 9: None, 10: None}


def test_screens_of_the_first_day_stay_out_of_the_second_join(spark):
    lines = spark.createDataFrame([], "line_id long, symbol string, scan_ts timestamp, volume long, price double")
    events = spark.createDataFrame([], "k int, symbol string, since timestamp, until date")
    plan = with_activity_between(events, lines.union(lines), "since", "until")._jdf.queryExecution().analyzed()
    while plan.nodeName() != "Join":
        plan = plan.children().head()
    assert "_n0" in plan.left().output().mkString(",") and "screens" not in plan.left().output().mkString(",")
