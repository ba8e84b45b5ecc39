"""Estimating activity jobs checked against exact answers computed in plain Python."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from optscreen.plans import activity_jobs as act
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


def _lines(sf_dir):
    """One row per line_id (the first copy), as dicts."""
    cols = ["line_id", "symbol", "scan_ts", "volume"]
    seen, out = set(), []
    for r in pq.read_table(f"{sf_dir}/unusual_volume.parquet", columns=cols).to_pylist():
        if r["line_id"] in seen:
            continue
        seen.add(r["line_id"])
        out.append(r)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bounds(spark, scale):
    sf_dir = f"{data_root()}/{scale}"
    exact = Counter(r["symbol"] for r in _lines(sf_dir) if r["symbol"] is not None)
    n = sum(exact.values())
    got = {r.symbol: r.lines_est for r in act.approx_top_symbols(spark, sf_dir).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    for s, est in got.items():
        assert exact[s] >= 0.005 * n
        assert abs(est - exact[s]) <= 0.001 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_per_day_within_five_percent(spark, scale):
    sf_dir = f"{data_root()}/{scale}"
    per_day = defaultdict(set)
    for r in pq.read_table(f"{sf_dir}/unusual_volume.parquet", columns=["symbol", "scan_ts"]).to_pylist():
        if r["scan_ts"] is not None:
            per_day[r["scan_ts"].date()].add(r["symbol"])
    exact = {d: len(s - {None}) for d, s in per_day.items()}
    got = {r.day: r.symbols_est for r in act.approx_distinct_symbols_daily(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.05 * exact[d]


def _quantile_ok(values, q, v):
    n = len(values)
    if n < 100:
        r = max(1, math.ceil(q * n))
        return v in {values[k - 1] for k in (r - 1, r, r + 1) if 1 <= k <= n}
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    return below - 0.01 <= q <= at_or_below + 0.01 and v in set(values)


@pytest.mark.parametrize("scale", SCALES)
def test_volume_quantiles_within_bounds(spark, scale):
    sf_dir = f"{data_root()}/{scale}"
    vols = defaultdict(list)
    for r in _lines(sf_dir):
        if r["symbol"] is not None and r["volume"] is not None:
            vols[r["symbol"]].append(r["volume"])
    got = {r.symbol: r for r in act.volume_quantiles_per_symbol(spark, sf_dir).collect()}
    assert set(got) == set(vols)
    for s, values in vols.items():
        values.sort()
        row = got[s]
        assert row.lines == len(values)
        assert _quantile_ok(values, 0.5, row.p50), (s, row)
        assert _quantile_ok(values, 0.9, row.p90), (s, row)
