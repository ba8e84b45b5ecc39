"""Queries derived from publishing, recomputed in Python from the publish rows."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
import pytest

from optscreen.operators.reports import COVERED_CALLS, CREDIT_SPREADS, SHORT_PUTS
from optscreen.plans import publish_jobs as pub
from optscreen.plans.daily_run import daily_screen_run
from tests.conftest import data_root

SPECS = [CREDIT_SPREADS, COVERED_CALLS, SHORT_PUTS]


@pytest.fixture(scope="module")
def sf_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="module")
def pages(sf_dir):
    return pq.read_table(f"{sf_dir}/report_pages.parquet").select(["page_id", "report", "captured_at"]).to_pylist()


def test_fan_out_is_consistent_with_join_universe(spark, sf_dir):
    pairs = pub.join_universe(spark, sf_dir).collect()
    fan = pub.fan_out_audit(spark, sf_dir).collect()
    per_row = Counter((r.page_id, r.row_pos) for r in pairs)
    assert {(r.page_id, r.row_pos): r.copies for r in fan} == {k: v for k, v in per_row.items() if v > 1}
