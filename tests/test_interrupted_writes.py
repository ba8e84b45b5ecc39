"""A stopped write never hides or changes stored rows."""

from __future__ import annotations

import math
import os

import pytest

from optscreen.functions.fundamentals import extract_fundamentals
from optscreen.plans.fundamentals_jobs import cache_upsert
from optscreen.schemas import CACHE
from optscreen.sources.cache_store import CacheStore
from tests.conftest import data_root


def test_upsert_starts_from_the_store_and_keeps_nan(spark, scratch):
    # Made-up ticker that no input table holds.
    row = tuple({"id": 1, "symbol": "only-here", "ebitda": math.nan}.get(f.name) for f in CACHE.fields)
    store = CacheStore(spark, f"{scratch}/cache")
    store.seed(spark.createDataFrame([row], CACHE))
    out = cache_upsert(spark, f"{data_root()}/sf0.001", store=f"{scratch}/cache")
    kept = out.where("symbol = 'only-here'").collect()
    assert len(kept) == 1 and math.isnan(kept[0].ebitda)


def test_payload_values_of_the_wrong_type_are_null(spark):
    rows = [('{"ebitda": "Infinity", "industry": 5}',), ('{"ebitda": 7, "industry": "Oil \\u2014 Gas"}',), ("{}",)]
    got = [tuple(r) for r in extract_fundamentals(spark.createDataFrame(rows, "payload string")).select("ebitda", "industry").collect()]
    assert got == [(None, None), (7.0, "Oil — Gas"), (None, None)]
