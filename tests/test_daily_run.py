"""Daily runs own their results: earlier days run again, and reports that fail."""

from __future__ import annotations
from optscreen.plans.daily_run import DailyRun, daily_screen_run
from tests.conftest import data_root


def _summary(df):
    return sorted(map(tuple, df.collect()))


def test_running_an_earlier_day_again_returns_that_day(spark, scratch):
    root = f"{data_root()}/sf0.001"
    first = _summary(daily_screen_run(spark, root, as_of="2026-10-15 18:00:00", home=scratch))
    later = _summary(daily_screen_run(spark, root, home=scratch))
    cache = DailyRun(spark, root, scratch).cache_store.table.current_version()
    assert first != later
    assert _summary(daily_screen_run(spark, root, as_of="2026-10-15 18:00:00", home=scratch)) == first
    assert DailyRun(spark, root, scratch).cache_store.table.current_version() == cache
