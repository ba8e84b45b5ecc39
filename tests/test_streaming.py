"""Streaming jobs on small made-up landing folders, including a restart."""

from __future__ import annotations

import datetime as dt

from optscreen.schemas import UNUSUAL_VOLUME
from optscreen.streaming import jobs as sj


def _line(i, scan, ingest, sym="AAA", vol=2000):
    return (i, scan, ingest, sym, 20.0, "1/1/2027", 10.0, "Call", vol, 2, "Calls")


def _land(spark, path, rows):
    spark.createDataFrame(rows, UNUSUAL_VOLUME).coalesce(1).write.mode("append").parquet(path)


def test_dedup_across_batches_and_restart(spark, scratch):
    t0 = dt.datetime(2026, 9, 1, 14, 30)
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _land(spark, src, [_line(1, t0, t0), _line(2, t0, t0), _line(1, t0, t0)])
    sj.start_append(sj.dedup_lines_stream(sj.read_lines(spark, src)), sink, ck).awaitTermination()
    # A copy arriving much later, after a restart of the query.
    _land(spark, src, [_line(2, t0, t0 + dt.timedelta(days=9)), _line(3, t0, t0 + dt.timedelta(days=9))])
    sj.start_append(sj.dedup_lines_stream(sj.read_lines(spark, src)), sink, ck).awaitTermination()
    ids = sorted(r.line_id for r in spark.read.parquet(sink).collect())
    assert ids == [1, 2, 3]
    assert spark.conf.get(sj.STATE_PROVIDER).endswith("RocksDBStateStoreProvider")


def test_hourly_volume_drops_lines_over_a_day_late(spark, scratch):
    t0 = dt.datetime(2026, 9, 1, 14, 30)
    src, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    _land(spark, src, [_line(1, t0, t0, vol=100), _line(1, t0, t0, vol=100), _line(2, t0, t0 + dt.timedelta(hours=3), vol=50)])
    _land(spark, src, [_line(3, t0, t0 + dt.timedelta(days=2), vol=7), _line(4, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=1), vol=5)])
    sj.start_upserting(sj.hourly_volume_stream(sj.read_lines(spark, src)), sink, ck).awaitTermination()
    got = sorted(tuple(r) for r in sj.read_upserted(spark, sink, ["window_start", "symbol"]).collect())
    assert got == [
        (dt.datetime(2026, 9, 1, 14, 0), "AAA", 2, 150),
        (dt.datetime(2026, 9, 1, 15, 0), "AAA", 1, 5),
    ]


def test_state_options_of_the_session_are_kept(spark):
    names = [sj.STATE_PROVIDER, *sj.ROCKSDB_OPTIONS]
    before = {name: spark.conf.get(name, None) for name in names}
    changelog, counted = sj.ROCKSDB_OPTIONS
    try:
        for name in names:
            spark.conf.unset(name)
        spark.conf.set(counted, "true")
        sj.prefer_rocksdb_state(spark)
        assert (spark.conf.get(changelog), spark.conf.get(counted)) == ("true", "true")
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
