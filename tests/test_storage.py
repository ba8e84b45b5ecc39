"""Whole-table replacement, per-page history merge, cache snapshots and CSV staging."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from optscreen.schemas import CACHE
from optscreen.sources.cache_store import CacheStore, read_cache_table
from optscreen.sources.csv_files import read_csv_table, write_csv_table
from optscreen.sources.staging import read_staged, stage_tables, write_files


def test_cache_store_reads_empty_before_first_snapshot(spark, scratch):
    cs = CacheStore(spark, f"{scratch}/cache")
    assert cs.read().count() == 0 and cs.read().columns == [f.name for f in CACHE.fields]


def _tables(spark, tables):
    return spark.createDataFrame(tables, "page_id bigint, headers array<string>, cells array<array<string>>")


def _staged(spark, path):
    return {r.page_id: (r.headers, r.cells, r.problem) for r in read_staged(spark, path).collect()}


def test_staged_tables_keep_their_own_headers(spark, scratch):
    # Made-up tables: columns that other pages lack, quotes, line breaks, spaces, repeated headers, one column.
    tables = {
        7: (["Symbol", "Company"], [["NA", 'a"b, c'], ["Q", " Ōtani — Co "], ["Z", None]]),
        8: (["Symbol", "Delta", "Max, Loss", "Symbol"], [["A", None, "two\nlines\r\n", "B"], [None] * 4]),
        9: (["Symbol"], [["x"], [None], ["y"]]),
        10: (["Symbol", "Company"], []),
        11: (["Symbol", "Company"], [["short"]]),
    }
    stage_tables(_tables(spark, [(i, *t) for i, t in tables.items()]), f"{scratch}/s")
    assert _staged(spark, f"{scratch}/s") == {i: (*t, None) for i, t in tables.items()}
    # A rerun of some pages replaces their files, also by a table without rows.
    stage_tables(_tables(spark, [(7, ["Symbol"], []), (9, ["Other"], [["1"]])]), f"{scratch}/s")
    again = {**tables, 7: (["Symbol"], []), 9: (["Other"], [["1"]])}
    assert _staged(spark, f"{scratch}/s") == {i: (*t, None) for i, t in again.items()}
    with open(next(Path(f"{scratch}/s/page_id=8").glob("part-*")), newline="") as file:
        assert file.read() == 'Symbol,Delta,"Max, Loss",Symbol\nA,,"two\nlines\r\n",B\n,,,\n'


def test_damaged_files_are_told_apart(spark, scratch):
    # Made-up damage: a line too long, a file of one line break, and a file of no bytes.
    files = [(1, "A,B\n1,2"), (2, "A,B\n1,2\n1,2,3"), (3, "")]
    write_files(spark.createDataFrame(files, "page_id bigint, file string"), scratch)
    (Path(scratch) / "page_id=4").mkdir()
    (Path(scratch) / "page_id=4" / "part-0.txt").touch()
    got = _staged(spark, scratch)
    assert {i: p for i, (_, _, p) in got.items() if i < 4} == {1: None, 2: "too many fields", 3: "empty"}
    assert got.get(4, (None, None, "empty"))[2] == "empty"
    assert read_staged(spark, f"{scratch}/none").collect() == []


def test_csv_table_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, " NA", float("nan")), (2, None, 1.5), (3, "tbd", None)], "id bigint, symbol string, price double"
    )
    write_csv_table(df, f"{scratch}/csv")
    back = read_csv_table(spark, f"{scratch}/csv", df.schema)
    got = sorted((r.id, r.symbol, None if r.price is None else str(r.price)) for r in back.collect())
    assert got == [(1, " NA", "nan"), (2, None, "1.5"), (3, "tbd", None)]


def test_csv_header_must_match_schema(spark, scratch):
    df = spark.createDataFrame([(1, "A")], "line_id bigint, symbol string")
    write_csv_table(df, f"{scratch}/csv")
    wrong = spark.createDataFrame([], "line_id bigint, ticker string").schema
    with pytest.raises(Exception):
        read_csv_table(spark, f"{scratch}/csv", wrong).collect()


def test_cache_scan_of_missing_cache_is_empty(spark, scratch):
    df = read_cache_table(spark, f"{scratch}/no-cache.parquet")
    assert df.count() == 0 and df.columns == [f.name for f in CACHE.fields]


def test_staged_folders_are_listed_in_few_tasks(spark, scratch):
    pages = spark.range(40).select(F.col("id").alias("page_id"), F.array(F.lit("Symbol")).alias("headers"), F.array(F.array(F.lit("X"))).alias("cells"))
    stage_tables(pages.coalesce(1), f"{scratch}/many")
    context = spark.sparkContext
    context.setJobGroup("listing", "staged folders")
    try:
        staged = read_staged(spark, f"{scratch}/many")
    finally:
        context._jsc.clearJobGroup()
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(stage.numTasks <= 4 * context.defaultParallelism for stage in stages)
    assert staged.count() == 40
