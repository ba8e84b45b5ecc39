"""All captured report runs in time order, each with the fundamentals known at its time.

A run refreshes the cache for the tickers of its screen snapshot and publishes
its page with what the cache then holds. Runs depend on each other only through
the day a ticker was last fetched, so they need no loop: per ticker and day, the
first run that gets an answer fetches, and later runs of that day find it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optscreen import schemas
from optscreen.functions.fundamentals import extract_fundamentals
from optscreen.functions.parsing import midnight_utc, utc_day
from optscreen.operators.joins import small_side
from optscreen.operators.reports import SPECS, failure_reason, number_copies
from optscreen.operators.universe import filter_positive_ebitda, listings, price_volume_ok
from optscreen.plans.screen import ScreenRun
from optscreen.sources.cache_store import CacheStore
from optscreen.sources.scratch import materialize, scratch_path
from optscreen.sources.tables import ScreenInputs, read_pages, read_table
from optscreen.sources.targets import Warehouse

FETCH = "array<struct<day: date, at: timestamp, page_id: bigint, version_id: bigint>>"


def answers_over_time(history: DataFrame) -> DataFrame:
    """``symbol, version_id, valid_from, valid_to``: when which row of ``history`` answers for its ticker.

    Of rows that begin at one time the highest ``version_id`` counts. Times at
    which the provider does not know the ticker are left out.
    """
    in_time = Window.partitionBy("symbol").orderBy("valid_from", "version_id")
    spans = history.select("symbol", "version_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), F.col("payload").isNotNull().alias("answers"))
    return spans.where(F.col("answers") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))).drop("answers")


def snapshot_tickers(run: ScreenRun) -> DataFrame:
    """``snap_ts, symbol, universe_rows``: every listed ticker of each snapshot, and its screened rows before the EBITDA check."""
    passed = F.coalesce(price_volume_ok(run.params), F.lit(False)).cast("int")
    lines = run.inputs.unusual_volume.groupBy(F.col("scan_ts").alias("snap_ts"), "symbol").agg(F.sum(passed).alias("passed"))
    listed = small_side(listings(run.inputs.liquidity), run.params.broadcast_max_rows, "listings")
    return lines.join(listed, "symbol").select("snap_ts", "symbol", (F.col("passed") * F.col("listings")).alias("universe_rows"))


def _fetches(tries: Column, cached: Column) -> Column:
    """The fetches of one ticker from its days in order, each with the first successful try at midnight and after it.

    A run at midnight sharp still takes the previous day's row; any later run needs one of its own day.
    """

    def day(done: Column, d: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))["day"]
        at_midnight = d["midnight"].isNotNull() & (last.isNull() | (last < F.date_sub(d["day"], 1)))

        def one(t: Column) -> Column:
            return F.concat(done, F.array(F.struct(d["day"].alias("day"), t["at"].alias("at"), t["page_id"].alias("page_id"), t["version_id"].alias("version_id"))).cast(FETCH))

        return F.when(last >= d["day"], done).when(at_midnight, one(d["midnight"])).when(d["later"].isNotNull(), one(d["later"])).otherwise(done)

    start = F.when(cached.isNotNull(), F.array(F.struct(cached, F.lit(None), F.lit(None), F.lit(None)))).otherwise(F.array()).cast(FETCH)
    return F.filter(F.aggregate(F.array_sort(tries), start, day), lambda f: f["at"].isNotNull())


def fetched_records(runs: DataFrame, tickers: DataFrame, history: DataFrame, cache: DataFrame, max_rows: int) -> DataFrame:
    """Every cache row that the runs save, and those of ``cache``: its columns, with ``at`` and ``fetched_by`` for the saved ones.

    ``cache`` holds one row per ticker, saved before the first run.
    """
    spans = small_side(answers_over_time(history), max_rows, "answers").withColumnRenamed("symbol", "_symbol")
    known = (F.col("symbol") == F.col("_symbol")) & (F.col("captured_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("captured_at") < F.col("valid_to")))
    tries = runs.join(tickers.select("snap_ts", "symbol"), "snap_ts").join(spans, known)
    one, day = F.struct(F.col("captured_at").alias("at"), "page_id", "version_id"), utc_day("captured_at")
    sharp = F.col("captured_at") == midnight_utc(day)
    firsts = tries.groupBy("symbol", day.alias("day")).agg(F.min(F.when(sharp, one)).alias("midnight"), F.min(F.when(~sharp, one)).alias("later"))
    # A ticker has one row per day here.
    days = firsts.groupBy("symbol").agg(F.collect_list(F.struct("day", "midnight", "later")).alias("tries"))
    saved = days.join(cache.select("symbol", F.col("fetched_date").alias("cached")), "symbol", "left").select("symbol", F.inline(_fetches(F.col("tries"), F.col("cached"))))
    fields = extract_fundamentals(history.select("symbol", "version_id", "payload"))
    saved = saved.join(fields, ["symbol", "version_id"]).select(
        F.lit(None).cast("long").alias("id"), "symbol", *schemas.FUNDAMENTAL_COLUMNS, F.col("day").alias("fetched_date"), "at", F.col("page_id").alias("fetched_by")
    )
    return materialize(saved.unionByName(cache.select(*schemas.CACHE_COLUMNS), allowMissingColumns=True), "records")


def replay(run: ScreenRun, history: DataFrame, store: CacheStore, warehouse: Warehouse) -> DataFrame:
    """Replay the runs of all pages on the cache in ``store``, and leave the final cache there.

    Returns each published row with the ``ebitda`` it was published on and
    ``fetched_by``, the page whose run fetched it (null if an earlier replay did).
    Runs that fail are stored with their reason as ``replay__failed``.
    """
    pages = reduce(DataFrame.unionByName, [run.typed(s).select("report", "page_id", "captured_at", "snap_ts", "has_table", "failed", failure_reason().alias("reason")) for s in SPECS.values()])
    warehouse.replace("replay__failed", pages.where("failed").select("report", "page_id", "captured_at", "reason"))
    tickers = materialize(snapshot_tickers(run), "snapshot-tickers")
    runs = pages.where("has_table").select("page_id", "captured_at", "snap_ts")
    records = fetched_records(runs, tickers, history, store.read(), run.params.broadcast_max_rows)

    rows = reduce(DataFrame.unionByName, [run.rows(s).select("report", "page_id", "captured_at", "snap_ts", "row_pos", "symbol") for s in SPECS.values()])
    wanted = rows.join(tickers.where("universe_rows > 0"), ["snap_ts", "symbol"])
    day = utc_day("captured_at")
    fresh_days = F.when(F.col("captured_at") == midnight_utc(day), F.array(day, F.date_sub(day, 1))).otherwise(F.array(day))
    usable = records.select("symbol", "fetched_date", "ebitda", "at", "fetched_by")
    found = wanted.withColumn("fetched_date", F.explode(fresh_days)).join(usable, ["symbol", "fetched_date"])
    before = F.col("at").isNull() | (F.struct("at", "fetched_by") <= F.struct("captured_at", "page_id"))
    published = number_copies(filter_positive_ebitda(found.where(before)).withColumnRenamed("universe_rows", "copies"))
    result = warehouse.replace("replay__published", published.select("report", "page_id", "id", "symbol", "ebitda", "fetched_by"))
    last = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("fetched_date")))
    store.write(records.withColumn("_n", last).where("_n = 1"))
    return result


def historical_runs_replay(spark: SparkSession, root: str, cache: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Every captured run replayed in time order; ``cache`` is the folder of a stored cache to go on from, by default a new one."""
    inputs = ScreenInputs(read_table(spark, root, "unusual_volume"), read_table(spark, root, "liquidity"), None, None, read_pages(spark, root))
    store = CacheStore(spark, cache or scratch_path(spark, "replay-cache"))
    return replay(ScreenRun(spark, inputs), read_table(spark, root, "provider_history"), store, Warehouse(spark, warehouse or scratch_path(spark, "warehouse")))
