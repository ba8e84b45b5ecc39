"""Jobs over the fundamentals cache and the provider's stored answers.

Each job takes ``(spark, root, ...)``, where ``root`` is the folder holding
the input tables, and returns a DataFrame. ``as_of`` defaults to the daily
run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from optscreen.config import DEFAULT_AS_OF, as_of_timestamp
from optscreen.functions.fundamentals import EXPECTED_PAYLOAD_KEYS, extract_fundamentals
from optscreen.functions.parsing import utc_day
from optscreen.operators import fundamentals as fund
from optscreen.operators import universe as uni
from optscreen.operators.joins import in_bounded_parts
from optscreen.schemas import CACHE, CACHE_COLUMNS
from optscreen.sources.cache_store import CacheStore, normalize_cache, read_cache_table
from optscreen.sources.scratch import scratch_path
from optscreen.sources.tables import ScreenInputs, read_table, table_path


def _raw_cache(spark: SparkSession, root: str) -> DataFrame:
    """The cache table exactly as stored (NaN kept)."""
    df = read_table(spark, root, "fundamentals_cache")
    return df.select(*[F.col(f.name).cast(f.dataType) for f in CACHE.fields])


def filter_fresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Cache rows that count as fresh at ``as_of``."""
    return fund.filter_fresh(_raw_cache(spark, root), as_of_timestamp(as_of))


def first_row_per_key(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One fresh cache row per ticker: latest date, then highest id."""
    return fund.first_fresh_row_per_symbol(_raw_cache(spark, root), as_of_timestamp(as_of))


def filter_positive_ebitda(spark: SparkSession, root: str) -> DataFrame:
    """Cache rows with EBITDA strictly above zero (NaN and null dropped)."""
    return uni.filter_positive_ebitda(_raw_cache(spark, root))


def cache_compaction(spark: SparkSession, root: str) -> DataFrame:
    """One row per ticker, the most recently saved."""
    return fund.compact_cache(_raw_cache(spark, root))


def cache_scan(spark: SparkSession, root: str) -> DataFrame:
    """The whole cache in one pass, NaN turned into null.

    A cache that does not exist yet reads as zero rows with the cache
    columns; any other read failure is raised.
    """
    return read_cache_table(spark, table_path(root, "fundamentals_cache"))


def read_cache_store(spark: SparkSession, path: str) -> DataFrame:
    """Current snapshot of a cache store; a store never written reads empty."""
    return CacheStore(spark, path).read()


def cache_health(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per save date: rows, tickers, missing and non-positive EBITDA, freshness."""
    cache = _raw_cache(spark, root)
    missing = F.col("ebitda").isNull() | F.isnan("ebitda")
    nonpos = ~missing & (F.col("ebitda") <= 0)
    return cache.groupBy("fetched_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("symbol").alias("symbols"),
        F.count(F.when(missing, 1)).alias("missing_ebitda"),
        F.count(F.when(nonpos, 1)).alias("nonpositive_ebitda"),
    ).withColumn("fresh", F.coalesce(fund.is_fresh(as_of_timestamp(as_of)), F.lit(False)))


def extract_fundamentals_job(spark: SparkSession, root: str) -> DataFrame:
    """The eight fundamentals fields of every provider payload."""
    return extract_fundamentals(read_table(spark, root, "provider_payloads").select("symbol", "payload"))


def payload_key_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Top-level payload keys: how many payloads have each, how many hold null."""
    payloads = read_table(spark, root, "provider_payloads").select("payload")
    entries = payloads.select(
        F.explode(F.from_json("payload", "map<string,string>")).alias("key", "value")
    )
    # A JSON null arrives as a null map value; nested objects arrive as text.
    return entries.groupBy("key").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
    ).withColumn("expected", F.col("key").isin(EXPECTED_PAYLOAD_KEYS))


def read_through_cache(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per liquid ticker: fresh cached row, else provider answer, else nothing."""
    inp = ScreenInputs.load(spark, root)
    keys = uni.liquid_keys(inp.unusual_volume, inp.liquidity)
    return fund.read_through_cache(keys, inp.cache, inp.provider, as_of_timestamp(as_of))


def provider_scan(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Provider answers for exactly the liquid tickers the cache misses."""
    inp = ScreenInputs.load(spark, root)
    keys = uni.liquid_keys(inp.unusual_volume, inp.liquidity)
    return fund.provider_answers(keys, inp.cache, inp.provider, as_of_timestamp(as_of))


def cache_miss_keys(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Liquid tickers without a fresh cache row, with what cache and provider hold."""
    inp = ScreenInputs.load(spark, root)
    asof = as_of_timestamp(as_of)
    keys = uni.liquid_keys(inp.unusual_volume, inp.liquidity)
    misses = keys.join(fund.filter_fresh(inp.cache, asof).select("symbol"), "symbol", "left_anti")
    held = inp.cache.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("cached_rows"), F.max("fetched_date").alias("last_fetched")
    )
    answered = inp.provider.select("symbol").distinct().withColumn("provider_answers", F.lit(True))
    return (
        misses.join(held, "symbol", "left")
        .join(answered, "symbol", "left")
        .select(
            "symbol",
            F.coalesce("cached_rows", F.lit(0)).cast("bigint").alias("cached_rows"),
            "last_fetched",
            F.coalesce("provider_answers", F.lit(False)).alias("provider_answers"),
        )
    )


def refresh_audit_log(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per liquid ticker at ``as_of``: cache hit, fetched or failed, and the lines it serves.

    A record of what one refresh costs (provider calls are the ``fetched``
    and ``failed`` rows) and covers (``lines``: distinct unusual-volume lines
    of the ticker, which the screen can only keep if a record exists).
    """
    inp = ScreenInputs.load(spark, root)
    keys = uni.liquid_keys(inp.unusual_volume, inp.liquidity)
    outcomes = fund.refresh_outcomes(keys, inp.cache, inp.provider, as_of_timestamp(as_of))
    # Distinct lines per ticker: dealt by (symbol, line_id), so a ticker with
    # most lines is not one large group, and a task holds a bounded number of ids.
    served = inp.unusual_volume.select("symbol", "line_id").join(keys, "symbol", "left_semi")
    served = in_bounded_parts(served, ["symbol", "line_id"], inp.unusual_volume.count())
    lines = served.groupBy("symbol").agg(F.countDistinct("line_id").alias("lines"))
    return outcomes.join(lines, "symbol", "left").select(
        "symbol", "outcome", "record_date", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def cache_upsert(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Every provider answer upserted into the cache, written as a new snapshot.

    Returns the new snapshot read back. ``store`` is the cache store folder
    (a new folder under the shared checkpoint folder when not given); the
    previous snapshot stays intact until the new one is complete.
    """
    inp = ScreenInputs.load(spark, root)
    cs = CacheStore(spark, store or scratch_path(spark, "cache-store"))
    if not cs.exists():
        cs.seed(_raw_cache(spark, root))
    new = fund.cache_upsert(cs.table.read(), inp.provider, as_of_timestamp(as_of))
    cs.write(new, label="upsert")
    return cs.table.read().select(*CACHE_COLUMNS)


def fundamentals_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, store: str | None = None) -> DataFrame:
    """Refresh the cache for every liquid ticker at ``as_of`` and return the new cache.

    Fresh rows are kept; misses the provider answers get one new row dated
    ``as_of``; failed fetches change nothing. The new cache is written as a
    new snapshot, and each provider row is read at most once.
    """
    inp = ScreenInputs.load(spark, root)
    asof = as_of_timestamp(as_of)
    cs = CacheStore(spark, store or scratch_path(spark, "cache-store"))
    if not cs.exists():
        cs.seed(_raw_cache(spark, root))
    current = cs.table.read()
    keys = uni.liquid_keys(inp.unusual_volume, inp.liquidity)
    cs.write(fund.refresh_cache(keys, current, inp.provider, asof), label="refresh")
    return cs.table.read().select(*CACHE_COLUMNS)


def daily_cache_replay(spark: SparkSession, root: str, first_day: str = "2026-09-01", last_day: str = "2026-12-31") -> DataFrame:
    """The cache after one refresh per weekday, carried from day to day.

    Each day's refresh (at 18:00 UTC, keys from that day's lines) finds
    fresh exactly the tickers saved that day, so one pass gives the same
    result as replaying the days in order: a ticker whose last key day
    comes after its latest saved date, and which the provider answers, ends
    with one row fetched on its last key day; every other ticker keeps its
    rows. The pass needs the last key day per ticker (one aggregation) and a
    day-by-day loop would rescan the inputs once per day.
    """
    inp = ScreenInputs.load(spark, root)
    cache = _raw_cache(spark, root)
    d0, d1 = dt.date.fromisoformat(first_day), dt.date.fromisoformat(last_day)
    day = utc_day("scan_ts")
    key_days = (
        inp.unusual_volume.where(F.col("symbol").isNotNull())
        .select("symbol", day.alias("day"))
        .where((F.col("day") >= F.lit(d0)) & (F.col("day") <= F.lit(d1)) & (F.dayofweek("day").between(2, 6)))
        .join(inp.liquidity.select("symbol").distinct(), "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.max("day").alias("last_key_day"))
    )
    latest = cache.groupBy("symbol").agg(F.max("fetched_date").alias("latest_fetched"))
    refreshed = (
        key_days.join(latest, "symbol", "left")
        .where(F.col("latest_fetched").isNull() | (F.col("latest_fetched") < F.col("last_key_day")))
        .join(inp.provider, "symbol", "inner")
    )
    new_rows = extract_fundamentals(refreshed.select("symbol", "payload", "last_key_day")).select(
        F.lit(None).cast("bigint").alias("id"),
        "symbol",
        "overallrisk",
        "sharesshort",
        "enterprisetoebitda",
        "ebitda",
        "quickratio",
        "currentratio",
        "revenuegrowth",
        F.col("last_key_day").alias("fetched_date"),
        "industry",
    )
    kept = cache.join(refreshed.select("symbol"), "symbol", "left_anti")
    return kept.select(*CACHE_COLUMNS).unionByName(new_rows)
