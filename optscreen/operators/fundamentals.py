"""The fundamentals cache: freshness, per-ticker pick, read-through and upsert.

The cache is a snapshot table (one row per saved fetch). Instead of one
lookup per ticker, the screen works on key sets:

* hits   = keys with a fresh cache row        (left semi join)
* misses = keys without one                   (left anti join)
* answers = provider rows of the misses       (left semi join)
* new cache = old rows of unanswered tickers  (left anti join)
              + one row per answered ticker   (union)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optscreen.config import as_of_date, first_fresh_date
from optscreen.functions.fundamentals import extract_fundamentals
from optscreen.schemas import CACHE_COLUMNS, FUNDAMENTAL_COLUMNS


def is_fresh(as_of: dt.datetime, fetched_date: str = "fetched_date") -> Column:
    """``fetched_date`` at midnight UTC is at or after ``as_of`` minus one day.

    Written as a date bound so the scan can skip row groups; a null date is
    never fresh and a future date is.
    """
    return F.col(fetched_date) >= F.lit(first_fresh_date(as_of))


def filter_fresh(cache: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Cache rows that count as fresh at ``as_of``; all of a symbol's fresh rows stay."""
    return cache.where(is_fresh(as_of))


def latest_per_symbol(cache: DataFrame) -> DataFrame:
    """One row per symbol: the latest ``fetched_date``, then the highest ``id``.

    A null date is older than every date. ``row_number() = 1`` lets Spark put
    a partial group limit before the shuffle, so a ticker with many rows
    sends at most one row per input partition.
    """
    order = Window.partitionBy("symbol").orderBy(
        F.col("fetched_date").desc_nulls_last(), F.col("id").desc_nulls_last()
    )
    return (
        cache.withColumn("_rn", F.row_number().over(order))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def first_fresh_row_per_symbol(cache: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The fresh row a cache lookup at ``as_of`` answers with, per symbol."""
    return latest_per_symbol(filter_fresh(cache, as_of))


def provider_answers(keys: DataFrame, cache: DataFrame, provider: DataFrame, as_of) -> DataFrame:
    """Provider rows of the keys the cache misses at ``as_of``.

    ``keys`` has one column, ``symbol``, distinct. A key without a provider
    row is a failed fetch and does not appear.
    """
    fresh_keys = filter_fresh(cache, as_of).select("symbol")
    misses = keys.join(fresh_keys, "symbol", "left_anti")
    return provider.join(misses, "symbol", "left_semi")


def cache_rows_from_answers(answers: DataFrame, as_of) -> DataFrame:
    """One new cache row per provider answer: null id, fields from the payload."""
    fields = extract_fundamentals(answers.select("symbol", "payload"))
    return fields.select(
        F.lit(None).cast("bigint").alias("id"),
        "symbol",
        *[c for c in FUNDAMENTAL_COLUMNS if c != "industry"],
        F.lit(as_of_date(as_of)).alias("fetched_date"),
        "industry",
    ).select(*CACHE_COLUMNS)


def read_through_cache(keys: DataFrame, cache: DataFrame, provider: DataFrame, as_of) -> DataFrame:
    """Per key, its fundamentals record at ``as_of``.

    The fresh cached row if there is one (even with a null EBITDA), else the
    provider's answer stamped with the as-of date, else nothing: a stale row
    is never used. ``source`` says which.
    """
    key_cache = cache.join(keys, "symbol", "left_semi")
    hits = first_fresh_row_per_symbol(key_cache, as_of).select(
        "symbol", *FUNDAMENTAL_COLUMNS, F.lit("cache").alias("source"), "fetched_date"
    )
    fetched = cache_rows_from_answers(
        provider_answers(keys, key_cache, provider, as_of), as_of
    ).select("symbol", *FUNDAMENTAL_COLUMNS, F.lit("provider").alias("source"), "fetched_date")
    return hits.unionByName(fetched)


def refresh_outcomes(keys: DataFrame, cache: DataFrame, provider: DataFrame, as_of) -> DataFrame:
    """``(symbol, outcome, record_date)`` per key: what a refresh at ``as_of`` does.

    ``cache_hit`` with the fresh row's save date, else ``fetched`` (the
    provider answers; the new row is dated ``as_of``), else ``failed`` with
    no date. Each side is reduced to one row per ticker before the joins.
    """
    fresh = (
        filter_fresh(cache.join(keys, "symbol", "left_semi"), as_of)
        .groupBy("symbol")
        .agg(F.max("fetched_date").alias("_hit_date"))
    )
    answered = provider.select("symbol").join(keys, "symbol", "left_semi").distinct().withColumn("_answered", F.lit(True))
    t = keys.join(fresh, "symbol", "left").join(answered, "symbol", "left")
    outcome = (
        F.when(F.col("_hit_date").isNotNull(), "cache_hit").when(F.col("_answered"), "fetched").otherwise("failed")
    )
    date = F.when(F.col("_hit_date").isNotNull(), F.col("_hit_date")).when(F.col("_answered"), F.lit(as_of_date(as_of)))
    return t.select("symbol", outcome.alias("outcome"), date.alias("record_date"))


def cache_upsert(cache: DataFrame, answers: DataFrame, as_of) -> DataFrame:
    """Replace every answered ticker's rows by one row dated ``as_of``.

    Tickers without an answer keep all their rows unchanged.
    """
    kept = cache.join(answers.select("symbol"), "symbol", "left_anti").select(*CACHE_COLUMNS)
    return kept.unionByName(cache_rows_from_answers(answers, as_of))


def refresh_cache(keys: DataFrame, cache: DataFrame, provider: DataFrame, as_of) -> DataFrame:
    """New cache after a refresh of ``keys`` at ``as_of``.

    Fresh rows are kept, misses the provider answers are replaced by one new
    row each, failed fetches change nothing. Running it again with the same
    ``as_of`` finds only hits and returns the same rows.
    """
    return cache_upsert(cache, provider_answers(keys, cache, provider, as_of), as_of)


def compact_cache(cache: DataFrame) -> DataFrame:
    """One row per symbol, the most recently saved; freshness is not considered."""
    return latest_per_symbol(cache)
