"""The screened universe: liquid, unusually active, profitable tickers.

Bag semantics are kept throughout: every unusual-volume row (repeated lines
included) pairs with every liquidity listing of exactly the same symbol, so a
ticker listed twice doubles its rows. Symbols are compared exactly: no
trimming, no case folding, and a null symbol matches nothing.

Plan shape: the small per-symbol side (listings x record) is built first and
joined many-to-one to the large unusual-volume scan, whose price and volume
filters reach the Parquet reader. Copies for multiple listings are generated
after the join, map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.config import ScreenParams
from optscreen.functions.parsing import nan_to_null
from optscreen.operators.fundamentals import read_through_cache
from optscreen.operators.joins import repeat_rows, small_side
from optscreen.schemas import UNUSUAL_VOLUME_COLUMNS


def listings(liquidity: DataFrame) -> DataFrame:
    """``(symbol, listings)``: how many liquidity rows list each exact symbol."""
    return (
        liquidity.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("listings"))
    )


def join_liquid(unusual_volume: DataFrame, liquidity: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Every (unusual-volume row, liquidity row) pair of an exact symbol; left columns only."""
    right = small_side(listings(liquidity), max_broadcast_rows)
    joined = unusual_volume.join(right, "symbol", "inner")
    return repeat_rows(joined, "listings").select(*UNUSUAL_VOLUME_COLUMNS)


def liquid_keys(unusual_volume: DataFrame, liquidity: DataFrame) -> DataFrame:
    """Distinct symbols of :func:`join_liquid`: the tickers the cache is asked about.

    Both sides are reduced to distinct symbols first (partial aggregation on
    each side), so the join moves one row per ticker, not per line.
    """
    uv_symbols = unusual_volume.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    return uv_symbols.join(liquidity.select("symbol").distinct(), "symbol", "left_semi")


def records_at(inputs_uv: DataFrame, liquidity: DataFrame, cache: DataFrame, provider: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The read-through-cache record of every liquid key at ``as_of``."""
    return read_through_cache(liquid_keys(inputs_uv, liquidity), cache, provider, as_of)


def symbol_screen(liquidity: DataFrame, records: DataFrame) -> DataFrame:
    """``(symbol, listings, ebitda)`` for every listed symbol with a record.

    ``ebitda`` is NaN-cleaned; this is the per-symbol side of every screen
    join, one row per ticker.
    """
    rec = records.select("symbol", nan_to_null(F.col("ebitda")).alias("ebitda"))
    return listings(liquidity).join(rec, "symbol", "inner")


def lookup_ebitda(unusual_volume: DataFrame, liquidity: DataFrame, records: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Rows of :func:`join_liquid`, each with its symbol's record EBITDA (null if none)."""
    rec = records.select("symbol", nan_to_null(F.col("ebitda")).alias("ebitda"))
    side = listings(liquidity).join(rec, "symbol", "left")
    joined = unusual_volume.join(small_side(side, max_broadcast_rows), "symbol", "inner")
    return repeat_rows(joined, "listings").select(*UNUSUAL_VOLUME_COLUMNS, "ebitda")


def price_volume_ok(params: ScreenParams) -> "F.Column":
    """``price >= min_price`` and ``volume > min_volume``; null or NaN fails."""
    return (
        (~F.isnan("price"))
        & (F.col("price") >= F.lit(float(params.min_price)))
        & (F.col("volume") > F.lit(int(params.min_volume)))
    )


def filter_price_volume(unusual_volume: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    return unusual_volume.where(price_volume_ok(params))


def filter_positive_ebitda(df: DataFrame) -> DataFrame:
    """Rows with ``ebitda > 0``; zero, negative, null and NaN are dropped."""
    return df.where(~F.isnan("ebitda") & (F.col("ebitda") > 0))


def screen_side(liquidity: DataFrame, records: DataFrame) -> DataFrame:
    """Per-symbol side of the screen: listed tickers with positive EBITDA."""
    return filter_positive_ebitda(symbol_screen(liquidity, records))


def prepared_screen_side(liquidity: DataFrame, records: DataFrame, params: ScreenParams = ScreenParams()) -> DataFrame:
    """The per-symbol screen side, stored once and broadcast when its size allows."""
    return small_side(screen_side(liquidity, records), params.broadcast_max_rows, "screen-side")


def screened_universe(
    unusual_volume: DataFrame,
    side: DataFrame,
    params: ScreenParams = ScreenParams(),
) -> DataFrame:
    """Unusual-volume rows on liquid tickers with positive EBITDA, price and volume bounds.

    ``side`` is :func:`prepared_screen_side`. One row per surviving (line,
    listing) pair: the unusual-volume columns plus ``ebitda``. Identical rows
    are expected and all kept.
    """
    joined = filter_price_volume(unusual_volume, params).join(side, "symbol", "inner")
    return repeat_rows(joined, "listings").select(*UNUSUAL_VOLUME_COLUMNS, "ebitda")


def universe_counts(
    unusual_volume: DataFrame,
    side: DataFrame,
    params: ScreenParams = ScreenParams(),
) -> DataFrame:
    """``(scan_ts, symbol, universe_rows)``: universe size per snapshot and ticker.

    Publishing only needs how many universe rows share a report row's
    ticker in its snapshot. The broadcast side filters lines map-side, and
    the count per (snapshot, ticker) is combined before the shuffle, so a
    ticker holding a large share of all lines is split across its snapshots
    and never lands whole in one task.
    """
    return (
        filter_price_volume(unusual_volume, params)
        .select("scan_ts", "symbol")
        .join(side.select("symbol", "listings"), "symbol", "inner")
        .groupBy("scan_ts", "symbol")
        .agg(F.sum("listings").alias("universe_rows"))
    )
