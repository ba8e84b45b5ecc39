"""Run parameters shared by the screen, the cache and the publishers.

``as_of`` is the one clock of a run: it is passed in, never read inside an
operator, so a rerun with the same value gives the same result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Default run time of the daily screen, in UTC.
DEFAULT_AS_OF = "2026-12-31 18:00:00"

UTC = dt.timezone.utc


def as_of_timestamp(as_of: str | dt.datetime | None = None) -> dt.datetime:
    """Return ``as_of`` as an aware UTC datetime (naive input is read as UTC)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=UTC)
    return as_of.astimezone(UTC)


def as_of_date(as_of: str | dt.datetime | None = None) -> dt.date:
    """The UTC calendar day of ``as_of``; new cache rows are stamped with it."""
    return as_of_timestamp(as_of).date()


def first_fresh_date(as_of: str | dt.datetime | None = None) -> dt.date:
    """Earliest ``fetched_date`` that counts as fresh at ``as_of``.

    A row is fresh when its date, taken as midnight UTC, is at or after
    ``as_of`` minus one day. Folding that into a plain date bound lets the
    predicate reach the Parquet scan as a pushed filter.
    """
    cutoff = as_of_timestamp(as_of) - dt.timedelta(days=1)
    day = cutoff.date()
    midnight = dt.datetime(day.year, day.month, day.day, tzinfo=UTC)
    return day if midnight == cutoff else day + dt.timedelta(days=1)


@dataclass(frozen=True)
class ScreenParams:
    """Thresholds of the liquidity / activity / profitability screen."""

    as_of: dt.datetime = as_of_timestamp(DEFAULT_AS_OF)
    min_price: float = 15.0  # inclusive
    min_volume: int = 1000  # exclusive
    # Right-hand sides up to this many rows are broadcast; larger ones are
    # shuffled and AQE handles skew.
    broadcast_max_rows: int = 2_000_000

    @staticmethod
    def at(as_of: str | dt.datetime | None = None, **kw) -> "ScreenParams":
        return ScreenParams(as_of=as_of_timestamp(as_of), **kw)
