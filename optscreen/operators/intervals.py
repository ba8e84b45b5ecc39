"""What happened to a ticker between two times, without pairing events with lines.

Lines are reduced to one row per ticker and day: the day's screens with their
counts, running totals through the day, and the last priced line so far. An
interval is then the difference of two rows plus the part of its first day, so
an event costs two equi-joins however many lines its ticker has, and a ticker
with a large share of all lines is spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from optscreen.functions.parsing import nan_to_null, utc_day


def daily_activity(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """Activity per ``symbol`` and UTC ``day``, for all days with lines and all ``wanted`` (symbol, day) pairs.

    ``screens`` holds the day's screens as ``(scan_ts, lines, volume)``;
    ``lines_through`` and ``volume_through`` are totals from the first line to the
    end of the day; ``last_priced`` is ``(scan_ts, line_id, price)`` of the last line
    with a price so far. Re-delivered lines count once, a missing volume as 0.
    """
    once = lines.where("symbol is not null").select("line_id", "symbol", "scan_ts", "volume", "price").dropDuplicates(["line_id"])
    priced = F.when(nan_to_null("price").isNotNull(), F.struct("scan_ts", "line_id", "price"))
    screens = once.groupBy("symbol", "scan_ts").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("volume"), F.lit(0)).alias("volume"), F.max(priced).alias("last")
    )
    days = screens.groupBy("symbol", utc_day("scan_ts").alias("day")).agg(
        F.collect_list(F.struct("scan_ts", "lines", "volume")).alias("screens"), F.sum("lines").alias("lines"), F.sum("volume").alias("volume"), F.max("last").alias("last")
    )
    empty = wanted.where("symbol is not null and day is not null").select("symbol", "day").distinct()
    days = days.unionByName(empty.join(days.select("symbol", "day"), ["symbol", "day"], "left_anti"), allowMissingColumns=True)
    # One row per ticker and day, so a window holds no more rows than the time span has days.
    so_far = Window.partitionBy("symbol").orderBy("day")
    return days.select(
        "symbol", "day", "screens",
        F.coalesce(F.sum("lines").over(so_far), F.lit(0)).alias("lines_through"),
        F.coalesce(F.sum("volume").over(so_far), F.lit(0)).alias("volume_through"),
        F.max("last").over(so_far).alias("last_priced"),
    )


def _later_that_day(screens: str, after: Column, field: str) -> Column:
    later = F.filter(screens, lambda s: s["scan_ts"] > after)
    return F.coalesce(F.aggregate(later, F.lit(0).cast("long"), lambda total, s: total + s[field]), F.lit(0))


def with_activity_between(events: DataFrame, lines: DataFrame, after: str, last_day: str) -> DataFrame:
    """``events`` with ``lines`` and ``volume`` of their ``symbol`` later than ``after``, up to the end of ``last_day``.

    Both are null where ``after`` or ``last_day`` is, and 0 for a ticker without lines.
    """
    start = utc_day(after)
    wanted = events.select("symbol", start.alias("day")).unionByName(events.select("symbol", F.col(last_day).alias("day")))
    days = daily_activity(lines, wanted)
    first = days.select(F.col("symbol").alias("_s1"), F.col("day").alias("_d1"), "screens", F.col("lines_through").alias("_n1"), F.col("volume_through").alias("_v1"))
    last = days.select(F.col("symbol").alias("_s2"), F.col("day").alias("_d2"), F.col("lines_through").alias("_n2"), F.col("volume_through").alias("_v2"))
    # The first day's screens are summed before the next join, so that no event carries them through its shuffle.
    begun = events.join(first, (F.col("symbol") == F.col("_s1")) & (start == F.col("_d1")), "left").select(
        *events.columns, "_n1", "_v1", _later_that_day("screens", F.col(after), "lines").alias("_n0"), _later_that_day("screens", F.col(after), "volume").alias("_v0")
    )
    joined = begun.join(last, (F.col("symbol") == F.col("_s2")) & (F.col(last_day) == F.col("_d2")), "left")

    def total(through: str) -> Column:
        whole_days = F.coalesce(F.col(f"{through}2") - F.col(f"{through}1"), F.lit(0))
        found = F.when(F.col(last_day) < start, 0).otherwise(F.col(f"{through}0") + whole_days)
        return F.when(F.col(after).isNotNull() & F.col(last_day).isNotNull(), found).cast("long")

    return joined.select(*events.columns, total("_n").alias("lines"), total("_v").alias("volume"))


def with_last_price(events: DataFrame, lines: DataFrame, after: str, last_day: str, out: str) -> DataFrame:
    """``events`` with the price of their ``symbol``'s last priced line later than ``after``, up to the end of ``last_day``.

    Of lines scanned at one time the highest ``line_id`` counts; without any line the price is null.
    """
    days = daily_activity(lines, events.select("symbol", F.col(last_day).alias("day")))
    last = days.select(F.col("symbol").alias("_s"), F.col("day").alias("_d"), "last_priced")
    joined = events.join(last, (F.col("symbol") == F.col("_s")) & (F.col(last_day) == F.col("_d")), "left")
    price = F.when(F.col("last_priced.scan_ts") > F.col(after), F.col("last_priced.price"))
    return joined.select(*events.columns, price.alias(out))
