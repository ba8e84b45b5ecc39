"""As-of lookup: the latest mark (screen snapshot) at or before an event time.

Spark has no native as-of join, and a range join would pair every event
with every earlier mark. Instead marks are grouped by UTC day into one row
per day holding that day's sorted marks and the last mark of any earlier
day. Events join that day table on their own day (an equi-join against a
table whose size is the number of days in the time span, size-checked
before it is broadcast) and pick their mark with array functions, so the
event rows never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optscreen.functions.parsing import utc_day
from optscreen.operators.joins import small_side


def day_marks(marks: DataFrame, event_days: DataFrame) -> DataFrame:
    """``(_day, _marks, _carry)`` for every day that has marks or events.

    ``_marks`` is the day's sorted distinct marks; ``_carry`` is the latest
    mark of any earlier day. The window runs over one row per day of the
    time span, not over data rows.
    """
    per_day = (
        marks.where(F.col("_t").isNotNull())
        .select("_t")
        .distinct()
        .groupBy(utc_day("_t").alias("_day"))
        .agg(F.array_sort(F.collect_list("_t")).alias("_marks"), F.max("_t").alias("_last"))
    )
    days = per_day.select("_day").unionByName(event_days.select("_day")).distinct()
    carry = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    return (
        days.join(per_day, "_day", "left")
        .withColumn("_carry", F.max("_last").over(carry))
        .select("_day", "_marks", "_carry")
    )


def attach_latest_mark(
    events: DataFrame,
    event_ts: str,
    marks: DataFrame,
    mark_ts: str,
    out: str,
    max_days: int = 100_000,
) -> DataFrame:
    """Add ``out`` = the latest ``mark_ts`` at or before ``event_ts`` (null if none)."""
    ev = events.withColumn("_day", utc_day(event_ts))
    table = day_marks(
        marks.select(F.col(mark_ts).alias("_t")),
        ev.where(F.col("_day").isNotNull()).select("_day").distinct(),
    )
    table = small_side(table, max_days, "day-marks")
    joined = ev.join(table, "_day", "left")
    ts = F.col(event_ts)
    same_day = F.array_max(F.filter(F.col("_marks"), lambda m: m <= ts))
    return joined.withColumn(out, F.when(ts.isNotNull(), F.coalesce(same_day, F.col("_carry")))).drop(
        "_day", "_marks", "_carry"
    )
