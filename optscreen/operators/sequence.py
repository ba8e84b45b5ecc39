"""Gap-free sequence numbers over a whole result without a single-task window.

A global ``row_number()`` moves every row into one partition. Instead rows
are grouped into buckets of consecutive ``group`` values (``group div
bucket_size``); each bucket's row count is taken with a partial aggregate,
a running sum over the bucket counts (one row per bucket) gives each
bucket's offset, and a window per bucket numbers its rows. The result is
exactly 1..N in (group, order) order, whatever the partitioning.

When each group already carries a gap-free rank 1..n (a page's ``id``),
:func:`ranked_sequence` needs no row-level window at all: the offset of a
group is the running sum of the counts of the groups before it, computed over
one row per group, and a row's number is its group's offset plus its rank.
A group holding a large share of all rows then costs one partial count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from optscreen.operators.joins import small_side


def global_sequence(df: DataFrame, group: str, order: str, out: str, bucket_size: int = 1024) -> DataFrame:
    """Add ``out`` = 1..N over ``df`` ordered by ``(group, order)``."""
    b = F.floor(F.col(group) / F.lit(bucket_size)).cast("bigint")
    with_bucket = df.withColumn("_bucket", b)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running sum is over bucket counts, not rows.
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_bucket", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(group, order)
    numbered = with_bucket.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(offsets, "_bucket")
        .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
        .drop("_bucket", "_offset", "_rn")
    )


def group_offsets(counts: DataFrame, group: str, n: str, out: str, bucket_size: int = 1024) -> DataFrame:
    """``(group, out)``: per distinct ``group``, the sum of ``n`` over all smaller groups.

    ``counts`` holds one row per group. Groups are bucketed by value, so a
    bucket holds at most ``bucket_size`` groups; bucket totals give each
    bucket's start and a window inside the bucket adds the groups before.
    """
    b = F.floor(F.col(group) / F.lit(bucket_size)).cast("bigint")
    with_bucket = counts.select(group, n, b.alias("_bucket"))
    starts = with_bucket.groupBy("_bucket").agg(F.sum(n).alias("_total")).select(
        "_bucket",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_start"),
    )
    before = F.coalesce(
        F.sum(n).over(Window.partitionBy("_bucket").orderBy(group).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    return (
        with_bucket.withColumn("_before", before)
        .join(starts, "_bucket")
        .select(group, (F.col("_start") + F.col("_before")).cast("bigint").alias(out))
    )


def ranked_sequence(
    df: DataFrame, group: str, rank: str, out: str, bucket_size: int = 1024, max_broadcast_rows: int = 2_000_000,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = 1..N over ``df`` ordered by ``(group, rank)``.

    ``rank`` must number the rows of each group 1..n without gaps or
    repeats. Rows are only counted per group (combined map-side), unless
    ``sizes`` holds each group's count as ``_n`` already, and joined
    to their group's offset; the offsets table (one row per group) is stored
    and broadcast when its size allows.
    """
    counts = sizes if sizes is not None else df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    offsets = small_side(group_offsets(counts, group, "_n", "_offset", bucket_size), max_broadcast_rows, "group-offsets")
    return df.join(offsets, group).withColumn(out, (F.col("_offset") + F.col(rank)).cast("bigint")).drop("_offset")
