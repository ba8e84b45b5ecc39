"""Join helpers: size-checked broadcast and bag-preserving fan-out.

The screen's joins look like membership tests but keep bag semantics: a
ticker listed twice doubles its rows. Rather than shuffle the large side
against a duplicated right side, the right side is reduced to one row per
key with a multiplicity, joined many-to-one, and the copies are generated
after the join with ``explode`` (a narrow, map-side step). A hot key then
costs one hash lookup per row instead of a skewed sort-merge partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optscreen.sources.scratch import materialize


def bounded_rows(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int, name: str = "side") -> DataFrame:
    """``df`` stored once, with a broadcast hint if its row count fits ``max_rows``.

    The side is written to the shared checkpoint folder first, so the size
    check and the join read the same stored rows instead of recomputing the
    scans behind them. Beyond the bound the stored frame is returned without
    a hint: Spark then shuffles both sides, and adaptive execution still
    converts the join or splits skewed partitions at run time.
    """
    stored = materialize(df, name)
    if max_rows > 0 and bounded_rows(stored, max_rows):
        return F.broadcast(stored)
    return stored


def in_bounded_parts(df: DataFrame, keys: list[str], rows: int, rows_a_part: int = 1_000_000) -> DataFrame:
    """``df``, of up to ``rows`` rows, dealt by ``keys`` into parts of about ``rows_a_part`` rows at most.

    Adaptive execution joins small shuffle partitions by their compressed bytes.
    Short rows such as ids compress so well that one task then holds many
    millions of them; a number of partitions that is asked for stays.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // rows_a_part)), *keys)


def repeat_rows(df: DataFrame, times: str | Column, drop: bool = True) -> DataFrame:
    """Repeat each row ``times`` times (0 or null drops it); adds nothing else."""
    times_col = F.col(times) if isinstance(times, str) else times
    out = (
        df.where(times_col >= 1)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), times_col.cast("int"))))
        .drop("_copy")
    )
    if drop and isinstance(times, str):
        out = out.drop(times)
    return out
