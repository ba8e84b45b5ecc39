"""Connected components of a link table, computed by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optscreen.sources.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it reaches, from links ``(a, b)``.

    Every pass hangs the neighbours of a node onto the smallest of them, first
    the larger ones, then the smaller ones, until the links form stars. The
    number of passes grows with the logarithm of the longest chain. Each pass
    is stored in the shared folder, so a lost executor repeats one pass only.
    Returns ``node`` and ``root``; the root itself is listed too. Null ends and
    links of a node to itself are ignored; no links give no rows.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = materialize(stars, "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        stars = materialize(small.select("e.*").where("a != b").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
