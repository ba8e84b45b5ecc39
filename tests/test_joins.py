"""Rows dealt into parts of bounded size."""

from __future__ import annotations

from pyspark.sql import functions as F

from optscreen.operators.joins import in_bounded_parts


def test_parts_stay_bounded_where_small_shuffles_are_joined(spark):
    ids = spark.range(40_000).select((F.col("id") % 3).alias("symbol"), "id")
    dealt = in_bounded_parts(ids, ["symbol", "id"], 40_000, rows_a_part=1000)
    counted = dealt.groupBy("symbol", "id").count().withColumn("part", F.spark_partition_id())
    sizes = [r["n"] for r in counted.groupBy("part").agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 40_000 and max(sizes) < 1500
