"""Declared schemas of the screen's inputs, the fundamentals cache and outputs."""

from __future__ import annotations

from pyspark.sql import types as T

UNUSUAL_VOLUME = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("scan_ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("expiry", T.StringType()),
        T.StructField("strike_price", T.DoubleType()),
        T.StructField("type", T.StringType()),
        T.StructField("volume", T.LongType()),
        T.StructField("multiple", T.LongType()),
        T.StructField("sizzle_type", T.StringType()),
    ]
)
UNUSUAL_VOLUME_COLUMNS = [f.name for f in UNUSUAL_VOLUME.fields]

LIQUIDITY = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("liquidity", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("rank", T.StringType()),
        T.StructField("earning_date", T.StringType()),
    ]
)

# The fundamentals cache: one row per saved fetch. ``id`` is only a tie-break
# for imported rows; rows saved by a refresh carry a null id.
CACHE = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("overallrisk", T.LongType()),
        T.StructField("sharesshort", T.LongType()),
        T.StructField("enterprisetoebitda", T.DoubleType()),
        T.StructField("ebitda", T.DoubleType()),
        T.StructField("quickratio", T.DoubleType()),
        T.StructField("currentratio", T.DoubleType()),
        T.StructField("revenuegrowth", T.DoubleType()),
        T.StructField("fetched_date", T.DateType()),
        T.StructField("industry", T.StringType()),
    ]
)
CACHE_COLUMNS = [f.name for f in CACHE.fields]
CACHE_DOUBLES = [f.name for f in CACHE.fields if isinstance(f.dataType, T.DoubleType)]

# The eight fundamentals fields, as (payload key, cache column, type). Keys
# are matched with exact case.
FUNDAMENTAL_FIELDS = [
    ("overallRisk", "overallrisk", T.LongType()),
    ("sharesShort", "sharesshort", T.LongType()),
    ("enterpriseToEbitda", "enterprisetoebitda", T.DoubleType()),
    ("ebitda", "ebitda", T.DoubleType()),
    ("quickRatio", "quickratio", T.DoubleType()),
    ("currentRatio", "currentratio", T.DoubleType()),
    ("revenueGrowth", "revenuegrowth", T.DoubleType()),
    ("industry", "industry", T.StringType()),
]
FUNDAMENTAL_COLUMNS = [c for _, c, _ in FUNDAMENTAL_FIELDS]

PROVIDER = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("payload", T.StringType())]
)

REPORT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("report", T.StringType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# One extracted table cell: page, 1-based row and column, header text, value.
CELLS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("row_pos", T.IntegerType()),
        T.StructField("col_pos", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def empty_frame(spark, schema: T.StructType):
    return spark.createDataFrame([], schema)
