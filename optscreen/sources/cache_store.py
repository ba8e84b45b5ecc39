"""Reading and writing fundamentals cache snapshots.

Every refresh writes a complete new snapshot to a new folder and only then
marks it current, so the previous snapshot stays readable and intact until
the new one is whole. Reading a store that has no snapshot yet gives an
empty cache; any other read failure is raised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optscreen import schemas
from optscreen.functions.parsing import nan_to_null
from optscreen.sources.versioned import VersionedTable


def normalize_cache(df: DataFrame) -> DataFrame:
    """Cast to the cache schema and turn NaN into null in every double column."""
    cols = []
    for f in schemas.CACHE.fields:
        c = F.col(f.name).cast(f.dataType)
        if f.name in schemas.CACHE_DOUBLES:
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_cache_table(spark: SparkSession, path: str) -> DataFrame:
    """A cache stored as one Parquet table; missing means empty, other errors raise."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.CACHE)
    return normalize_cache(spark.read.parquet(path))


class CacheStore:
    """A fundamentals cache kept as versioned Parquet snapshots under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def read(self) -> DataFrame:
        df = self.table.read(schemas.CACHE)
        return normalize_cache(df)

    def exists(self) -> bool:
        return self.table.current_version() is not None

    def seed(self, cache: DataFrame) -> str:
        """Import an existing cache as the first snapshot, its values unchanged."""
        return self.table.write(cache.select(*[F.col(f.name).cast(f.dataType) for f in schemas.CACHE.fields]))

    def write(self, new_cache: DataFrame, label: str | None = None) -> str:
        """Write ``new_cache`` as a new snapshot and make it current."""
        return self.table.write(new_cache.select(*schemas.CACHE_COLUMNS), label=label)
