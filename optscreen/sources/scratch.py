"""Intermediate results written to the cluster's shared checkpoint folder.

The folder is the one the session names in ``spark.checkpoint.dir``; jobs
never pick a machine-local folder themselves. Writing a small derived table
there cuts its lineage, so a lost executor does not recompute the scans that
produced it, and later size checks and joins read the stored rows.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; an unset folder is an error."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/optscreen/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Remove the shuffle files of what runs inside as soon as it ends, instead of when the driver next collects garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def materialize(df: DataFrame, name: str = "stage", **options: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder, with the writer's ``options``, and read it back.

    Nothing reads the shuffles behind a stored result again, so they don't stay on the executors' disks.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with _shuffles_removed(spark):
        df.write.parquet(path, **options)
    # A partitioned table without rows has no file to tell the columns from.
    return (spark.read.schema(df.schema) if "partitionBy" in options else spark.read).parquet(path)
