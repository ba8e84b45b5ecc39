"""Carry a table's other columns through an operator without clashes of names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(table: DataFrame, *own: str) -> DataFrame:
    """The columns ``own``, and all others as one column ``rest``."""
    rest = [c for c in table.columns if c not in own]
    return table.select(*own, (F.struct(*rest) if rest else F.lit(True)).alias("rest"))


def unpacked(table: DataFrame, columns: list[str], own: tuple[str, ...], *more: Column) -> DataFrame:
    """``columns`` in their old order, then ``more``."""
    return table.select(*[F.col(c) if c in own else F.col("rest")[c].alias(c) for c in columns], *more)
