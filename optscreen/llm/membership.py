"""Test values against a set of any size by a bitmap of fixed size."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 22


def bitmap(values: DataFrame, column: str, bits: int = BITS) -> Broadcast:
    """Broadcast which of ``2**bits`` slots the 64-bit values of ``column`` fall into.

    The driver gets that many bits at most, whatever the number of values. A
    fuller bitmap lets more other values through, so a join or a comparison has
    to follow.
    """
    slot = values.select(F.shiftrightunsigned(column, 64 - bits).alias("slot"))
    filled = slot.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    return values.sparkSession.sparkContext.broadcast(table.view(np.uint8))


def passes(found: Broadcast, values: np.ndarray) -> np.ndarray:
    """Whether each unsigned 64-bit value may be in the set."""
    bits = len(found.value).bit_length() + 2
    slot = values >> np.uint64(64 - bits)
    return (found.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
