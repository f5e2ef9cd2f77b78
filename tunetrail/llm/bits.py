"""Bit tables of fixed size: they let every listed key through, and few others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bit_table(keys: DataFrame, size: int = 1 << 27) -> np.ndarray:
    """A table of `size` bits (a power of two) with one set for each key (h: long, well mixed).

    Keys that share a bit are taken for each other.
    """
    slot = F.pmod("h", F.lit(size))
    bit = F.expr("shiftleft(1L, cast(pmod(h, 64) as int))")
    rows = keys.groupBy(F.floor(slot / 64).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    table = np.zeros(size // 64, np.int64)
    table[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def listed(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of `keys` (unsigned 64-bit) may be among those of the table; all that are, are."""
    slot = keys & np.uint64(8 * len(table) - 1)
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0
