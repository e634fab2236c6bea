"""A fixed-size bitmap of 64-bit hashes, to drop early what cannot match in a later join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 4 MB, whatever the number of hashes. A full bitmap lets more rows through, never fewer.
BITS = 25
_PART = 32_768  # bits of one bitmap_construct_agg result


def hash_bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """A bit for each value that the leading bits of ``column`` take."""
    position = F.shiftrightunsigned(column, 64 - BITS)
    parts = (
        hashes.select(F.shiftright(position, 15).alias("part"), (position % _PART).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    )
    bits = np.zeros(1 << (BITS - 3), np.uint8)
    for part in parts:
        start = part["part"] * _PART // 8
        bits[start:start + _PART // 8] = np.frombuffer(part["bits"], np.uint8)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that the bitmap's source may hold."""
    at = (hashes >> np.uint64(64 - BITS)).astype(np.int64)
    return np.flatnonzero(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1)
