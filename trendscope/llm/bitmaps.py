"""Bitmaps of hashes, small enough to broadcast whatever the table.

A bitmap may let through hashes that were never put in, more of them the fuller
it is, but always holds those that were.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits for each hash, and the most bits of a bitmap.
BITS, MOST_BITS = 16, 1 << 28


def broadcast_bitmap(hashes: DataFrame) -> Broadcast:
    """Broadcast a bitmap of the column ``hash`` (bigint)."""
    size = min(MOST_BITS, max(64, 1 << (BITS * hashes.count()).bit_length()))
    place = F.col("hash").bitwiseAND(F.lit(size - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(F.lit(63)).cast("int"))
    cells = hashes.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(size // 64, np.int64)
    bitmap[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitmap)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which ``hashes`` (unsigned) the bitmap lets through."""
    place = (hashes & np.uint64(len(bitmap) * 64 - 1)).astype(np.int64)
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1
