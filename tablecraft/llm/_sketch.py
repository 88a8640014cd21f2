"""A filter of fixed size that tells which keys are surely not in a table."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Spark's bitmaps hold so many bits each.
_BITMAP = 15


def key_filter(keys: DataFrame, bits: int = 28) -> Broadcast:
    """One bit for each of ``2 ** bits`` groups of keys, sent to every task: 32 MB by default, however many keys there are.

    ``keys`` has one column of longs, read through :func:`may_hold`.  A key of the
    table always passes.  Others pass more often as the table grows, so use it to
    spare work, never to decide.
    """
    place = F.col(keys.columns[0]).bitwiseAND(F.lit((1 << bits) - 1))
    maps = keys.select(F.shiftright(place, _BITMAP).alias("map"), place.bitwiseAND(F.lit((1 << _BITMAP) - 1)).alias("bit"))
    filled = np.zeros(1 << bits - 3, np.uint8)
    size = 1 << _BITMAP - 3
    for row in maps.groupBy("map").agg(F.bitmap_construct_agg("bit").alias("bits")).toLocalIterator():
        filled[row["map"] * size:(row["map"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(filled)


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in the table behind the filter."""
    place = keys.view(np.uint64) & np.uint64(len(filled) * 8 - 1)
    return (filled[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
