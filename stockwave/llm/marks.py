"""Which of many 64-bit keys may be in a table of keys, told by a bitmap that every task reads."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SECTION = 1 << 15  # bits that Spark's bitmap functions keep together
LEAST_PLACES, MOST_PLACES = SECTION, 1 << 28  # 4 KB to 32 MB


@dataclass
class Marks:
    """Bitmap of marked keys. It never misses one; the fuller it is, the more others it lets through."""

    bits: Broadcast

    def may_have(self, keys: np.ndarray) -> np.ndarray:
        places = (keys & np.uint64(8 * len(self.bits.value) - 1)).astype(np.int64)
        return (self.bits.value[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def mark_keys(spark: SparkSession, keys: DataFrame) -> Marks:
    """Mark the column ``key`` of a written table.

    There are 16 places for each key, up to the limit of 32 MB. Beyond some
    hundred millions of keys, the bitmap lets most keys through, so only use it
    ahead of steps that are right without it.
    """
    places = min(MOST_PLACES, max(LEAST_PLACES, 1 << (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(F.lit(places - 1))
    sections = keys.groupBy(F.floor(place / SECTION).alias("section")).agg(F.bitmap_construct_agg(place % SECTION).alias("bits"))
    bitmap = np.zeros((places // SECTION, SECTION // 8), np.uint8)
    for section, bits in sections.toLocalIterator():
        bitmap[section] = np.frombuffer(bits, np.uint8)
    return Marks(spark.sparkContext.broadcast(bitmap.ravel()))
