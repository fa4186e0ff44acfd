"""A set of 64-bit keys in a fixed number of bits, small enough to travel to every task.

It never misses a key that was put in, but may hold others too (a Bloom filter with one hash). Operators use
it to leave out rows before a shuffle; what is left is then joined or counted exactly. Its size does not
grow with the data: a fuller filter only leaves out less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


class KeyFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, rows: DataFrame, key: str | Column) -> "KeyFilter":
        """Collect the keys of a bigint column; null keys are left out."""
        place = F.shiftrightunsigned(key, 64 - BITS)
        bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
        parts = rows.select(place.alias("place")).where("place is not null").select(F.expr("place div 64").alias("word"), bit.alias("bit"))
        filled = parts.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
        words = np.zeros(1 << (BITS - 6), np.uint64)
        words[filled.column("word").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
        return cls(words)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Which keys may be in the set."""
        place = keys.view(np.uint64) >> np.uint64(64 - BITS)
        return (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) > 0
