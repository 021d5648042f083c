"""Bit filters of a fixed size that let most non-matching rows go before a join."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 22


class KeyFilter:
    """Two bits per 64-bit key in a table of 2**FILTER_BITS bits.

    A key that was added always passes. With many keys the table fills and lets more rows pass,
    which costs time but never changes a result, as an exact join follows.
    """

    def __init__(self, keys: DataFrame, column: str):
        places = keys.select(F.explode(F.array(*[F.shiftrightunsigned(column, shift).bitwiseAND((1 << FILTER_BITS) - 1)
                                                 for shift in (0, 32)])).alias("bit"))
        words = places.groupBy(F.expr("bit div 64").alias("word")).agg(
            F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits"))
        self.words = np.zeros((1 << FILTER_BITS) // 64, np.uint64)
        for row in words.collect():
            self.words[row["word"]] = np.int64(row["bits"]).astype(np.uint64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Positions of the unsigned keys that may have been added."""
        hits = np.arange(len(keys))
        for shift in (0, 32):
            bit = (keys[hits] >> np.uint64(shift)) & np.uint64((1 << FILTER_BITS) - 1)
            hits = hits[(self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)]
        return hits
