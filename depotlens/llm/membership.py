"""A fixed-size filter that tells every task which hashes may belong to a large set.

The filter has one bit per slot whatever the size of the set, so it can be
sent to all executors.  It never misses a member; the fuller it is, the more
other hashes pass, and an exact join of what passed must follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 27  # 16 MB


class HashFilter:
    def __init__(self, shared, slot_bits: int):
        self.shared, self.slot_bits = shared, slot_bits

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the 64-bit ``hashes`` may be members."""
        slot = hashes.view(np.uint64) >> np.uint64(64 - self.slot_bits)
        words = self.shared.value
        return (words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) != 0


def hash_filter(members: DataFrame, column: str, slot_bits: int = SLOT_BITS) -> HashFilter:
    """The filter of the 64-bit hashes in ``column``; at most ``2**(slot_bits - 6)`` rows are fetched."""
    slot = F.shiftrightunsigned(column, 64 - slot_bits)
    word = F.shiftright(slot, 6).cast("int").alias("word")
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - slot_bits}) & 63 as int))")
    filled = members.select(word, bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))
    words = np.zeros(1 << (slot_bits - 6), np.uint64)
    fetched = filled.toArrow()
    words[fetched["word"].to_numpy()] = fetched["bits"].to_numpy().view(np.uint64)
    return HashFilter(members.sparkSession.sparkContext.broadcast(words), slot_bits)
