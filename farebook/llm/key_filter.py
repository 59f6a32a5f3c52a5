"""A size-bounded Bloom filter for dropping non-matching rows before a join's shuffle."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 1 << 29

_SHIFTS = (0, 8, 16, 24)


class BloomFilter:
    """A Bloom filter over a ``key`` column of 64-bit hashes, sized by ``bits`` and capped at 64 MB.

    There are no false negatives. The false positive rate rises as the filter fills up.
    """

    def __init__(self, keys: DataFrame, bits: int):
        bits = min(MOST_BITS, 1 << max(bits, 32).bit_length())
        self._mask = bits - 1
        bit_positions = (
            F.shiftright("key", shift).bitwiseAND(self._mask) for shift in _SHIFTS
        )
        words = (
            keys.select(F.explode(F.array(*bit_positions)).alias("place"))
            .groupBy(F.shiftright("place", 6).cast("int").alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(bits // 64, "<i8")
        bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._bytes = bitset.view(np.uint8)

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the signed ``keys`` that may be in the filter."""
        indices = np.flatnonzero(self._is_set(keys))
        for shift in _SHIFTS[1:]:
            indices = indices[self._is_set(keys[indices] >> shift)]
        return indices

    def _is_set(self, keys: np.ndarray) -> np.ndarray:
        byte_values = self._bytes.take((keys & self._mask) >> 3)
        return ((byte_values >> (keys.astype(np.uint8) & 7)) & 1).view(bool)
