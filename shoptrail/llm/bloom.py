"""A size-limited Bloom filter, built with Spark and probed with NumPy arrays on executors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 256
MAX_BITS = 1 << 28
_SHIFTS = (0, 18, 36)


class BloomFilter:
    """Bloom filter over a single-column DataFrame of 64-bit hashes, using at most 32 MB.

    There are no false negatives. The false positive rate rises beyond a million keys, so use it
    only as a prefilter for a subsequent join.
    """

    def __init__(self, hashes_df: DataFrame):
        n_bits = min(
            MAX_BITS, 1 << (BITS_PER_KEY * max(hashes_df.count(), 1)).bit_length()
        )
        self.mask = n_bits - 1
        probes = (
            F.shiftright(hashes_df[0], shift).bitwiseAND(self.mask) for shift in _SHIFTS
        )
        bit_positions_df = hashes_df.select(F.explode(F.array(*probes)).alias("slot"))
        grouped_by_word = bit_positions_df.groupBy(
            F.shiftright("slot", 6).alias("cell")
        )
        nonzero_words = grouped_by_word.agg(
            F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS bits")
        ).toArrow()
        self.cells = np.zeros(n_bits // 64, np.int64)
        self.cells[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        indices = np.flatnonzero(self._is_set(hashes))
        for shift in _SHIFTS[1:]:
            indices = indices[self._is_set(hashes[indices] >> shift)]
        return indices

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        return (self.cells.take((hashes & self.mask) >> 6) >> (hashes & 63) & 1).astype(
            bool
        )
