"""A size-bounded bitset filter that drops most unmatched hashes before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FILTER_BITS = 1 << 27

_BITS_PER_HASH = 1024


@dataclass(frozen=True)
class Screen:
    """Single-hash Bloom filter. It has no false negatives, and its false positive rate grows as it fills."""

    cells: np.ndarray

    @classmethod
    def of(
        cls,
        hashes: DataFrame,
        max_bits: int = MAX_FILTER_BITS,
        bits_per_hash: int = _BITS_PER_HASH,
    ) -> "Screen":
        """Build a filter from a materialized, single-column DataFrame of hashes."""
        hashes = hashes.toDF("hash")
        cells = np.zeros(
            max(min(hashes.count() * bits_per_hash, max_bits) // 64, 1), np.int64
        )
        cell_index = F.shiftrightunsigned("hash", 6) % len(cells)
        bit_mask = F.expr("shiftleft(1L, CAST(hash & 63 AS INT))")
        indices, values = (
            hashes.groupBy(cell_index).agg(F.bit_or(bit_mask)).toArrow().columns
        )
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(cells.view(np.uint64))

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the unsigned hashes that might be in the filter."""
        return self.cells[(hashes >> 6) % len(self.cells)] >> (hashes & 63) & 1 == 1
