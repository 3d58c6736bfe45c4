"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and queried with NumPy."""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr

MAX_CELLS = 1 << 22
CELLS_PER_KEY = 4

# A key's low bits select one 64-bit cell. The six-bit fields at these offsets select the bits to set in that cell.
BIT_FIELDS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyBloomFilter:
    """Bloom filter with no false negatives. Its false positive rate rises once it reaches the 32 MB size limit."""

    cells: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame, n_keys: int) -> KeyBloomFilter:
        """Build a filter from the ``key`` column, sized for ``n_keys``."""
        n_cells = min(MAX_CELLS, 1 << (n_keys * CELLS_PER_KEY).bit_length())
        bit_masks = (
            expr(f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))")
            for shift in BIT_FIELDS
        )
        by_cell = keys.groupBy(col("key").bitwiseAND(n_cells - 1).alias("cell"))
        populated_cells = by_cell.agg(
            bit_or(functools.reduce(Column.bitwiseOR, bit_masks)).alias("bits")
        ).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells.view(np.uint64))

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the ``keys`` that may be in the filter."""
        cells = self.cells.take(keys.view(np.int64) & (len(self.cells) - 1))
        indices = np.arange(len(keys))
        for shift in BIT_FIELDS:
            is_set = (cells >> (keys >> shift & 63) & 1).astype(bool)
            indices = indices[is_set]
            cells = cells[is_set]
            keys = keys[is_set]
        return indices
