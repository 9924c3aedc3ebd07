"""A Bloom filter over word hashes, built with Spark and queried with NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

HASHES_PER_CELL = 2
# The lowest four 6-bit fields of a hash select its bits within a cell. The remaining high bits select the cell.
BIT_SHIFTS, CELL_SHIFT = (0, 6, 12, 18), 24


@dataclass(frozen=True)
class BloomFilter:
    """Blocked Bloom filter with no false negatives and about 0.1% false positives, more once the size limit is hit."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str, max_bytes: int) -> BloomFilter:
        n_cells = max(min(df.count() // HASHES_PER_CELL, max_bytes // 8), 1)
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in BIT_SHIFTS
        )
        by_cell = df.groupBy(
            expr(f"pmod(shiftright({column}, {CELL_SHIFT}), {n_cells})")
        )
        cell_indices, masks = by_cell.agg(expr(f"bit_or({mask})")).toArrow().columns
        cells = np.zeros(n_cells, np.int64)
        cells[cell_indices.to_numpy()] = masks.to_numpy()
        return cls(cells)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        cells = self.cells[(hashes >> CELL_SHIFT) % len(self.cells)]
        return np.all(
            [cells >> (hashes >> shift & 63) & 1 for shift in BIT_SHIFTS], axis=0
        )
