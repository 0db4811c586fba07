"""Approximate Manhattan distances between many queries and a few points using a lookup table.

Each query coordinate is quantized to a small number of levels. The absolute differences between every level and
every point are precomputed as 16-bit fixed-point values, so a query only needs to sum one table row per dimension.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_QUANTIZATION_LEVELS = 128
_MIN_QUERIES = 4 * _QUANTIZATION_LEVELS
_MAX_TABLE_ENTRIES = 1 << 23
# Maximum median quantization error, as a fraction of the points' mean distance from their centre.
_ERROR_TOLERANCE = 1 / 16


@dataclass(frozen=True)
class DistanceLookupTable:
    """Per-dimension quantized query coordinates (``levels``) and level-to-point distances (``gaps``).

    ``error`` is an upper bound on the absolute error of each query's costs.
    """

    levels: np.ndarray
    gaps: np.ndarray
    unit: float
    error: np.ndarray

    @classmethod
    def of(cls, queries: np.ndarray, columns: np.ndarray) -> Self | None:
        """Build a table for the centred points in ``columns``; return None if not worthwhile, too large or too coarse."""
        if (
            len(queries) < _MIN_QUERIES
            or not 0 < columns.size * _QUANTIZATION_LEVELS <= _MAX_TABLE_ENTRIES
        ):
            return None
        low = np.minimum(queries.min(axis=0), columns.min(axis=1))
        spans = np.maximum(queries.max(axis=0), columns.max(axis=1)) - low
        # Choose the unit so that every coordinate fits in int16 and every summed distance in uint16.
        unit = max(spans.sum(), 2 * spans.max()) / max(
            1, np.iinfo(np.uint16).max - len(columns)
        )
        if not np.finfo(np.float32).tiny < unit < np.inf:
            return None
        steps = np.maximum(spans / unit / (_QUANTIZATION_LEVELS - 1), 1)
        levels = np.minimum(
            np.rint((queries - low) / (unit * steps)), spans / unit // steps
        )
        error = (
            np.abs(low + unit * np.rint(levels * steps) - queries).sum(axis=1)
            + unit * len(columns) / 2
        )
        if np.median(error) > _ERROR_TOLERANCE * np.abs(columns).sum(axis=0).mean():
            return None
        level_values = np.rint(steps[:, None] * np.arange(_QUANTIZATION_LEVELS)).astype(
            np.int16
        )
        diffs = (
            level_values[:, :, None]
            - np.rint((columns - low[:, None]) / unit).astype(np.int16)[:, None]
        )
        return cls(
            np.ascontiguousarray(levels.T, np.intp),
            np.abs(diffs, out=diffs).view(np.uint16),
            unit,
            error,
        )

    def costs(self, rows: slice, dtype: type) -> np.ndarray:
        """Return the approximate costs from the queries in ``rows`` to all points."""
        levels = self.levels[:, rows]
        sums, buffer = np.zeros((2, levels.shape[1], self.gaps.shape[2]), np.uint16)
        for dim_levels, dim_table in zip(levels, self.gaps):
            sums += dim_table.take(dim_levels, axis=0, out=buffer, mode="clip")
        return sums * dtype(self.unit)
