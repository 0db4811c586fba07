"""Nearest-neighbour search within one tile of training points.

Costs are first approximated in single precision, with an error bound. Exact distances are computed only for
the candidates that cannot be pruned, and only the nearest of those are expanded into their training rows.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from fitloom.operators.neighbours.gaps import DistanceLookupTable
from fitloom.operators.neighbours.metric import DECIMALS, Metric, Points
from fitloom.plans.batches import to_ragged

# Cells per cost matrix, sized to fit in the CPU cache.
_CHUNK_CELLS = 1 << 17
_MATMUL_THRESHOLD = 8
_MAX_FLOAT32_COST = 1e4
_GROUPS_PER_NEIGHBOUR = 16
_MIN_GROUPS = 256


class Pairs(NamedTuple):
    """Parallel arrays of query indices, point or row indices within a tile, and the distance of each pair."""

    query: np.ndarray
    other: np.ndarray
    distance: np.ndarray

    def take(self, indices: np.ndarray) -> Self:
        return Pairs(*(values[indices] for values in self))


def chunks(count: int, width: int) -> Iterator[slice]:
    """Split ``count`` rows into cache-sized slices for a matrix with ``width`` columns."""
    step = max(8, _CHUNK_CELLS // width)
    return (slice(start, start + step) for start in range(0, count, step))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence. Values must be sorted and non-negative."""
    return np.maximum.accumulate(
        np.arange(len(values)) * (np.diff(values, prepend=-1) != 0)
    )


def argsort_by_distance(
    query_indices: np.ndarray, distances: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order by query and rounded distance, and the start index of each sorted entry's tie group."""
    rounded = np.rint(distances * 10.0**DECIMALS)
    span = rounded.max(initial=0) + 1
    # An integer key sorts much faster than the complex fallback, which orders by real and then imaginary part.
    fits_int_key = span * (query_indices.max(initial=0) + 1) < 2**53
    keys = (
        (query_indices * span + rounded).astype(np.int64)
        if fits_int_key
        else query_indices + 1j * rounded
    )
    order = np.argsort(keys, kind="stable")
    return order, run_starts(keys[order])


def top_k_indices(
    query_indices: np.ndarray, distances: np.ndarray, ids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top k entries by distance, then id. ``query_indices`` must be ascending."""
    order, tie_starts = argsort_by_distance(query_indices, distances)
    tied_indices = np.flatnonzero(np.bincount(tie_starts)[tie_starts] > 1)
    ids = ids[order[tied_indices]]
    tie_starts = tie_starts[tied_indices]
    min_id = int(ids.min(initial=0))
    span = int(ids.max(initial=0)) - min_id + 1
    fits_int_key = span * len(order) < 2**63
    id_order = (
        np.argsort(tie_starts * span + (ids - min_id), kind="stable")
        if fits_int_key
        else np.lexsort((ids, tie_starts))
    )
    order[tied_indices] = order[tied_indices[id_order]]
    return order[np.arange(len(query_indices)) - run_starts(query_indices) < k]


class Tile:
    """Distinct training points with the ``ids`` of their rows, laid out for scanning under one metric.

    ``compared`` counts the query-point pairs compared so far.
    """

    def __init__(self, points: pa.Table, metric: Metric):
        self._points = metric.view(Points.of(points))
        self._metric = metric
        self.compared = 0
        self._ids, self._rows = to_ragged(points["ids"])
        self._first_row = np.cumsum(self._rows) - self._rows

        self._centre = self._points.numbers.mean(axis=0)
        centred = self._points.numbers - self._centre
        self._sizes = metric.term(centred.copy()).sum(axis=1)
        self._largest = self._sizes.max()
        self._columns = {
            dtype: np.ascontiguousarray(centred.T, dtype)
            for dtype in {self._precision(0.0), np.float64}
        }
        self._highest_code = int(self._points.codes.max(initial=0))
        self._codes = np.ascontiguousarray(
            self._points.codes.T, np.min_scalar_type(-self._highest_code - 2)
        )

    def nearest(self, queries: Points, k: int, radius: np.ndarray) -> Pairs:
        """Return up to k nearest rows per query, nearest first, pruning those well beyond its ``radius``."""
        results = []
        pending = []
        num_pending = 0
        width = self._points.count
        num_features = len(self._centre) + len(self._codes)
        for chunk, costs, error in self._costs_by_chunk(queries):
            pending.append(
                self._shortlist(costs, error, k, radius[chunk]) + chunk.start * width
            )
            num_pending, self.compared = (
                num_pending + len(pending[-1]),
                self.compared + costs.size,
            )
            # A chunk usually has very few candidates, so batch the exact distance computation across chunks.
            if (
                num_pending * (num_features + 1) >= _CHUNK_CELLS
                or chunk.stop >= queries.count
            ):
                query_indices, point_indices = np.divmod(np.concatenate(pending), width)
                distances = self._metric.distances(
                    queries.take(query_indices), self._points.take(point_indices)
                )
                results.append(
                    self._nearest_rows(
                        Pairs(query_indices, point_indices, distances), k
                    )
                )
                pending, num_pending = [], 0
        return Pairs(*map(np.concatenate, zip(*results)))

    def close(self, queries: Points, k: int) -> Pairs:
        """Return up to k nearest points per query by approximate cost, with their exact distances."""
        nearest_indices = np.empty((queries.count, min(k, self._points.count)), int)
        for chunk, costs, _ in self._costs_by_chunk(queries):
            for indices in nearest_indices[chunk].T:
                indices[:] = costs.argmin(axis=1)
                costs[np.arange(len(costs)), indices] = np.inf
        distances = np.column_stack(
            [
                self._metric.distances(queries, self._points.take(indices))
                for indices in nearest_indices.T
            ]
        )
        return Pairs(
            np.arange(queries.count).repeat(nearest_indices.shape[1]),
            nearest_indices.ravel(),
            distances.ravel(),
        )

    def radius(self, queries: Points, k: int) -> np.ndarray:
        """Return a cost bound covering each query's k nearest rows and ties, or infinity if the tile has fewer rows."""
        unbounded = np.full(queries.count, np.inf)
        if len(self._ids) < k:
            return unbounded
        return self._metric.loosen(
            self.nearest(queries, k, unbounded).distance[k - 1 :: k]
            ** self._metric.power
        )

    def _precision(self, query_norm: float) -> type:
        return (
            np.float32 if query_norm + self._largest < _MAX_FLOAT32_COST else np.float64
        )

    def _costs_by_chunk(
        self, queries: Points
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each query chunk's slice, approximate query-to-point cost matrix and per-query error bounds."""
        centred = queries.numbers - self._centre
        norms = self._metric.term(centred.copy()).sum(axis=1)
        dtype = self._precision(norms.max())
        error = (
            (len(self._centre) + 8)
            * float(np.finfo(dtype).eps)
            * 2
            * (norms + self._largest + len(self._codes))
        )
        lookup_table = (
            DistanceLookupTable.of(centred, self._columns[np.float64])
            if self._metric.power == 1
            else None
        )
        if lookup_table:
            error += lookup_table.error
        codes = np.minimum(queries.codes, self._highest_code + 1).astype(
            self._codes.dtype
        )
        unseen_counts = queries.unseen
        for chunk in chunks(queries.count, self._points.count):
            costs = (
                lookup_table.costs(chunk, dtype)
                if lookup_table
                else self._number_costs(centred[chunk], norms[chunk], dtype)
            )
            if len(self._codes):
                costs += self._category_costs(codes[chunk], unseen_counts[chunk])
            yield chunk, costs, error[chunk]

    def _category_costs(
        self, codes: np.ndarray, unseen_counts: np.ndarray
    ) -> np.ndarray:
        mismatches = np.zeros(
            (len(codes), self._points.count), np.min_scalar_type(2 * len(self._codes))
        )
        for query_codes, point_codes in zip(codes.T, self._codes):
            mismatches += (query_codes[:, None] != point_codes).view(np.uint8)
        return mismatches + mismatches - unseen_counts.astype(mismatches.dtype)[:, None]

    def _number_costs(
        self, centred: np.ndarray, norms: np.ndarray, dtype: type
    ) -> np.ndarray:
        centred = centred.astype(dtype)
        columns = self._columns[dtype]
        if self._metric.power == 2 and len(columns) >= _MATMUL_THRESHOLD:
            costs = (-2 * centred) @ columns
            costs += norms.astype(dtype)[:, None]
            costs += self._sizes.astype(dtype)
            return costs
        costs = np.zeros((len(centred), self._points.count), dtype)
        diffs = np.empty_like(costs)
        for query_values, point_values in zip(centred.T, columns):
            costs += self._metric.term(
                np.subtract(query_values[:, None], point_values, out=diffs)
            )
        return costs

    def _shortlist(
        self, costs: np.ndarray, error: np.ndarray, k: int, radius: np.ndarray
    ) -> np.ndarray:
        """Return flat indices into ``costs`` for the points that may be among a query's k nearest."""

        def is_within(limit: np.ndarray) -> np.ndarray:
            return costs <= (limit + error).astype(costs.dtype)[:, None]

        is_candidate = is_within(radius)
        width = self._points.count
        if np.count_nonzero(is_candidate) > k * len(costs):
            # The k-th smallest of the minima of disjoint groups bounds the k-th cost, and is much cheaper to select.
            num_groups = min(width, max(_MIN_GROUPS, _GROUPS_PER_NEIGHBOUR * k))
            minima = (
                costs[:, : width - width % num_groups]
                .reshape(len(costs), -1, num_groups)
                .min(axis=1)
            )
            is_candidate &= is_within(
                self._metric.loosen(
                    np.partition(minima, k - 1, axis=1)[:, k - 1] + error
                )
            )
        return np.flatnonzero(is_candidate)

    def _nearest_rows(self, candidates: Pairs, k: int) -> Pairs:
        """Expand candidates with fewer than k strictly closer rows into their rows, and keep the top k per query."""
        order, tie_starts = argsort_by_distance(candidates.query, candidates.distance)
        row_counts = self._rows[candidates.other[order]]
        offsets = np.cumsum(row_counts) - row_counts
        row_counts = row_counts * (
            offsets[tie_starts] - offsets[run_starts(candidates.query)] < k
        )
        repeated_indices = np.repeat(np.arange(len(order)), row_counts)
        rows = candidates.take(order[repeated_indices])
        rows = rows._replace(
            other=self._first_row[rows.other]
            + np.arange(len(repeated_indices))
            - run_starts(repeated_indices)
        )
        return rows.take(
            top_k_indices(rows.query, rows.distance, self._ids[rows.other], k)
        )
