"""An index for points with categorical and few numeric features, which prunes points outside the search radius.

A *cohort* is the set of points in a tile that share all categorical values, so those are compared only once. Each
cohort is sorted by its first numeric feature, so the distance budget left after categorical mismatches selects a
contiguous range of points. The search radius starts small and expands until it covers k rows or reaches the query's
maximum radius. Estimates of the search radius affect only performance, not results.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fitloom.operators.neighbours.metric import Metric, Points
from fitloom.operators.neighbours.mismatches import MismatchCounts
from fitloom.operators.neighbours.tiles import Pairs, argsort_by_distance, run_starts
from fitloom.plans.batches import to_ragged

# With more numeric features than this, filtering on the first one prunes too few points.
MAX_COHORT_NUMERIC_FEATURES = 3

# The number of (query, cohort) pairs and of (query, point) pairs held in memory per chunk.
_COHORTS_AT_ONCE = 1 << 21
_POINTS_AT_ONCE = 1 << 16
_MAX_QUERIES = 2048
# Up to this cohort size, a linear scan is cheaper than a binary search.
_SMALL_COHORT_SIZE = 8
# A radius with at most this many candidate points per neighbour is searched in one pass, without expansion.
_TIGHT_POINTS = 8
_MISMATCH_COST = 2


class _CandidateRanges(NamedTuple):
    """Contiguous ranges of candidate points, each with its ``query`` index and categorical mismatch ``cost``."""

    query: np.ndarray
    start: np.ndarray
    length: np.ndarray
    cost: np.ndarray


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one flat array of indices."""
    return (starts + lengths - lengths.cumsum()).repeat(lengths) + np.arange(
        lengths.sum()
    )


def _sort_keys(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode non-negative integer columns as one sort key per row, preserving lexicographic order."""
    keys = np.zeros(1, np.int64)
    for column in columns:
        radix = int(column.max()) + 1
        if (int(keys.max()) + 1) * radix >= 2**63:
            keys = np.unique_inverse(keys).inverse_indices
        keys = keys * radix + column
    return keys


class CohortTile:
    """An index with the same search interface as `Tile`. Points identical under the metric are deduplicated."""

    def __init__(self, points: pa.Table, metric: Metric):
        (coords, codes), (ids, row_counts) = metric.view(Points.of(points)), to_ragged(
            points["ids"]
        )
        self._metric, self.compared = metric, 0
        levels, ranks = zip(
            *(
                np.unique(column, return_inverse=True)
                for column in self._columns_of(coords)
            )
        )
        _, unique_idx, inverse = np.unique(
            _sort_keys([*(codes.T + 1), *ranks]), return_index=True, return_inverse=True
        )
        self._numbers = self._columns_of(coords[unique_idx])
        codes = codes[unique_idx]
        self._spread = (
            metric.term(self._numbers - self._numbers.mean(axis=1)[:, None])
            .sum(axis=0)
            .mean()
            or 1.0
        )

        # Store each point's rows as their ranks in id order.
        self._by_id = np.argsort(ids, kind="stable")
        row_to_point = inverse.repeat(row_counts)
        self._ranks = np.sort(
            row_to_point[self._by_id] * len(ids) + np.arange(len(ids))
        ) % len(ids)
        self._rows = np.bincount(row_to_point)
        self._first_row = self._rows.cumsum() - self._rows

        is_cohort_start = np.append(True, (codes[1:] != codes[:-1]).any(axis=1))
        self._starts = np.flatnonzero(is_cohort_start)
        self._sizes = np.diff(self._starts, append=len(unique_idx))
        self._cohort_rows = np.add.reduceat(self._rows, self._starts)
        self._levels = levels[0]
        self._keys = (is_cohort_start.cumsum() - 1) * len(levels[0]) + ranks[0][
            unique_idx
        ]
        self._highest_code = int(codes.max(initial=0))
        self._codes = np.ascontiguousarray(
            codes[is_cohort_start].T, np.min_scalar_type(-self._highest_code - 2)
        )

    def nearest(self, queries: Points, k: int, radius: np.ndarray) -> Pairs:
        results = [
            self._first_rows(points, tie_ids, k)
            for points, tie_ids in self._nearest_points(queries, k, radius)
        ]
        pairs = Pairs(*map(np.concatenate, zip(*results)))
        return pairs.take(np.argsort(pairs.query, kind="stable"))

    def radius(self, queries: Points, k: int) -> np.ndarray:
        unbounded = np.full(queries.count, np.inf)
        max_distance = np.zeros(queries.count)
        if len(self._ranks) < k:
            return unbounded
        for points, _ in self._nearest_points(queries, k, unbounded):
            np.maximum.at(max_distance, points.query, points.distance)
        return self._metric.loosen(max_distance**self._metric.power)

    @staticmethod
    def _columns_of(coords: np.ndarray) -> np.ndarray:
        """Transpose to one row per numeric feature, or return a single row of zeros if there are none."""
        return (
            np.ascontiguousarray(coords.T, float)
            if coords.shape[1]
            else np.zeros((1, len(coords)))
        )

    def _nearest_points(
        self, queries: Points, k: int, radius: np.ndarray
    ) -> Iterator[tuple[Pairs, np.ndarray]]:
        """Yield, per chunk of queries, the points with fewer than k strictly closer rows, and their tie group ids."""
        chunk_size = int(
            np.clip(_COHORTS_AT_ONCE // len(self._starts), 1, _MAX_QUERIES)
        )
        for start in range(0, queries.count, chunk_size):
            chunk = slice(start, start + chunk_size)
            for pairs in self._widen(queries.part(chunk), k, radius[chunk]):
                order, tie_ids = argsort_by_distance(pairs.query, pairs.distance)
                row_counts = self._rows[pairs.other[order]]
                row_offsets = row_counts.cumsum() - row_counts
                in_top_k = (
                    row_offsets[tie_ids] - row_offsets[run_starts(pairs.query)] < k
                )
                top_k = pairs.take(order[in_top_k])
                yield top_k._replace(query=top_k.query + start), tie_ids[in_top_k]

    def _first_rows(self, points: Pairs, tie_ids: np.ndarray, k: int) -> Pairs:
        """Expand the points to their rows and keep the first k per query, breaking ties by id."""
        counts = np.minimum(self._rows[points.other], k)
        pair_idx = np.arange(len(counts)).repeat(counts)
        ranks = self._ranks[_places(self._first_row[points.other], counts)]
        order = np.argsort(tie_ids[pair_idx] * len(self._ranks) + ranks, kind="stable")
        rows_per_query = np.bincount(points.query, counts).astype(int)
        order = order[
            _places(
                rows_per_query.cumsum() - rows_per_query, np.minimum(rows_per_query, k)
            )
        ]
        return points.take(pair_idx[order])._replace(other=self._by_id[ranks[order]])

    def _widen(self, queries: Points, k: int, radius: np.ndarray) -> Iterator[Pairs]:
        """Expand each search until it covers k rows or reaches ``radius``, yielding the covered points in chunks."""
        coords = self._columns_of(queries.numbers)
        power = self._metric.power
        unseen = queries.unseen
        mismatches = MismatchCounts(
            np.minimum(queries.codes, self._highest_code + 1).T, self._codes
        )
        max_cost = self._metric.loosen(radius)
        is_bounded = radius < np.inf
        ranges = self._runs(
            np.flatnonzero(is_bounded), mismatches, unseen, coords[0], max_cost
        )
        is_tight = is_bounded & (
            np.bincount(ranges.query, ranges.length, queries.count) <= _TIGHT_POINTS * k
        )
        for query, point, costs in self._within(
            _CandidateRanges(*(field[is_tight[ranges.query]] for field in ranges)),
            coords,
            max_cost,
        ):
            yield Pairs(query, point, costs if power == 1 else np.sqrt(costs))

        pending = np.flatnonzero(~is_tight)
        mismatch_limit, row_counts = self._fewest_mismatches(
            pending, mismatches, k, (radius + unseen) / _MISMATCH_COST
        )
        slack = np.where(
            row_counts < k,
            np.inf,
            self._spread * (k / np.maximum(row_counts, k)) ** (power / len(coords)),
        )
        while len(pending):
            base_cost = _MISMATCH_COST * mismatch_limit - unseen
            search_radius = np.where(
                base_cost + 2**power * slack < radius, base_cost + slack, radius
            )
            max_cost = self._metric.loosen(search_radius)
            n_found = np.zeros(queries.count)
            ranges = self._runs(pending, mismatches, unseen, coords[0], max_cost)
            for query, point, costs in self._within(ranges, coords, max_cost):
                n_found += np.bincount(
                    query,
                    self._rows[point] * (costs <= search_radius[query]),
                    queries.count,
                )
                is_done = ((n_found >= k) | ~(search_radius < radius))[query]
                yield Pairs(
                    query[is_done],
                    point[is_done],
                    costs[is_done] if power == 1 else np.sqrt(costs[is_done]),
                )
            pending = pending[((n_found < k) & (search_radius < radius))[pending]]
            slack[pending] *= (
                np.minimum((2 * k / (n_found[pending] + 1)) ** (1 / len(coords)), 2.5)
                ** power
            )
            # Allowing another mismatch adds many candidates, so reset the numeric slack to a small value.
            to_relax = pending[
                (slack[pending] > _MISMATCH_COST)
                & (mismatch_limit[pending] < len(self._codes))
            ]
            mismatch_limit[to_relax], slack[to_relax] = (
                mismatch_limit[to_relax] + 1,
                self._spread / 8**power,
            )

    def _fewest_mismatches(
        self,
        pending: np.ndarray,
        mismatches: MismatchCounts,
        k: int,
        max_mismatches: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's lowest mismatch limit covering k rows, up to ``max_mismatches``, and its row count."""
        mismatch_limit, row_counts = np.zeros((2, len(max_mismatches)))
        for n_mismatches in range(len(self._codes) + 1):
            if not len(pending):
                break
            query, cohort = mismatches.up_to(pending, n_mismatches)
            row_counts[pending] = np.bincount(
                query, self._cohort_rows[cohort], len(row_counts)
            )[pending]
            mismatch_limit[pending] = n_mismatches
            pending = pending[
                (row_counts[pending] < k)
                & (n_mismatches + 1 <= max_mismatches[pending])
            ]
        return mismatch_limit, row_counts

    def _runs(
        self,
        queries: np.ndarray,
        mismatches: MismatchCounts,
        unseen: np.ndarray,
        first_coord: np.ndarray,
        max_cost: np.ndarray,
    ) -> _CandidateRanges:
        """Find each query's candidate ranges within ``max_cost``, using the categories and first numeric feature."""
        max_mismatches = np.fmin(
            (max_cost + unseen)[queries] / _MISMATCH_COST, len(self._codes)
        ).astype(int)
        query, cohort = mismatches.up_to(queries, max_mismatches)
        start = self._starts[cohort]
        length = self._sizes[cohort]
        mismatch_cost = (
            float(_MISMATCH_COST) * mismatches.of(query, cohort) - unseen[query]
        )
        large_idx = np.flatnonzero(length > _SMALL_COHORT_SIZE)
        centre = first_coord[query[large_idx]]
        offset = cohort[large_idx] * len(self._levels)
        half_width = np.maximum(
            max_cost[query[large_idx]] - mismatch_cost[large_idx], 0
        ) ** (1 / self._metric.power)
        start[large_idx] = self._keys.searchsorted(
            offset + self._levels.searchsorted(centre - half_width)
        )
        ends = self._keys.searchsorted(
            offset + self._levels.searchsorted(centre + half_width, "right")
        )
        length[large_idx] = np.maximum(ends - start[large_idx], 0)
        return _CandidateRanges(query, start, length, mismatch_cost)

    def _within(
        self, ranges: _CandidateRanges, coords: np.ndarray, max_cost: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (query, point, cost) arrays for pairs within ``max_cost``, never splitting a query across chunks."""
        chunk_ids = (ranges.length.cumsum() - ranges.length)[
            run_starts(ranges.query)
        ] // _POINTS_AT_ONCE
        for chunk_start, chunk_end in pairwise(
            [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(chunk_ids)]
        ):
            query, start, length, mismatch_cost = (
                field[chunk_start:chunk_end] for field in ranges
            )
            point, costs = _places(start, length), 0
            for query_values, point_values in zip(coords, self._numbers):
                costs += self._metric.term(
                    query_values[query].repeat(length) - point_values[point]
                )
            costs += mismatch_cost.repeat(length)
            self.compared += len(point)
            match_idx = np.flatnonzero(costs <= max_cost[query].repeat(length))
            yield query.repeat(length)[match_idx], point[match_idx], costs[match_idx]
