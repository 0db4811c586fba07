"""An index that partitions a tile's dense vectors into small balls, so a query scans only those within its radius."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fitloom.operators.neighbours.cohorts import MAX_COHORT_NUMERIC_FEATURES, CohortTile
from fitloom.operators.neighbours.metric import Metric, Points
from fitloom.operators.neighbours.regions import RegionStats
from fitloom.operators.neighbours.tiles import Pairs, Tile, chunks, top_k_indices
from fitloom.plans.batches import to_matrix, to_ragged, to_vector

MAX_BALL_POINTS = 384

# A query tightens its search radius after scanning this many of its closest balls.
_RADIUS_UPDATE_STEPS = (1, 6)
# Queries are chunked to keep the number of candidate pairs and of query-to-ball bounds within these limits.
_PAIRS_AT_ONCE, _BOUNDS_AT_ONCE = 1 << 17, 1 << 21
_BALLS_PER_CLUSTER = 8
_KMEANS_ITERATIONS = 3
_MIN_CENTROID_SPLIT_GAIN = 1.2


def assign_balls(tile: pa.Table, max_points: int) -> pa.Table:
    """Add a ``ball`` column by repeatedly bisecting the tile until no ball has more than ``max_points`` points."""
    coords = to_matrix(tile["numbers"])
    ball_ids = np.zeros(len(tile), np.int32)
    stack = [np.arange(len(tile))]
    next_id = 0
    while stack:
        rows = stack.pop()
        if len(rows) > max_points and 0 < (
            split_mask := _bisect_points(coords[rows])
        ).sum() < len(rows):
            stack += [rows[split_mask], rows[~split_mask]]
        else:
            ball_ids[rows], next_id = next_id, next_id + 1
    return tile.append_column("ball", pa.array(ball_ids))


def _bisect_points(coords: np.ndarray) -> np.ndarray:
    """Split on the highest-variance axis, which keeps bounding boxes disjoint, unless 2-means splits much better."""
    centred = coords - coords.mean(axis=0)
    axis_split = kmeans_split = centred[:, centred.var(axis=0).argmax()] > 0

    def compute_centroids(split_mask: np.ndarray) -> list[np.ndarray]:
        return [
            mask @ centred / max(1, mask.sum()) for mask in (split_mask, ~split_mask)
        ]

    for _ in range(_KMEANS_ITERATIONS):
        left, right = compute_centroids(kmeans_split)
        kmeans_split = centred @ (left - right) > (left @ left - right @ right) / 2
    gains = [
        mask.var() * np.square(np.subtract(*compute_centroids(mask))).sum()
        for mask in (axis_split, kmeans_split)
    ]
    return (
        kmeans_split if gains[1] > _MIN_CENTROID_SPLIT_GAIN * gains[0] else axis_split
    )


class BallTile:
    """An index with the same search interface as `Tile`, for points sorted by ``ball``.

    Consecutive balls are close together, so they are grouped into *clusters* that let a query prune most in bulk.
    """

    def __init__(self, points: pa.Table, metric: Metric):
        offsets = np.flatnonzero(
            np.diff(to_vector(points["ball"]), prepend=-1, append=-1)
        )
        coords = Points.of(points).numbers
        cluster_starts = np.arange(0, len(offsets) - 1, _BALLS_PER_CLUSTER)
        self._metric = metric
        self._balls = RegionStats.of_runs(coords, offsets)
        self._clusters = RegionStats.of_runs(
            coords, np.append(offsets[cluster_starts], offsets[-1])
        )
        self._tiles = [
            Tile(points[start:end], metric) for start, end in pairwise(offsets)
        ]
        self._ids, row_counts = to_ragged(points["ids"])
        self._first_rows = (np.cumsum(row_counts) - row_counts)[offsets[:-1]]

    @property
    def compared(self) -> int:
        return sum(tile.compared for tile in self._tiles)

    def nearest(self, queries: Points, k: int, radius: np.ndarray) -> Pairs:
        return self._search(
            queries, k, radius, (*_RADIUS_UPDATE_STEPS, self._balls.count)
        )[0]

    def radius(self, queries: Points, k: int) -> np.ndarray:
        return self._search(
            queries, k, np.full(queries.count, np.inf), _RADIUS_UPDATE_STEPS
        )[1]

    def _search(
        self, queries: Points, k: int, radius: np.ndarray, update_steps: Sequence[int]
    ) -> tuple[Pairs, np.ndarray]:
        chunk_size = max(
            1, min(_PAIRS_AT_ONCE // k, _BOUNDS_AT_ONCE // self._balls.count)
        )
        results = []
        radii = []
        for start in range(0, queries.count, chunk_size):
            chunk = slice(start, start + chunk_size)
            top_k, new_radius = self._open(
                queries.part(chunk), k, radius[chunk], update_steps
            )
            results.append(top_k._replace(query=top_k.query + start))
            radii.append(new_radius)
        return Pairs(*map(np.concatenate, zip(*results))), np.concatenate(radii)

    def _open(
        self, queries: Points, k: int, radius: np.ndarray, update_steps: Sequence[int]
    ) -> tuple[Pairs, np.ndarray]:
        """Scan each query's balls nearest first, tightening its radius at ``update_steps`` or when the buffer fills."""
        lower_bounds = self._floors(queries, radius)
        ranks = np.zeros((self._balls.count, queries.count), np.int32)
        # A query with few balls within its radius skips ranking and scans them all in one pass.
        to_rank = np.flatnonzero(
            (lower_bounds <= radius).sum(axis=0) > _RADIUS_UPDATE_STEPS[-1]
        )
        ranks[:, to_rank] = (
            self._balls.remoteness(queries.take(to_rank), self._metric)
            .argsort(axis=1)
            .argsort(axis=1)
            .T
        )
        top_k = Pairs(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        for start, end in pairwise((0, *update_steps)):
            scan_mask = (start <= ranks) & (ranks < end) & (lower_bounds <= radius)
            buffer = []
            n_buffered = 0
            for ball in np.flatnonzero(scan_mask.any(axis=1)):
                query_idx = np.flatnonzero(scan_mask[ball])
                pairs = self._tiles[ball].nearest(
                    queries.take(query_idx), k, radius[query_idx]
                )
                buffer.append(
                    Pairs(
                        query_idx[pairs.query],
                        pairs.other + self._first_rows[ball],
                        pairs.distance,
                    )
                )
                if (n_buffered := n_buffered + len(pairs.query)) > _PAIRS_AT_ONCE:
                    (top_k, radius), buffer, n_buffered = (
                        self._narrow([top_k, *buffer], k, radius),
                        [],
                        0,
                    )
            top_k, radius = self._narrow([top_k, *buffer], k, radius)
        return top_k, radius

    def _floors(self, queries: Points, radius: np.ndarray) -> np.ndarray:
        """Return, for each ball and query, a lower bound on the cost to any point in the ball."""
        query_chunks = map(queries.part, chunks(queries.count, self._clusters.count))
        cluster_bounds = np.concatenate(
            [self._clusters.lower_bounds(chunk, self._metric) for chunk in query_chunks]
        ).T
        ball_bounds = cluster_bounds.take(
            np.arange(self._balls.count) // _BALLS_PER_CLUSTER, axis=0
        )
        for cluster, query_idx in enumerate(
            map(np.flatnonzero, cluster_bounds <= radius)
        ):
            span = slice(
                cluster * _BALLS_PER_CLUSTER, (cluster + 1) * _BALLS_PER_CLUSTER
            )
            ball_bounds[span, query_idx] = (
                self._balls.part(span)
                .lower_bounds(queries.take(query_idx), self._metric)
                .T
            )
        return ball_bounds

    def _narrow(
        self, candidates: Sequence[Pairs], k: int, radius: np.ndarray
    ) -> tuple[Pairs, np.ndarray]:
        """Merge the candidates and return each query's k nearest pairs and tightened radius."""
        pairs = Pairs(*map(np.concatenate, zip(*candidates)))
        radius = radius.copy()
        pairs = pairs.take(np.argsort(pairs.query, kind="stable"))
        pairs = pairs.take(
            top_k_indices(pairs.query, pairs.distance, self._ids[pairs.other], k)
        )
        pair_counts = np.bincount(pairs.query, minlength=len(radius))
        kth = pairs.take((np.cumsum(pair_counts) - 1)[pair_counts == k])
        radius[kth.query] = np.minimum(
            radius[kth.query], self._metric.loosen(kth.distance**self._metric.power)
        )
        return pairs, radius


def build_tile_index(points: pa.Table, metric: Metric) -> Tile | BallTile | CohortTile:
    """Build the appropriate search index for a tile's points, which must be sorted by ``ball``."""
    coords, codes = metric.view(Points.of(points[:1]))
    if codes.size and coords.size <= MAX_COHORT_NUMERIC_FEATURES:
        return CohortTile(points, metric)
    return (Tile if points["ball"][0] == points["ball"][-1] else BallTile)(
        points, metric
    )
