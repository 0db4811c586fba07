"""An R-tree over one tile of labelled integer vectors, for top-k inner product search within score windows.

The tree is bulk-loaded bottom-up with Sort-Tile-Recursive (Leutenegger, Lopez and Edgington, 1997). A point's label is
its first coordinate, so bounding boxes cover labels too. Scores are computed as doubles, which represent them exactly.
"""

import heapq
import io
import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple, Self

import numpy as np

from fitloom.llm.arrays import concat_ranges

LEAF_POINTS = 128

_FANOUT = 16
_NO_ID = np.iinfo(np.int64).max


class WindowQueries(NamedTuple):
    """A batch of query anchors, each with one or more inclusive score windows from ``lows`` to ``highs``.

    Each window requests the top ``k`` other points, with the anchor's label if ``same_label``, else a different one.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    same_label: bool
    k: int


class TopKResults:
    """Running top-k ``scores`` and ``ids`` per anchor and window, and the number of pairs ``scored``."""

    def __init__(self, queries: WindowQueries) -> None:
        self.probes, self.scored = queries, 0
        self.scores = np.full((*queries.lows.shape, queries.k), -np.inf)
        self.ids = np.full(self.scores.shape, _NO_ID)

    def floors(self, anchors: np.ndarray) -> np.ndarray:
        """Return the minimum score to enter each window's top k. A tie with the k-th score can enter on a lower id."""
        return np.maximum(self.probes.lows[anchors], self.scores[anchors, :, -1])

    def can_improve(
        self, anchors: np.ndarray, min_scores: np.ndarray, max_scores: np.ndarray
    ) -> np.ndarray:
        """Return, per anchor, whether a score within its bounds could improve the top k of any window."""
        thresholds = np.maximum(min_scores[:, None], self.floors(anchors))
        return (
            thresholds <= np.minimum(max_scores[:, None], self.probes.highs[anchors])
        ).any(axis=1)

    def offer(self, anchors: np.ndarray, ids: np.ndarray, points: np.ndarray) -> None:
        """Score a leaf's points against the given anchors and update their top-k results."""
        queries = self.probes
        thresholds = self.floors(anchors)
        products = queries.vectors[anchors] @ points[:, 1:].T
        self.scored += products.size
        rows, cols = np.divmod(
            np.flatnonzero(products >= thresholds.min(axis=1)[:, None]), len(ids)
        )
        anchor_idx = anchors[rows]
        scores = products[rows, cols, None]
        ids = ids[cols, None]
        has_same_label = points[cols, 0] == queries.labels[anchor_idx]
        is_eligible = (has_same_label == queries.same_label) & (
            ids[:, 0] != queries.ids[anchor_idx]
        )
        outranks_kth = (scores > self.scores[anchor_idx, :, -1]) | (
            ids <= self.ids[anchor_idx, :, -1]
        )
        in_window = (thresholds[rows] <= scores) & (scores <= queries.highs[anchor_idx])
        pairs, windows = np.nonzero(is_eligible[:, None] & in_window & outranks_kth)
        if len(pairs):
            self._merge(
                anchor_idx[pairs] * thresholds.shape[1] + windows,
                scores[pairs, 0],
                ids[pairs, 0],
            )

    def _merge(
        self, result_rows: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        k, (updated_rows, counts) = self.probes.k, np.unique(
            result_rows, return_counts=True
        )
        top_scores = self.scores.reshape(-1, k)
        top_ids = self.ids.reshape(-1, k)
        scores = np.append(scores, top_scores[updated_rows])
        ids = np.append(ids, top_ids[updated_rows])
        order = np.lexsort(
            (ids, -scores, np.append(result_rows, updated_rows.repeat(k)))
        )
        best = order[
            concat_ranges(
                np.cumsum(counts + k) - counts - k, np.full(len(updated_rows), k)
            )
        ].reshape(-1, k)
        top_scores[updated_rows], top_ids[updated_rows] = scores[best], ids[best]


@dataclass(frozen=True)
class RTree:
    """A packed R-tree. Node ``i`` has the bounding box ``lows[i]`` to ``highs[i]`` and the child range ``spans[i]``.

    The range indexes ``points`` for leaves and nodes for internal nodes. Leaves are stored first and the root last.
    """

    ids: np.ndarray
    points: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    spans: np.ndarray
    leaves: int

    @classmethod
    def pack(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_points: int = LEAF_POINTS,
    ) -> Self:
        """Bulk-load a tree: tile the points into full leaves, then tile each level's box centres into parent nodes."""
        points = np.column_stack([labels, vectors])
        order = _tile_order(vectors.astype(float), leaf_points)
        points = points[order].astype(
            np.min_scalar_type(-int(np.abs(points).max()) - 1)
        )
        levels, offset, level = [], 0, _bounding_boxes(points, points, leaf_points, 0)
        while len(level[0]) > 1:
            node_order = _tile_order(level[0][:, 1:] / 2 + level[1][:, 1:] / 2, _FANOUT)
            levels.append([array[node_order] for array in level])
            level, offset = _bounding_boxes(
                *levels[-1][:2], _FANOUT, offset
            ), offset + len(node_order)
        return cls(
            ids[order],
            points,
            *map(np.concatenate, zip(*levels, level)),
            math.ceil(len(ids) / leaf_points),
        )

    def to_bytes(self) -> bytes:
        np.savez(stream := io.BytesIO(), **vars(self))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))

    def search(self, results: TopKResults, anchors: np.ndarray) -> None:
        """Run a best-first search, updating ``results`` with every point that can improve the anchors' top k.

        Anchors share one priority queue, so a single matrix product scores a leaf for all its active anchors. Each
        anchor visits its most promising box first and defers the rest, which gives it a k-th score for pruning.
        """
        unbounded = np.full(len(anchors), np.inf)
        tiebreaker = count()
        queue = [
            (
                False,
                -np.inf,
                next(tiebreaker),
                len(self.spans) - 1,
                anchors,
                -unbounded,
                unbounded,
            )
        ]
        while queue:
            is_deferred, _, _, node, active, min_scores, max_scores = heapq.heappop(
                queue
            )
            active = active[results.can_improve(active, min_scores, max_scores)]
            children = slice(*self.spans[node])
            if not len(active):
                continue
            if node < self.leaves:
                results.offer(
                    active, self.ids[children], self.points[children].astype(float)
                )
                continue
            min_scores, max_scores = self._intervals(results.probes, active, children)
            best_child = np.where(is_deferred, -1, max_scores.argmax(axis=0))
            for child, (lower, upper) in enumerate(zip(min_scores, max_scores)):
                for defer in (False, True):
                    if (
                        mask := ((best_child != child) == defer) & (upper > -np.inf)
                    ).any():
                        entry = (
                            children.start + child,
                            active[mask],
                            lower[mask],
                            upper[mask],
                        )
                        heapq.heappush(
                            queue, (defer, -upper[mask].max(), next(tiebreaker), *entry)
                        )

    def _intervals(
        self, queries: WindowQueries, anchors: np.ndarray, nodes: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds per box and anchor. The upper bound is -inf if no label can qualify."""
        lows = self.lows[nodes].astype(float)
        highs = self.highs[nodes].astype(float)
        vectors = queries.vectors[anchors]
        positive = np.maximum(vectors, 0).T
        negative = np.minimum(vectors, 0).T
        labels = queries.labels[anchors]
        lower = lows[:, 1:] @ positive + highs[:, 1:] @ negative
        upper = highs[:, 1:] @ positive + lows[:, 1:] @ negative
        if queries.same_label:
            has_label = (lows[:, :1] <= labels) & (labels <= highs[:, :1])
        else:
            has_label = (lows[:, :1] != labels) | (labels != highs[:, :1])
        return lower, np.where(has_label, upper, -np.inf)


def _tile_order(centres: np.ndarray, capacity: int, axes_used: int = 0) -> np.ndarray:
    """Order entries into tiles of ``capacity``: sort on the highest-variance axis, split into slabs, and recurse."""
    n_tiles = math.ceil(len(centres) / capacity)
    if n_tiles == 1:
        return np.arange(len(centres))
    n_slabs = math.ceil(n_tiles ** (1 / max(1, centres.shape[1] - axes_used)))
    order = np.argsort(centres[:, centres.var(axis=0).argmax()], kind="stable")
    slab_size = capacity * math.ceil(n_tiles / n_slabs)
    slabs = np.split(order, range(slab_size, len(order), slab_size))
    return np.concatenate(
        [slab[_tile_order(centres[slab], capacity, axes_used + 1)] for slab in slabs]
    )


def _bounding_boxes(
    lows: np.ndarray, highs: np.ndarray, capacity: int, offset: int
) -> list[np.ndarray]:
    """Return the bounding box and index span of each group of ``capacity`` entries, indexed from ``offset``."""
    starts = np.arange(0, len(lows), capacity)
    spans = offset + np.column_stack([starts, np.append(starts[1:], len(lows))])
    return [
        np.minimum.reduceat(lows, starts),
        np.maximum.reduceat(highs, starts),
        spans,
    ]
