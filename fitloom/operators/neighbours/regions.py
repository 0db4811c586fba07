"""Partition points into compact regions so that a query can prune most regions without scanning them.

The partitioner is fitted on a bounded sample and only affects performance. The statistics used for pruning are
computed over all points, so pruning is always safe. They consist of a bounding box, which is tight in low dimensions,
and, for dense vectors, a bounding ball around the mean, which is tight for high-dimensional clusters.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    avg,
    bit_or,
    col,
    expr,
    lit,
    posexplode,
)

from fitloom.operators.neighbours.metric import Metric, Points
from fitloom.operators.one_hot import UNSEEN_CODE
from fitloom.plans.batches import list_column, to_matrix, to_vector
from fitloom.plans.checkpoints import SizedFrame

MAX_SPLIT_DIMENSIONS = 20

_MAX_REGIONS = 4096
_MAX_SUMMARY_CELLS = 1 << 18
_SAMPLE_PER_REGION = 32
_KMEANS_ITERATIONS = 8
_CHUNK_ROWS = 1024
# A set of categories is stored as a 64-bit mask, with bit `code % 64` set for each category.
_MASK_BITS = 64
_ROUNDING_TOLERANCE = 1e-12

_Partitioner = Callable[[Points], np.ndarray]


def _category_bitmasks(codes: np.ndarray) -> np.ndarray:
    return np.int64(1) << (codes % _MASK_BITS).astype(np.int64)


def _l1_l2_norms(offsets: np.ndarray) -> np.ndarray:
    return np.column_stack([np.linalg.norm(offsets, power, axis=1) for power in (1, 2)])


def _point_to_box_costs(
    vectors: np.ndarray, low: np.ndarray, high: np.ndarray, metric: Metric
) -> np.ndarray:
    """Compute the cost from each point to each bounding box. The result's longer axis is contiguous in memory."""
    order = "F" if len(vectors) > len(low) else "C"
    costs, diffs, upper_diffs, zeros = (
        np.zeros((len(vectors), len(low)), order=order) for _ in range(4)
    )
    for values, dim_low, dim_high in zip(
        *(np.ascontiguousarray(matrix.T, float) for matrix in (vectors, low, high))
    ):
        np.subtract(dim_low, values[:, None], out=diffs)
        if high is not low:
            np.maximum(
                diffs,
                np.subtract(values[:, None], dim_high, out=upper_diffs),
                out=diffs,
            )
            np.maximum(diffs, zeros, out=diffs)
        costs += metric.term(diffs)
    return costs


def region_column(
    points: SizedFrame, wanted: int, num_numeric: int, num_categorical: int
) -> Column:
    """Build a column expression that assigns each point to one of about ``wanted`` regions.

    Points with categorical features are split on one feature at a time, so regions exclude entire categories.
    Low-dimensional dense vectors are split the same way, which gives non-overlapping bounding boxes.
    Higher-dimensional vectors are clustered with k-means.
    """
    wanted = min(
        wanted, _MAX_REGIONS, _MAX_SUMMARY_CELLS // (num_numeric + num_categorical)
    )
    if wanted <= 1:
        return lit(0)
    sample_size = wanted * _SAMPLE_PER_REGION
    sample_df = points.frame.sample(
        fraction=min(1.0, sample_size / points.rows), seed=0
    ).select("numbers", "codes")
    fit = (
        _fit_splits
        if num_categorical or num_numeric <= MAX_SPLIT_DIMENSIONS
        else _fit_centroids
    )
    partitioner = fit(Points.of(sample_df.limit(2 * sample_size).toArrow()), wanted)

    @arrow_udf("int")
    def assign_region(numbers: pa.Array, codes: pa.Array) -> pa.Array:
        return pa.array(
            partitioner(Points(to_matrix(numbers), to_matrix(codes))), pa.int32()
        )

    return assign_region("numbers", "codes")


def _centroid_scores(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return scores that rank the centroids by Euclidean distance from each point."""
    return np.einsum("ij,ij->i", centroids, centroids) - 2 * vectors @ centroids.T


def _nearest_centroid(points: Points, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points.numbers, points.count // _CHUNK_ROWS + 1)
    return np.concatenate(
        [_centroid_scores(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _fit_centroids(sample: Points, wanted: int) -> _Partitioner:
    centroids = np.random.default_rng(0).permutation(sample.numbers)[:wanted]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroid(sample, centroids)
        sums = np.column_stack(
            [np.bincount(assignments, values) for values in sample.numbers.T]
        )
        sizes = np.bincount(assignments)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return partial(_nearest_centroid, centroids=centroids)


class _Split(NamedTuple):
    """A split predicate on feature ``at``: its code is in ``mask`` or, without a mask, its value exceeds ``level``."""

    at: int
    mask: int = 0
    level: float = 0.0

    def holds(self, points: Points, rows: np.ndarray) -> np.ndarray:
        if self.mask:
            return (_category_bitmasks(points.codes[rows, self.at]) & self.mask) != 0
        return points.numbers[rows, self.at] > self.level


def _balanced_category_mask(codes: np.ndarray) -> int:
    """Return a bitmask of categories that together cover about half of the rows."""
    bits, counts = np.unique(_category_bitmasks(codes), return_counts=True)
    masks, sizes = [0, 0], [0, 0]
    for idx in np.argsort(-counts):
        smaller_side = int(sizes[1] < sizes[0])
        masks[smaller_side] |= int(bits[idx])
        sizes[smaller_side] += counts[idx]
    return masks[0]


def _find_best_split(sample: Points, rows: np.ndarray) -> _Split | None:
    """Return the split that best combines balance and separation, or None if no split divides the rows."""
    candidates = [
        (_Split(idx, mask=_balanced_category_mask(codes)), 2.0)
        for idx, codes in enumerate(sample.codes[rows].T)
    ]
    for idx, values in enumerate(sample.numbers[rows].T):
        candidates.append(
            (_Split(idx, level=values.mean()), np.abs(values - values.mean()).mean())
        )
    scores = [
        separation * split.holds(sample, rows).var() for split, separation in candidates
    ]
    return candidates[np.argmax(scores)][0] if max(scores) > 0 else None


def _fit_splits(sample: Points, wanted: int) -> _Partitioner:
    """Repeatedly split the largest region, up to ``wanted`` regions. Split ``i`` creates region ``i + 1``."""
    region_rows = {0: np.arange(sample.count)}
    splits = []
    while region_rows and len(splits) + 1 < wanted:
        largest = max(region_rows, key=lambda region: len(region_rows[region]))
        rows = region_rows.pop(largest)
        if split := _find_best_split(sample, rows):
            splits.append((largest, split))
            matches = split.holds(sample, rows)
            region_rows[largest], region_rows[len(splits)] = (
                rows[~matches],
                rows[matches],
            )
    return partial(_apply_splits, cuts=splits)


def _apply_splits(points: Points, cuts: list[tuple[int, _Split]]) -> np.ndarray:
    region_rows = [np.arange(points.count)]
    regions = np.zeros(points.count, np.int32)
    for parent, split in cuts:
        rows = region_rows[parent]
        matches = split.holds(points, rows)
        regions[rows[matches]] = len(region_rows)
        region_rows[parent] = rows[~matches]
        region_rows.append(rows[matches])
    return regions


@dataclass(frozen=True)
class RegionStats:
    """Statistics for each non-empty region: point count, numeric bounding box and mean, and category bitmasks.

    ``radii`` holds the maximum Manhattan and Euclidean distances from the mean, or has no columns if not computed.
    """

    labels: np.ndarray
    sizes: np.ndarray
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    masks: np.ndarray
    radii: np.ndarray

    @classmethod
    def summarise(
        cls, points: DataFrame, num_numeric: int, num_categorical: int
    ) -> Self:
        """Aggregate statistics by the ``region`` column. Regions are then identified by their index in ``labels``."""
        exploded = points.select(
            "region", posexplode(arrays_zip("numbers", "codes")).alias("at", "cell")
        )
        stats_df = exploded.groupBy("region", "at").agg(
            F.count("*").alias("size"),
            F.min("cell.numbers").alias("low"),
            F.max("cell.numbers").alias("high"),
            avg("cell.numbers").alias("mean"),
            bit_or(
                expr(f"shiftleft(1L, coalesce(cell.codes, 0) % {_MASK_BITS})")
            ).alias("mask"),
        )
        table = stats_df.toArrow().sort_by(
            [("region", "ascending"), ("at", "ascending")]
        )
        arrays = {
            name: to_vector(table[name]).reshape(-1, max(num_numeric, num_categorical))
            for name in table.column_names
        }
        numeric_stats = (
            arrays[name][:, :num_numeric] for name in ("low", "high", "mean")
        )
        stats = cls(
            arrays["region"][:, 0],
            arrays["size"][:, 0],
            *numeric_stats,
            arrays["mask"][:, :num_categorical],
            arrays["mean"][:, :0],
        )
        return stats if num_categorical else stats._with_radii(points)

    @classmethod
    def single(cls, size: int, num_numeric: int, num_categorical: int) -> Self:
        """Create statistics for a single unbounded region without scanning the points."""
        zeros = np.zeros((1, num_numeric))
        masks = np.full((1, num_categorical), ~0)
        return cls(
            np.zeros(1, int),
            np.array([size]),
            zeros - np.inf,
            zeros + np.inf,
            zeros,
            masks,
            zeros[:, :0],
        )

    @classmethod
    def of_runs(cls, vectors: np.ndarray, offsets: np.ndarray) -> Self:
        """Compute statistics for the contiguous blocks of dense vectors delimited by ``offsets``."""
        starts, sizes = offsets[:-1], np.diff(offsets)
        low, high, total = (
            ufunc.reduceat(vectors, starts)
            for ufunc in (np.minimum, np.maximum, np.add)
        )
        mean = total / sizes[:, None]
        radii = np.maximum.reduceat(
            _l1_l2_norms(vectors - mean.repeat(sizes, axis=0)), starts
        )
        return cls(
            np.arange(len(sizes)),
            sizes,
            low,
            high,
            mean,
            np.zeros((len(sizes), 0), int),
            radii,
        )

    def _with_radii(self, points: DataFrame) -> Self:
        @arrow_udf("array<double>")
        def compute_distances_to_mean(numbers: pa.Array, region: pa.Array) -> pa.Array:
            distances = _l1_l2_norms(
                to_matrix(numbers)
                - self.mean[self.labels.searchsorted(to_vector(region))]
            )
            return list_column(distances.ravel(), np.full(len(distances), 2))

        max_distances = array(*(F.max(col("lengths")[idx]) for idx in range(2))).alias(
            "radii"
        )
        radii = (
            points.withColumn("lengths", compute_distances_to_mean("numbers", "region"))
            .groupBy("region")
            .agg(max_distances)
        )
        return replace(
            self, radii=to_matrix(radii.toArrow().sort_by("region")["radii"])
        )

    @property
    def count(self) -> int:
        return len(self.sizes)

    def part(self, regions: slice) -> Self:
        return RegionStats(*(stat[regions] for stat in vars(self).values()))

    def lower_bounds(self, queries: Points, metric: Metric) -> np.ndarray:
        """Return a lower bound on the cost from each query to any point in each region."""
        (low, masks), (high, _) = (
            metric.view(Points(corner, self.masks)) for corner in (self.low, self.high)
        )
        bounds = _point_to_box_costs(queries.numbers, low, high, metric)
        if masks.size:
            mismatch_costs = np.zeros(
                bounds.shape, np.min_scalar_type(2 * masks.shape[1])
            )
            for codes, region_masks in zip(queries.codes.T, masks.T):
                unique_codes, inverse = np.unique(codes, return_inverse=True)
                costs = np.where(
                    (unique_codes == UNSEEN_CODE)[:, None],
                    1,
                    2
                    * ((_category_bitmasks(unique_codes)[:, None] & region_masks) == 0),
                )
                mismatch_costs += costs.astype(mismatch_costs.dtype).take(
                    inverse, axis=0
                )
            bounds += mismatch_costs
        return (
            np.maximum(bounds, self._to_balls(queries, metric))
            if self.radii.size
            else bounds
        )

    def _to_balls(self, queries: Points, metric: Metric) -> np.ndarray:
        """Return cost lower bounds from the triangle inequality: distance to the region's mean minus its radius."""
        means = metric.view(Points(self.mean, self.masks)).numbers
        costs = _point_to_box_costs(queries.numbers, means, means, metric)
        min_distances = (1 - _ROUNDING_TOLERANCE) * costs ** (1 / metric.power) - (
            1 + _ROUNDING_TOLERANCE
        ) * self.radii[:, metric.power - 1]
        return np.maximum(min_distances, 0) ** metric.power

    def remoteness(self, queries: Points, metric: Metric) -> np.ndarray:
        """Score the regions for each query. Regions with lower scores are more likely to contain its neighbours."""
        centroid_scores = _centroid_scores(
            queries.numbers, metric.view(Points(self.mean, self.masks)).numbers
        )
        return (
            self.lower_bounds(queries, metric) + 1e-6 * centroid_scores
            if self.masks.size
            else centroid_scores
        )
