"""Document quality scoring with kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition aggregates its normal
equations, so training uses all labelled rows while the driver collects only fixed-size sums. The sums are tracked
per fold to produce out-of-fold scores, and isotonic regression maps those scores to probabilities.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    least,
    lit,
    pmod,
    rint,
    stddev_pop,
    xxhash64,
)

from fitloom.llm.corpus import binary_labels, join_by_id, share_out
from fitloom.llm.document_statistics import STATISTICS, document_statistics
from fitloom.plans.batches import list_column, to_matrix, to_vector
from fitloom.plans.checkpoints import materialize_with_stats
from fitloom.plans.partitioning import get_parallelism, estimate_num_tasks

_FOLDS = 4
_CALIBRATION_STEP = 1 / 512
_ROWS_PER_TASK = 500_000
# Floor the scale so that a statistic with near-zero training variance does not make every other text an outlier.
_MIN_SCALE = 0.03


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel. The last feature is the constant 1."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, length_scales: np.ndarray, count: int, seed: int) -> Self:
        """Sample ``count`` features for a kernel with the given length scales, one per input dimension."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(size=(len(length_scales), count)) / length_scales[:, None],
            rng.uniform(0, 2 * np.pi, count),
        )

    def of(self, points: np.ndarray) -> np.ndarray:
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )
        return np.column_stack([cosines, np.ones(len(points))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, with an isotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        n_features: int = 384,
        bandwidth: float = 4.0,
        penalty: float = 0.1,
        seed: int = 0,
    ) -> Self:
        """Train on all documents whose ``doc_id`` has a ``label`` of 0 or 1 (high quality) in ``labels``.

        ``bandwidth`` is the kernel's length scale in standard deviations of each statistic. Duplicate rows
        count once, while different texts with the same id each count. With no training examples, every score is 0.5.
        """
        valid_labels = materialize_with_stats(binary_labels(labels))
        labelled_stats = join_by_id(
            share_out(docs.select("doc_id", "text")), valid_labels, "doc_id"
        ).select(
            "doc_id", "label", document_statistics(col("text")).alias("statistics")
        )
        examples = labelled_stats.distinct().coalesce(
            estimate_num_tasks(docs.sparkSession, valid_labels.rows, _ROWS_PER_TASK)
        )
        examples = materialize_with_stats(
            examples.withColumn("fold", pmod(xxhash64("doc_id"), lit(_FOLDS))),
            **{
                name: F.round(stddev_pop(col("statistics")[i]), 4)
                for i, name in enumerate(STATISTICS)
            },
        )
        scales = np.array(
            [max(examples.totals[name] or 0, _MIN_SCALE) for name in STATISTICS]
        )
        features = FourierFeatures.draw(bandwidth * scales, n_features, seed)
        if not examples.rows:
            return cls(features, np.zeros(n_features + 1), np.zeros(1), np.full(1, 0.5))

        def solve_ridge(sums: np.ndarray) -> np.ndarray:
            return np.linalg.solve(
                sums[:, :-1] + penalty * np.eye(len(sums)), sums[:, -1]
            )

        fold_sums = _normal_equations(examples.frame, features)
        total = fold_sums.sum(axis=0)
        calibration = _calibrate(
            examples.frame,
            features,
            np.stack([solve_ridge(total - held_out) for held_out in fold_sums]),
        )
        return cls(features, solve_ridge(total), *calibration)

    def probability(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null text is scored as an empty string."""

        @arrow_udf("double")
        def predict_quality(statistics: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features.of(to_matrix(statistics)) @ self.weights,
                    self.scores,
                    self.chances,
                )
            )

        return predict_quality(document_statistics(text))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` per row, including null or duplicate ids. Empty input gives empty output."""
        return share_out(docs).select(
            "doc_id", self.probability(col("text")).alias("score")
        )


def isotonic_means(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing sequence closest to ``totals / weights``, using pool adjacent violators (PAVA)."""
    pools = []
    for pool in np.column_stack([totals, weights, np.ones(len(totals))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_totals, pooled_weights, sizes = np.transpose(pools)
    return np.repeat(pooled_totals / pooled_weights, sizes.astype(int))


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Compute each fold's Gram matrix ``X.T @ X``, with ``X.T @ y`` appended as the last column."""
    dim = len(features.phases) + 1

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS, dim, dim + 1))
        for batch in batches:
            augmented = np.column_stack(
                [features.of(to_matrix(batch["statistics"])), to_vector(batch["label"])]
            )
            for fold in range(_FOLDS):
                fold_rows = augmented[to_vector(batch["fold"]) == fold]
                sums[fold] += fold_rows[:, :-1].T @ fold_rows
        yield _equations_to_batch(np.arange(_FOLDS * dim), sums.reshape(-1, dim + 1))

    def merge_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_FOLDS * dim, dim + 1))
        for batch in batches:
            np.add.at(sums, to_vector(batch["equation"]), to_matrix(batch["sums"]))
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield _equations_to_batch(nonzero_rows, sums[nonzero_rows])

    schema = "equation bigint, sums array<double>"
    partials = examples.mapInArrow(compute_partial_sums, schema).repartition(
        get_parallelism(examples.sparkSession), "equation"
    )
    table = partials.mapInArrow(merge_partial_sums, schema).toArrow()
    equations = np.zeros((_FOLDS * dim, dim + 1))
    equations[to_vector(table["equation"])] = to_matrix(table["sums"])
    return equations.reshape(_FOLDS, dim, dim + 1)


def _equations_to_batch(equation_ids: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "equation": equation_ids,
            "sums": list_column(sums.ravel(), np.full(len(sums), sums.shape[1])),
        }
    )


def _calibrate(
    examples: DataFrame, features: FourierFeatures, fold_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve to the labels, using out-of-fold scores computed from ``fold_weights``."""

    @arrow_udf("double")
    def score_out_of_fold(statistics: pa.Array, fold: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum(
                "ij,ij->i",
                features.of(to_matrix(statistics)),
                fold_weights[to_vector(fold)],
            )
        )

    clipped = least(
        greatest(score_out_of_fold("statistics", "fold"), lit(-1.0)), lit(2.0)
    )
    bins = examples.select(
        "label", rint(clipped / _CALIBRATION_STEP).alias("step")
    ).groupBy("step")
    bin_counts = bins.agg(
        F.sum("label").alias("good"), F.count("*").alias("rows")
    ).coalesce(1)
    table = bin_counts.toArrow().sort_by("step")
    return to_vector(table["step"]) * _CALIBRATION_STEP, isotonic_means(
        to_vector(table["good"]), to_vector(table["rows"])
    )
