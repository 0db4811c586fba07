"""A second-order factorization machine (Rendle, 2010) for sparse binary features."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fitloom.llm.arrays import TextBuffer
from fitloom.plans.batches import to_vector
from fitloom.plans.blocks import persist_blocks, pack_blocks, broadcast_task
from fitloom.plans.checkpoints import materialize_with_stats

FEATURE_DTYPE = np.dtype("<i4")

_ROWS_PER_TASK = 512


@dataclass(frozen=True)
class FeatureSets:
    """Feature indices in CSR layout: row ``i`` is ``features[bounds[i]:bounds[i + 1]]``."""

    features: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for proximal Adam on log loss. Penalties apply to the summed loss, so more rows weaken them.

    ``sparsity`` is an L1 penalty on the weights, which stops the many uninformative words in a long text from adding
    up to noise. ``shrinkage`` is an L2 penalty on the factors. A ``rank`` of 0 gives a linear model.

    Hash buckets instead use ``bucket_sparsity``, an L1 penalty on both weights and factors. Under an L2 penalty,
    memorising each text from its hundreds of buckets would cost less than learning the interaction the texts share.
    """

    rank: int = 4
    steps: int = 150
    batch_rows: int = 2048
    rate: float = 0.4
    factor_rate: float = 0.04
    sparsity: float = 0.15
    shrinkage: float = 30.0
    seed: int = 0
    bucket_sparsity: float = 5.0


@dataclass(frozen=True)
class FactorizationMachine:
    """A binary classifier whose logit sums the bias, the feature weights and all pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> Self:
        """Build a model from a flat parameter vector ordered as bias, weights, factors."""
        return cls(
            float(values[0]),
            values[1 : 1 + width],
            values[1 + width :].reshape(-1, width),
        )

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        width: int,
        training: TrainingConfig = TrainingConfig(),
        buckets: int = 0,
    ) -> Self:
        """Train on rows with an ``id``, a 0/1 ``label`` and ``features`` (`FEATURE_DTYPE` indices packed as bytes).

        Rows stay on the executors, hash-partitioned by id into mini-batches. Each step runs one Spark job in which
        every task returns the gradient for its part of a batch, so the model is independent of the cluster.

        The last ``buckets`` of the ``width`` features are hash buckets, few of which are expected to be informative.
        If either class is missing, only the bias is fitted.
        """
        examples = materialize_with_stats(rows, positives=F.sum("label"))
        num_rows = examples.rows
        num_positives = examples.totals["positives"] or 0
        bias = math.log((num_positives + 0.5) / (num_rows - num_positives + 1))
        if not 0 < num_positives < num_rows:
            return cls(bias, np.zeros(width), np.zeros((training.rank, width)))
        tasks_per_batch = math.ceil(min(num_rows, training.batch_rows) / _ROWS_PER_TASK)
        num_batches = math.ceil(num_rows / training.batch_rows)
        # Each task returns a gradient as large as the model, so the task count depends only on the batch size.
        partitioned_df = examples.frame.repartitionById(
            tasks_per_batch * num_batches,
            pmod(F.hash("id"), lit(tasks_per_batch * num_batches)),
        )
        blocks = persist_blocks(
            pack_blocks(partitioned_df.sortWithinPartitions("id"), _pack_examples)
        )
        try:
            return cls.of(
                _run_gradient_descent(
                    blocks,
                    num_batches,
                    _AdamOptimiser(bias, num_rows, width, buckets, training),
                ),
                width,
            )
        finally:
            blocks.unpersist()

    def probabilities(self, rows: FeatureSets) -> np.ndarray:
        return self._forward(rows)[0]

    def gradient(self, rows: FeatureSets, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss as a flat vector ordered as bias, weights, factors."""
        (probs, factor_sums), counts, width = (
            self._forward(rows),
            np.diff(rows.bounds),
            len(self.weights),
        )
        errors = (probs - labels) / len(rows)
        features = rows.features.astype(np.intp)
        weight_grad = np.bincount(features, np.repeat(errors, counts), width)
        factor_grads = [
            np.bincount(features, np.repeat(errors * factor_sum, counts), width)
            - factor * weight_grad
            for factor, factor_sum in zip(self.factors, factor_sums)
        ]
        return np.concatenate([[errors.sum()], weight_grad, *factor_grads])

    def _forward(self, rows: FeatureSets) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return probabilities and factor sums, computing interactions in linear time as (sum(v)^2 - sum(v^2)) / 2."""
        active_idx = np.flatnonzero(
            ((self.weights != 0) | self.factors.any(axis=0))[rows.features]
        )
        features = rows.features[active_idx]
        row_idx = rows.owners()[active_idx]
        linear_terms = self.weights - (self.factors**2).sum(axis=0) / 2
        factor_sums = [
            np.bincount(row_idx, factor[features], len(rows)) for factor in self.factors
        ]
        logits = (
            self.bias
            + np.bincount(row_idx, linear_terms[features], len(rows))
            + sum(s**2 for s in factor_sums) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


class _AdamOptimiser:
    """Proximal Adam optimiser that holds the model parameters (``values``) and their gradient moment estimates."""

    def __init__(
        self, bias: float, rows: int, width: int, buckets: int, training: TrainingConfig
    ) -> None:
        self.width, self.training = width, training
        factors = np.random.default_rng(training.seed).normal(
            0, 0.01, training.rank * width
        )
        self.values = np.concatenate(
            [[bias], np.zeros(width), factors], dtype=np.float32
        )
        self._means, self._squares = np.zeros((2, len(self.values)), np.float32)

        def expand_to_params(*group_values: float) -> np.ndarray:
            return np.repeat(np.float32(group_values), [1, width, len(factors)])

        self._rates = expand_to_params(
            training.rate, training.rate, training.factor_rate
        )
        self._sparsity = expand_to_params(0, training.sparsity / rows, 0)
        self._shrinkage = expand_to_params(0, 0, training.shrinkage / rows)
        is_bucket = np.append(
            False, np.tile(np.arange(width) >= width - buckets, 1 + training.rank)
        )
        self._sparsity[is_bucket], self._shrinkage[is_bucket] = (
            training.bucket_sparsity / rows,
            0,
        )

    def update(self, gradient: np.ndarray, step: int) -> None:
        """Apply the update for the zero-based ``step``, with a learning rate that decays linearly to zero."""
        self._means += 0.1 * (gradient - self._means)
        self._squares += 0.01 * (gradient**2 - self._squares)
        grad_rms = np.sqrt(self._squares / (1 - 0.99 ** (step + 1))) + 1e-5
        step_size = self._rates * (1 - step / self.training.steps) / grad_rms
        updated = (self.values - step_size * self._means) / (
            1 + step_size * self._shrinkage
        )
        self.values = np.copysign(
            np.maximum(np.abs(updated) - step_size * self._sparsity, 0), updated
        )


def _run_gradient_descent(
    blocks: RDD, batches: int, optimiser: _AdamOptimiser
) -> np.ndarray:
    """Train by cycling through mini-batches, formed by splitting the partitions of ``blocks`` evenly."""
    sc = blocks.context
    batch_partitions = np.array_split(np.arange(blocks.getNumPartitions()), batches)
    gradient_task = broadcast_task(sc, partial(_summed_gradient, optimiser.width))
    for step in range(optimiser.training.steps):
        broadcast_params = sc.broadcast(optimiser.values)
        partial_sums = sc.runJob(
            blocks,
            partial(map, gradient_task(broadcast_params)),
            batch_partitions[step % batches].tolist(),
        )
        broadcast_params.destroy()
        if partial_sums:
            gradient_sum, num_rows = map(sum, zip(*partial_sums))
            optimiser.update(gradient_sum / num_rows, step)
    return optimiser.values.astype(float)


def _pack_examples(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches)
    packed = TextBuffer.of(table["features"])
    return (
        packed.data.view(FEATURE_DTYPE),
        packed.bounds // FEATURE_DTYPE.itemsize,
        to_vector(table["label"]),
    )


def _summed_gradient(
    width: int, block: tuple[np.ndarray, ...], values: Broadcast
) -> tuple[np.ndarray, int]:
    features, bounds, labels = block
    mean_gradient = FactorizationMachine.of(values.value, width).gradient(
        FeatureSets(features, bounds), labels
    )
    return mean_gradient.astype(np.float32) * len(labels), len(labels)
