"""Direct solver for wide models that first eliminates the highest-cardinality one-hot column.

The indicators of one column are mutually exclusive, so their block of the normal equations is diagonal and their
weights can be expressed in terms of the others. Substitution leaves a system in the remaining features only: the Schur
complement. The executors compute it, and later the eliminated weights, from cross products that stay distributed. Only
the reduced system is collected to the driver, and its size is bounded by a setting. This takes a few Spark jobs,
compared with about a hundred for an iterative solver.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, sequence, when

from fitloom.operators.linear.products import NOISE_TOLERANCE, extract_cells
from fitloom.plans.batches import list_column, to_matrix, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize
from fitloom.plans.partitioning import (
    get_parallelism,
    estimate_num_tasks,
    run_concurrently,
)

_CELLS_PER_TASK = 4_000_000
_STRIP_ROWS = 256
_MOST_PANELS = 64
_PIVOTS_AT_ONCE = 128
_MAX_UNDETERMINED_VALUES = 1 << 23
_STRIPS_SCHEMA = "features array<int>, squares array<double>, places array<int>, values array<double>"


@dataclass(frozen=True)
class Elimination:
    """A Gram matrix split into the ``eliminated`` features and the rest, with the intercept and target last.

    ``strips`` holds the cross products between the two groups, one block of eliminated features per row.
    ``remainder`` holds the entries that involve no eliminated feature.
    """

    eliminated: slice
    size: int
    strips: DataFrame
    remainder: tuple[np.ndarray, ...]

    @classmethod
    def of(cls, products: SizedFrame, width: int, eliminated: slice) -> Self:
        spark = products.frame.sparkSession
        size = width + 2 - (eliminated.stop - eliminated.start)
        row, col = F.col("row"), F.col("col")
        row_eliminated, col_eliminated = (
            index.between(eliminated.start, eliminated.stop - 1) for index in (row, col)
        )
        swapped_indices = {
            "row": when(row_eliminated, row).otherwise(col),
            "col": when(row_eliminated, col).otherwise(row),
        }
        eliminated_df = products.frame.where(
            row_eliminated | col_eliminated
        ).withColumns(swapped_indices)
        partitioned_df = eliminated_df.repartition(
            estimate_num_tasks(spark, products.rows, _CELLS_PER_TASK), "row"
        )
        strips_df, remainder_table = run_concurrently(
            spark,
            lambda: materialize(
                partitioned_df.mapInArrow(
                    partial(_pack_strips, eliminated, size), _STRIPS_SCHEMA
                )
            ),
            products.frame.where(~row_eliminated & ~col_eliminated).toArrow,
        )
        *coords, values = extract_cells(remainder_table)
        return cls(
            eliminated,
            size,
            strips_df,
            (*(_reindex_features(indices, eliminated) for indices in coords), values),
        )

    def weights(self, alpha: float) -> np.ndarray | None:
        """Return the minimum-norm solution, or None if the null space basis is too large to materialize."""
        (row, col, value), system = self.remainder, np.zeros((self.size, self.size))
        system[row, col] = value
        system[np.diag_indices(self.size - 2)] += alpha
        diagonal = system.diagonal()[:-1].copy()
        for start, panel in self._explained(alpha):
            system[start : start + len(panel), start:] -= panel
        solutions = _solve_singular(system, diagonal)
        if (
            solutions.shape[1]
            * (self.size + self.eliminated.stop - self.eliminated.start)
            > _MAX_UNDETERMINED_VALUES
        ):
            return None
        full_solutions = np.insert(
            solutions[:-2],
            [self.eliminated.start],
            self._substituted(solutions, alpha),
            axis=0,
        )
        particular_solution = full_solutions[:, 0]
        null_basis = np.linalg.qr(full_solutions[:, 1:]).Q
        return particular_solution - null_basis @ (null_basis.T @ particular_solution)

    def _explained(self, alpha: float) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the upper triangle of the Schur complement update in equal-area panels, as ``(start_row, panel)``."""
        num_panels = min(get_parallelism(self.strips.sparkSession), _MOST_PANELS)
        bounds = np.unique(
            np.rint(
                self.size * (1 - np.sqrt(np.linspace(1, 0, num_panels + 1)))
            ).astype(int)
        )
        replicated_df = self.strips.withColumn(
            "panel", explode(sequence(lit(0), lit(len(bounds) - 2)))
        )
        multiply = partial(_multiply_panel, bounds, alpha)
        panels_df = replicated_df.repartitionById(len(bounds) - 1, "panel").mapInArrow(
            multiply, "first long, sums binary"
        )
        for start, sums in zip(*panels_df.toArrow().columns):
            yield start.as_py(), np.frombuffer(sums.as_buffer()).reshape(
                -1, self.size - start.as_py()
            )

    def _substituted(self, solutions: np.ndarray, alpha: float) -> np.ndarray:
        """Recover the eliminated weights for each column of ``solutions`` by back-substitution."""
        size = self.size

        def back_substitute(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for strip, products, inverse_diagonal in _unpack_strips(
                batches, size, alpha
            ):
                weights = -inverse_diagonal * (products @ solutions)
                weight_lists = list_column(
                    weights.ravel(), np.full(len(weights), weights.shape[1])
                )
                yield pa.record_batch(
                    {"feature": strip["features"].flatten(), "weights": weight_lists}
                )

        weights_table = self.strips.mapInArrow(
            back_substitute, "feature int, weights array<double>"
        ).toArrow()
        weights = np.zeros(
            (self.eliminated.stop - self.eliminated.start, solutions.shape[1])
        )
        if len(weights_table):
            weights[to_vector(weights_table["feature"]) - self.eliminated.start] = (
                to_matrix(weights_table["weights"])
            )
        return weights


def _reindex_features(features: np.ndarray, eliminated: slice) -> np.ndarray:
    return features - (features >= eliminated.stop) * (
        eliminated.stop - eliminated.start
    )


def _pack_strips(
    eliminated: slice, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    row, col, value = extract_cells(pa.Table.from_batches(batch_list).sort_by("row"))
    features = row[row == col]
    diagonal = value[row == col]
    off_diagonal = row != col
    local_rows = features.searchsorted(row[off_diagonal])
    col = _reindex_features(col[off_diagonal], eliminated)
    value = value[off_diagonal]
    row_counts = np.bincount(np.arange(len(features)) // _STRIP_ROWS)
    entry_counts = np.bincount(local_rows // _STRIP_ROWS)
    flat_indices = (local_rows % _STRIP_ROWS * size + col).astype(np.int32)
    list_arrays = map(
        list_column,
        (features, diagonal, flat_indices, value),
        (row_counts, row_counts, entry_counts, entry_counts),
    )
    yield pa.record_batch(
        list(list_arrays), ["features", "squares", "places", "values"]
    )


def _unpack_strips(
    batches: Iterable[pa.RecordBatch], size: int, alpha: float
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each strip, its dense cross-product matrix and its inverse regularised diagonal as a column vector."""
    for strip in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        diagonal, flat_indices, values = (
            to_vector(strip[name].flatten()) for name in ("squares", "places", "values")
        )
        products = np.zeros((len(diagonal), size))
        products.put(flat_indices, values)
        yield strip, products, 1 / (diagonal[:, None] + alpha)


def _multiply_panel(
    bounds: np.ndarray, alpha: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    start, sums = None, 0.0
    for strip, products, inverse_diagonal in _unpack_strips(batches, bounds[-1], alpha):
        start, end = bounds[strip["panel"][0].as_py() :][:2]
        sums += (inverse_diagonal * products[:, start:end]).T @ products[:, start:]
    if start is not None:
        yield pa.record_batch({"first": [start], "sums": [sums.tobytes()]})


def _solve_singular(upper: np.ndarray, diagonal: np.ndarray) -> np.ndarray:
    """Solve a possibly singular symmetric system by block elimination. Its last column is the right-hand side.

    The first result column is a particular solution, followed by -1. The others span the null space and end in 0.
    Features are scaled using ``diagonal`` and eliminated in ascending order of it (rarest first) to limit rounding error.
    """
    n = len(diagonal)
    order = np.append(np.argsort(diagonal, kind="stable"), len(diagonal))
    scales = np.append(1 / np.sqrt(np.where(diagonal > 0, diagonal, 1)), 1)[order]
    factor, steps = np.zeros((n, n + 1)), []
    for start, end in pairwise([*range(0, n, _PIVOTS_AT_ONCE), n]):
        pivots = order[start:end, None]
        trailing = order[start:]
        rows = (
            upper[np.minimum(pivots, trailing), np.maximum(pivots, trailing)]
            * scales[start:end, None]
            * scales[start:]
        )
        rows -= factor[:start, start:end].T @ factor[:start, start:]
        eigenvalues, eigenvectors = np.linalg.eigh(rows[:, : end - start])
        in_null_space = eigenvalues < NOISE_TOLERANCE
        whitening = eigenvectors / np.sqrt(np.where(in_null_space, np.inf, eigenvalues))
        factor[start:end, start:] = whitening.T @ rows
        steps.append((start, end, whitening, eigenvectors[:, in_null_space]))

    solutions = np.zeros((n + 1, 1 + sum(step[3].shape[1] for step in steps)))
    next_col = 1
    solutions[n, 0] = -1
    for start, end, whitening, null_basis in reversed(steps):
        solutions[start:end] = -whitening @ (factor[start:end, end:] @ solutions[end:])
        solutions[start:end, next_col : next_col + null_basis.shape[1]] = null_basis
        next_col += null_basis.shape[1]
    return (solutions * scales[:, None])[np.argsort(order)]
