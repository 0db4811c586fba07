"""Linear regression solvers that compute weights from a table of cross-products (the Gram matrix).

A full one-hot design is singular, so many weight vectors fit equally well. All solvers return the minimum-norm
solution, with the intercept excluded from the norm and the penalty. That choice determines the reported weights
and the predictions for unseen categories; MLlib's solver picks a different solution.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.operators.linear.elimination import Elimination
from fitloom.operators.linear.products import NOISE_TOLERANCE, extract_cells
from fitloom.plans.blocks import persist_blocks, pack_blocks, broadcast_task
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.partitioning import estimate_num_tasks

DENSE_WIDTH_SETTING = "spark.fitloom.denseSolverWidth"
DEFAULT_DENSE_WIDTH = 1_500
REMAINDER_SETTING = "spark.fitloom.eliminationRemainder"
DEFAULT_REMAINDER = 4_096
MAX_WIDTH = 2_000_000

# Tolerances on each weight's distance from its optimum given the others, relative to the target's RMS: the preferred
# tolerance, and a looser one for when rounding error stalls convergence.
_AIM, _ACCEPTED = 1e-11, 1e-9
_MAX_ITERATIONS = 20_000
_MAX_STALLED_ITERATIONS = 20
# The number of random probe vectors, and the relative recovery error above which a feature is undetermined.
_DRAWS, _MISSED = 2, 1e-5
_MAX_UNDETERMINED = 1_500
_MAX_DEFLATED = 1024
_DEFLATION_VALUES = 8_000_000
_FEWEST_CELLS_PER_TASK = 400_000
_MOST_CELLS_PER_TASK = 4_000_000
_PANEL_VALUES = 1 << 22

_Operator = Callable[[np.ndarray], np.ndarray]


class LinearFits(NamedTuple):
    """One fit per ridge penalty: a column of ``weights`` and an intercept. Penalty 0 is ordinary least squares."""

    alphas: tuple[float, ...]
    weights: np.ndarray
    intercepts: np.ndarray
    rows: int


class _MarginalStats(NamedTuple):
    """Row count, target mean and RMS, and each feature's mean, sum of squares and centred target cross-product."""

    rows: float
    target_mean: float
    target_size: float
    means: np.ndarray
    squares: np.ndarray
    moments: np.ndarray


def solve(
    products_df: DataFrame,
    width: int,
    alphas: Sequence[float] = (0.0,),
    one_hot_sizes: Sequence[int] = (),
) -> LinearFits:
    """Minimise the sum of squared errors plus ``alpha`` times the sum of squared weights, for each alpha.

    For a narrow model, the table is collected to the driver and eigendecomposed. For a wider one, it stays on the
    executors, which eliminate the highest-cardinality one-hot column if few enough features remain; ``one_hot_sizes``
    gives the cardinality of each such column. Otherwise, the conjugate gradient solver is used, which raises an
    `ArithmeticError` unless every weight converges. No solver rescans the training rows.
    """
    alphas = tuple(map(float, alphas))
    if not alphas or min(alphas) < 0:
        raise ValueError(
            f"Give at least one penalty and no negative one, unlike {alphas}."
        )
    if width > MAX_WIDTH:
        raise ValueError(
            f"A linear model has at most {MAX_WIDTH} features, not {width}."
        )
    if width <= int(
        products_df.sparkSession.conf.get(DENSE_WIDTH_SETTING, str(DEFAULT_DENSE_WIDTH))
    ):
        stats, weights = _solve_dense(products_df, width, alphas)
    else:
        stats, weights = _solve_distributed(products_df, width, alphas, one_hot_sizes)
    return LinearFits(
        alphas, weights, stats.target_mean - stats.means @ weights, int(stats.rows)
    )


def _compute_marginal_stats(table: pa.Table, width: int) -> _MarginalStats:
    row, col, value = extract_cells(table)
    masks = col == width, col > width, row == col
    sums, products, squares = (
        np.bincount(row, value * mask, width + 2) for mask in masks
    )
    n_rows, target_sum = sums[width], products[width]
    if not n_rows:
        raise ValueError("A linear model needs at least one training row.")
    means = sums[:width] / n_rows
    rms = math.sqrt(products[-1] / n_rows)
    return _MarginalStats(
        n_rows,
        target_sum / n_rows,
        rms,
        means,
        squares[:width],
        products[:width] - means * target_sum,
    )


def _eigendecompose(
    table: pa.Table, stats: _MarginalStats, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Eigendecompose the centred Gram matrix restricted to ``features``, which must be in ascending order.

    Features are normalised first, so a rare category is distinguishable from numerical noise at any row count.
    """
    row, col, value = extract_cells(table)
    selected = np.isin(row, features) & np.isin(col, features)
    row = features.searchsorted(row[selected])
    col = features.searchsorted(col[selected])
    gram = np.zeros((len(features),) * 2)
    means = stats.means[features]
    squares = stats.squares[features]
    gram[row, col] = gram[col, row] = value[selected]
    scales = 1 / np.sqrt(np.where(squares > 0, squares, 1))[:, None]
    eigvals, eigvecs = np.linalg.eigh(
        scales * (gram - np.outer(means, stats.rows * means)) * scales.T
    )
    return eigvals, scales * eigvecs


def _solve_dense(
    products_df: DataFrame, width: int, alphas: Sequence[float]
) -> tuple[_MarginalStats, np.ndarray]:
    table = products_df.toArrow()
    stats = _compute_marginal_stats(table, width)
    eigvals, eigvecs = _eigendecompose(table, stats, np.arange(width))
    in_null_space = eigvals < NOISE_TOLERANCE
    retained = eigvecs[:, ~in_null_space]
    null_basis = np.linalg.qr(eigvecs[:, in_null_space]).Q
    basis = retained - null_basis @ (null_basis.T @ retained)
    hessian = np.diag(eigvals[~in_null_space])
    penalty_matrix = basis.T @ basis
    rhs = stats.moments @ retained
    return stats, basis @ np.column_stack(
        [np.linalg.solve(hessian + alpha * penalty_matrix, rhs) for alpha in alphas]
    )


def _solve_distributed(
    products_df: DataFrame,
    width: int,
    alphas: Sequence[float],
    one_hot_sizes: Sequence[int],
) -> tuple[_MarginalStats, np.ndarray]:
    materialized = materialize_with_stats(products_df)
    row = F.col("row")
    col = F.col("col")
    stats = _compute_marginal_stats(
        materialized.frame.where((row == col) | (col >= width)).toArrow(), width
    )
    one_hot_slices = list(
        starmap(
            slice,
            pairwise(accumulate(one_hot_sizes, initial=width - sum(one_hot_sizes))),
        )
    )
    max_remaining = int(
        products_df.sparkSession.conf.get(REMAINDER_SETTING, str(DEFAULT_REMAINDER))
    )
    if one_hot_slices and width - max(one_hot_sizes) <= max_remaining:
        elimination = Elimination.of(
            materialized, width, one_hot_slices[np.argmax(one_hot_sizes)]
        )
        fits = list(map(elimination.weights, alphas))
        if all(fit is not None for fit in fits):
            return stats, np.column_stack(fits)
    return stats, _solve_weights_iteratively(
        materialized, stats, alphas, one_hot_slices
    )


def _solve_weights_iteratively(
    products: SizedFrame,
    stats: _MarginalStats,
    alphas: Sequence[float],
    one_hot_slices: list[slice],
) -> np.ndarray:
    """Solve with fast Jacobi-preconditioned conjugate gradients, then project to the minimum-norm solution.

    Falls back to the slower unscaled solver if too many weights are undetermined.
    """
    width = len(stats.means)
    row = F.col("row")
    col = F.col("col")
    upper_df = products.frame.where(col < width)
    symmetric_df = upper_df.union(upper_df.where(row < col).select(col, row, "value"))
    spark = upper_df.sparkSession
    n_cells = 2 * products.rows
    n_partitions = min(
        math.ceil(n_cells / _FEWEST_CELLS_PER_TASK),
        estimate_num_tasks(spark, n_cells, _MOST_CELLS_PER_TASK),
    )
    blocks = persist_blocks(
        pack_blocks(symmetric_df.repartition(n_partitions, "row"), _to_csr_block)
    )
    full_columns = [
        span
        for span in one_hot_slices
        if abs(stats.squares[span].sum() - stats.rows) < 0.5
    ]
    matmul_task = broadcast_task(
        blocks.context,
        lambda block, vectors: (block[0], _csr_matmul(*block[1:], vectors)),
    )
    equations = _NormalEquations(
        lambda vectors: blocks.map(matmul_task(vectors)),
        stats,
        full_columns,
        np.array(alphas),
    )
    try:
        if stats.rows > width:
            weights, undetermined = equations.solve_scaled()
            if len(undetermined) <= _MAX_UNDETERMINED:
                indices_sql = ", ".join(map(str, [width, *undetermined]))
                submatrix = upper_df.where(
                    f"`row` IN ({indices_sql}) AND `col` IN ({indices_sql})"
                ).toArrow()
                eigvals, eigvecs = _eigendecompose(submatrix, stats, undetermined)
                return equations.shorten(
                    weights, undetermined, eigvecs[:, eigvals < NOISE_TOLERANCE]
                )
        return equations.solve_unscaled()
    finally:
        blocks.unpersist()


@dataclass(frozen=True)
class _NormalEquations:
    """The normal equations for each penalty, with matrix-vector products computed on the executors (``times``).

    A null-space direction changes the weights without changing any prediction. One example is adding a constant to all
    weights of a *full* column, a one-hot column with an indicator set in every row. Features involved in any other
    null-space direction, such as two categories that occur only in the same single row, are *undetermined*.
    """

    times: Callable[[np.ndarray], RDD]
    margins: _MarginalStats
    full_columns: list[slice]
    penalties: np.ndarray

    def multiply(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the centred Gram matrix by ``vectors`` in one Spark job."""
        result = -np.outer(
            self.margins.rows * self.margins.means, self.margins.means @ vectors
        )
        for rows, values in self.times(vectors).collect():
            result[rows] += values
        return result

    def solve_scaled(self) -> tuple[np.ndarray, np.ndarray]:
        """Return optimal weights, not necessarily of minimum norm, and the indices of the undetermined features.

        The same passes also fit the predictions of random probe weights. Each probe's recovery error is a random
        null-space vector.
        """
        squares = self.margins.squares[:, None]
        probes = (
            np.random.default_rng(0).standard_normal((len(squares), _DRAWS))
            * self.margins.target_size
        )
        penalties = np.append(np.zeros(_DRAWS), self.penalties)
        diagonal = np.where(squares > 0, squares, 1) + penalties
        rhs = np.hstack([self.multiply(probes), self._moments()])
        solutions = self._search(rhs, penalties, lambda residuals: residuals / diagonal)
        errors = probes - solutions[:, :_DRAWS]
        for span in self.full_columns:
            median_idx = np.argsort(errors[span, 0])[(span.stop - span.start) // 2]
            errors[span] = errors[span] - errors[span][median_idx]
        return solutions[:, _DRAWS:], np.flatnonzero(
            np.abs(errors).max(axis=1) > _MISSED * self.margins.target_size
        )

    def shorten(
        self, weights: np.ndarray, features: np.ndarray, null_vectors: np.ndarray
    ) -> np.ndarray:
        """Minimise the norm by projecting out each full column's mean and the ``null_vectors`` over ``features``."""
        basis = np.linalg.qr(null_vectors).Q
        projected = self._levelled(weights)
        basis_gram = np.eye(basis.shape[1])
        for span in self.full_columns:
            basis_sums = basis[(span.start <= features) & (features < span.stop)].sum(
                axis=0
            )
            basis_gram -= np.outer(basis_sums, basis_sums) / (span.stop - span.start)
        projected[features] -= basis @ np.linalg.solve(
            basis_gram, basis.T @ projected[features]
        )
        return self._levelled(projected)

    def solve_unscaled(self) -> np.ndarray:
        """Return minimum-norm weights by iterating from zero, orthogonal to the null space. Takes many more steps."""
        return self._search(
            self._moments(),
            self.penalties,
            _build_nystrom_preconditioner(self.multiply, self.margins, self.penalties),
        )

    def _levelled(self, weights: np.ndarray) -> np.ndarray:
        centred = weights.copy()
        for span in self.full_columns:
            centred[span] -= centred[span].mean(axis=0)
        return centred

    def _moments(self) -> np.ndarray:
        """Repeat the moments for each penalty, correcting rounding error so each full column's moments sum to zero."""
        moments = self.margins.moments.copy()
        for span in self.full_columns:
            moments[span] -= self.margins.means[span] * moments[span].sum()
        return np.tile(moments[:, None], len(self.penalties))

    def _search(
        self, rhs: np.ndarray, penalties: np.ndarray, precondition: _Operator
    ) -> np.ndarray:
        squares = self.margins.squares[:, None]
        scales = np.where(
            squares > 0,
            np.maximum(self.margins.target_size * squares, np.finfo(float).tiny),
            np.inf,
        )
        return _conjugate_gradients(
            lambda x: self.multiply(x) + x * penalties, precondition, rhs, scales
        )


def _to_csr_block(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    """Convert complete matrix rows to a CSR block of row indices, row offsets, column indices and values."""
    row, col, value = extract_cells(
        pa.Table.from_batches(batches).sort_by(
            [("row", "ascending"), ("col", "ascending")]
        )
    )
    # Downcast when lossless: every iteration rereads the block, and one-hot counts fit in float32.
    value_f32 = value.astype(np.float32)
    col = col.astype(np.min_scalar_type(col.max()))
    value = value_f32 if np.array_equal(value_f32, value) else value
    return *np.unique(row, return_index=True), col, value


def _csr_matmul(
    row_offsets: np.ndarray, col: np.ndarray, value: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply CSR rows by ``vectors``, densifying one panel at a time if enough vectors amortise the cost."""
    width, n_vectors = vectors.shape
    if len(value) * n_vectors < 8 * len(row_offsets) * width:
        return np.column_stack(
            [
                np.add.reduceat(value * vector.take(col), row_offsets)
                for vector in vectors.T
            ]
        )
    indptr = np.append(row_offsets, len(value))
    rows_per_panel = max(1, _PANEL_VALUES // width)
    results = []
    for start in range(0, len(row_offsets), rows_per_panel):
        panel_indptr = indptr[start : start + rows_per_panel + 1]
        panel = np.zeros((len(panel_indptr) - 1, width))
        cells = slice(panel_indptr[0], panel_indptr[-1])
        panel[np.repeat(np.arange(len(panel)), np.diff(panel_indptr)), col[cells]] = (
            value[cells]
        )
        results.append(panel @ vectors)
    return np.concatenate(results)


def _build_nystrom_preconditioner(
    multiply: _Operator, stats: _MarginalStats, penalties: np.ndarray
) -> _Operator:
    """Build a preconditioner that deflates the top eigenvalues to the smallest of them (Frangella et al., 2023)."""
    width = len(stats.means)
    basis = np.random.default_rng(0).standard_normal(
        (width, min(width, _MAX_DEFLATED, _DEFLATION_VALUES // width))
    )
    for _ in range(2):
        basis = np.linalg.qr(multiply(basis)).Q
    eigvals, subspace_eigvecs = np.linalg.eigh(basis.T @ multiply(basis))
    is_significant = eigvals > math.sqrt(NOISE_TOLERANCE) * stats.squares.max()
    eigvals = eigvals[is_significant, None]
    eigvecs = basis @ subspace_eigvecs[:, is_significant]
    corrections = (eigvals[:1] + penalties) / (eigvals + penalties) - 1
    return lambda residuals: residuals + eigvecs @ (
        corrections * (eigvecs.T @ residuals)
    )


def _conjugate_gradients(
    multiply: _Operator, precondition: _Operator, rhs: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Solve for each column of ``rhs``, testing convergence on residuals divided by the per-feature ``scales``."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    best = solution.copy()
    best_error = np.full(solution.shape[1], np.inf)
    stall_count = np.zeros(solution.shape[1])
    direction = np.zeros_like(solution)
    rho = np.ones(solution.shape[1])
    for _ in range(_MAX_ITERATIONS):
        error = np.abs(residual / scales).max(axis=0)
        improved = error < best_error
        best[:, improved], best_error[improved] = solution[:, improved], error[improved]
        stall_count = np.where(improved, 0, stall_count + 1)
        active = best_error > np.where(
            stall_count < _MAX_STALLED_ITERATIONS, _AIM, _ACCEPTED
        )
        if not active.any():
            return best
        if not np.isfinite(error[active]).all():
            break
        preconditioned = precondition(residual)
        rho, rho_prev = (residual * preconditioned).sum(axis=0), rho
        direction = (
            preconditioned
            + np.divide(rho, rho_prev, out=np.zeros_like(rho), where=active) * direction
        )
        product = multiply(direction)
        step_size = np.divide(
            rho, (direction * product).sum(axis=0), out=np.zeros_like(rho), where=active
        )
        solution += step_size * direction
        residual -= step_size * product
    raise ArithmeticError(
        f"The linear fit did not converge; a weight is still off by {best_error.max():.1e}."
    )
