"""Manhattan and Euclidean distances between points, without materializing one-hot encodings.

Two one-hot vectors differ in two positions if their categories differ, and in one position if the query's
category is unseen. This holds for both absolute and squared differences.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from fitloom.functions.values import collection_literal
from fitloom.operators.one_hot import UNSEEN_CODE
from fitloom.plans.batches import to_matrix
from fitloom.plans.checkpoints import materialize_with_stats
from fitloom.plans.joins import lookup_join

DECIMALS = 9
"""Distances equal to this many decimal places are ties, which are broken by the lower id."""

_MINKOWSKI_POWERS = {"manhattan": 1, "euclidean": 2}


class Points(NamedTuple):
    """Numeric features and category codes held in memory by a task, one point per matrix row."""

    numbers: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch) -> Self:
        return cls(to_matrix(batch["numbers"]), to_matrix(batch["codes"]))

    @property
    def count(self) -> int:
        return len(self.numbers)

    @property
    def unseen(self) -> np.ndarray:
        """The number of unseen categories per point."""
        return (self.codes == UNSEEN_CODE).sum(axis=1)

    def part(self, rows: slice) -> Self:
        return Points(self.numbers[rows], self.codes[rows])

    def take(self, indices: np.ndarray) -> Self:
        return Points(
            self.numbers.take(indices, axis=0), self.codes.take(indices, axis=0)
        )


@dataclass(frozen=True)
class Metric:
    """A distance metric that can exclude features of ``numbers`` and ``codes`` by index.

    A *cost* is the sum of the per-feature terms, i.e. the distance before taking the final root.
    """

    norm: str
    label: str | None = None
    skipped_numbers: tuple[int, ...] = ()
    skipped_codes: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if self.norm not in _MINKOWSKI_POWERS:
            raise ValueError(
                f"The metric must be one of {list(_MINKOWSKI_POWERS)}, not {self.norm!r}."
            )

    @property
    def name(self) -> str:
        return self.label or self.norm

    @property
    def power(self) -> int:
        return _MINKOWSKI_POWERS[self.norm]

    def view(self, points: Points) -> Points:
        """Return the points without the excluded features."""
        numbers = np.delete(points.numbers, list(self.skipped_numbers), axis=1)
        codes = np.delete(points.codes, list(self.skipped_codes), axis=1)
        return Points(np.ascontiguousarray(numbers), np.ascontiguousarray(codes))

    def term(self, diffs: np.ndarray) -> np.ndarray:
        """Convert coordinate differences to absolute (Manhattan) or squared (Euclidean) values, in place."""
        return (
            np.abs(diffs, out=diffs) if self.power == 1 else np.square(diffs, out=diffs)
        )

    def distances(self, queries: Points, neighbours: Points) -> np.ndarray:
        """Compute row-wise distances between queries and neighbours. Both must already have `view` applied."""
        categorical = 2.0 * (queries.codes != neighbours.codes) - (
            queries.codes == UNSEEN_CODE
        )
        costs = np.einsum(
            "ij->i", self.term(queries.numbers - neighbours.numbers)
        ) + np.einsum("ij->i", categorical)
        return costs if self.power == 1 else np.sqrt(costs)

    def loosen(self, costs: np.ndarray) -> np.ndarray:
        """Add just enough tolerance to the costs to include all possible ties."""
        distances = np.maximum(costs, 0) ** (1 / self.power)
        return (distances * (1 + 1e-12) + 2 * 10.0**-DECIMALS) ** self.power

    def column(self, query: Column, neighbour: Column) -> Column:
        """Build a column expression for the distance between two structs of ``numbers`` and ``codes``."""

        def sum_terms(terms: Column, skipped: Sequence[int]) -> Column:
            included = F.filter(
                terms,
                lambda _, idx: ~array_contains(
                    collection_literal(skipped, "array<int>"), idx
                ),
            )
            return aggregate(included, lit(0.0), lambda acc, term: acc + term)

        numeric_terms = zip_with(
            query.numbers, neighbour.numbers, lambda x, y: F.abs(x - y) ** self.power
        )
        categorical_terms = zip_with(
            query.codes,
            neighbour.codes,
            lambda x, y: when(x == y, 0).when(x == UNSEEN_CODE, 1).otherwise(2),
        )
        cost = sum_terms(numeric_terms, self.skipped_numbers) + sum_terms(
            categorical_terms, self.skipped_codes
        )
        return cost if self.power == 1 else sqrt(cost)


MANHATTAN = Metric("manhattan")
EUCLIDEAN = Metric("euclidean")


def pair_distances(
    pairs: DataFrame, train: DataFrame, metrics: Sequence[Metric]
) -> DataFrame:
    """Add a column named after each metric with the distance from each point to the training row ``neighbour_id``."""
    neighbour_ids = pairs.select(col("neighbour_id").alias("id")).distinct()
    neighbours = (
        train.select("id", "numbers", "codes")
        .distinct()
        .join(neighbour_ids, "id", "left_semi")
    )
    joined = lookup_join(
        pairs,
        materialize_with_stats(neighbours.toDF("neighbour_id", "_numbers", "_codes")),
        "neighbour_id",
    )
    query = struct("numbers", "codes")
    neighbour = struct(col("_numbers").alias("numbers"), col("_codes").alias("codes"))
    return joined.select(
        *pairs.columns,
        *(metric.column(query, neighbour).alias(metric.name) for metric in metrics),
    )
