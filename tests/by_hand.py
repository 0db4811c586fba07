"""Simple, unoptimized, single-process reference implementations used to verify the distributed models."""

import math
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from statistics import median
from typing import Any, NamedTuple

import numpy as np

from fitloom.functions.values import MISSING_MARKERS
from fitloom.sources.houses import HOUSE_TYPES

Rows = Sequence[dict[str, Any]]


def fit_linear_model(
    design: np.ndarray, target: np.ndarray, alpha: float = 0.0
) -> tuple[np.ndarray, float]:
    """Return the minimum-norm weights and unpenalized intercept, using an SVD of the centered design matrix."""
    means = design.mean(axis=0)
    u, singular_values, vt = np.linalg.svd(design - means, full_matrices=False)
    nonzero = singular_values > 1e-9 * singular_values.max(initial=1)
    ridge_factors = singular_values[nonzero] / (singular_values[nonzero] ** 2 + alpha)
    weights = vt[nonzero].T @ (
        ridge_factors * (u[:, nonzero].T @ (target - target.mean()))
    )
    return weights, float(target.mean() - means @ weights)


def normalize_missing(value: Any) -> Any:
    """Convert NaN and missing-value markers to None, leaving other values unchanged."""
    return None if value in MISSING_MARKERS or value != value else value


class HouseModel:
    """Log-price regression on a dense design matrix, with either all-categorical or typed features."""

    def __init__(self, train: Rows, typed: bool, alpha: float = 0.0):
        self.fills = {}
        self.scales = {}
        self.positions = {}
        for name in (name for name in HOUSE_TYPES if name not in ("id", "saleprice")):
            values = [normalize_missing(row[name]) for row in train]
            non_null = [value for value in values if value is not None]
            if typed and non_null and HOUSE_TYPES[name] == "double":
                self.fills[name] = median(non_null)
                imputed = non_null + [self.fills[name]] * (len(values) - len(non_null))
                self.scales[name] = (
                    np.mean(imputed),
                    np.std(imputed) if len(set(non_null)) > 1 else 1.0,
                )
                self.positions[name, None] = len(self.positions)
            elif non_null or not typed:
                counts = Counter(non_null if typed else values)
                self.fills[name] = (
                    min(counts, key=lambda value: (-counts[value], value))
                    if typed
                    else None
                )
                self.positions |= {
                    (name, value): len(self.positions) + i
                    for i, value in enumerate(counts)
                }
        self.names = [self._name(name, value, typed) for name, value in self.positions]
        self.weights, self.intercept = fit_linear_model(
            self._design(train), self.targets(train), alpha
        )

    def _name(self, column: str, value: Any, typed: bool) -> str:
        if column in self.scales:
            return f"num__{column}"
        text = (
            np.format_float_positional(value, trim="-")
            if isinstance(value, float)
            else value
        )
        return f"{'cat__' if typed else ''}{column}_{'nan' if value is None else text}"

    def _design(self, rows: Rows) -> np.ndarray:
        design = np.zeros((len(rows), len(self.positions)))
        for features, row in zip(design, rows):
            for name, fill_value in self.fills.items():
                value = (
                    fill_value if normalize_missing(row[name]) is None else row[name]
                )
                if name in self.scales:
                    features[self.positions[name, None]] = (
                        value - self.scales[name][0]
                    ) / self.scales[name][1]
                elif (name, value) in self.positions:
                    features[self.positions[name, value]] = 1
        return design

    @staticmethod
    def targets(rows: Rows) -> np.ndarray:
        return np.log1p([row["saleprice"] for row in rows])

    def scores(self, rows: Rows) -> np.ndarray:
        return self._design(rows) @ self.weights + self.intercept

    def prices(self, rows: Rows) -> list[tuple[int, float]]:
        return list(
            zip((row["id"] for row in rows), np.expm1(self.scores(rows)).tolist())
        )

    def rmsle(self, rows: Rows) -> float:
        return math.sqrt(np.mean((self.scores(rows) - self.targets(rows)) ** 2))

    def extremes(self) -> list[tuple[str, int, str, float]]:
        feature_weights = list(zip(self.names, self.weights.tolist()))
        return [
            (side, rank, *entry)
            for side, sign in (("high", -1), ("low", 1))
            for rank, entry in enumerate(
                sorted(feature_weights, key=lambda x: (sign * round(x[1], 6), x[0]))[
                    :10
                ],
                1,
            )
        ]


def nearest(
    train: Sequence[tuple],
    query_values: Sequence[float],
    query_codes: Sequence[int],
    norm_order: int,
) -> list[tuple]:
    """Rank (id, label, values, codes) rows by distance with one-hot encoded codes. Return (id, label, distance), nearest first."""
    num_categories = 1 + max((code for row in train for code in row[3]), default=0)

    def to_dense_vector(values: Sequence[float], codes: Sequence[int]) -> np.ndarray:
        return np.array(
            [*values, *(float(position in codes) for position in range(num_categories))]
        )

    query = to_dense_vector(query_values, query_codes)
    distances = [
        (
            row[0],
            row[1],
            float(np.linalg.norm(query - to_dense_vector(*row[2:]), norm_order)),
        )
        for row in train
    ]
    return sorted(distances, key=lambda entry: (round(entry[2], 9), entry[0]))


class AveragedModel(NamedTuple):
    weights: dict[str, Fraction]
    updates: int

    def score(self, sentence: str | None) -> Fraction:
        return sum(
            self.weights.get(token, 0) for token in [*(sentence or "").split(), ""]
        )

    def errors(self, reviews: Rows) -> int:
        return sum(
            label_sign(row) * self.score(row["sentence"]) <= 0 for row in reviews
        )


def label_sign(review: dict[str, Any]) -> int:
    return 1 if review["target"] == "+" else -1


def train_perceptron(
    train: Rows, epochs: int, num_shards: int, min_count: int = 1
) -> list[AveragedModel]:
    """Return the averaged model after each epoch, using exact fractions. Rows are sharded by ``hash`` if present, else by id."""
    counts = Counter(
        token for row in train for token in (row["sentence"] or "").split()
    )
    global_weights, weight_sums, models = Counter(), Counter({"": 0}), []
    for epoch in range(1, epochs + 1):
        weight_sums.update(
            {token: weight * len(train) for token, weight in global_weights.items()}
        )
        mixed_weights, updates = global_weights.copy(), 0
        for shard in range(num_shards):
            rows = [
                row for row in train if row.get("hash", row["id"]) % num_shards == shard
            ]
            rows.sort(key=lambda row: row["id"])
            deltas = Counter()
            for step, row in enumerate(rows):
                features = [
                    token
                    for token in (row["sentence"] or "").split()
                    if counts[token] >= min_count
                ] + [""]
                if (
                    label_sign(row)
                    * sum(global_weights[token] + deltas[token] for token in features)
                    <= 0
                ):
                    updates += 1
                    for token in features:
                        deltas[token] += label_sign(row)
                        weight_sums[token] += label_sign(row) * (len(rows) - step)
            mixed_weights.update(
                {token: Fraction(delta, num_shards) for token, delta in deltas.items()}
            )
        global_weights = mixed_weights
        models.append(
            AveragedModel(
                {
                    t: Fraction(s, epoch * len(train) + 1)
                    for t, s in weight_sums.items()
                },
                updates,
            )
        )
    return models
