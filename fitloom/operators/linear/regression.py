"""Linear regression on a log-transformed target, bundled with its feature encoder."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from fitloom.functions.targets import from_log_space, to_log_space
from fitloom.functions.values import named, rounded_sort_key
from fitloom.operators.encoding import TableEncoder
from fitloom.operators.linear.products import cross_products
from fitloom.operators.linear.solvers import LinearFits, solve
from fitloom.operators.metrics import rmse, top_rows
from fitloom.plans.batches import to_vector
from fitloom.plans.partitioning import rebalance_scan, union_with_key
from fitloom.sources.versions import Version


class Evaluation(NamedTuple):
    """The number of scored rows and the log-space RMSE of each fit."""

    rows: int
    rmsle: list[float | None]


@dataclass(frozen=True)
class LogTargetRegression:
    """Regression on ``ln(1 + target)`` with one fit per ridge penalty. Predictions use the first fit."""

    encoder: TableEncoder
    fits: LinearFits

    @classmethod
    def fit(
        cls,
        encoder: TableEncoder,
        train_df: DataFrame,
        target_col: str,
        alphas: Sequence[float] = (0.0,),
    ) -> Self:
        """Fit a model for each ridge penalty in a single pass over ``train_df``."""
        return cls.from_products(
            encoder, cls.products(encoder, train_df, target_col), alphas
        )

    @classmethod
    def from_products(
        cls, encoder: TableEncoder, products_df: DataFrame, alphas: Sequence[float]
    ) -> Self:
        """Fit a model for each ridge penalty from a Gram matrix, without rescanning the training data."""
        return cls(
            encoder,
            solve(
                products_df,
                encoder.width,
                alphas,
                [column.size for column in encoder.one_hot.columns],
            ),
        )

    @staticmethod
    def products(encoder: TableEncoder, df: DataFrame, target_col: str) -> DataFrame:
        """Compute the Gram matrix of the encoded features and log-transformed target."""
        return cross_products(
            encoder.transform(rebalance_scan(df)),
            to_log_space(named(target_col)),
            encoder.width,
        )

    def only(self, alpha: float) -> Self:
        """Return a model containing only the fit for ``alpha``."""
        fit_indices = [self.fits.alphas.index(alpha)]
        fit = LinearFits(
            (alpha,),
            self.fits.weights[:, fit_indices],
            self.fits.intercepts[fit_indices],
            self.fits.rows,
        )
        return LogTargetRegression(self.encoder, fit)

    @property
    def baseline(self) -> float:
        """The prediction for a row whose features are all zero."""
        return float(np.expm1(self.fits.intercepts[0]))

    def _scores(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return the imputed DataFrame with category weights attached, and a score expression for each fit."""
        numeric = self.encoder.numeric
        weights = self.fits.weights
        weighted_df, category_weights = self.encoder.one_hot.with_weights(
            self.encoder.impute(df), weights[len(numeric) :]
        )
        scores = []
        for fit_index, intercept in enumerate(self.fits.intercepts.tolist()):
            terms = [
                column.scaled() * weight
                for column, weight in zip(numeric, weights[:, fit_index].tolist())
            ]
            scores.append(
                _balanced_sum(
                    [lit(intercept), *terms, *(w[fit_index] for w in category_weights)]
                )
            )
        return weighted_df, scores

    def predict(self, df: DataFrame, floor: float | None = None) -> DataFrame:
        """Return the imputed DataFrame with ``score`` in log space and ``prediction`` on the original target scale."""
        weighted_df, (score,) = self.only(self.fits.alphas[0])._scores(df)
        scored_df = weighted_df.withColumn("score", score).drop(
            *set(weighted_df.columns) - set(df.columns)
        )
        return scored_df.withColumn("prediction", from_log_space(col("score"), floor))

    def evaluate(self, df: DataFrame, target_col: str) -> Evaluation:
        """Compute the RMSLE of every fit in a single pass over ``df``."""
        weighted_df, scores = self._scores(df)
        scored_df = weighted_df.select(
            to_log_space(named(target_col)).alias("target"),
            array(*scores).alias("scores"),
        )
        errors = (rmse(col("target"), col("scores")[i]) for i in range(len(scores)))
        return Evaluation(*scored_df.agg(F.count("*"), array(*errors)).first())

    def _numbered_weights(self, spark: SparkSession) -> DataFrame:
        num_features, num_fits = self.fits.weights.shape
        columns = {
            "feature_index": np.repeat(np.arange(num_features), num_fits),
            "fit": np.tile(np.arange(num_fits), num_features),
            "alpha": np.tile(self.fits.alphas, num_features),
            "weight": self.fits.weights.ravel(),
        }
        return spark.createDataFrame(pa.table(columns))

    def weight_table(self, prefixed: bool = True) -> DataFrame:
        """Return the ``weight`` for each combination of ``alpha`` and ``feature`` name."""
        features_df = self.encoder.features(prefixed)
        weights_df = self._numbered_weights(features_df.sparkSession)
        return weights_df.join(features_df, "feature_index").select(
            "alpha", "feature", "weight"
        )

    def write(self, spark: SparkSession, version: Version) -> None:
        """Save column roles, statistics, categories and weights to the version being published."""
        self._numbered_weights(spark).write.parquet(f"{version.path}/weights")
        version.details.update(
            encoder=self.encoder.save(version.path),
            alphas=self.fits.alphas,
            intercepts=self.fits.intercepts.tolist(),
            rows=self.fits.rows,
        )

    @classmethod
    def read(cls, spark: SparkSession, version: Version) -> Self:
        """Load a model saved by `write`."""
        metadata = version.details
        table = spark.read.parquet(f"{version.path}/weights").toArrow()
        encoder = TableEncoder.load(spark, version.path, metadata["encoder"])
        weights = np.zeros((encoder.width, len(metadata["alphas"])))
        weights[to_vector(table["feature_index"]), to_vector(table["fit"])] = to_vector(
            table["weight"]
        )
        fits = LinearFits(
            tuple(metadata["alphas"]),
            weights,
            np.array(metadata["intercepts"]),
            metadata["rows"],
        )
        return cls(encoder, fits)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum columns as a balanced binary tree to keep the expression shallow."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def extreme_weights(weights_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the largest (``side`` 'high') and smallest ('low') weights, breaking ties at six decimals by feature."""
    sort_key = rounded_sort_key(col("weight"), 6)
    sort_orders = {"high": sort_key.desc(), "low": sort_key.asc()}
    extremes_df = union_with_key(
        "side",
        {
            side: top_rows(weights_df, [order, "feature"], count)
            for side, order in sort_orders.items()
        },
    )
    return extremes_df.select("side", "place", "feature", "weight")
