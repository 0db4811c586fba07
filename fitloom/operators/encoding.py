"""Turning a mixed table into model input, by statistics that are fitted on training rows alone.

An encoded row has ``numbers``, its filled and scaled numeric features, and ``codes``, the positions of its
categories. Features are numbered through the numbers first and the categories after them.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    size,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import NumericType

from fitloom.functions.values import collection_literal, named
from fitloom.operators.one_hot import UNSEEN_CODE, OneHotModel
from fitloom.operators.profile import NumericProfile, counts_and_ranges
from fitloom.plans.checkpoints import materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import create_local_frame, run_concurrently

NUMBER_PREFIX = "num__"
CATEGORY_PREFIX = "cat__"


class ColumnRoles(NamedTuple):
    """Feature column names, grouped by encoding type."""

    numeric: list[str]
    categorical: list[str]


def infer_column_roles(
    df: DataFrame, exclude: Collection[str], code_columns: Collection[str] = ()
) -> ColumnRoles:
    """Classify columns by data type. Numeric ``code_columns`` are treated as categorical and listed last."""
    feature_fields = [field for field in df.schema if field.name not in exclude]
    numeric_cols = [
        field.name
        for field in feature_fields
        if isinstance(field.dataType, NumericType)
    ]
    non_numeric_cols = [
        field.name for field in feature_fields if field.name not in numeric_cols
    ]
    numeric_code_cols = [name for name in numeric_cols if name in code_columns]
    return ColumnRoles(
        [name for name in numeric_cols if name not in numeric_code_cols],
        non_numeric_cols + numeric_code_cols,
    )


@dataclass(frozen=True)
class NumericColumn:
    """A numeric feature, imputed with ``fill`` and scaled as ``low + (value - centre) / unit``."""

    name: str
    n_present: int
    fill: float | None = None
    centre: float = 0.0
    unit: float = 1.0
    low: float = 0.0

    @classmethod
    def ranged(
        cls, stats: Row, low: float, high: float, fill: float | None = None
    ) -> Self:
        """Create a feature min-max scaled to ``[low, high]`` without clipping. A zero range is treated as 1."""
        if not low < high:
            raise ValueError(f"A scaling range must rise, unlike [{low}, {high}].")
        scale = ((stats.max_value - stats.min_value) or 1.0) / (high - low)
        return cls(
            stats.column_name, stats.n_present, fill, stats.min_value, scale, low
        )

    def filled(self) -> Column:
        return coalesce(named(self.name), lit(self.fill))

    def scaled(self) -> Column:
        """Return the scaling expression. The column must already be imputed."""
        return (named(self.name) - self.centre) / self.unit + self.low


def fit_min_max_scalers(
    profile: NumericProfile, columns: Sequence[str], low: float, high: float
) -> tuple[NumericColumn, ...]:
    """Fit median imputation and min-max scaling to ``[low, high]``, skipping all-null columns."""
    stats_by_column = {
        row.column_name: row for row in profile.statistics().collect() if row.n_present
    }
    selected_stats = [
        stats_by_column[name] for name in columns if name in stats_by_column
    ]
    return tuple(
        NumericColumn.ranged(row, low, high, row.median_value) for row in selected_stats
    )


def fit_median_imputers(
    profile: NumericProfile, columns: Sequence[str], standardise: bool
) -> tuple[NumericColumn, ...]:
    """Fit median imputation, optionally followed by standardisation, skipping all-null columns."""
    stats_by_column = {
        row.column_name: row for row in profile.statistics().collect() if row.n_present
    }

    def fit_column(name: str) -> NumericColumn:
        stats = stats_by_column[name]
        scaling = (
            (stats.filled_mean, stats.filled_deviation or 1.0) if standardise else ()
        )
        return NumericColumn(name, stats.n_present, stats.median_value, *scaling)

    return tuple(fit_column(name) for name in columns if name in stats_by_column)


@dataclass(frozen=True)
class TableEncoder:
    """Fitted imputation, scaling and one-hot encoding. Missing values must be null."""

    numeric: tuple[NumericColumn, ...]
    one_hot: OneHotModel

    @property
    def width(self) -> int:
        return len(self.numeric) + self.one_hot.width

    def impute(self, df: DataFrame) -> DataFrame:
        """Impute numeric nulls with the median and, unless null is its own category, categorical nulls with the mode."""
        fill_values = {
            column.name: lit(column.fill)
            for column in self.numeric
            if column.fill is not None
        }
        if self.one_hot.missing is None:
            dtypes = dict(df.dtypes)
            fill_values |= {
                column.name: lit(column.mode).cast(dtypes[column.name])
                for column in self.one_hot.columns
            }
        return df.withColumns(
            {name: coalesce(named(name), fill) for name, fill in fill_values.items()}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values and add the ``numbers`` and ``codes`` columns."""
        numeric_features = array(*(column.scaled() for column in self.numeric)).cast(
            "array<double>"
        )
        return self.one_hot.transform(self.impute(df)).withColumn(
            "numbers", numeric_features
        )

    def features(self, prefixed: bool = True) -> DataFrame:
        """One row per feature: its index, name, column, category, training rows and whether it fills gaps."""
        number_prefix, category_prefix = (
            (NUMBER_PREFIX, CATEGORY_PREFIX) if prefixed else ("", "")
        )
        vocabulary_df = self.one_hot.entries.frame
        numeric_df = create_local_frame(
            vocabulary_df.sparkSession,
            [
                (i, number_prefix + c.name, c.name, None, c.n_present)
                for i, c in enumerate(self.numeric)
            ],
            "feature_index bigint, feature string, column_name string, category string, n_rows bigint",
        )
        categorical_df = vocabulary_df.select(
            (col("code").cast("bigint") + len(self.numeric)).alias("feature_index"),
            concat(lit(category_prefix), "column_name", lit("_"), "category").alias(
                "feature"
            ),
            "column_name",
            "category",
            "n_rows",
        )
        fill_values = {
            column.name: column.mode
            for column in self.one_hot.columns
            if self.one_hot.missing is None
        }
        is_fill = try_element_at(
            collection_literal(fill_values, "map<string,string>"), col("column_name")
        ) == col("category")
        return numeric_df.unionByName(categorical_df).withColumn(
            "is_fill", is_fill.eqNullSafe(True)
        )

    def sparse_vector(self) -> dict[str, Column]:
        """Return ``indices`` and ``values`` expressions for all numeric features (even zeros) and active indicators."""
        num_numeric = len(self.numeric)
        known_codes = array_remove("codes", UNSEEN_CODE)
        category_indices = F.transform(
            known_codes, lambda code: code.cast("bigint") + num_numeric
        )
        return {
            "indices": concat(
                collection_literal(list(range(num_numeric)), "array<bigint>"),
                category_indices,
            ),
            "values": concat("numbers", array_repeat(lit(1.0), size(known_codes))),
        }

    def long_form(self, df: DataFrame, key: str) -> DataFrame:
        """Encode ``df`` in long format: one row of ``key``, ``feature`` and ``feature_value`` per sparse vector entry."""
        vectors_df = self.transform(df).withColumns(self.sparse_vector())
        entries_df = vectors_df.select(
            key,
            inline(arrays_zip("indices", "values")).alias(
                "feature_index", "feature_value"
            ),
        )
        feature_names = materialize_with_stats(
            self.features().select("feature_index", "feature")
        )
        return lookup_join(entries_df, feature_names, "feature_index").select(
            key, "feature", "feature_value"
        )

    def save(self, path: str) -> dict[str, Any]:
        """Write the categories under ``path`` and return the remaining metadata for the manifest."""
        return {
            "numeric": [asdict(c) for c in self.numeric],
            "one_hot": self.one_hot.save(f"{path}/categories"),
        }

    @classmethod
    def load(cls, spark: SparkSession, path: str, metadata: dict[str, Any]) -> Self:
        """Load an encoder written by `save`."""
        numeric = tuple(NumericColumn(**column) for column in metadata["numeric"])
        return cls(
            numeric, OneHotModel.load(spark, f"{path}/categories", metadata["one_hot"])
        )


def fit_distance_encoder(
    train_df: DataFrame, roles: ColumnRoles, low: float = 0.0, high: float = 2.0
) -> TableEncoder:
    """Fit an encoder for nearest-neighbour search in a single pass.

    Numeric columns are min-max scaled, and categorical nulls are treated as the empty string.
    """
    if not any(roles):
        raise ValueError("Neighbour search needs at least one feature.")
    range_stats = when(
        col("n_present") > 0,
        struct("column_name", "n_present", "min_value", "max_value"),
    )
    summary = materialize_with_stats(
        counts_and_ranges(train_df, roles.categorical, roles.numeric, ""),
        ranges=collect_list(range_stats),
    )
    stats_by_column = {row.column_name: row for row in summary.totals["ranges"]}
    numeric = tuple(
        NumericColumn.ranged(stats_by_column[name], low, high)
        for name in roles.numeric
        if name in stats_by_column
    )
    counts = summary.where(col("category").isNotNull()).select(
        "column_name", "category", "n_rows"
    )
    return TableEncoder(
        numeric,
        OneHotModel.of_counts(
            counts, [train_df.schema[name] for name in roles.categorical], ""
        ),
    )


def fit_filling_encoder(
    train_df: DataFrame,
    roles: ColumnRoles,
    *,
    standardise: bool,
    profile: NumericProfile | None = None,
) -> TableEncoder:
    """Fit an encoder with median and mode imputation. Use ``standardise`` for linear models; trees do not need it.

    Pass an existing ``profile`` of the numeric columns to avoid recomputing it.
    """
    fitted = run_concurrently(
        train_df.sparkSession,
        lambda: fit_median_imputers(
            profile or NumericProfile(train_df, roles.numeric),
            roles.numeric,
            standardise,
        ),
        lambda: OneHotModel.fit(train_df, roles.categorical),
    )
    return TableEncoder(*fitted)


def fit_categorical_encoder(
    train_df: DataFrame, columns: Sequence[str], missing: str = "nan"
) -> TableEncoder:
    """Fit one-hot encoding for all ``columns``, including numeric ones, with null as its own category."""
    return TableEncoder((), OneHotModel.fit(train_df, columns, missing))
