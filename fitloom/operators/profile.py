"""Column profiling: value counts, plus exact and approximate cardinalities and quantiles.

Exact statistics are derived from value counts. This reduces a skewed value to one row and lets quantiles use a
distributed running total instead of an aggregate that would load an entire column into one task.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    sqrt,
    stack,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType

from fitloom.functions.values import finite, named, plain_number
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.ranking import with_running_total

_SKETCH_ERROR = 0.01


def _unpivot(
    frame: DataFrame,
    columns: Sequence[str],
    data_type: str,
    value_column: str,
    id_columns: Sequence[str],
) -> DataFrame:
    if not columns:
        return frame.limit(0).select(
            *id_columns,
            lit("").alias("column_name"),
            lit(None).cast(data_type).alias(value_column),
        )
    dtypes = dict(frame.dtypes)
    values = [
        named(c) if dtypes[c] == data_type else named(c).cast(data_type).alias(c)
        for c in columns
    ]
    return frame.unpivot(list(id_columns), values, "column_name", value_column)


def unpivot_numeric(
    frame: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into ``column_name`` and ``value`` rows, with null for missing values."""
    return _unpivot(frame, columns, "double", "value", id_columns).withColumn(
        "value", finite(col("value"))
    )


def numeric_value_counts(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``value``."""
    return (
        unpivot_numeric(frame, columns, by)
        .groupBy(*by, "column_name", "value")
        .agg(count("*").alias("n_rows"))
    )


def _split_columns_by_type(
    frame: DataFrame, columns: Sequence[str]
) -> tuple[list[str], list[str]]:
    float_columns = [
        name
        for name in columns
        if isinstance(frame.schema[name].dataType, (DoubleType, FloatType))
    ]
    return float_columns, [name for name in columns if name not in float_columns]


def category_counts(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) per ``column_name`` and ``category`` (the value as a string, or null if missing)."""
    float_columns, other_columns = _split_columns_by_type(frame, columns)
    unpivoted = _unpivot(frame, other_columns, "string", "category", by)
    counts = unpivoted.groupBy(*by, "column_name", "category").agg(
        count("*").alias("n_rows")
    )
    if not float_columns:
        return counts
    float_counts = numeric_value_counts(frame, float_columns, by).withColumn(
        "category", plain_number(col("value"))
    )
    return counts.unionByName(float_counts.drop("value"))


def counts_and_ranges(
    frame: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    missing_label: str,
) -> DataFrame:
    """Compute `category_counts` and numeric ranges in one aggregation. Null categories become ``missing_label``.

    Each numeric column yields one row with a null category, ``n_present``, ``min_value`` and ``max_value``.
    """
    categories = {name: named(name).cast("string") for name in categorical}
    categories |= {
        name: plain_number(finite(named(name).cast("double")))
        for name in _split_columns_by_type(frame, categorical)[0]
    }
    null_category = lit(None).cast("string")
    null_value = lit(None).cast("double")
    cells = [
        (lit(name), coalesce(category, lit(missing_label)), null_value)
        for name, category in categories.items()
    ]
    cells += [
        (lit(name), null_category, finite(named(name).cast("double")))
        for name in numeric
    ]
    stacked = frame.select(
        stack(lit(len(cells)), *chain(*cells)).alias("column_name", "category", "value")
    )
    return stacked.groupBy("column_name", "category").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_present"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def _over_all_columns(aggregate: Column) -> Column:
    """Apply an aggregate over a global window. The input has only one row per profiled column."""
    return aggregate.over(Window.partitionBy())


def cardinalities(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return distinct counts per column and the one-hot encoding widths. Missing counts as one value."""
    per_column = category_counts(frame, columns).groupBy("column_name")
    uniques = col("uniques")
    return per_column.agg(
        count("*").alias("uniques"), F.sum("n_rows").alias("n_rows")
    ).select(
        "column_name",
        "uniques",
        (uniques - 1).alias("contributes"),
        "n_rows",
        _over_all_columns(F.sum(uniques)).alias("width"),
        _over_all_columns(F.sum(uniques - 1)).alias("width_drop_one"),
    )


def distinct_estimate(value: Column) -> Column:
    """Estimate the distinct count with a standard error under 1%. Duplicates and row order do not affect it."""
    return approx_count_distinct(value, _SKETCH_ERROR)


def approx_cardinalities(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Approximate `cardinalities`, shuffling one fixed-size sketch per column instead of the distinct values."""
    float_columns, other_columns = _split_columns_by_type(frame, columns)
    float_values = unpivot_numeric(frame, float_columns).withColumn(
        "value", col("value") + 0.0
    )
    value_hash = when(col("value").isNotNull(), xxhash64("value")).alias("value")
    hashed = float_values.select("column_name", value_hash).unionByName(
        _unpivot(frame, other_columns, "string", "value", ()).select(
            "column_name", value_hash
        )
    )
    has_missing = bool_or(col("value").isNull())
    estimates = hashed.groupBy("column_name").agg(
        has_missing.alias("has_missing"),
        (distinct_estimate(col("value")) + has_missing.cast("bigint")).alias(
            "estimate"
        ),
    )
    return estimates.withColumn("width_estimate", _over_all_columns(F.sum("estimate")))


def unseen_categories(
    train: DataFrame, scored: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Count the categories in ``scored`` that are absent from ``train``, and their rows, per ``by`` and column."""
    train_categories = (
        category_counts(train, columns)
        .select("column_name", "category")
        .toDF("_name", "_seen")
    )
    join_condition = (col("column_name") == col("_name")) & col("category").eqNullSafe(
        col("_seen")
    )
    is_unseen = col("_name").isNull()
    return (
        category_counts(scored, columns, [by])
        .join(train_categories, join_condition, "left")
        .groupBy(by, "column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(is_unseen, col("n_rows")).otherwise(0)).alias("unseen_rows"),
            count_if(is_unseen).alias("unseen_values"),
        )
    )


class NumericProfile:
    """Exact statistics for numeric columns, computed from a single scan of the input."""

    def __init__(self, frame: DataFrame, columns: Sequence[str]):
        self._counts: SizedFrame = materialize_with_stats(
            numeric_value_counts(frame, columns)
        )

    def _ranked(self) -> DataFrame:
        """Return the value counts with per-column totals and ``before``, the count of smaller non-null values."""
        non_null_count = when(col("value").isNotNull(), col("n_rows")).otherwise(0)
        totals = self._counts.frame.groupBy("column_name").agg(
            F.sum(non_null_count).alias("n_present"),
            (F.sum("n_rows") - F.sum(non_null_count)).alias("n_missing"),
            try_divide(
                F.sum(col("value") * col("n_rows")), F.sum(non_null_count)
            ).alias("mean"),
        )
        ranked = with_running_total(
            self._counts, ["value"], non_null_count, "before", within=["column_name"]
        )
        return ranked.join(broadcast(totals), "column_name")

    @staticmethod
    def _quantile(probability: float) -> Column:
        if not 0 <= probability <= 1:
            raise ValueError(f"A quantile lies between 0 and 1, not at {probability}.")
        position = (col("n_present") - 1) * float(probability)
        lower, upper = (
            F.max(when(col("before") <= round_fn(position), col("value")))
            for round_fn in (floor, ceil)
        )
        return lower + (upper - lower) * (position - floor(position))

    def statistics(self, quantiles: Mapping[str, float] | None = None) -> DataFrame:
        """Return one row per column with counts, range, median, requested quantiles and post-imputation moments.

        Quantiles use linear interpolation. ``filled_mean`` and ``filled_deviation`` (population standard deviation)
        describe the column after imputing missing values with the median.
        """
        value, n_present, n_missing, mean = map(
            col, ("value", "n_present", "n_missing", "mean")
        )
        quantiles = {"median_value": 0.5, **(quantiles or {})}
        summary = (
            self._ranked()
            .groupBy("column_name", n_present, n_missing, mean)
            .agg(
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                *(
                    self._quantile(probability).alias(name)
                    for name, probability in quantiles.items()
                ),
                F.sum(col("n_rows") * (value - mean) * (value - mean)).alias("squares"),
            )
        )
        delta = col("median_value") - mean
        missing_fraction = n_missing / (n_present + n_missing)
        variance = (col("squares") + n_present * missing_fraction * delta * delta) / (
            n_present + n_missing
        )
        # Rounding error must not give a constant column a nonzero standard deviation, which scaling would amplify.
        is_constant = col("min_value") == col("max_value")
        return summary.withColumns(
            {
                "filled_mean": when(is_constant, col("min_value")).otherwise(
                    mean + missing_fraction * delta
                ),
                "filled_deviation": when(is_constant, 0.0).otherwise(sqrt(variance)),
            }
        ).drop("mean", "squares")

    def bin_edges(self, bins: int) -> dict[str, list[float]]:
        """Return up to ``bins - 1`` observed values per column that split it into roughly equal-frequency bins."""
        non_null = self._ranked().where(col("value").isNotNull())
        bin_index = floor(col("before") * bins / col("n_present")).alias("run")
        edges = (
            non_null.groupBy("column_name", bin_index)
            .agg(F.min("value").alias("edge"))
            .where(col("run") > 0)
        )
        return dict(
            edges.groupBy("column_name").agg(sort_array(collect_list("edge"))).collect()
        )


def approx_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return one ``estimate`` per column and ``pct``, with a relative rank error of about ``1 / accuracy``."""
    estimates = (
        unpivot_numeric(frame, columns)
        .groupBy("column_name")
        .agg(
            count("value").alias("n_present"),
            percentile_approx(
                "value", [percentile / 100 for percentile in percentiles], accuracy
            ).alias("estimates"),
        )
    )
    per_percentile = estimates.select(
        "*", posexplode(lit(list(percentiles))).alias("at", "pct")
    )
    return per_percentile.select(
        "column_name", "pct", "n_present", get("estimates", col("at")).alias("estimate")
    )


def moments(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean and population standard deviation per column.

    Missing values are counted but excluded from the other statistics. Also supports streaming DataFrames.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    return (
        unpivot_numeric(frame, columns)
        .groupBy("column_name")
        .agg(
            count("value").alias("n_present"),
            count_if(col("value").isNull()).alias("n_missing"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
            when(min_value == max_value, min_value)
            .otherwise(avg("value"))
            .alias("mean_value"),
            when(min_value == max_value, 0.0)
            .otherwise(stddev_pop("value"))
            .alias("deviation"),
        )
    )
