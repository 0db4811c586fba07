"""Evaluation metrics as aggregate expressions, and helpers for selecting the best candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    rint,
    row_number,
    sequence,
    sqrt,
    when,
)

from fitloom.functions.targets import to_log_space
from fitloom.functions.values import named

_MIN_PROBABILITY = 1e-15


def percentage(condition: Column) -> Column:
    """Return the percentage of rows that meet the condition, or 0 for empty input."""
    return count_if(condition) * 100.0 / greatest(F.count("*"), lit(1))


def error_pct(label: Column, predicted: Column) -> Column:
    """Return the percentage of misclassified rows."""
    return percentage(label != predicted)


def positive_pct(label: Column) -> Column:
    """Return the percentage of rows in class 1."""
    return percentage(label == 1)


def is_margin_error(sign: Column, score: Column) -> Column:
    """Check whether a score's sign differs from its label (+1 or -1); zero is an error for either class."""
    return sign * score <= 0


def rmse(target: Column, predicted: Column) -> Column:
    """Return the root mean squared error, which equals the RMSLE for values in log space."""
    return sqrt(avg(F.pow(predicted - target, 2)))


def rmsle(target: Column, predicted: Column) -> Column:
    """Return the root mean squared log error of values in the target's units; a negative value fails the job."""
    return rmse(to_log_space(target), to_log_space(predicted))


def row_log_loss(label: Column, probability: Column) -> Column:
    """Return the negative log of the probability assigned to a row's true class (0 or 1)."""
    true_class_probability = when(label == 1, probability).otherwise(1 - probability)
    return -log(greatest(true_class_probability, lit(_MIN_PROBABILITY)))


def positive_weight(label: Column) -> Column:
    """Return the positive-class weight that balances the classes, or 1 if either class is empty."""
    positives = count_if(label == 1)
    negatives = count_if(label != 1)
    return when((positives > 0) & (negatives > 0), negatives / positives).otherwise(1.0)


def mark_best(
    candidates_df: DataFrame,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Given one row per candidate, add ``is_best``, true for the first by ``order_by`` in each ``within`` group."""
    return candidates_df.withColumn(
        "is_best",
        row_number().over(Window.partitionBy(*within).orderBy(*order_by)) == 1,
    )


def top_rows(df: DataFrame, order_by: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with a 1-based rank in ``place``; each task emits at most ``count`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def group_rates(
    scored_df: DataFrame, attributes: Sequence[str], label: Column, predicted: Column
) -> DataFrame:
    """Compute the row count and the actual and predicted positive percentages per attribute and value."""
    attribute_cols = [
        coalesce(named(name).cast("string"), lit("")).alias(name) for name in attributes
    ]
    wide_df = scored_df.select(
        label.alias("_label"), predicted.alias("_predicted"), *attribute_cols
    )
    return (
        wide_df.unpivot(["_label", "_predicted"], None, "attribute", "group_value")
        .groupBy("attribute", "group_value")
        .agg(
            F.count("*").alias("n_rows"),
            positive_pct(col("_label")).alias("actual_pos_pct"),
            positive_pct(col("_predicted")).alias("predicted_pos_pct"),
        )
    )


def threshold_sweep(
    scored_df: DataFrame,
    label: Column,
    probability: Column,
    low: float = 0.2,
    high: float = 0.8,
    steps: int = 120,
) -> DataFrame:
    """Compute accuracy at evenly spaced thresholds, where a probability at or above the threshold is positive.

    Rows are aggregated once, bucketed by the number of thresholds they meet; only the bucket counts are exploded over
    the grid. ``is_best`` marks the lowest threshold with the best accuracy. ``log_loss`` is computed from the raw
    probabilities, so it does not depend on the threshold.
    """
    step_size = (high - low) / steps

    def get_threshold(step: Column) -> Column:
        return when(step == steps, high).otherwise(step * step_size + low)

    nearest_step = least(
        greatest(rint((probability - low) / step_size), lit(0)), lit(steps)
    ).cast("int")
    thresholds_met = nearest_step + (probability >= get_threshold(nearest_step)).cast(
        "int"
    )
    counts_df = scored_df.groupBy(
        thresholds_met.alias("reached"), (label == 1).alias("actual")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(row_log_loss(label, probability)).alias("loss"),
    )
    predicted = col("grid_step") < col("reached")

    def fraction_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0)) / F.sum("rows")

    metrics_df = (
        counts_df.withColumn("grid_step", explode(sequence(lit(0), lit(steps))))
        .groupBy("grid_step", get_threshold(col("grid_step")).alias("threshold"))
        .agg(
            fraction_where(predicted == col("actual")).alias("accuracy"),
            fraction_where(predicted).alias("positive_share"),
            (F.sum("loss") / F.sum("rows")).alias("log_loss"),
        )
    )
    flagged_df = mark_best(metrics_df, [desc("accuracy"), "grid_step"])
    return flagged_df.select(
        "grid_step", "threshold", "accuracy", "positive_share", "is_best", "log_loss"
    )
