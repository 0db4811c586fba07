import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from fitloom.operators import profile
from tests.support import assert_rows


def test_statistics_for_partially_missing_constant_and_all_null_columns(spark):
    rows = [(x, 0.1, None) for x in (1.0, 2.0, 3.0, 10.0, None, math.nan)]
    df = spark.createDataFrame(rows, "x double, same double, none double")
    imputed = np.array([1, 2, 3, 10, 2.5, 2.5])
    assert_rows(
        profile.NumericProfile(df, df.columns).statistics({"q99": 0.99}),
        [
            ("x", 4, 2, 1.0, 10.0, 2.5, 9.79, imputed.mean(), imputed.std()),
            ("same", 6, 0, 0.1, 0.1, 0.1, 0.1, 0.1, 0.0),
            ("none", 0, 6, *[None] * 6),
        ],
        tolerance=1e-14,
    )


def test_quantiles_are_exact_with_heavily_repeated_value(spark, either_plan):
    values = np.append(np.random.default_rng(1).normal(1e9, 1, 400), [1e9] * 200)
    quantiles = {"q0": 0, "q10": 0.1, "q37": 0.37, "q99": 0.99, "q100": 1}
    stats = (
        profile.NumericProfile(spark.createDataFrame(values[:, None], ["x"]), ["x"])
        .statistics(quantiles)
        .first()
    )
    assert [stats[name] for name in quantiles] == pytest.approx(
        np.quantile(values, list(quantiles.values())), abs=1e-6
    )
    assert stats.filled_deviation == pytest.approx(values.std())


def test_bin_edges_are_equal_frequency_and_separate_rare_values(spark):
    df = spark.range(100).select(
        col("id").alias("even"),
        (col("id") >= 95).cast("int").alias("rare"),
        lit(1).alias("one"),
    )
    assert profile.NumericProfile(df, df.columns).bin_edges(4) == {
        "even": [25, 50, 75],
        "rare": [1],
    }


def test_cardinality_counts_missing_values_once_and_signed_zeros_once(spark):
    rows = [(0.0, "a"), (-0.0, "A"), (None, "a "), (math.nan, "a")]
    df = spark.createDataFrame(rows, "number double, text string")
    assert_rows(
        profile.cardinalities(df, df.columns),
        [("number", 2, 1, 4, 5, 3), ("text", 3, 2, 4, 5, 3)],
    )
    assert_rows(
        profile.approx_cardinalities(df, df.columns),
        [("number", True, 2, 5), ("text", False, 3, 5)],
    )


def test_approx_cardinality_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(50_000).select((col("id") / 7).alias("x"))
    estimate, estimate_with_duplicates = (
        profile.approx_cardinalities(input_df, ["x"]).first().estimate
        for input_df in (df, df.union(df).repartition(3))
    )
    assert estimate == estimate_with_duplicates == pytest.approx(50_000, rel=0.03)


def test_approx_quantiles_are_within_rank_error_tolerance(spark):
    df = spark.range(200_000).select(
        (col("id") * 7919 % 200_000).alias("x"), lit(None).cast("double").alias("none")
    )
    actual = {
        (row.column_name, row.pct): row.estimate
        for row in profile.approx_quantiles(df, df.columns, [50, 99]).collect()
    }
    assert actual == {
        ("x", 50): pytest.approx(100_000, abs=200),
        ("x", 99): pytest.approx(198_000, abs=200),
        ("none", 50): None,
        ("none", 99): None,
    }
