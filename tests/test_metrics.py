import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, when

from fitloom.operators import metrics
from tests.support import assert_rows


def test_zero_score_is_margin_error_for_both_classes(spark):
    df = spark.createDataFrame(
        [(1, 0.0), (-1, 0.0), (1, 2.0), (-1, 1.0)], "y int, score double"
    )
    predicted = when(col("score") > 0, 1).otherwise(-1)
    agg_exprs = [
        metrics.percentage(metrics.is_margin_error(col("y"), col("score"))),
        metrics.error_pct(col("y"), predicted),
        metrics.positive_pct(predicted),
    ]
    assert_rows(df.agg(*agg_exprs), [(75.0, 50.0, 50.0)])
    assert_rows(df.limit(0).agg(*agg_exprs), [(0.0, 0.0, 0.0)])


def test_rmsle_rejects_negative_values(spark):
    df = spark.createDataFrame(
        [(math.e - 1, 0.0), (5.0, 5.0)], "actual double, predicted double"
    )
    assert_rows(
        df.agg(metrics.rmsle(col("actual"), col("predicted"))), [(math.sqrt(0.5),)]
    )
    with pytest.raises(SparkRuntimeException):
        df.agg(metrics.rmsle(col("actual"), col("predicted") - 1)).collect()


@pytest.mark.parametrize(
    ("labels", "weight"), [([1, 0, 0, 0], 3.0), ([1, 1], 1.0), ([0], 1.0)]
)
def test_positive_weight_balances_classes(spark, labels, weight):
    df = spark.createDataFrame([(label,) for label in labels], "label int")
    assert_rows(df.agg(metrics.positive_weight(col("label"))), [(weight,)])


def test_threshold_sweep_matches_brute_force(spark):
    thresholds = np.linspace(0.2, 0.8, 121)
    rng = np.random.default_rng(3)
    probs = np.concatenate(
        [thresholds, np.nextafter(thresholds, 0), [0.0, 1.0], rng.random(100)]
    )
    labels = rng.random(len(probs)) < probs
    labels[242] = True
    df = spark.createDataFrame(
        zip(labels.astype(int).tolist(), probs.tolist()), "label int, p double"
    )
    accuracies = [np.mean((probs >= threshold) == labels) for threshold in thresholds]
    log_loss = -np.log(np.maximum(np.where(labels, probs, 1 - probs), 1e-15)).mean()
    best_idx = int(np.argmax(accuracies))
    expected = [
        (
            i,
            thresholds[i],
            accuracies[i],
            np.mean(probs >= thresholds[i]),
            i == best_idx,
            log_loss,
        )
        for i in range(121)
    ]
    assert_rows(metrics.threshold_sweep(df, col("label"), col("p")), expected)


def test_group_rates_report_exact_sizes_and_treat_null_as_empty_string(spark):
    df = spark.createDataFrame(
        [("", 7, 1, 0), (None, 7, 1, 1), ("f", 7, 0, 1)],
        "sex string, age int, label int, guess int",
    )
    assert_rows(
        metrics.group_rates(df, ["sex", "age"], col("label"), col("guess")),
        [
            ("sex", "", 2, 100.0, 50.0),
            ("sex", "f", 1, 0.0, 100.0),
            ("age", "7", 3, 200 / 3, 200 / 3),
        ],
    )
