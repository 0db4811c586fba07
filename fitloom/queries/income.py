"""Income classification queries using k-nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import income
from fitloom.plans.checkpoints import scratch_path
from fitloom.queries.folders import split_paths


def _table_paths(folder: str, *splits: str) -> list[str]:
    return split_paths(folder, "income", *splits)


def knn_submission(spark: SparkSession, folder: str) -> DataFrame:
    """The test rows with the majority target of their 41 nearest training rows."""
    return income.predict(
        spark,
        *_table_paths(folder, "train", "dev", "test"),
        scratch_path(spark, "income")
    ).table


def knn_tuned_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test targets using the odd k up to 99 with the lowest dev error."""
    return income.tune_and_predict(
        spark,
        *_table_paths(folder, "train", "dev", "test"),
        scratch_path(spark, "income")
    ).table


def knn_unit_range_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return error and positive rates per k for Manhattan distance, with numeric features scaled to [0, 1]."""
    result = income.sweep(
        spark,
        *_table_paths(folder, "train", "dev"),
        norms=["manhattan"],
        scale=(0.0, 1.0),
        spot_check=0
    )
    return result.table.drop("metric")


def knn_metric_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return error and positive rates per k for Euclidean and Manhattan distance."""
    return income.sweep(spark, *_table_paths(folder, "train", "dev")).table


def knn_group_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted positive rates on the dev set, by sex and by race."""
    return income.audit_groups(spark, *_table_paths(folder, "train", "dev")).table


def knn_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev error with all features and with each feature dropped in turn."""
    return income.ablate_features(spark, *_table_paths(folder, "train", "dev")).table


def vote_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev accuracy for each threshold on the fraction of positive votes."""
    return income.tune_vote_threshold(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Each dev row's three nearest training rows under both metrics."""
    return income.list_neighbours(spark, *_table_paths(folder, "train", "dev")).table


def approx_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Return each test row's 41 approximate nearest neighbours and their majority vote."""
    return income.predict_approximately(
        spark, *_table_paths(folder, "train", "test")
    ).table


def distance_features(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the train, dev and test splits as scaled numeric features and category indices."""
    return income.encode_for_distance(
        spark, *_table_paths(folder, "train", "dev", "test")
    ).table


def onehot_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Return the one-hot feature indices, treating all nine features as categorical."""
    return income.encode_one_hot(
        spark, *_table_paths(folder, "train"), scratch_path(spark, "income")
    ).table
