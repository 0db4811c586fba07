"""Profiling, feature engineering and price model queries for the house dataset."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import house_boosting, house_features, house_linear, house_neighbours
from fitloom.plans.checkpoints import scratch_path
from fitloom.queries.folders import split_paths


def _table_paths(folder: str, *splits: str) -> list[str]:
    return split_paths(folder, "house", *splits)


def _output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "houses")


def feature_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feature's cardinality in the training set and the one-hot encoding dimensions."""
    return house_features.census(spark, *_table_paths(folder, "train")).table


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each feature's cardinality across the train and dev splits."""
    return house_features.estimate_census(
        spark, _table_paths(folder, "train", "dev")
    ).table


def numeric_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact quantiles and scaling statistics for each numeric training column."""
    return house_features.describe_numbers(spark, *_table_paths(folder, "train")).table


def approx_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each numeric column's median and 0.99 quantile across the train and dev splits."""
    return house_features.estimate_quantiles(
        spark, _table_paths(folder, "train", "dev")
    ).table


def unseen_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values not seen in training, per split and feature."""
    return house_features.find_unseen_categories(
        spark, *_table_paths(folder, "train", "dev", "test")
    ).table


def outlier_trim(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each training house passes the outlier filter, or why it is removed."""
    return house_features.trim_outliers(
        spark, *_table_paths(folder, "train"), _output_path(spark)
    ).table


def imputed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test set with missing values imputed."""
    return house_features.impute(spark, *_table_paths(folder, "train", "test")).table


def feature_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index and name of each feature in the typed (numeric and categorical) feature vector."""
    return house_features.name_features(spark, *_table_paths(folder, "train")).table


def linear_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dev set's typed feature vectors, with one row per entry."""
    return house_features.encode_for_linear(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def tree_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training features for tree models, after outlier removal and imputation."""
    return house_features.encode_for_trees(spark, *_table_paths(folder, "train")).table


def categorical_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature count and dev error of the all-categorical model."""
    return house_linear.validate_categorical(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def categorical_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-categorical model's ten highest and ten lowest weights, and its baseline price."""
    return house_linear.explain_categorical(spark, *_table_paths(folder, "train")).table


def categorical_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test prices with the all-categorical model fitted on train and dev."""
    *labelled_paths, test_path = _table_paths(folder, "train", "dev", "test")
    return house_linear.predict_categorical(
        spark, labelled_paths, test_path, _output_path(spark)
    ).table


def typed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed model's ten highest and ten lowest weights, feature count and dev error."""
    return house_linear.explain_typed(
        spark, *_table_paths(folder, "train", "dev")
    ).table


def typed_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test prices with the typed model fitted on train and dev."""
    *labelled_paths, test_path = _table_paths(folder, "train", "dev", "test")
    return house_linear.predict_typed(
        spark, labelled_paths, test_path, _output_path(spark)
    ).table


def ridge_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test prices with ridge regression, tuning the penalty on the dev set."""
    return house_linear.tune_ridge_and_predict(
        spark, *_table_paths(folder, "train", "dev", "test"), _output_path(spark)
    ).table


def weight_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed model's regularization path: all weights with no penalty and at five penalty values."""
    return house_linear.trace_weights(spark, *_table_paths(folder, "train")).table


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare seven linear models by dev error."""
    return house_linear.rank_models(spark, *_table_paths(folder, "train", "dev")).table


def error_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typed model's mean prices and error per district on the dev set."""
    return house_linear.audit_groups(spark, *_table_paths(folder, "train", "dev")).table


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a typed model, then predict prices for the raw test records."""
    model_path = _output_path(spark)
    house_linear.save_model(spark, *_table_paths(folder, "train"), model_path)
    return house_linear.price_delivery(
        spark, model_path, *_table_paths(folder, "csv"), _output_path(spark)
    ).table


def indexed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload an index, then find each test house's three nearest training sales per distance metric."""
    index_path = _output_path(spark)
    house_neighbours.index_sales(spark, *_table_paths(folder, "train"), index_path)
    return house_neighbours.find_comparables(
        spark, index_path, *_table_paths(folder, "test")
    ).table


def boost_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Predict dev and test prices with boosted trees."""
    return house_boosting.predict(
        spark, *_table_paths(folder, "train", "dev", "test"), _output_path(spark)
    ).table


def boost_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train and dev error after each round of a resumable boosting run."""
    return house_boosting.trace_errors(
        spark, *_table_paths(folder, "train", "dev"), _output_path(spark)
    ).table


def boost_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Export the boosted price model as a table with one row per split or leaf."""
    return house_boosting.export_model(
        spark, _table_paths(folder, "train", "dev"), _output_path(spark)
    ).table


def boost_export_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Export boosted trees as a node table, then reload them and predict test prices."""
    *labelled_paths, test_path = _table_paths(folder, "train", "dev", "test")
    model_path = _output_path(spark)
    house_boosting.export_model(spark, labelled_paths, model_path)
    return house_boosting.price_from_export(
        spark, model_path, test_path, _output_path(spark)
    ).table
