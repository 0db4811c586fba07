"""Queries that validate and load tables of raw CSV records."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import deliveries
from fitloom.plans.checkpoints import scratch_path
from fitloom.queries.folders import table_path


def _output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "load")


def income_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid income records with typed columns."""
    return deliveries.load_income(
        spark, table_path(folder, "income_csv"), _output_path(spark)
    ).table


def house_records(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid house records with typed columns."""
    return deliveries.load_houses(
        spark, table_path(folder, "house_csv"), _output_path(spark)
    ).table


def house_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type and role of each house column."""
    return deliveries.infer_house_schema(spark, table_path(folder, "house_csv")).table


def house_coercion_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the house fields that fail numeric coercion, per file and column."""
    return deliveries.find_bad_house_numbers(
        spark, table_path(folder, "house_csv")
    ).table


def labelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid review records from the train and dev splits."""
    return deliveries.load_labelled_reviews(
        spark, table_path(folder, "review_csv"), _output_path(spark)
    ).table


def unlabelled_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid review records from the test split."""
    return deliveries.load_unlabelled_reviews(
        spark, table_path(folder, "review_csv"), _output_path(spark)
    ).table


def review_file_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report the strict schema validation result and malformed records for each review file."""
    return deliveries.check_reviews(spark, table_path(folder, "review_csv")).table
