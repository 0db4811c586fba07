"""Nearest-neighbour queries over dense embeddings."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import embeddings
from fitloom.queries.folders import table_path


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's three nearest neighbours by Euclidean and Manhattan distance, excluding itself."""
    return embeddings.list_neighbours(spark, table_path(folder, "embeddings")).table


def approx_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return three approximate Euclidean neighbours per vector, with an overall recall of at least 0.9."""
    # The recall estimate can be off by a few hundredths, so set the target above 0.9.
    result = embeddings.list_neighbours(
        spark, table_path(folder, "embeddings"), norms=["euclidean"], recall=0.93
    )
    return result.table.drop("metric")


def knn_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each vector by a vote of its 41 nearest labelled neighbours, excluding itself."""
    return embeddings.classify(spark, table_path(folder, "embeddings")).table
