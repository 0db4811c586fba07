"""Queries that run each streaming job until its input table is fully consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fitloom.jobs import house_linear, review_perceptron
from fitloom.operators.perceptron import Perceptron
from fitloom.plans.checkpoints import scratch_path
from fitloom.queries.folders import split_paths, table_path
from fitloom.sources.houses import read_houses
from fitloom.sources.reviews import read_reviews
from fitloom.streaming import houses, income, reviews


def _output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def income_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score the streamed test rows and return their votes and predicted targets."""
    return income.score(
        spark, *split_paths(folder, "income", "train", "test"), _output_path(spark)
    ).finish()


def income_group_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count positives and errors by sex and race over the streamed dev rows."""
    return income.monitor_groups(
        spark, *split_paths(folder, "income", "train", "dev"), _output_path(spark)
    ).finish()


def income_delivery_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the streamed raw records, keeping the latest valid record per split and id."""
    return income.merge_deliveries(
        spark, table_path(folder, "income_csv"), _output_path(spark)
    ).finish()


def house_pricing(spark: SparkSession, folder: str) -> DataFrame:
    """Predict prices for the streamed test houses with a saved typed model."""
    (train_path, test_path), model_path = split_paths(
        folder, "house", "train", "test"
    ), _output_path(spark)
    house_linear.save_model(spark, train_path, model_path)
    return houses.price_arrivals(
        spark, model_path, test_path, _output_path(spark)
    ).finish()


def house_scaling_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each numeric feature's range, mean and standard deviation over the streamed training houses."""
    return houses.track_scaling(
        spark, table_path(folder, "house_train"), _output_path(spark)
    ).finish()


def house_ridge_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Predict test prices with a ridge model fitted on the training houses and updated with the streamed dev houses."""
    (train_path, dev_path, test_path), output_path = split_paths(
        folder, "house", "train", "dev", "test"
    ), _output_path(spark)
    houses.refresh_ridge(
        spark, train_path, dev_path, output_path
    ).query.awaitTermination()
    model, types = house_linear.load_model(spark, f"{output_path}/tables")
    return house_linear.price(model, read_houses(spark, test_path, types))


def review_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in the streamed training sentences."""
    return reviews.track_vocabulary(
        spark, table_path(folder, "review_train"), _output_path(spark)
    ).finish()


def review_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Predict labels for the streamed test sentences with a saved 64-shard perceptron."""
    (train_path, test_path), model_path = split_paths(
        folder, "review", "train", "test"
    ), _output_path(spark)
    review_perceptron.save_model(spark, train_path, model_path)
    return reviews.label_arrivals(
        spark, model_path, test_path, _output_path(spark)
    ).finish()


def review_online_perceptron(spark: SparkSession, folder: str) -> DataFrame:
    """Score the dev set with a perceptron trained in a single pass over the streamed training sentences."""
    (train_path, dev_path), output_path = split_paths(
        folder, "review", "train", "dev"
    ), _output_path(spark)
    reviews.learn_online(spark, train_path, output_path).query.awaitTermination()
    model = Perceptron.load(spark, f"{output_path}/tables")
    scored_df = review_perceptron.label_sentences(
        model, read_reviews(spark, dev_path)
    ).drop("sentence")
    return scored_df.withColumn("rows_seen", lit(model.visits).cast("bigint"))
