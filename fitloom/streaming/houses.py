"""Streaming jobs for house data: price prediction, running scaling statistics and incremental ridge regression."""

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs.house_features import fit_linear_encoder
from fitloom.jobs.house_linear import load_model, price
from fitloom.operators.encoding import TableEncoder
from fitloom.operators.linear import LogTargetRegression, add_products
from fitloom.operators.profile import moments
from fitloom.plans.checkpoints import materialize
from fitloom.sources.houses import (
    HOUSE_TYPES,
    PRICE_COLUMN,
    get_numeric_columns,
    read_houses,
    without_price,
)
from fitloom.sources.tables import Source
from fitloom.streaming.runtime import (
    Commit,
    MicroBatchConfig,
    StreamJob,
    StreamTables,
    read_stream,
)

_BEFORE_FIRST_BATCH = -1


def price_arrivals(
    spark: SparkSession,
    model_path: str,
    arrivals: Source,
    output: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Predict prices for incoming houses with a saved model and append them to the ``prices`` table."""
    (model, column_types), tables = load_model(spark, model_path), StreamTables(
        spark, output
    )

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(
            "prices", price(model, read_houses(spark, batch_df, column_types))
        )

    query = tables.follow(
        read_stream(spark, arrivals, column_types, pace), process_batch, pace
    )
    return StreamJob(query, lambda: tables.read("prices"))


def track_scaling(
    spark: SparkSession,
    arrivals: Source,
    output: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Maintain the running range, mean and standard deviation of each numeric feature in the ``statistics`` table."""
    numeric_columns = get_numeric_columns(without_price(HOUSE_TYPES))
    tables = StreamTables(spark, output)
    stats_df = moments(
        read_stream(spark, arrivals, dict.fromkeys(numeric_columns, "double"), pace),
        numeric_columns,
    )
    query = tables.follow(
        stats_df,
        lambda batch_df, commit: commit.replace("statistics", batch_df),
        pace,
        "complete",
    )
    return StreamJob(query, lambda: tables.read("statistics"))


def refresh_ridge(
    spark: SparkSession,
    train: Source,
    arrivals: Source,
    output: str,
    alpha: float = 1.0,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Incrementally fit a ridge model on ``train`` and all sales streamed since. The result table holds its weights.

    The encoder is fitted on ``train`` and stays frozen. Only the sums of products are stored, so no row is read
    twice, and a restart does not read ``train`` at all. ``<output>/tables`` can be loaded as a saved model.
    """
    tables = StreamTables(spark, output)

    def refit(encoder: TableEncoder, sales_df: DataFrame, commit: Commit) -> None:
        new_products_df = LogTargetRegression.products(encoder, sales_df, PRICE_COLUMN)
        products_df = materialize(
            add_products(commit.with_earlier("products", new_products_df))
        )
        commit.replace("products", products_df)
        LogTargetRegression.from_products(encoder, products_df, [alpha]).write(
            spark, commit.version
        )
        commit.version.details["types"] = without_price(dict(sales_df.dtypes))

    def fit_initial_model(commit: Commit) -> None:
        train_df = read_houses(spark, train)
        refit(fit_linear_encoder(train_df), train_df, commit)

    tables.commit(_BEFORE_FIRST_BATCH, fit_initial_model)
    model, feature_types = load_model(spark, tables.versions.path)
    column_types = feature_types | {PRICE_COLUMN: "double"}

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        refit(model.encoder, read_houses(spark, batch_df, column_types), commit)

    query = tables.follow(
        read_stream(spark, arrivals, column_types, pace), process_batch, pace
    )
    return StreamJob(
        query, lambda: load_model(spark, tables.versions.path)[0].weight_table()
    )
