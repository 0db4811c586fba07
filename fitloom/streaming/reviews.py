"""Streaming jobs for review sentences: classification, vocabulary updates and online perceptron training."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs.review_features import signed_label, tokenize_reviews
from fitloom.jobs.review_perceptron import label_sentences
from fitloom.operators.perceptron import Perceptron, Shards
from fitloom.operators.vocabulary import meets_min_count, token_and_row_counts
from fitloom.sources.reviews import BLIND_REVIEW_TYPES, REVIEW_TYPES, read_reviews
from fitloom.sources.tables import Source
from fitloom.streaming.runtime import (
    ChangeLog,
    Commit,
    MicroBatchConfig,
    StreamJob,
    StreamTables,
    read_stream,
)

VOCABULARY = ChangeLog("vocabulary", key=("token",))


def label_arrivals(
    spark: SparkSession,
    model_path: str,
    arrivals: Source,
    output: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Classify incoming sentences with a saved perceptron and append the results to the ``predictions`` table."""
    model = Perceptron.load(spark, model_path)
    tables = StreamTables(spark, output)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        commit.append(
            "predictions",
            label_sentences(model, read_reviews(spark, batch_df, labelled=False)),
        )

    query = tables.follow(
        read_stream(spark, arrivals, BLIND_REVIEW_TYPES, pace), process_batch, pace
    )
    return StreamJob(query, lambda: tables.read("predictions"))


def track_vocabulary(
    spark: SparkSession,
    arrivals: Source,
    output: str,
    min_count: int = 2,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Maintain running token counts in `VOCABULARY` and flag the tokens that meet ``min_count``.

    The counts are held in Spark's streaming state and never expire. Each batch writes only the tokens it contains.
    """
    counts_df = token_and_row_counts(
        tokenize_reviews(read_stream(spark, arrivals, BLIND_REVIEW_TYPES, pace))
    )
    vocabulary_df = counts_df.withColumn("kept", meets_min_count(min_count))
    query = pace.start(
        vocabulary_df, partial(VOCABULARY.append, output=output), output, "update"
    )
    return StreamJob(query, lambda: VOCABULARY.read(spark, output))


def learn_online(
    spark: SparkSession,
    arrivals: Source,
    output: str,
    shards: int = 8,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Train an averaged perceptron in one pass over incoming labelled sentences. The result table holds its weights.

    The shards of each micro-batch are trained in parallel and combined by parameter mixing, so choose ``shards``
    based on batch size. ``<output>/tables`` can be loaded as a saved model.
    """
    tables = StreamTables(spark, output)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        model = (
            Perceptron.read(spark, commit.previous)
            if commit.previous
            else Perceptron.untrained(spark, shards)
        )
        examples = Shards.of(
            tokenize_reviews(read_reviews(spark, batch_df), signed_label()),
            model.shards,
            scatter=True,
        )
        model.train(examples, epochs=1)[0].write(commit.version)

    query = tables.follow(
        read_stream(spark, arrivals, REVIEW_TYPES, pace), process_batch, pace
    )
    return StreamJob(
        query, lambda: Perceptron.load(spark, tables.versions.path).weights()
    )
