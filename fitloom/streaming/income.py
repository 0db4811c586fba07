"""Streaming jobs for income data: scoring, per-group error monitoring and upserting raw deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitloom.jobs.income import DEFAULT_K, IncomeClassifier, predicted_target
from fitloom.plans.checkpoints import materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import run_concurrently
from fitloom.sources import deliveries
from fitloom.sources.income import (
    FEATURES,
    INCOME_TYPES,
    resolve_income_layouts,
    parse_income_delivery,
    read_income,
)
from fitloom.sources.tables import Source
from fitloom.streaming.runtime import (
    BATCH,
    ChangeLog,
    Commit,
    MicroBatchConfig,
    StreamJob,
    StreamTables,
    read_stream,
)

_MONITORED_COLUMNS = ("sex", "race")
_RECORD_KEY = ("file_id", "record_no")

GROUP_COUNTS = ChangeLog("groups", key=(BATCH, *_MONITORED_COLUMNS))
CURRENT = ChangeLog("current", key=("split", "id"), order=_RECORD_KEY)
REJECTED = ChangeLog("rejected", key=_RECORD_KEY)
LAYOUTS = ChangeLog("layouts", key=("file_id",))
PENDING = ChangeLog("early", key=_RECORD_KEY)


def score(
    spark: SparkSession,
    train: Source,
    arrivals: Source,
    output: str,
    k: int = DEFAULT_K,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Classify incoming rows against a fixed training set and append the results to the ``predictions`` table."""
    model = IncomeClassifier.fit(read_income(spark, train), k)
    tables = StreamTables(spark, output)

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        scored_df = model.classify(read_income(spark, batch_df, labelled=False))
        commit.append(
            "predictions", scored_df.select("id", "votes", predicted_target())
        )

    stream_df = read_stream(
        spark, arrivals, {name: INCOME_TYPES[name] for name in ("id", *FEATURES)}, pace
    )
    return StreamJob(
        tables.follow(stream_df, process_batch, pace),
        lambda: tables.read("predictions"),
    )


def _sum_groups(counts_df: DataFrame) -> DataFrame:
    sum_exprs = (
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in _MONITORED_COLUMNS
    )
    return counts_df.groupBy(*_MONITORED_COLUMNS).agg(*sum_exprs)


def monitor_groups(
    spark: SparkSession,
    train: Source,
    arrivals: Source,
    output: str,
    k: int = DEFAULT_K,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Count actual positives, predicted positives and errors by sex and race as labelled rows arrive.

    `GROUP_COUNTS` stores per-batch counts for monitoring drift. The result table sums them across batches.
    """
    model = IncomeClassifier.fit(read_income(spark, train), k)

    def count_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = (
            model.classify(read_income(spark, batch_df))
            .fillna("", list(_MONITORED_COLUMNS))
            .select(
                *_MONITORED_COLUMNS,
                lit(1).alias("n_rows"),
                col("label").alias("actual_positives"),
                col("predicted").alias("predicted_positives"),
                (col("label") != col("predicted")).cast("int").alias("errors"),
            )
        )
        GROUP_COUNTS.append(_sum_groups(counts_df), batch_id, output)

    query = pace.start(
        read_stream(spark, arrivals, INCOME_TYPES, pace), count_batch, output
    )
    return StreamJob(query, lambda: _sum_groups(GROUP_COUNTS.read(spark, output)))


def merge_deliveries(
    spark: SparkSession,
    arrivals: Source,
    output: str,
    pace: MicroBatchConfig = MicroBatchConfig(),
) -> StreamJob:
    """Upsert incoming raw records into `CURRENT`, keeping the latest delivery for each (split, id).

    Invalid records go to `REJECTED`. A record that arrives before its file's header is buffered in `PENDING` and parsed
    in the batch that contains the header, however late. A stream-stream join would also work, but without a
    watermark its state would retain every record indefinitely.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_df = deliveries.read_delivery(spark, batch_df)
        new_layouts = materialize_with_stats(
            resolve_income_layouts(delivery_df).distinct()
        )
        records_df = deliveries.get_data_records(delivery_df)
        LAYOUTS.append(new_layouts.frame, batch_id, output)
        layouts = (
            materialize_with_stats(LAYOUTS.read(spark, output))
            if batch_id
            else new_layouts
        )
        pending_df = lookup_join(
            records_df, layouts.select("file_id"), "file_id", "left_anti"
        )
        if batch_id and new_layouts.rows:
            buffered_df = PENDING.changes(spark, output).drop(BATCH)
            records_df = records_df.unionByName(
                lookup_join(
                    buffered_df, new_layouts.select("file_id"), "file_id", "left_semi"
                )
            )
        validated = deliveries.ValidatedRecords(
            materialize(parse_income_delivery(records_df, layouts).records)
        )
        accepted_df = validated.accepted.select(
            *CURRENT.key, *_RECORD_KEY, *FEATURES, "target"
        )
        run_concurrently(
            spark,
            lambda: PENDING.append(pending_df, batch_id, output),
            lambda: REJECTED.append(validated.rejected, batch_id, output),
            lambda: CURRENT.append(accepted_df, batch_id, output),
        )

    query = pace.start(
        read_stream(spark, arrivals, deliveries.DELIVERY_TYPES, pace),
        merge_batch,
        output,
    )
    return StreamJob(query, lambda: CURRENT.read(spark, output))


def read_pending_records(spark: SparkSession, output: str) -> DataFrame:
    """Return the raw records whose file header `merge_deliveries` has not received yet."""
    known_files = materialize_with_stats(LAYOUTS.read(spark, output).select("file_id"))
    return lookup_join(PENDING.read(spark, output), known_files, "file_id", "left_anti")
