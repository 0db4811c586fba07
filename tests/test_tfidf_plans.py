import random

from pyspark.sql.functions import col, lit, nullif

from fitloom.functions.text import word_ngrams
from fitloom.jobs.review_features import weigh_terms
from fitloom.plans.checkpoints import BROADCAST_LIMIT_SETTING, materialize_with_stats
from fitloom.plans.joins import partition_preserving_join
from tests.support import assert_rows, get_physical_plan


def test_join_avoids_shuffling_most_unmatched_rows(spark, configure):
    lookup = materialize_with_stats(
        spark.range(1000).select(col("id").alias("key"), (1000 - col("id")).alias("df"))
    )
    left_df = spark.range(20_000).withColumn("key", nullif("id", lit(7)))
    shuffled_dfs = []
    configure(BROADCAST_LIMIT_SETTING, lookup.bytes // 4)
    joined_df = partition_preserving_join(
        left_df,
        lookup,
        ["key"],
        "left",
        "df",
        lambda rare_df: shuffled_dfs.append(rare_df) or rare_df,
        left_df,
    )
    assert_rows(
        joined_df.select("id", "df"),
        [(i, 1000 - i if 7 != i < 1000 else None) for i in range(20_000)],
    )
    assert shuffled_dfs[0].count() < 2000


def test_weigh_terms_shuffles_once_and_deduplicates_sentences(spark):
    rows = [(1, "good good film"), (2, "bad film"), (3, "good cast"), (4, "bad cast")]
    train_df, duplicated_df = (
        spark.createDataFrame(data, "id long, sentence string")
        for data in (rows, rows * 2)
    )
    weights_df = weigh_terms(spark, train_df, duplicated_df, blocks=["w"]).table
    assert get_physical_plan(weights_df).count(
        "Exchange hashpartitioning"
    ) == 1 and "RoundRobin" not in get_physical_plan(weights_df)
    assert_rows(
        weights_df, weigh_terms(spark, train_df, train_df, blocks=["w"]).table.collect()
    )
