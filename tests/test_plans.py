import pickle
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    floor,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from fitloom.plans import blocks
from fitloom.plans.checkpoints import (
    BROADCAST_LIMIT_SETTING,
    materialize,
    materialize_with_stats,
    get_checkpoint_dir,
)
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import get_parallelism, rebalance_scan, run_concurrently
from fitloom.plans.ranking import sort_table, with_row_index, with_running_total
from tests.support import assert_rows, get_physical_plan


def test_materialize_with_stats_reports_rows_bytes_and_aggregates(spark):
    df = spark.range(100).select(
        "id", repeat(lit("é"), 500).alias("text"), array_repeat("id", 50).alias("list")
    )
    table = materialize_with_stats(df, highest=F.max("id"))
    assert (table.rows, table.totals) == (100, {"highest": 99})
    assert 140_000 <= table.bytes <= 150_000
    assert materialize_with_stats(df.where("id < 0")).bytes == 0


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3, numPartitions=1)
    for _ in range(8):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert (
        df.count() == 3
        and len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= 150
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [-1, 300, 1 << 20])
def test_lookup_join_matches_dataframe_join(spark, configure, how, limit):
    configure(BROADCAST_LIMIT_SETTING, limit)
    join_key = when(col("id") % 3 == 0, 1).when(col("id") % 7 != 0, col("id") % 40)
    df = spark.range(300).select(join_key.alias("key"), (col("id") % 5).alias("own"))
    lookup_df = spark.range(60).select(
        floor(col("id") / 2).alias("key"), col("id").alias("theirs")
    )
    assert_rows(
        lookup_join(df, materialize_with_stats(lookup_df), "key", how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_join_respects_broadcast_threshold(spark, configure):
    df = spark.range(50)
    lookup_table = materialize_with_stats(spark.range(20))
    configure(BROADCAST_LIMIT_SETTING, lookup_table.bytes)
    assert "SortMergeJoin" not in get_physical_plan(lookup_join(df, lookup_table, "id"))
    configure(BROADCAST_LIMIT_SETTING, lookup_table.bytes - 1)
    assert "SortMergeJoin" in get_physical_plan(lookup_join(df, lookup_table, "id"))


@pytest.mark.parametrize("hot_key", [0, -1, None])
def test_hot_key_spans_all_partitions_even_if_missing_from_lookup(
    spark, as_if_large, hot_key
):
    skewed_df = spark.range(8000, numPartitions=16).select(
        when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("id")
    )
    joined_rows = (
        lookup_join(skewed_df, materialize_with_stats(spark.range(8000)), "id", "left")
        .select("id", spark_partition_id())
        .collect()
    )
    assert len({partition for key, partition in joined_rows if key == hot_key}) == 16


def test_oversized_lookup_rows_for_hot_key_are_not_broadcast(spark, as_if_large):
    lookup_df = spark.range(100).withColumn("text", when(col("id") == 0, "x" * 5000))
    skewed_df = spark.range(1000).select((col("id") % 2).alias("id"))
    assert_rows(
        lookup_join(skewed_df, materialize_with_stats(lookup_df), "id"),
        skewed_df.join(lookup_df, "id").collect(),
    )


def test_running_totals_restart_in_each_group(spark, either_plan):
    rows = [("hot" if i % 4 else "cold", i, i % 5) for i in range(400)]
    table = materialize_with_stats(
        spark.createDataFrame(rows[::-1], "name string, at int, size long")
    )
    expected = []
    for name in ("hot", "cold"):
        group_rows = [row for row in rows if row[0] == name]
        expected += [
            (*row, prefix_sum)
            for row, prefix_sum in zip(
                group_rows, accumulate((row[2] for row in group_rows), initial=0)
            )
        ]
    assert_rows(
        with_running_total(table, ["at"], col("size"), "before", within=["name"]),
        expected,
    )


def test_row_index_follows_code_point_order(spark, either_plan):
    words = [f"{letter}{i}" for letter in "aZé～😀" for i in range(60)]
    table = materialize_with_stats(
        spark.createDataFrame([(word,) for word in words], "word string")
    )
    assert_rows(
        with_row_index(table, ["word"], "place"),
        [(word, i) for i, word in enumerate(sorted(words))],
    )


def test_rebalance_scan_only_repartitions_underpartitioned_input(spark):
    partitioned_df = spark.range(100, numPartitions=get_parallelism(spark))
    assert rebalance_scan(partitioned_df) is partitioned_df
    assert rebalance_scan(
        spark.range(100, numPartitions=1)
    ).rdd.getNumPartitions() == get_parallelism(spark)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_pack_blocks_emits_one_block_per_non_empty_partition(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = spark.range(15, numPartitions=3).where("id < 9")
    assert blocks.pack_blocks(df, lambda batches: sum(map(len, batches))).collect() == [
        5,
        4,
    ]


@pytest.mark.parametrize("count", [0, 500])
def test_sort_table_orders_rows_within_and_across_range_partitions(
    spark, either_plan, count
):
    table = materialize_with_stats(spark.range(count).withColumn("rest", col("id") % 7))
    actual = [row.id for row in sort_table(table, ["rest", desc("id")]).collect()]
    assert actual == sorted(range(count), key=lambda row_id: (row_id % 7, -row_id))


def test_sum_sparse_is_exact_and_collects_only_nonzero_columns(spark, monkeypatch):
    matrices = np.zeros((6, 2, 200_000))
    collected = []
    original_collect = RDD.collect
    matrices[:, :, ::1000] = np.random.default_rng(0).integers(
        -(2**40), 2**40, (6, 2, 200)
    )
    matrices[:, :, 50_000:100_000] = 0
    monkeypatch.setattr(
        RDD,
        "collect",
        lambda rdd: collected.append(original_collect(rdd)) or collected[-1],
    )
    total = blocks.sum_sparse(
        spark.sparkContext.parallelize(list(matrices), 3), 200_000
    )
    assert np.array_equal(total, matrices.sum(axis=0))
    assert len(pickle.dumps(collected)) < total.nbytes / 50
    assert blocks.sum_sparse(spark.sparkContext.parallelize([], 2), 5) == 0
