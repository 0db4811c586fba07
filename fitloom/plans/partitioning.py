"""Helpers for partitioning and task parallelism."""

import math
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions or the default parallelism, whichever is larger."""
    return max(
        get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def estimate_num_tasks(
    spark: SparkSession, total_size: float, max_per_task: float
) -> int:
    """Return the task count needed to stay within ``max_per_task``, rounded up to a multiple of the parallelism."""
    return get_parallelism(spark) * max(
        1, math.ceil(total_size / max_per_task / get_parallelism(spark))
    )


def rebalance_scan(scan: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a scan that has too few splits before expensive work. Larger scans are returned unchanged."""
    target_partitions = get_parallelism(scan.sparkSession)
    return (
        scan.repartition(target_partitions)
        if scan.rdd.getNumPartitions() < splits_per_core * target_partitions
        else scan
    )


def sort_evenly(frame: DataFrame, key: str) -> DataFrame:
    """Sort by ``key``, spreading hot keys across consecutive partitions to avoid skew."""
    return (
        frame.withColumn("_origin", spark_partition_id())
        .orderBy(key, "_origin")
        .drop("_origin")
    )


def union_with_key(key_column: str, frames: Mapping[Any, DataFrame]) -> DataFrame:
    """Union the DataFrames, tagging each with its key in ``key_column``, so they can share one query plan."""
    tagged = [frame.withColumn(key_column, lit(key)) for key, frame in frames.items()]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def create_local_frame(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a local relation from a few summary rows, such as one per epoch. Reading it needs no tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        return [
            future.result()
            for future in [
                pool.submit(inherit_properties(action)) for action in actions
            ]
        ]
