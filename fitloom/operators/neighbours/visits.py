"""Cogroup routed queries with the training points of their regions.

A large region is split into *tiles*, and the queries routed to a hot region are salted into *lanes*. Each group
holds one lane and one tile, so its size is bounded regardless of skew in the points or queries.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from fitloom.functions.values import collection_literal
from fitloom.operators.neighbours.tasks import PROBE_COLUMNS
from fitloom.plans.partitioning import get_parallelism, estimate_num_tasks

_FEWEST_LANE_ROWS, _LANE_VALUES = 16_384, 1 << 21
_PAIRS_PER_TASK = 1 << 30
_GROUPS_PER_CORE = 2


def lookup_by_region(values: np.ndarray) -> Column:
    """Return an integer column that looks up each row's ``region`` in ``values``."""
    return collection_literal(values.astype(int).tolist(), "array<int>")[col("region")]


def explode_range(count: Column) -> Column:
    """Generate one row for each integer in ``[0, count)``."""
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def queries_per_lane(features: int, k: int) -> int:
    """Return the number of queries that share one tile replica. Fewer features and a smaller k allow more."""
    return max(_FEWEST_LANE_ROWS, _LANE_VALUES // (features + 3 * k))


def search_regions(
    routes_df: DataFrame,
    points_df: DataFrame,
    tile_counts: np.ndarray,
    tile_sizes: np.ndarray,
    lane_size: int,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    num_metrics: int,
    probe_counts: np.ndarray | None = None,
) -> DataFrame:
    """Apply ``search_fn`` to every lane paired with each of the first ``tile_counts`` tiles of its region.

    ``points_df`` has ``region``, ``tile`` and ``ball`` columns. ``tile_counts``, ``tile_sizes`` and ``probe_counts``
    have one entry per region; ``probe_counts`` is computed if omitted. A tile's index is rebuilt for each metric,
    so each metric is assigned its own range of lanes.
    """
    spark = routes_df.sparkSession
    exploded_df = routes_df.withColumn("region", explode("regions"))
    if probe_counts is None:
        probe_counts = np.zeros(len(tile_counts))
        for region, count in exploded_df.groupBy("region").count().collect():
            probe_counts[region] = count

    pairs_per_tile = probe_counts * tile_sizes
    total_pairs = max(1.0, pairs_per_tile @ tile_counts)
    lane_counts = np.ceil(
        np.maximum(
            probe_counts / lane_size,
            _GROUPS_PER_CORE * get_parallelism(spark) * pairs_per_tile / total_pairs,
        )
    )
    group_offsets = np.cumsum(tile_counts * lane_counts) - tile_counts * lane_counts
    group_id = (
        (
            lookup_by_region(group_offsets)
            + col("tile") * lookup_by_region(lane_counts)
            + col("lane")
        )
        .cast("int")
        .alias("group")
    )

    slot = col("metric_no") * lookup_by_region(lane_counts) + pmod(
        xxhash64("point_id"), lookup_by_region(lane_counts)
    )
    queries_df = (
        exploded_df.withColumn("lane", floor(slot / num_metrics))
        .withColumn("tile", explode_range(lookup_by_region(tile_counts)))
        .select(group_id, *PROBE_COLUMNS, "radius")
    )
    candidates_df = (
        points_df.where(col("tile") < lookup_by_region(tile_counts))
        .withColumn("lane", explode_range(lookup_by_region(lane_counts)))
        .withColumns({"ids": col("members.id"), "labels": col("members.label")})
        .select(group_id, "ids", "labels", "numbers", "codes", "ball")
    )

    def search_if_nonempty(lane: pa.Table, tile: pa.Table) -> pa.Table:
        return search_fn(lane, tile) if len(lane) and len(tile) else pa.table({})

    # Group ids are contiguous, so partitioning by id balances the tasks better than hash partitioning.
    num_tasks = estimate_num_tasks(spark, total_pairs, _PAIRS_PER_TASK)
    left, right = (
        df.repartitionById(num_tasks, "group").groupBy("group")
        for df in (queries_df, candidates_df)
    )
    return left.cogroup(right).applyInArrow(search_if_nonempty, schema)
