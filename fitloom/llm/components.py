"""Connected components, computed in NumPy within a task and in Spark across the whole graph."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from fitloom.llm.corpus import join_by_id
from fitloom.plans.checkpoints import SizedFrame, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import estimate_num_tasks

_EDGES_PER_TASK = 2_000_000


def find_local_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the root of each node: the lowest node reachable over the ``(left, right)`` edges.

    This lets a task emit one edge per node, pointing to its root, instead of every edge it found.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def connected_components(edges_df: DataFrame) -> SizedFrame:
    """Map each non-root ``node`` to its ``root``, the lowest id in its connected component.

    ``edges_df`` has two id columns. Each iteration redirects a node's edge to its lowest neighbour to that neighbour's
    own lowest neighbour, and moves its other edges to the lowest neighbours of their endpoints (based on Liu and
    Tarjan, 2019). The edge count never grows, path lengths halve, and no task collects a node's adjacency list.
    """
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    edges = materialize_with_stats(oriented_df.where(col("node") != col("root")))
    parent = col("own")
    next_root = coalesce("next", "root")
    is_parent_edge = col("root") == parent
    while edges.rows and edges.totals.get("moved", True):
        num_tasks = estimate_num_tasks(
            edges_df.sparkSession, edges.rows, _EDGES_PER_TASK
        )
        current_df = edges.frame.coalesce(num_tasks)
        parents = materialize_with_stats(
            current_df.groupBy("node")
            .agg(F.min("root").alias("own"))
            .coalesce(num_tasks)
        )
        root_parents = parents.select(col("node").alias("root"), parent.alias("next"))
        updated_df = lookup_join(
            lookup_join(current_df, parents, "node"), root_parents, "root", "left"
        ).select(
            when(is_parent_edge, col("node"))
            .otherwise(greatest(parent, next_root))
            .alias("node"),
            least(parent, next_root).alias("root"),
            (~is_parent_edge | col("next").isNotNull()).alias("moved"),
        )
        distinct_df = (
            updated_df.groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
            .coalesce(num_tasks)
        )
        edges = (
            materialize_with_stats(distinct_df, moved=F.max("moved"))
            .where(col("node") != col("root"))
            .select("node", "root")
        )
    return edges


def with_component(df: DataFrame, components: SizedFrame, key: str) -> DataFrame:
    """Add a ``component_id`` column with the root of ``key``, falling back to the key itself."""
    roots = components.select(col("node").alias(key), "root")
    return (
        join_by_id(df, roots, key, "left")
        .withColumn("component_id", coalesce("root", key))
        .drop("root")
    )
