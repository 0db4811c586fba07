"""k-nearest-neighbour classification by unweighted voting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    min_by,
    shiftright,
    size,
    struct,
    transform,
    when,
)

from fitloom.functions.values import collection_literal
from fitloom.operators.neighbours.search import Neighbours


def _count_positive_votes(k: int) -> Column:
    """Count the positive labels among the first k neighbours. Labels must be 0 or 1."""
    return size(array_remove(F.slice("labels", 1, k), 0))


def _has_positive_majority(k: int) -> Column:
    """Check whether a majority of the first k neighbours are positive. A tie counts as negative."""
    return 2 * _count_positive_votes(k) > k


def _positive_ranks() -> Column:
    """Return the 1-based ranks of the positive neighbours."""
    return array_remove(
        transform("labels", lambda label, i: when(label == 0, 0).otherwise(i + 1)), 0
    )


def majority_vote(neighbours: Neighbours, *extra_cols: str) -> DataFrame:
    """Return the query rows per metric with ``votes``, the ``predicted`` class and ``extra_cols`` from ``lists``."""
    vote_cols = {
        "votes": _count_positive_votes(neighbours.k),
        "predicted": _has_positive_majority(neighbours.k).cast("int"),
    }
    return neighbours.per_query(
        neighbours.lists.withColumns(vote_cols).select(
            "point_id", "metric", *extra_cols, *vote_cols
        )
    )


def vote_rates(
    neighbours: Neighbours, k_values: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``errors``, ``err_pct`` and ``pos_pct`` over the labelled queries per ``metric``, ``k`` and ``by``.

    One search covers every k, because the first k neighbours are a prefix of any longer neighbour list.
    """
    if not k_values or min(k_values) < 1 or max(k_values) > neighbours.k:
        raise ValueError(f"Every k must lie between 1 and {neighbours.k}.")
    by_point = neighbours.query_rows().groupBy("point_id", *by)
    point_counts_df = by_point.agg(
        count("*").alias("rows"), F.sum("label").alias("positives")
    )
    num_rows = col("rows")
    num_positives = col("positives")
    num_errors = F.sum(
        when(col("predicted"), num_rows - num_positives).otherwise(num_positives)
    )
    num_predicted_positives = F.sum(when(col("predicted"), num_rows).otherwise(0))
    # The majority is positive if the (k // 2 + 1)-th positive ranks in the top k, which avoids counting votes per k.
    deciding_rank = get("places", shiftright("k", 1))
    return (
        neighbours.lists.select("point_id", "metric", _positive_ranks().alias("places"))
        .join(point_counts_df, "point_id")
        .withColumn(
            "k", explode(collection_literal(sorted(set(k_values)), "array<int>"))
        )
        .withColumn("predicted", coalesce(deciding_rank <= col("k"), lit(False)))
        .groupBy("metric", "k", *by)
        .agg(
            num_errors.alias("errors"),
            (num_errors * 100.0 / F.sum(num_rows)).alias("err_pct"),
            (num_predicted_positives * 100.0 / F.sum(num_rows)).alias("pos_pct"),
        )
    )


def plurality_vote(pairs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Predict the most frequent ``neighbour_label`` per key, with its ``votes``. Ties go to the smallest label."""
    vote_counts_df = pairs_df.groupBy(*keys, "neighbour_label").agg(
        count("*").cast("int").alias("votes")
    )
    top_label = min_by("neighbour_label", struct(-col("votes"), "neighbour_label"))
    return vote_counts_df.groupBy(*keys).agg(
        top_label.alias("predicted"), F.max("votes").alias("votes")
    )
