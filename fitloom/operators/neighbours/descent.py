"""Approximate k-nearest-neighbour self-join of dense vectors using NN-Descent (Dong, Charikar and Li, 2011).

Each vector keeps a list of its nearest candidates so far, seeded from random projection orderings (`projections`).
A neighbour's neighbour is likely to be a neighbour, so each iteration runs a *local join* that compares all pairs in
a vector's neighbourhood (its forward and reverse neighbours). Pairs compared in an earlier iteration are skipped.
When the update rate drops, the lists are extended and reseeded. The search stops once it reaches the target recall,
as measured against an exact search on a sample.

In large datasets, adjacent vectors in an ordering are rarely nearest neighbours, so a sliding window would need many
seeding rounds. Shuffling a vector costs as much as thousands of comparisons, so these datasets are seeded by
searching whole blocks of each ordering instead.

Neighbourhoods and blocks are bounded in size, so a hub vector that appears in every list does not cause task skew.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count_if,
    dense_rank,
    inline,
    lit,
    struct,
    xxhash64,
)

from fitloom.functions.values import rounded_sort_key
from fitloom.operators.neighbours.metric import DECIMALS
from fitloom.operators.neighbours.projections import (
    PAIR_SCHEMA,
    block_pairs,
    window_pairs,
)
from fitloom.plans.batches import to_matrix, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import create_local_frame, estimate_num_tasks

_FEWEST_TRIALS = 48
_MOST_TRIALS = 512
_ROWS_PER_TRIAL = 40
_SHORTEST_LIST, _LENGTHENING = 8, 2
_ORDERINGS_PER_SEEDING, _MOST_SEEDINGS = 32, 128
_RUNS_PER_ORDERING = 64
_SHORTEST_RUN = 64
_LONGEST_RUN = 16_384
_STALLED_BELOW = 1 / 3
_BYTES_PER_TASK = 64 << 20
_TIE_TOLERANCE = 10.0**-DECIMALS


class ApproxNeighbours(NamedTuple):
    """Approximate search result. ``pairs`` has ``id``, ``place`` (rank), ``neighbour_id`` and the exact ``distance``.

    ``findings`` holds the sample recall (``trial_recall``) and the number of distances computed by the search
    (``compared_share``) and for the recall sample (``trial_share``), both as fractions of all unordered pairs.
    """

    pairs: DataFrame
    findings: dict[str, float]


class _RecallSample(NamedTuple):
    """Sampled points for estimating recall, with each point's exact k-th neighbour distance (``reach``)."""

    points: pa.Table
    reach: SizedFrame

    @classmethod
    def run(cls, points: SizedFrame, k: int, power: int) -> Self:
        sample_size = min(
            max(_FEWEST_TRIALS, points.rows // _ROWS_PER_TRIAL), _MOST_TRIALS
        )
        sample = points.frame.orderBy(xxhash64("id")).limit(sample_size).toArrow()
        exact_pairs = _top_k_pairs(
            _mark_new(
                points.frame.mapInArrow(
                    partial(_recall_sample_pairs, sample, k, power), PAIR_SCHEMA
                )
            ),
            k,
        )
        kth_distances = exact_pairs.groupBy("id").agg(
            F.max("distance").alias("reach"), F.count("*").alias("wanted")
        )
        return cls(
            sample, materialize_with_stats(kth_distances, wanted=F.sum("wanted"))
        )

    def recall(self, pairs: DataFrame) -> float:
        hits = lookup_join(pairs, self.reach, "id").where(
            col("distance") <= col("reach") + _TIE_TOLERANCE
        )
        return hits.count() / self.reach.totals["wanted"] if self.reach.rows else 1.0


def find_approx_neighbours(
    points: DataFrame, k: int, power: int, recall: float
) -> ApproxNeighbours:
    """Find k approximate nearest neighbours for each point (``id``, ``numbers``) at the target ``recall``.

    ``power`` is 1 for Manhattan and 2 for Euclidean distance. Raises ArithmeticError if the target is not reached.
    """
    if not 0 < recall < 1:
        raise ValueError(f"A recall lies between 0 and 1, unlike {recall}.")
    materialized = materialize_with_stats(points.select("id", "numbers"))
    sample = _RecallSample.run(materialized, k, power)
    total_pairs = max(1, materialized.rows * (materialized.rows - 1) // 2)
    for neighbours, num_comparisons in _run_nn_descent(
        materialized, k, power, to_matrix(sample.points["numbers"]).mean(axis=0)
    ):
        top_k = neighbours.where(col("place") <= k).select(
            "id", "place", "neighbour_id", "distance"
        )
        if (
            sample_recall := sample.recall(top_k)
        ) >= recall and top_k.count() == materialized.rows * min(
            k, materialized.rows - 1
        ):
            counts = {
                "compared_share": num_comparisons,
                "trial_share": len(sample.points) * materialized.rows,
            }
            return ApproxNeighbours(
                top_k,
                {"trial_recall": sample_recall}
                | {name: n / total_pairs for name, n in counts.items()},
            )
    raise ArithmeticError(
        f"The search stalls at a recall of {sample_recall:.2f}, not {recall}; search exactly instead."
    )


def _run_nn_descent(
    points: SizedFrame, k: int, power: int, centre: np.ndarray
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the neighbour lists and the cumulative number of distance computations after each step."""
    neighbours = _mark_new(
        create_local_frame(points.frame.sparkSession, [], PAIR_SCHEMA)
    )
    window = k // 2 + 1
    num_comparisons = 0
    block_size = min(points.rows // _RUNS_PER_ORDERING, _LONGEST_RUN)
    for seed_round in range(_MOST_SEEDINGS):
        length = max(_SHORTEST_LIST, 2 * k) + seed_round * _LENGTHENING
        update_rate = 1.0
        orderings = range(
            seed_round * _ORDERINGS_PER_SEEDING,
            (seed_round + 1) * _ORDERINGS_PER_SEEDING,
        )
        if block_size >= max(_SHORTEST_RUN, 2 * k):
            seed_pairs = block_pairs(points, orderings, centre, block_size, k, power)
            comparisons_per_point = block_size
        else:
            seed_pairs = window_pairs(points, orderings, centre, window, power)
            comparisons_per_point = window
        neighbours = materialize(_merge(neighbours, seed_pairs, length))
        num_comparisons = (
            num_comparisons + len(orderings) * comparisons_per_point * points.rows
        )
        yield neighbours, num_comparisons
        while update_rate > _STALLED_BELOW:
            pairs, join_comparisons = _local_join(neighbours, points, length, power)
            merged = _merge(neighbours.withColumn("is_new", lit(False)), pairs, length)
            materialized = materialize_with_stats(
                merged, new=count_if(col("is_new") & (col("place") <= k))
            )
            neighbours = materialized.frame
            num_comparisons = num_comparisons + join_comparisons
            update_rate = (materialized.totals["new"] or 0) / (k * points.rows)
            yield neighbours, num_comparisons


def _mark_new(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("is_new", lit(True))


def _merge(neighbours: DataFrame, pairs: DataFrame, length: int) -> DataFrame:
    return _top_k_pairs(_mark_new(pairs).unionByName(neighbours.drop("place")), length)


def _top_k_pairs(pairs: DataFrame, count: int) -> DataFrame:
    """Rank and deduplicate each point's ``count`` nearest pairs. Spark also applies this limit before the shuffle."""
    window_spec = Window.partitionBy("id").orderBy(
        rounded_sort_key(col("distance"), DECIMALS), "neighbour_id"
    )
    ranked = pairs.withColumn("place", dense_rank().over(window_spec)).where(
        col("place") <= count
    )
    grouped = ranked.groupBy("id", "neighbour_id", "place")
    return grouped.agg(
        F.min("distance").alias("distance"), bool_and("is_new").alias("is_new")
    )


def _local_join(
    neighbours: DataFrame, points: SizedFrame, length: int, power: int
) -> tuple[DataFrame, int]:
    """Return the candidate pairs within each neighbourhood and the number of distance computations required."""
    reverse_neighbours = neighbours.withColumns(
        {"id": col("neighbour_id"), "neighbour_id": col("id")}
    )
    members = collect_list(struct("neighbour_id", "is_new")).alias("members")
    num_members = F.count("*")
    num_old = count_if(~col("is_new"))
    num_comparisons = (
        ((num_members * (num_members - 1) - num_old * (num_old - 1)) / 2)
        .cast("bigint")
        .alias("meetings")
    )
    grouped = (
        _top_k_pairs(neighbours.unionByName(reverse_neighbours), 2 * length)
        .groupBy("id")
        .agg(members, num_comparisons)
    )
    neighbourhoods = materialize_with_stats(
        grouped.where(col("meetings") > 0), meetings=F.sum("meetings")
    )

    thresholds = neighbours.where(col("place") == length).select(
        "id", col("distance").alias("reach")
    )
    point_lookup = (
        points.frame.join(thresholds, "id", "left")
        .fillna({"reach": np.inf})
        .withColumnRenamed("id", "neighbour_id")
    )
    joined = lookup_join(
        neighbourhoods.frame.select("id", inline("members")),
        materialize_with_stats(point_lookup),
        "neighbour_id",
    )
    num_tasks = estimate_num_tasks(
        neighbours.sparkSession, 2 * length * points.bytes, _BYTES_PER_TASK
    )
    members_with_vectors = collect_list(
        struct("neighbour_id", "is_new", "reach", "numbers")
    ).alias("members")
    members_df = (
        joined.repartition(num_tasks, "id")
        .groupBy("id")
        .agg(members_with_vectors)
        .select("members")
    )
    return (
        members_df.mapInArrow(partial(_local_join_pairs, power), PAIR_SCHEMA),
        neighbourhoods.totals["meetings"] or 0,
    )


def _local_join_pairs(
    power: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch["members"].flatten()
        ids, is_new, thresholds = (
            to_vector(members.field(name))
            for name in ("neighbour_id", "is_new", "reach")
        )
        vectors = to_matrix(members.field("numbers"))
        group_ids = to_vector(batch["members"].value_parent_indices())
        for offset in range(1, np.bincount(group_ids).max()):
            left_idx = np.flatnonzero(
                (group_ids[offset:] == group_ids[:-offset])
                & (is_new[offset:] | is_new[:-offset])
            )
            distances = np.linalg.norm(
                vectors[left_idx + offset] - vectors[left_idx], power, axis=1
            )
            for query_idx, neighbour_idx in (
                (left_idx, left_idx + offset),
                (left_idx + offset, left_idx),
            ):
                pairs = pa.record_batch(
                    {
                        "id": ids[query_idx],
                        "neighbour_id": ids[neighbour_idx],
                        "distance": distances,
                    }
                )
                yield pairs.filter(distances <= thresholds[query_idx] + _TIE_TOLERANCE)


def _recall_sample_pairs(
    trial: pa.Table, k: int, power: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact nearest neighbours within each batch for every sampled point in ``trial``."""
    sample_ids = to_vector(trial["id"])
    for batch in batches:
        ids, vectors = to_vector(batch["id"]), to_matrix(batch["numbers"])
        distances = np.stack(
            [
                np.linalg.norm(vectors - query, power, axis=1)
                for query in to_matrix(trial["numbers"])
            ]
        )
        nearest_idx = np.argsort(distances, axis=1)[:, : k + 1]
        query_ids = np.repeat(sample_ids, nearest_idx.shape[1])
        neighbour_ids = ids[nearest_idx].ravel()
        nearest_distances = np.take_along_axis(distances, nearest_idx, axis=1).ravel()
        yield pa.record_batch(
            {
                "id": query_ids,
                "neighbour_id": neighbour_ids,
                "distance": nearest_distances,
            }
        ).filter(query_ids != neighbour_ids)
