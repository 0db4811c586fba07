"""Generate candidate neighbour pairs by sorting vectors on random projections.

An *ordering* sorts the vectors by a hash code in which each digit identifies the random direction best aligned with
the vector (cross-polytope hashing; Andoni et al., 2015). Nearby vectors tend to share a hash prefix, so they are only
compared within a sliding window. Unlike a hash bucket, the window has a fixed size, however many vectors are similar.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode, xxhash64

from fitloom.operators.neighbours.metric import EUCLIDEAN, MANHATTAN, Points
from fitloom.operators.neighbours.tiles import Tile
from fitloom.plans.batches import list_column, to_matrix, rebatch, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize
from fitloom.plans.partitioning import estimate_num_tasks

PAIR_SCHEMA = "id bigint, neighbour_id bigint, distance double"

_BYTES_PER_TASK = 64 << 20
_BLOCKS_PER_BATCH = 8
_TILE_COLUMNS = ["numbers", "codes", "ids"]


def window_pairs(
    points: SizedFrame, orderings: range, centre: np.ndarray, window: int, power: int
) -> DataFrame:
    """Pair each point with the ``window`` points before and after it in each ordering and compute their distances."""
    return _sort_by_projection(points, orderings, centre, window).mapInArrow(
        partial(_sliding_window_pairs, window, power), PAIR_SCHEMA
    )


def block_pairs(
    points: SizedFrame,
    orderings: range,
    centre: np.ndarray,
    size: int,
    k: int,
    power: int,
) -> DataFrame:
    """Split each ordering into blocks of about ``size`` points and pair each point with k neighbours in its block."""
    return _sort_by_projection(points, orderings, centre, size // 2).mapInArrow(
        partial(_nearest_in_blocks, size, k, power), PAIR_SCHEMA
    )


def _sort_by_projection(
    points: SizedFrame, orderings: range, centre: np.ndarray, window: int
) -> DataFrame:
    """Sort a copy of the points per ordering. The hash base is chosen so that some prefix covers about one window."""
    num_prefixes = max(2.0, points.rows / (2 * window))
    base = 2 * math.ceil(
        num_prefixes ** (1 / math.ceil(math.log(num_prefixes, 128))) / 2
    )
    num_digits = int(62 / math.log2(base))

    @arrow_udf("array<bigint>")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        centred, hashes = to_matrix(vectors) - centre, []
        for seed in orderings:
            random_matrices = np.random.default_rng(seed).normal(
                size=(num_digits, len(centre), base // 2)
            )
            # Orthogonal directions partition the vectors most evenly, but require enough dimensions.
            directions = np.hstack(
                np.linalg.qr(random_matrices).Q
                if len(centre) >= base // 2
                else random_matrices
            )
            projections = (
                centred @ (directions / np.linalg.norm(directions, axis=0))
            ).reshape(len(centred), num_digits, -1)
            hashes.append(
                np.concatenate([projections, -projections], axis=2).argmax(axis=2)
                @ base ** np.arange(num_digits)
            )
        return list_column(
            np.column_stack(hashes).ravel(), np.full(len(centred), len(orderings))
        )

    hashed = materialize(points.frame.withColumn("codes", hash_vectors("numbers")))
    exploded = hashed.select(
        "id", "numbers", posexplode("codes").alias("ordering", "code")
    )
    sort_keys = ["ordering", "code", xxhash64("id", col("ordering") + orderings.start)]
    num_tasks = estimate_num_tasks(
        hashed.sparkSession, points.bytes * len(orderings), _BYTES_PER_TASK
    )
    return (
        exploded.repartitionByRange(num_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("id", "numbers")
    )


def _sliding_window_pairs(
    window: int, power: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each point with the next ``window`` points, yielding each pair in both directions."""
    overlap = []
    for batch in batches:
        table = pa.Table.from_batches([*overlap, batch])
        ids = to_vector(table["id"])
        vectors = to_matrix(table["numbers"])
        overlap = table[-window:].to_batches()
        for offset in range(1, window + 1):
            distances = np.linalg.norm(
                vectors[offset:] - vectors[:-offset], power, axis=1
            )
            for query_ids, neighbour_ids in (
                (ids[offset:], ids[:-offset]),
                (ids[:-offset], ids[offset:]),
            ):
                yield pa.record_batch(
                    {
                        "id": query_ids,
                        "neighbour_id": neighbour_ids,
                        "distance": distances,
                    }
                ).filter(query_ids != neighbour_ids)


def _nearest_in_blocks(
    size: int, k: int, power: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, _BLOCKS_PER_BATCH * size, _BYTES_PER_TASK):
        for start in range(0, len(batch), size):
            block = batch[start : start + size]
            ids = to_vector(block["id"])
            ones = np.ones(len(block), int)
            points = pa.table(
                [
                    block["numbers"],
                    list_column(ids[:0], 0 * ones),
                    list_column(ids, ones),
                ],
                _TILE_COLUMNS,
            )
            candidates = Tile(points, MANHATTAN if power == 1 else EUCLIDEAN).close(
                Points.of(points), k + 1
            )
            query_ids = ids[candidates.query]
            neighbour_ids = ids[candidates.other]
            yield pa.record_batch(
                {
                    "id": query_ids,
                    "neighbour_id": neighbour_ids,
                    "distance": candidates.distance,
                }
            ).filter(query_ids != neighbour_ids)
