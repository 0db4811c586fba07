"""Exact clustering of embeddings by a cosine similarity threshold, using tiled int8 matrix multiplication.

Unit vectors are quantised to int8 and hash-partitioned into tiles, and only the quantised codes are shuffled to the
tasks that multiply tile pairs. Each vector stores the norm of its quantisation error, which gives an upper bound on its
similarity to any other vector. Full-precision vectors are fetched only when that bound reaches the threshold. Tasks
emit a count and one edge per vector instead of all matching pairs, and identical vectors are compared only once.

The number of tile pairs is quadratic in the number of distinct vectors, but memory per task is bounded.
Each task multiplies two blocks of many tiles, so a code is shuffled once per block instead of once per tile.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    exists,
    explode,
    first,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fitloom.llm.components import (
    connected_components,
    find_local_roots,
    with_component,
)
from fitloom.llm.corpus import join_by_id, deduplicate_by_id
from fitloom.plans.batches import to_matrix, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import get_parallelism, estimate_num_tasks

_CELLS_PER_CHUNK = 1 << 19
_BLOCK_BYTES = 16 << 20
# Allows for float32 rounding in the scales, the errors and the bound itself.
_COSINE_TOLERANCE = 1e-5
# Up to this many dimensions, int8 dot products are exactly representable in float32.
_MAX_EXACT_DIMENSIONS = 2**24 // 127**2


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as ``codes * scales``, with the L2 norm of each quantisation error in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors.astype(np.float32))

    def possible_pairs(
        self, other: Self, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of candidate index pairs whose cosine similarity may reach ``threshold``.

        Quantisation errors of norm a and b change the dot product of two unit vectors by at most a + b + ab.
        """
        exact_dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
        )
        right_matrix = other.codes.astype(exact_dtype).T
        chunk_size = max(1, _CELLS_PER_CHUNK // len(other.codes))
        cutoffs = (
            threshold
            - _COSINE_TOLERANCE
            - self.errors
            - other.errors.max() * (1 + self.errors)
        )
        for start in range(0, len(self.codes), chunk_size):
            chunk = slice(start, start + chunk_size)
            products = self.codes[chunk].astype(exact_dtype) @ right_matrix
            products *= other.scales
            flat_idx = np.flatnonzero(
                products >= (cutoffs[chunk] / self.scales[chunk])[:, None]
            )
            left = start + flat_idx // len(other.codes)
            right = flat_idx % len(other.codes)
            error_bound = self.errors[left] + other.errors[right] * (
                1 + self.errors[left]
            )
            is_candidate = (
                products.ravel()[flat_idx] * self.scales[left] + error_bound
                >= threshold - _COSINE_TOLERANCE
            )
            yield left[is_candidate], right[is_candidate]


def find_similar_embeddings(
    embeddings_df: DataFrame, threshold: float = 0.95, vectors_per_tile: int = 4096
) -> DataFrame:
    """Cluster vectors by linking every pair whose double-precision cosine similarity is at least ``threshold``.

    ``embeddings_df`` has an integer ``vec_id`` and an array ``embedding``. Returns ``vec_id``, ``n_links`` (the number
    of direct neighbours), ``component_id`` (the lowest id in the connected component) and ``kept``.

    Null, empty and zero vectors are never linked, nor are vectors with null or non-finite values or pairs with
    different dimensions. Rows with a null id are dropped, duplicate ids are reduced to one row
    (see `deduplicate_by_id`), and empty input yields an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"No cosine is {threshold}.")
    typed_df = embeddings_df.select(col("vec_id").cast("bigint"), "embedding")
    vectors = deduplicate_by_id(typed_df, "vec_id", 8 * array_size("embedding"))
    values = col("embedding").cast("array<double>")
    is_finite = forall(
        values, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    is_valid = is_finite & exists(values, lambda value: value != 0)
    digest = when(
        is_valid,
        struct(xxhash64(values).alias("low"), xxhash64(lit(1), values).alias("high")),
    )
    hashed_df = vectors.frame.withColumn("digest", digest)

    by_digest = hashed_df.where(is_valid).groupBy("digest")
    distinct = by_digest.agg(
        F.min("vec_id").alias("first"),
        F.count("*").alias("copies"),
        first("embedding").alias("v"),
    )
    num_tasks = estimate_num_tasks(
        embeddings_df.sparkSession, vectors.rows, 16 * vectors_per_tile
    )
    distinct = materialize_with_stats(distinct.coalesce(num_tasks))
    matches_df = _verify_candidates(
        distinct, _find_candidates(distinct, threshold, vectors_per_tile), threshold
    )

    link_counts = materialize_with_stats(
        matches_df.groupBy("first")
        .agg(F.sum("links").alias("links"))
        .coalesce(num_tasks)
    )
    digest_lookup = join_by_id(distinct.frame.drop("v"), link_counts, "first", "left")
    digest_lookup = materialize_with_stats(
        with_component(
            digest_lookup,
            connected_components(matches_df.select("first", "root")),
            "first",
        )
    )
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        hashed_df.select("vec_id", "digest"), digest_lookup, "digest", "left"
    ).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _find_candidates(
    distinct: SizedFrame, threshold: float, vectors_per_tile: int
) -> SizedFrame:
    """Return the vectors that may have a match in each ``(low, high)`` tile pair."""
    spark = distinct.frame.sparkSession
    num_tiles = max(1, math.ceil(distinct.rows / vectors_per_tile))
    tile_keys = {
        "dimensions": array_size("v"),
        "tile": pmod(xxhash64("first"), lit(num_tiles)),
    }
    by_tile = distinct.frame.withColumns(tile_keys).groupBy(*tile_keys)
    schema = "dimensions int, tile bigint, ids array<bigint>, codes binary, scales array<float>, errors array<float>"
    tiles = materialize_with_stats(
        by_tile.applyInArrow(_pack_tile, schema).coalesce(
            estimate_num_tasks(spark, num_tiles, 16)
        )
    )

    def screen_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _screen_block_pair(pa.Table.from_batches(batches), threshold)

    # Use enough blocks to give each core two block pairs.
    num_blocks = min(
        num_tiles,
        max(
            math.ceil(2 * math.sqrt(get_parallelism(spark))),
            math.ceil(tiles.bytes / _BLOCK_BYTES),
        ),
    )
    partner_blocks = explode(sequence(lit(0), lit(num_blocks - 1))).alias("partner")
    replicated_df = tiles.frame.select(
        "*", (col("tile") % num_blocks).alias("block"), partner_blocks
    )
    low = least("block", "partner")
    high = greatest("block", "partner")
    keyed_df = replicated_df.withColumn(
        "pair", (shiftright(high * (high + 1), 1) + low).cast("int")
    )
    by_block_pair = keyed_df.repartitionById(
        num_blocks * (num_blocks + 1) // 2, "pair"
    ).groupBy("pair", "dimensions")
    return materialize_with_stats(
        by_block_pair.applyInArrow(
            screen_candidates, "low bigint, high bigint, tile bigint, first bigint"
        )
    )


def _verify_candidates(
    distinct: SizedFrame, candidates: SizedFrame, threshold: float
) -> DataFrame:
    """Return each matched vector's ``links`` count (including duplicates) and local ``root`` per tile pair."""
    vectors_df = join_by_id(
        distinct.frame.drop("digest"), candidates, "first"
    ).withColumn("dimensions", array_size("v"))
    by_tile_pair = vectors_df.groupBy("low", "high", "dimensions")
    matches_df = by_tile_pair.applyInArrow(
        lambda rows: _verify_tile_pair(rows, threshold),
        "first bigint, links bigint, root bigint",
    )
    return materialize(
        matches_df.coalesce(
            estimate_num_tasks(matches_df.sparkSession, candidates.rows, 100_000)
        )
    )


def _to_scaled_vectors(rows: pa.Table) -> np.ndarray:
    """Return float64 vectors scaled by powers of two, which keeps squares in range and preserves cosine similarity."""
    vectors = to_matrix(rows["v"]).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _pack_tile(rows: pa.Table) -> pa.Table:
    tile = QuantisedVectors.of(_to_scaled_vectors(rows))
    fields = {
        "ids": to_vector(rows["first"]),
        "codes": tile.codes.tobytes(),
        "scales": tile.scales,
        "errors": tile.errors,
    }
    keys = {name: rows[name][:1] for name in ("dimensions", "tile")}
    return pa.table(keys | {name: [value] for name, value in fields.items()})


def _unpack_tile(tile: pa.StructScalar) -> QuantisedVectors:
    scales = to_vector(tile["scales"].values)
    errors = to_vector(tile["errors"].values)
    return QuantisedVectors(
        np.frombuffer(tile["codes"].as_buffer(), np.int8).reshape(len(scales), -1),
        scales,
        errors,
    )


def _screen_block_pair(rows: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    """Find candidates by multiplying every tile pair across two blocks, which may be the same block."""
    tiles = rows.to_struct_array()
    tile_ids, block_ids, partner_ids = (
        to_vector(rows[name]) for name in ("tile", "block", "partner")
    )
    unpacked = [_unpack_tile(tile) for tile in tiles]
    for low, high in combinations_with_replacement(np.argsort(tile_ids).tolist(), 2):
        if partner_ids[low] != block_ids[high]:
            continue
        candidate_masks = {
            side: np.zeros(len(unpacked[side].codes), bool) for side in (low, high)
        }
        for left, right in unpacked[low].possible_pairs(unpacked[high], threshold):
            is_distinct = (left != right) | (low != high)
            candidate_masks[low][left[is_distinct]] = candidate_masks[high][
                right[is_distinct]
            ] = True
        for side, mask in candidate_masks.items():
            ids, keys = to_vector(tiles[side]["ids"].values)[mask], {
                "low": low,
                "high": high,
                "tile": side,
            }
            yield pa.record_batch(
                {name: np.full(len(ids), tile_ids[idx]) for name, idx in keys.items()}
                | {"first": ids}
            )


def _verify_tile_pair(rows: pa.Table, threshold: float) -> pa.Table:
    rows = rows.sort_by("first")
    ids, copy_counts, tile_ids, vectors = *(
        to_vector(rows[name]) for name in ("first", "copies", "tile")
    ), _to_scaled_vectors(rows)
    low_idx = np.flatnonzero(tile_ids == tile_ids.min())
    high_idx = np.flatnonzero(tile_ids == tile_ids.max())
    link_counts = np.zeros(len(ids), np.int64)
    nodes = np.arange(len(ids))
    roots = nodes
    for left, right in QuantisedVectors.of(vectors[low_idx]).possible_pairs(
        QuantisedVectors.of(vectors[high_idx]), threshold
    ):
        left, right = low_idx[left], high_idx[right]
        is_match = ((left < right) | (tile_ids[left] != tile_ids[right])) & (
            _cosine_similarities(vectors, left, right) >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(link_counts, left, copy_counts[right])
        np.add.at(link_counts, right, copy_counts[left])
        roots = find_local_roots(
            len(ids), np.append(nodes, left), np.append(roots, right)
        )
    return pa.table({"first": ids, "links": link_counts, "root": ids[roots]}).filter(
        link_counts > 0
    )


def _cosine_similarities(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the cosine similarity of each index pair. Pairs must be sorted by ``left``."""
    norms = np.linalg.norm(vectors, axis=1)
    products = np.empty(len(left))
    unique_left, starts, counts = np.unique(left, return_index=True, return_counts=True)
    for left_idx, start, count in zip(unique_left, starts, counts):
        products[start : start + count] = (
            vectors[right[start : start + count]] @ vectors[left_idx]
        )
    return products / (norms[left] * norms[right])
