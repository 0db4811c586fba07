"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

Spark sorts the vectors into bounded-size slabs and tiles, which form the top levels of a Sort-Tile-Recursive packing.
Each tile is indexed as an R-tree (`rtree`) and materialized once. Anchors are then broadcast in bounded-size batches to
query every tree, first for positives and then for negatives in the score window below each positive. Each task keeps a
running top-k across its trees and emits only those rows, so vectors are not replicated per anchor. The search is exact.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    greatest,
    lit,
    raise_error,
    row_number,
    size,
    transform,
    when,
)

from fitloom.functions.values import finite
from fitloom.llm.corpus import join_by_id, deduplicate_by_id
from fitloom.llm.rtree import LEAF_POINTS, TopKResults, WindowQueries, RTree
from fitloom.plans.batches import to_matrix, to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.partitioning import (
    get_parallelism,
    get_shuffle_partitions,
    create_local_frame,
)
from fitloom.plans.ranking import with_row_index

_TRIPLES_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
_TOP_K_SCHEMA = "anchor bigint, window bigint, vec_id bigint, score bigint"
_ANCHORS_PER_QUEUE = 2048
_LARGEST_EXACT_SCORE = 2.0**53


@dataclass(frozen=True)
class Mining:
    """Selection criteria and batch sizes for hard negative mining.

    Each component ``x`` is quantised to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    ``positives`` caps the positives per anchor, and ``negatives`` caps the negatives per positive. A negative must
    score between ``low_percent`` and ``high_percent`` of its positive's score.
    """

    positives: int = 5
    negatives: int = 5
    low_percent: int = 80
    high_percent: int = 100
    scale: int = 256
    leaf_points: int = LEAF_POINTS
    tile_components: int = 1 << 20
    """Maximum number of vector components per tree."""
    wave_bytes: int = 32 << 20
    """Memory budget for one broadcast batch of anchors, including their top-k lists."""

    def __post_init__(self) -> None:
        counts = self.positives, self.negatives, self.scale, self.leaf_points
        if min(counts) < 1 or self.low_percent > self.high_percent:
            raise ValueError(
                f"Mining needs counts of at least 1 and a window that rises, unlike {self}."
            )


def mine_hard_negatives(
    embeddings_df: DataFrame, is_anchor: Column, config: Mining = Mining()
) -> DataFrame:
    """Mine training triples from rows with ``vec_id``, ``embedding`` and an integer ``label``.

    An anchor's positives are the top-scoring other rows with its label. A positive's negatives are the top-scoring rows
    with a different label in its score window. Rows are ranked by descending score, then by ascending id. Returns
    ``anchor_id``, ``positive_id``, the negative's one-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label or vector, an empty vector, or a null or non-finite component are dropped. Only vectors
    of the same dimension are compared. Duplicate ids are resolved by `deduplicate_by_id`, and other columns are
    ignored. The result is empty if there are no rows or no anchors. Raises an error if components are large enough
    for scores to exceed 2^53.
    """
    quantised_df = _quantise_embeddings(embeddings_df, is_anchor, config.scale)
    anchor_dims = (
        quantised_df.where("is_anchor").select(size("vector")).distinct().collect()
    )
    triple_dfs = [
        df
        for (dim,) in anchor_dims
        for df in _mine_anchor_batches(
            quantised_df.where(size("vector") == dim), dim, config
        )
    ]
    return reduce(
        DataFrame.union,
        triple_dfs,
        create_local_frame(embeddings_df.sparkSession, [], _TRIPLES_SCHEMA),
    )


def _quantise_embeddings(
    embeddings_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    is_valid = (
        col("label").isNotNull()
        & (size(embedding) > 0)
        & forall(embedding, lambda x: finite(x).isNotNull())
    )
    typed_df = embeddings_df.where(is_valid).select(
        col("vec_id").cast("bigint"),
        col("label").cast("int"),
        embedding.alias("given"),
        is_anchor.alias("is_anchor"),
    )
    deduped_df = deduplicate_by_id(typed_df, "vec_id", lit(0)).frame
    max_abs = scale * greatest(array_max("given"), -array_min("given")) + 1
    overflow_error = raise_error(
        format_string(
            "Vector %d is too large for exact scores; lower the scale.", "vec_id"
        )
    )
    quantised = transform("given", lambda x: floor(x * scale).cast("int"))
    validated = when(
        size("given") * max_abs * max_abs < _LARGEST_EXACT_SCORE, quantised
    ).otherwise(overflow_error)
    return deduped_df.select(
        "vec_id", "label", "is_anchor", explode(array(validated)).alias("vector")
    )


def _mine_anchor_batches(
    df: DataFrame, dim: int, config: Mining
) -> Iterator[DataFrame]:
    """Yield the triples for each batch of anchors. All vectors must have dimension ``dim``."""
    forest_df = _build_forest(df, dim, config)
    anchors = materialize_with_stats(df.where("is_anchor").drop("is_anchor"))
    batch_size = max(
        1,
        config.wave_bytes
        // (8 * (dim + 2 + 2 * config.positives * (config.negatives + 1))),
    )
    indexed_df = materialize(with_row_index(anchors, ["label", "vec_id"], "place"))
    for start in range(0, anchors.rows, batch_size):
        anchor_batch = (
            indexed_df.where(col("place").between(start, start + batch_size - 1))
            .toArrow()
            .sort_by("place")
        )
        yield materialize(_build_triples(forest_df, anchor_batch, config))


def _build_forest(df: DataFrame, dim: int, config: Mining) -> DataFrame:
    """Partition the vectors into tiles and return one serialised R-tree per tile in the ``tree`` column."""
    axes = (col("vector")[idx % dim].alias(name) for idx, name in enumerate("xy"))
    keys = materialize_with_stats(df.select("vec_id", "label", *axes))
    tile_size = max(
        1,
        min(
            config.tile_components // dim,
            math.ceil(keys.rows / get_parallelism(df.sparkSession)),
        ),
    )
    num_tiles = math.ceil(keys.rows / tile_size)
    slabs = _assign_chunks(
        keys, ["label", "x"], tile_size * math.ceil(math.sqrt(num_tiles)), "slab"
    )
    tiled_df = join_by_id(
        df,
        _assign_chunks(slabs, ["slab", "label", "y"], tile_size, "tile").select(
            "vec_id", "tile"
        ),
        "vec_id",
    )

    def build_tree(tile: pa.Table) -> pa.Table:
        tree = RTree.pack(
            to_vector(tile["vec_id"]),
            to_vector(tile["label"]),
            to_matrix(tile["vector"]),
            config.leaf_points,
        )
        return pa.table({"tree": [tree.to_bytes()]})

    partitioned_df = tiled_df.repartitionById(
        min(num_tiles, get_shuffle_partitions(df.sparkSession)), "tile"
    )
    return materialize(
        partitioned_df.groupBy("tile").applyInArrow(build_tree, "tree binary")
    )


def _assign_chunks(
    keys: SizedFrame, sort_cols: list[str], chunk_size: int, output_col: str
) -> SizedFrame:
    """Assign sorted rows to chunks of ``chunk_size``. Ids break ties, so a skewed label or vector spans many chunks."""
    indexed_df = with_row_index(keys, [*sort_cols, "vec_id"], output_col)
    return materialize_with_stats(
        indexed_df.withColumn(
            output_col, floor(col(output_col) / chunk_size).cast("int")
        )
    )


def _build_triples(
    forest_df: DataFrame, anchor_batch: pa.Table, config: Mining
) -> DataFrame:
    ids = to_vector(anchor_batch["vec_id"])
    unbounded = np.full((len(anchor_batch), 1), np.inf)
    anchors = (
        ids,
        to_vector(anchor_batch["label"]),
        to_matrix(anchor_batch["vector"]).astype(float),
    )
    positives = _search_top_k(
        forest_df,
        WindowQueries(*anchors, -unbounded, unbounded, True, config.positives),
    ).toArrow()
    anchor_idx = to_vector(positives["anchor"])
    window_idx = to_vector(positives["rank"]) - 1
    scores = to_vector(positives["score"])

    min_scores, max_scores = (
        np.full((len(anchor_batch), config.positives), fill_value)
        for fill_value in (np.inf, -np.inf)
    )
    min_scores[anchor_idx, window_idx] = -(-config.low_percent * scores // 100)
    max_scores[anchor_idx, window_idx] = config.high_percent * scores // 100
    negatives_df = _search_top_k(
        forest_df,
        WindowQueries(*anchors, min_scores, max_scores, False, config.negatives),
    )
    pair_cols = {
        "anchor_id": ids[anchor_idx],
        "positive_id": positives["vec_id"],
        "positive_score": scores,
    }
    positives_df = forest_df.sparkSession.createDataFrame(
        pa.table({"anchor": anchor_idx, "window": window_idx} | pair_cols)
    )
    triples_df = negatives_df.join(broadcast(positives_df), ["anchor", "window"])
    return triples_df.select(
        "anchor_id", "positive_id", "rank", "vec_id", "positive_score", "score"
    )


def _search_top_k(forest_df: DataFrame, queries: WindowQueries) -> DataFrame:
    """Return the top-k ``vec_id``, ``score`` and ``rank`` across all trees for each ``anchor`` and ``window`` index."""
    broadcast_queries = forest_df.sparkSession.sparkContext.broadcast(queries._asdict())

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKResults(WindowQueries(**broadcast_queries.value))
        all_anchors = np.arange(len(top_k.ids))
        for tree in (
            RTree.from_bytes(serialised.as_py())
            for batch in batches
            for serialised in batch["tree"]
        ):
            for anchor_chunk in np.split(
                all_anchors, all_anchors[_ANCHORS_PER_QUEUE::_ANCHORS_PER_QUEUE]
            ):
                tree.search(top_k, anchor_chunk)
        anchor_idx, window_idx, _ = result_idx = np.nonzero(top_k.scores > -np.inf)
        result_cols = {
            "vec_id": top_k.ids[result_idx],
            "score": top_k.scores[result_idx].astype(np.int64),
        }
        yield pa.record_batch(
            {"anchor": anchor_idx, "window": window_idx} | result_cols
        )

    rank = row_number().over(
        Window.partitionBy("anchor", "window").orderBy(desc("score"), "vec_id")
    )
    return (
        forest_df.mapInArrow(search_partition, _TOP_K_SCHEMA)
        .withColumn("rank", rank)
        .where(col("rank") <= queries.k)
    )
