"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Each iteration range-sorts the pending pieces together with the gaps (free space) of all sequences, largest first. A
running total, the level, adds one per gap and subtracts one per piece. Each piece is matched to the gap that last
raised the total to its level. As in sequential best fit, this is the smallest fitting gap not taken by an earlier
piece, but all pieces are matched in parallel. Gaps then shrink by the space used, and unmatched pieces carry over to
the next iteration.

New sequences are opened only when the pending pieces provably need them. A gap that fits the longest pending piece
several times is split into that many slots, so short pieces also need few iterations.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    greatest,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fitloom.functions.values import named
from fitloom.llm.corpus import join_by_id
from fitloom.plans.batches import to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.partitioning import estimate_num_tasks
from fitloom.plans.ranking import with_running_total

_ROW_BYTES = 48
_ROWS_PER_TASK = 1_000_000


def pack_pieces(
    pieces: DataFrame, capacity: int, key_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, so that no sequence exceeds ``capacity``.

    Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``. Pieces in a sequence are contiguous,
    and a hash of ``key_columns`` breaks ties in length. Duplicate rows are packed individually, existing
    ``sequence_id`` and ``offset`` columns are replaced, and empty input returns no rows.
    """
    is_valid_length = coalesce(col("length").between(1, capacity), lit(False))
    columns = [named(name) for name in pieces.columns]
    with_ids = pieces.select(
        monotonically_increasing_id().alias("id"),
        when(is_valid_length, col("length")).cast("int").alias("size"),
        xxhash64(*key_columns).alias("rank"),
        struct(*columns).alias("row"),
    )
    materialized = materialize(with_ids)
    items = materialize_with_stats(materialized.drop("row"), fitting=count("size"))
    if items.totals["fitting"] < items.rows:
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")

    sequence_window = Window.partitionBy("sequence_id").orderBy(
        desc("size"), "rank", "id"
    )
    offset = (F.sum("size").over(sequence_window) - col("size")).alias("offset")
    n_tasks = estimate_num_tasks(pieces.sparkSession, items.rows, _ROWS_PER_TASK)
    assignments = materialize_with_stats(
        _assign_sequences(items, capacity, n_tasks)
        .select("id", "sequence_id", offset)
        .coalesce(n_tasks)
    )
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in pieces.columns
        if name not in ("sequence_id", "offset")
    ]
    return join_by_id(materialized, assignments, "id").select(
        *passthrough_columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
            ids.alias("ids"),
        )
    )


def min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the new sequences needed, given piece and gap counts by size from 0 to the capacity.

    Pieces of at least a given size only fit gaps of at least that size, giving bounds by token count and piece count.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    excess_tokens, n_pieces, n_gaps = (
        np.cumsum(counts[::-1])[::-1]
        for counts in ((piece_counts - gap_counts) * sizes, piece_counts, gap_counts)
    )
    excess_pieces = {
        size: n_pieces[size] - n_gaps[size::size].sum()
        for size in np.flatnonzero(piece_counts)
    }
    return math.ceil(
        max(
            0,
            excess_tokens.max() / capacity,
            *(excess / (capacity // size) for size, excess in excess_pieces.items()),
        )
    )


def _assign_sequences(items: SizedFrame, capacity: int, n_tasks: int) -> DataFrame:
    """Assign each piece a ``sequence_id``. One DataFrame tracks the pending pieces and gaps between iterations."""
    spark = items.frame.sparkSession
    is_gap = col("is_gap")
    sequence_id = col("sequence_id")
    state = items.frame.coalesce(n_tasks).withColumn("is_gap", lit(False))
    n_sequences = 0
    assigned = items.frame.limit(0).withColumn("sequence_id", lit(0).cast("bigint"))
    while True:
        piece_counts, gap_counts = _size_counts(state, capacity)
        if not piece_counts.any():
            return assigned
        n_new = min_new_sequences(piece_counts, gap_counts)
        sizes = np.flatnonzero(piece_counts)
        new_gaps = spark.range(
            n_sequences, n_sequences + n_new, numPartitions=1 + n_new // _ROWS_PER_TASK
        ).withColumns({"size": lit(capacity), "rank": col("id"), "is_gap": lit(True)})
        n_sequences, gap_counts[capacity] = (
            n_sequences + n_new,
            gap_counts[capacity] + n_new,
        )
        estimated_rows = int(
            piece_counts.sum() + gap_counts @ (1 + np.arange(capacity + 1) // sizes[-1])
        )
        pieces_and_slots = _with_slots(
            state.unionByName(new_gaps).where(col("size") >= int(sizes[0])),
            int(sizes[-1]),
        )
        matched = materialize(
            _match_pieces_to_slots(
                SizedFrame(
                    pieces_and_slots, estimated_rows, estimated_rows * _ROW_BYTES
                )
            ).coalesce(n_tasks)
        )
        assigned = assigned.unionByName(
            matched.where(~is_gap & sequence_id.isNotNull()).select(*assigned.columns)
        )

        free_space = (
            F.sum(when(is_gap, col("size")).otherwise(-col("size")))
            .cast("int")
            .alias("size")
        )
        remaining_gaps = (
            matched.where(sequence_id.isNotNull())
            .groupBy(sequence_id.alias("id"))
            .agg(free_space)
            .where(col("size") > 0)
        )
        remaining_gaps = remaining_gaps.withColumns(
            {"rank": col("id"), "is_gap": lit(True)}
        )
        state = materialize(
            matched.where(sequence_id.isNull())
            .drop("sequence_id")
            .unionByName(remaining_gaps)
            .coalesce(n_tasks)
        )


def _size_counts(state: DataFrame, capacity: int) -> np.ndarray:
    """Count pieces and gaps by size, collecting at most ``2 * capacity`` rows to the driver."""
    table = state.groupBy("is_gap", "size").count().coalesce(1).toArrow()
    counts = np.zeros((2, capacity + 1), np.int64)
    counts[to_vector(table["is_gap"]).astype(int), to_vector(table["size"])] = (
        to_vector(table["count"])
    )
    return counts


def _with_slots(state: DataFrame, max_piece_size: int) -> DataFrame:
    """Split each gap into slots of ``max_piece_size``, adding the remainder to the first slot."""
    n_extra_slots = when(
        col("is_gap"), greatest((col("size") / max_piece_size).cast("int") - 1, lit(0))
    ).otherwise(0)
    sizes = array_prepend(
        array_repeat(lit(max_piece_size), n_extra_slots),
        col("size") - n_extra_slots * max_piece_size,
    )
    return state.select("id", "rank", "is_gap", posexplode(sizes).alias("slot", "size"))


def _match_pieces_to_slots(pieces_and_slots: SizedFrame) -> DataFrame:
    """Add ``sequence_id``: slots get their own, and pieces get that of their matched slot, or null if unmatched.

    Within a level, slots and pieces alternate in descending size order, so each level has at most two rows per size.
    """
    is_gap = col("is_gap")
    order = [desc("size"), desc("is_gap"), col("rank"), col("id"), col("slot")]
    cumulative = with_running_total(
        pieces_and_slots, order, when(is_gap, 1).otherwise(-1), "level"
    )
    with_levels = cumulative.withColumn("level", col("level") + is_gap.cast("int"))
    previous_id = lag("id").over(Window.partitionBy("level").orderBy(*order))
    return with_levels.withColumn(
        "sequence_id", when(is_gap, col("id")).otherwise(previous_id)
    ).drop("level", "slot")
