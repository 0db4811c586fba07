"""Filter out features that cannot be split on, and partition the training data for boosting."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline,
    inline_outer,
    struct,
    when,
)

from fitloom.operators.boosting import by_features, by_rows
from fitloom.operators.boosting.binning import Binning
from fitloom.operators.boosting.columns import Columns, Stored
from fitloom.operators.boosting.drafts import Draft
from fitloom.operators.boosting.settings import BoostSettings
from fitloom.plans.batches import to_ragged, to_vector
from fitloom.plans.blocks import pack_blocks
from fitloom.plans.checkpoints import (
    SizedFrame,
    broadcast_limit,
    materialize_with_stats,
)
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import estimate_num_tasks

BLOCK_SETTING = "spark.fitloom.boostBlockEntries"
DEFAULT_BLOCK_ENTRIES = 8_000_000
HISTOGRAM_SETTING = "spark.fitloom.boostHistogramBytes"
DEFAULT_HISTOGRAM_BYTES = 1 << 20

_ROW_COLUMNS = ("id", "label", "weight", "is_dev", "margin")
_ROW_BYTES, _ENTRY_BYTES, _SUM_BYTES = 32, 4, 16
# Approximate number of entries a task can aggregate in the time Spark takes to schedule a pass.
_ENTRIES_PER_PASS = 4_000_000
_MAX_WINDOW_SIZE = 16
# A second draft tree nearly halves the number of passes. On large blocks, a third costs as much as it saves.
_MIN_NARROW_DRAFTS = 2


def grow_trees(
    examples: SizedFrame,
    binning: Binning,
    settings: BoostSettings,
    first_tree_index: int,
) -> Iterator[tuple[Draft, np.ndarray]]:
    """Grow trees starting at ``first_tree_index``, yielding each with the evaluation totals after adding it.

    ``examples`` must have ``row`` and ``margin`` columns.
    """
    spark = examples.frame.sparkSession
    usable_features = find_usable_features(examples.frame, settings)
    num_entries = (
        usable_features.totals["entries"] or 0
    ) + examples.rows * _ROW_BYTES // _ENTRY_BYTES
    num_blocks = estimate_num_tasks(
        spark,
        num_entries,
        int(spark.conf.get(BLOCK_SETTING, str(DEFAULT_BLOCK_ENTRIES))),
    )
    window_size = min(
        max(1, _ENTRIES_PER_PASS * num_blocks // num_entries), _MAX_WINDOW_SIZE
    )
    if not usable_features.fits_broadcast:
        blocks = _build_blocks(
            _filter_features(examples.frame, usable_features), num_blocks, binning, None
        )
        return by_rows.grow(
            blocks,
            by_rows.WideSearch(blocks, settings),
            window_size,
            settings,
            first_tree_index,
        )

    feature_stats = usable_features.frame.toArrow().sort_by("feature")
    features = to_vector(feature_stats["feature"])
    min_bins, max_bins = (
        binning.cells(features, to_vector(feature_stats[bound]))
        for bound in ("lowest", "highest")
    )
    blocks = _build_blocks(examples.frame, num_blocks, binning, features)
    histogram_bytes = (
        _SUM_BYTES * int((max_bins - min_bins + 1).sum() + 1) << settings.depth - 1
    )
    max_histograms = (
        int(spark.conf.get(HISTOGRAM_SETTING, str(DEFAULT_HISTOGRAM_BYTES)))
        // histogram_bytes
    )
    tree_column_bytes = (
        _ENTRY_BYTES * (usable_features.totals["commonest"] or 0) << settings.depth
    )
    if (
        max_histograms < window_size
        and _ROW_BYTES * examples.rows + tree_column_bytes <= broadcast_limit(spark)
    ):
        return by_features.grow(
            by_features.slices_of(blocks), settings, first_tree_index
        )
    if not max_histograms:
        return by_rows.grow(
            blocks,
            by_rows.WideSearch(blocks, settings),
            window_size,
            settings,
            first_tree_index,
        )
    search = by_rows.NarrowSearch(
        blocks,
        np.hstack([min_bins[:0], *map(np.arange, min_bins, max_bins + 1)]),
        settings,
    )
    window_size = min(
        max(window_size, _MIN_NARROW_DRAFTS), _MAX_WINDOW_SIZE, max_histograms
    )
    return by_rows.grow(
        blocks.map(by_rows.bundled), search, window_size, settings, first_tree_index
    )


def find_usable_features(examples: DataFrame, settings: BoostSettings) -> SizedFrame:
    """Each ``feature`` whose training rows weigh enough for a leaf, with its ``lowest`` and ``highest`` value.

    One side of every split has only rows with the feature, so no other feature can ever be split on.
    """
    train_weight = when(~col("is_dev"), col("weight")).alias("weight")
    entries_df = examples.select(
        train_weight, inline(arrays_zip("indices", "values")).alias("feature", "value")
    )
    stats_df = entries_df.groupBy("feature").agg(
        F.sum("weight").alias("weight"),
        F.count("*").alias("rows"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    )
    usable_df = stats_df.where(col("weight") >= settings.least_leaf_weight).drop(
        "weight"
    )
    return materialize_with_stats(
        usable_df, entries=F.sum("rows"), commonest=F.max("rows")
    )


def _filter_features(examples: DataFrame, usable_features: SizedFrame) -> DataFrame:
    entry = inline_outer(arrays_zip("indices", "values")).alias("feature", "value")
    joined_df = lookup_join(
        examples.select("row", *_ROW_COLUMNS, entry),
        usable_features.select("feature", "rows"),
        "feature",
        "left",
    )
    usable_entries = collect_list(
        when(col("rows").isNotNull(), struct("feature", "value"))
    ).alias("kept")
    grouped_df = joined_df.groupBy("row", *_ROW_COLUMNS).agg(usable_entries)
    return grouped_df.withColumns(
        {"indices": col("kept.feature"), "values": col("kept.value")}
    ).drop("kept")


def _build_blocks(
    examples: DataFrame, count: int, binning: Binning, features: np.ndarray | None
) -> RDD:
    # Sort so that row order is deterministic if a lost partition is recomputed.
    partitioned_df = examples.repartition(count, "row").sortWithinPartitions("row")
    return pack_blocks(
        partitioned_df, partial(_pack_binned_block, binning=binning, features=features)
    )


def _pack_binned_block(
    batches: Iterable[pa.RecordBatch], binning: Binning, features: np.ndarray | None
) -> Stored:
    """Bin the sparse vectors in ``batches`` and pack them into one block, restricted to ``features`` if given."""
    batch_arrays, offset = [], 0
    for batch in batches:
        (indices, lengths), (values, _) = to_ragged(batch["indices"]), to_ragged(
            batch["values"]
        )
        row_indices = np.arange(offset, offset + len(batch), dtype=np.int32).repeat(
            lengths
        )
        offset = offset + len(batch)
        selection = slice(None) if features is None else np.isin(indices, features)
        batch_columns = (to_vector(batch[name]).copy() for name in _ROW_COLUMNS)
        batch_arrays.append(
            (
                binning.cells(indices[selection], values[selection]),
                row_indices[selection],
                *batch_columns,
            )
        )
    bins, row_indices, *row_columns = map(np.concatenate, zip(*batch_arrays))
    return tuple(row_columns), Columns.of(bins, row_indices).arrays
