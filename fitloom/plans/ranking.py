"""Running totals and row numbers over tables too large for one window partition."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join

SLICE_BYTES_SETTING = "spark.fitloom.sortSliceBytes"
DEFAULT_SLICE_BYTES = 16 << 20


def with_running_total(
    table: SizedFrame,
    order_by: Sequence[Column | str],
    weight: Column,
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the running total of ``weight``, excluding the current row.

    ``order_by`` must define a total order. The sum restarts for each ``within`` group, whose keys must be non-null.
    The table is range-partitioned into slices of bounded size; each slice computes a local running total and adds
    the totals of the preceding slices.
    """
    num_slices = _num_slices(table)
    slice_window = (
        Window.partitionBy("_slice", *within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sum = F.sum(weight).over(slice_window) - weight
    if num_slices <= 1:
        coalesced = table.frame.coalesce(1).withColumn("_slice", spark_partition_id())
        return coalesced.withColumn(output_column, preceding_sum).drop("_slice")

    # Range boundaries are sampled, so materialize to make sure both branches see the same partitioning.
    partitioned = table.frame.repartitionByRange(num_slices, *within, *order_by)
    partitioned = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    offset_window = Window.partitionBy(*within).orderBy("_slice")
    offsets = (
        partitioned.groupBy("_slice", *within)
        .agg(F.sum(weight).alias("_total"))
        .select(
            "_slice",
            *within,
            (F.sum("_total").over(offset_window) - col("_total")).alias("_offset")
        )
    )
    with_offsets = lookup_join(
        partitioned, materialize_with_stats(offsets), ["_slice", *within]
    )
    return with_offsets.select(
        *table.frame.columns, (preceding_sum + col("_offset")).alias(output_column)
    )


def with_row_index(
    table: SizedFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add ``output_column`` with a consecutive, zero-based row index ordered by ``order_by``."""
    return with_running_total(table, order_by, lit(1), output_column)


def sort_table(table: SizedFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the table, skipping range sampling and the shuffle if it fits in a single slice."""
    return (
        table.frame.orderBy(*order_by)
        if _num_slices(table) > 1
        else table.frame.coalesce(1).sortWithinPartitions(*order_by)
    )


def _num_slices(table: SizedFrame) -> int:
    return math.ceil(
        table.bytes
        / int(
            table.frame.sparkSession.conf.get(
                SLICE_BYTES_SETTING, str(DEFAULT_SLICE_BYTES)
            )
        )
    )
