"""Checkpointing helpers that truncate lineage and collect table statistics in the same pass."""

import posixpath
import tempfile
import uuid
from dataclasses import dataclass, field, replace
from typing import Any, Self
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, count, lit, octet_length
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType

from fitloom.functions.values import named

BROADCAST_LIMIT_SETTING = "spark.fitloom.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20
_FIELD_BYTES = 8
_MAX_INLINE_BYTES = 1 << 17
_MAX_ESTIMATE_DIGITS = 150
_FIXED_WIDTH_TYPES = (NumericType, BooleanType)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
    if posixpath.normpath(urlparse(checkpoint_dir).path) not in (
        context.getCheckpointDir() or ""
    ):
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return (
        f"{get_checkpoint_dir(spark).rstrip('/')}/fitloom/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so it survives executor loss."""
    spark = frame.sparkSession
    get_checkpoint_dir(spark)
    checkpointed = frame.checkpoint()
    # A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop they can grow until
    # planning takes minutes, so reset an oversized estimate by rebuilding the DataFrame from its RDD.
    if (
        len(str(checkpointed._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        > _MAX_ESTIMATE_DIGITS
    ):
        return DataFrame(
            spark._jsparkSession.createDataFrame(
                checkpointed._jdf.rdd(), checkpointed._jdf.schema()
            ),
            spark,
        )
    return checkpointed


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, that an operator may broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with guaranteed upper bounds on row count and byte size, used to choose query plans."""

    frame: DataFrame
    rows: int
    bytes: int
    totals: dict[str, Any] = field(default_factory=dict)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= broadcast_limit(self.frame.sparkSession)

    def select(self, *columns: Column | str) -> Self:
        """Select columns and update the size bound. Computed columns must have a fixed-width type."""
        num_computed = sum(isinstance(column, Column) for column in columns)
        projected_bytes = self.bytes + self.rows * num_computed * _FIELD_BYTES
        return replace(self, frame=self.frame.select(*columns), bytes=projected_bytes)

    def where(self, condition: Column) -> Self:
        """Filter rows. The existing upper bounds remain valid."""
        return replace(self, frame=self.frame.where(condition))


def materialize_with_stats(frame: DataFrame, **totals: Column) -> SizedFrame:
    """Materialize the DataFrame, collecting its exact row count, its size and any ``totals`` in the same pass."""
    sizes = (
        _variable_bytes(named(column.name), column.dataType) for column in frame.schema
    )
    row_bytes = sum(
        (size for size in sizes if size is not None),
        lit(_FIELD_BYTES * (len(frame.columns) + 1)),
    )
    observation = Observation()
    observed = frame.observe(
        observation,
        count("*").alias("_rows"),
        F.sum(row_bytes).alias("_bytes"),
        *(total.alias(name) for name, total in totals.items()),
    )
    checkpointed = materialize(observed)
    metrics = dict(observation.get)
    return SizedFrame(
        checkpointed, metrics.pop("_rows"), metrics.pop("_bytes") or 0, metrics
    )


def inline_or_materialize(frame: DataFrame, like: SizedFrame) -> SizedFrame:
    """Inline a tiny DataFrame as a local relation, which needs no tasks; otherwise use `materialize_with_stats`.

    ``frame`` must be no larger than ``like``.
    """
    if like.bytes > _MAX_INLINE_BYTES or not like.fits_broadcast:
        return materialize_with_stats(frame)
    table = frame.toArrow()
    return SizedFrame(frame.sparkSession.createDataFrame(table), len(table), like.bytes)


def _variable_bytes(value: Column, data_type: DataType) -> Column | None:
    """Estimate the bytes a value uses beyond its fixed slot in the row. Return None for fixed-width types."""
    if isinstance(data_type, _FIXED_WIDTH_TYPES):
        return None
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _FIXED_WIDTH_TYPES
    ):
        size = array_size(value) * _FIELD_BYTES
    elif isinstance(data_type, ArrayType):
        size = array_size(value) * _FIELD_BYTES + octet_length(value.cast("string"))
    else:
        size = octet_length(value.cast("string"))
    return coalesce(size, lit(0)).cast("bigint") + _FIELD_BYTES
