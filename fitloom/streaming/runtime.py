"""Utilities for starting streaming queries and writing their results idempotently.

A streaming job stores its checkpoint under ``offsets`` and its results under ``tables`` in its output directory.
Restarting with the same directory resumes from the checkpoint. Keyed tables use `ChangeLog`; predictions and
models use `StreamTables`. Any session can read either, whether or not the job is running.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fitloom.sources.tables import Source, conform
from fitloom.sources.versions import Folder, Version, VersionStore

BATCH = "batch_id"


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger and batch size settings. Without an ``interval`` (e.g. '1 minute'), the query processes available data and stops."""

    interval: str | None = None
    files_per_batch: int | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output: str,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch and its id to ``process_batch``, checkpointing under ``output``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", f"{output}/offsets").start()


@dataclass(frozen=True)
class StreamJob:
    """A running query and a function that reads the current state of its result table."""

    query: StreamingQuery
    table: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the final table."""
        self.query.awaitTermination()
        return self.table()


def read_stream(
    spark: SparkSession,
    source: Source,
    column_types: Mapping[str, str],
    pace: MicroBatchConfig,
) -> DataFrame:
    """Read a stream with the given schema from a streaming DataFrame or a Parquet path."""
    if isinstance(source, DataFrame):
        return conform(source, column_types)
    reader = spark.readStream.schema(
        ", ".join(f"`{name}` {data_type}" for name, data_type in column_types.items())
    )
    if pace.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", pace.files_per_batch)
    if Folder(spark, source).is_file():
        # The file source requires a directory or a glob, so express a single file as a glob.
        source = f"{source[:-1]}[{source[-1]}]"
    return reader.parquet(source)


@dataclass(frozen=True)
class ChangeLog:
    """A keyed table stored as a plain Parquet directory, to which each micro-batch appends only its own rows.

    Reads keep the latest row per ``key`` by ``order``; both may include the ``batch_id`` column added to every row.
    A batch replayed after a failure appends the same rows again, and they are deduplicated on read. Appends are
    not atomic: while a batch is being written, a reader may see updates for only some of its keys.
    """

    name: str
    key: Sequence[str]
    order: Sequence[str] = (BATCH,)

    def append(self, rows: DataFrame, batch_id: int, output: str) -> None:
        """Append a batch's rows to the change log under ``output``."""
        rows.withColumn(BATCH, lit(batch_id).cast("bigint")).write.mode(
            "append"
        ).parquet(self._path(output))

    def changes(self, spark: SparkSession, output: str) -> DataFrame:
        """Return every appended row with its ``batch_id``."""
        return spark.read.parquet(self._path(output))

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Return the latest row for each key."""
        # Spark also applies this limit before the shuffle, so a key updated in every batch does not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(*map(desc, self.order))
        )
        latest_df = (
            self.changes(spark, output)
            .withColumn("_recency", row_number)
            .where(col("_recency") == 1)
        )
        return latest_df.drop("_recency", BATCH)

    def _path(self, output: str) -> str:
        return f"{output}/tables/{self.name}"


class StreamTables:
    """A set of tables committed atomically, with one version per micro-batch.

    Spark may replay a batch after a failure. Batches that are already committed are skipped, and
    partially written versions are never read.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.versions = VersionStore(spark, f"{output}/tables")

    def read(self, name: str) -> DataFrame:
        """Read a table as of the last committed batch. Only that batch's manifest is opened."""
        current = self.versions.current()
        metadata = current.details["tables"][name]
        valid_versions = set(self.versions.names()) - set(current.details["abandoned"])
        subdirs = [
            f"{version}/{name}"
            for version in sorted(valid_versions)
            if metadata["since"] <= version <= current.name
        ]
        reader = self.spark.read.schema(StructType.fromJson(metadata["schema"]))
        return reader.parquet(*(f"{self.versions.path}/{subdir}" for subdir in subdirs))

    def commit(self, batch_id: int, write_tables: Callable[["Commit"], None]) -> bool:
        """Run ``write_tables`` and commit its output unless the batch is already committed. Return whether it ran."""
        previous = self.versions.latest()
        if previous and previous.details["batch_id"] >= batch_id:
            return False
        with self.versions.publish() as version:
            previous_name, abandoned = (
                (previous.name, previous.details["abandoned"]) if previous else ("", [])
            )
            uncommitted = [
                name
                for name in self.versions.names()
                if previous_name < name < version.name
            ]
            version.details.update(
                batch_id=batch_id, tables={}, abandoned=abandoned + uncommitted
            )
            write_tables(Commit(self, version, previous))
        return True

    def follow(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, "Commit"], None],
        pace: MicroBatchConfig,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits each micro-batch. ``process_batch`` must write the same tables every time."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.commit(
                batch_id, lambda commit: process_batch(batch_df, commit)
            ):
                # Streaming state advances only when a batch is computed, so a skipped batch must still be evaluated.
                batch_df.write.format("noop").mode("append").save()

        return pace.start(stream_df, commit_batch, self.output, output_mode)


@dataclass(frozen=True)
class Commit:
    """The table writes for one micro-batch. ``previous`` is the last committed version, if any."""

    tables: StreamTables
    version: Version
    previous: Version | None

    def with_earlier(self, name: str, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the table's previously committed rows."""
        return rows.unionByName(self.tables.read(name)) if self.previous else rows

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._write(name, rows, since=self.version.name)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(
            name,
            rows,
            (
                self.previous.details["tables"][name]["since"]
                if self.previous
                else self.version.name
            ),
        )

    def _write(self, name: str, rows: DataFrame, since: str) -> None:
        rows.write.parquet(f"{self.version.path}/{name}")
        self.version.details["tables"][name] = {
            "schema": rows.schema.jsonValue(),
            "since": since,
        }
