"""Reconstruct conversations from a chat service's event log and render them for training.

Each event has a ``conv_id``, a ``sequence`` number, the ``turn`` and ``message_id`` of the message it modifies, a
``kind``, a ``role`` and a ``text``. The event kinds are:

``message``     initializes the message with the text
``delta``       appends the text, e.g. for a streamed reply
``edit``        replaces the code points from ``edit_start`` to ``edit_end`` (by default, all of them) with the text
``regenerate``  discards the current content and restarts the message with the text
``delete``      removes the message until it is restarted

The log is partitioned by conversation, and long conversations are further split into parts with a fixed number of
turns. A task holds only the final messages of one part at a time, regardless of how many events produced them.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitloom.llm.chat_template import ChatTemplate
from fitloom.plans.checkpoints import materialize_with_stats
from fitloom.plans.joins import lookup_join

Row = dict[str, Any]

_FORMATTED_SCHEMA = "conv_id bigint, part bigint, text string, loss_mask array<struct<start: bigint, end: bigint>>"
_SUMMARY_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_NUMERIC_COLUMNS = (
    "conv_id",
    "turn",
    "message_id",
    "sequence",
    "edit_start",
    "edit_end",
)
_LAST_PART = 2**63 - 1
_ROWS_PER_BATCH = 256


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 128,
) -> DataFrame:
    """Replay events and render the messages as ``conv_id``, ``part``, ``text`` and that text's ``loss_mask``.

    Concatenating the parts in order gives the full conversation. Messages are ordered by turn (nulls last), then id;
    events by sequence (nulls last), then content. Duplicate events are applied once, and unknown kinds are ignored.
    A message takes the last role set by its events. Null roles and texts are treated as empty, events with a null
    ``conv_id`` form one conversation, and empty input produces no rows.
    """
    typed_df = events.select(
        *(
            (col(name) if name in events.columns else lit(None))
            .cast("bigint")
            .alias(name)
            for name in _NUMERIC_COLUMNS
        ),
        *(
            make_valid_utf8(col(name).cast("string")).alias(name)
            for name in ("kind", "role", "text")
        ),
    )
    part = coalesce(
        floor(col("turn").cast("decimal(19)") / turns_per_part).cast("bigint"),
        lit(_LAST_PART),
    )
    # Wrap the id in an array to make the join key null-safe.
    keyed_df = typed_df.withColumns({"part": part, "key": array("conv_id")})
    part_ranges = keyed_df.groupBy("key").agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part")
    )
    multipart_convs = materialize_with_stats(
        part_ranges.where(col("first_part") < col("last_part")).drop("last_part")
    )
    sort_cols = [
        asc_nulls_last(name)
        for name in ("part", *_NUMERIC_COLUMNS[1:], "kind", "role", "text")
    ]
    partitioned_df = (
        lookup_join(keyed_df, multipart_convs, "key", "left")
        .drop("key")
        .repartition("conv_id", "part")
    )
    return _map_rows(
        partitioned_df.sortWithinPartitions("conv_id", *sort_cols),
        partial(_render_parts, template),
        _FORMATTED_SCHEMA,
    )


def summarise_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `format_conversations` to verify what a trainer will see. Parts are hashed incrementally.

    Returns, per conversation: ``n_turns``, ``turns_sha256`` (over each role and text, both followed by a newline),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss mask) and ``formatted_chars``.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(sorted_df, partial(_summarise_parts, template), _SUMMARY_SCHEMA)


def replay_message_events(events: Iterable[Row]) -> tuple[str, str] | None:
    """Apply a message's events in order and return its final role and text, or None if no message remains."""
    role, chunks, is_deleted = "", None, False
    for event, _ in groupby(events):
        kind, text = event["kind"], event["text"] or ""
        if kind in ("message", "regenerate"):
            chunks, is_deleted = [text], False
        elif kind == "delta":
            chunks = chunks or []
            chunks.append(text)
        elif kind == "edit":
            old_text = "".join(chunks or [])
            end = event["edit_end"]
            chunks = [
                old_text[: event["edit_start"] or 0],
                text,
                "" if end is None else old_text[end:],
            ]
        elif kind == "delete":
            is_deleted = True
        else:
            continue
        role = event["role"] or role
    return None if is_deleted or chunks is None else (role, "".join(chunks))


def _render_parts(template: ChatTemplate, events: Iterable[Row]) -> Iterator[Row]:
    for (conv_id, part, first_part), part_events in groupby(
        events, itemgetter("conv_id", "part", "first_part")
    ):
        messages = (
            replay_message_events(history)
            for _, history in groupby(part_events, itemgetter("turn", "message_id"))
        )
        text, loss_mask = template.render(
            filter(None, messages), is_start=first_part in (None, part)
        )
        yield {"conv_id": conv_id, "part": part, "text": text, "loss_mask": loss_mask}


def _summarise_parts(template: ChatTemplate, parts: Iterable[Row]) -> Iterator[Row]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        summary = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for part in conv_parts:
            text, turns = part["text"], template.parse(part["text"])
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in part["loss_mask"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            summary["n_turns"] += len(turns)
            summary["loss_chars"] += len(loss_text)
            summary["formatted_chars"] += len(text)
        yield summary | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def _map_rows(df: DataFrame, transform: partial, schema_ddl: str) -> DataFrame:
    """Stream each partition's rows through ``transform``, converting them to Python objects in small batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def transform_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        small_batches = (
            batch.slice(start, _ROWS_PER_BATCH)
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for rows in batched(
            transform(row for batch in small_batches for row in batch.to_pylist()),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    return df.mapInArrow(transform_partition, schema_ddl)
