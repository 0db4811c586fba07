"""Exact substring deduplication: remove all long repeated byte strings using run-length indexes.

An index of the whole corpus would not fit in one task, so the corpus is sharded to co-locate identical strings:

1. A window's anchor (minimizer) is the minimum hash of its n-grams, so identical windows have the same anchor. A
   window whose anchor occurs only once in the corpus cannot be a duplicate.
2. The remaining windows are sharded by the position of their anchor's first occurrence, so long passages of a copy
   land in the same shard as the original. An anchor frequent enough to skew that shard gets a dedicated shard.
3. Identical passages are indexed at most twice. Each shard gets a `RunLengthIndex`, whose matching statistics
   identify the repeated windows.

A shard too large for one index, such as the text around boilerplate on a third of all pages, is split across many. A
window only needs to be co-located with one duplicate, so each passage is indexed with a few *witnesses*: for each of
its windows, one passage with the same 128-bit fingerprint. Hashes therefore only determine partitioning; every match
comes from an index.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from fitloom.llm.arrays import (
    GOLDEN_RATIO_64,
    TextBuffer,
    hash_pairs,
    hash_windows,
    singleton_run_mask,
    find_true_runs,
    run_start_mask,
    split_batches,
    slice_by_text_bytes,
)
from fitloom.llm.corpus import Corpus, join_by_id
from fitloom.llm.run_length_index import RunLengthIndex
from fitloom.llm.spans import (
    covered_runs,
    new_spans,
    runs_by_text,
    resolve_spans,
    with_verdict,
)
from fitloom.plans.batches import to_vector
from fitloom.plans.checkpoints import SizedFrame, materialize, materialize_with_stats
from fitloom.plans.joins import lookup_join
from fitloom.plans.partitioning import estimate_num_tasks

_COMMON_ANCHOR = 16
_SHARD_STRIDE = 2048
# Overlaps shorter than this fraction of a window never trigger indexing. Longer anchors change more often.
_ANCHOR_FRACTION = 2 / 3
# Bounds both the number of witnesses per passage and the size of each witness.
_PIECE_WINDOWS = 512
_WINDOWS_PER_BLOCK = 1 << 16
_INDEX_BYTES = 1 << 17
_TASK_BYTES = 8 << 20
_RANGES_TYPE = "array<struct<start: int, end: int>>"
_INDEX_COLUMNS = ("shard", "digest", "first", "text", "twice", "index", "is_witness")


def find_repeated_bytes(
    docs: DataFrame, length: int = 400, max_shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that also occurs at another position in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document, but never span
    documents, and are matched against the original input only. Returns ``doc_id``, ``n_bytes``, the maximal ``removed``
    byte ranges and the ``remaining`` bytes, which may begin or end mid-character. ``max_shard_bytes`` bounds task
    memory and does not affect the result.

    Null texts are treated as empty, and texts are never truncated. See `Corpus` for how null and duplicate ids are
    handled. Other columns are ignored, and empty input produces no rows.
    """
    if length < 1:
        raise ValueError("A repeat must have one byte or more.")

    @arrow_udf(f"n_bytes bigint, removed {_RANGES_TYPE}, remaining binary")
    def remove_repeats(text: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_byte_ranges(text[rows], starts[rows], ends[rows], length)
                for rows in slice_by_text_bytes(text)
            ]
        )

    corpus = Corpus.of(docs)
    occurrences = _shard_passages(corpus, length, max_shard_bytes)
    repeats = _mark_passages(occurrences, length, max_shard_bytes)
    matches = lookup_join(occurrences.drop("text"), repeats, ["shard", "digest"])
    matches = matches.select(
        "doc_id", (col("offset") + col("first")).alias("offset"), inline("windows")
    )
    doc_range = struct(
        *((col(name) + col("offset")).alias(name) for name in ("start", "end"))
    )
    windows = materialize_with_stats(
        matches.groupBy("doc_id").agg(collect_list(doc_range).alias("windows"))
    )
    joined_df = join_by_id(corpus.texts, windows, "doc_id", "left")
    return joined_df.select(
        "doc_id", remove_repeats("text", "windows.start", "windows.end").alias("cut")
    ).select("doc_id", "cut.*")


def _shard_passages(corpus: Corpus, length: int, max_shard_bytes: int) -> DataFrame:
    """Return passages that may contain a repeat: ``doc_id``, ``offset``, ``shard``, ``text`` and its ``digest``."""
    estimated_spans = 2 * corpus.text_bytes / (length - _anchor_bytes(length) + 2)
    assign_shards = partial(
        _assign_shards, max(_COMMON_ANCHOR, max_shard_bytes // (2 * _SHARD_STRIDE))
    )
    assignments = materialize_with_stats(
        resolve_spans(
            corpus.texts,
            partial(_generate_anchor_spans, length),
            assign_shards,
            estimated_spans,
        )
    )
    assignments = assignments.select(
        col("owner").alias("doc_id"), "starts", "ends", "verdicts"
    )
    joined_df = join_by_id(corpus.texts, assignments, "doc_id").withColumn(
        "text", col("text").cast("binary")
    )
    passages = joined_df.select(
        "doc_id", "text", inline(arrays_zip("starts", "ends", "verdicts"))
    ).select(
        "doc_id",
        col("starts").alias("offset"),
        col("verdicts").alias("shard"),
        substring(
            "text", col("starts") + 1, col("ends") - col("starts") + length - 1
        ).alias("text"),
    )
    return materialize(passages.withColumn("digest", xxhash64("text")))


def _mark_passages(places: DataFrame, length: int, max_shard_bytes: int) -> SizedFrame:
    """Find the ranges of repeated ``windows`` in each shard's distinct passages, relative to the ``first`` offset."""
    distinct_df = places.groupBy("shard", "digest", "text").agg(
        (count("*") > 1).alias("twice")
    )
    passages = materialize_with_stats(distinct_df, load=F.sum(_passage_index_bytes()))
    shard_sizes = passages.frame.groupBy("shard").agg(
        F.sum(_passage_index_bytes()).alias("load")
    )
    oversized_shards = materialize_with_stats(
        shard_sizes.where(col("load") > max_shard_bytes)
    )

    total_bytes = passages.totals["load"] or 1
    unsplit_cols = {
        "first": lit(0),
        "index": _hash_partition_id("shard", total_bytes),
        "is_witness": lit(False),
    }
    index_input = (
        lookup_join(passages.frame, oversized_shards, "shard", "left_anti")
        .withColumns(unsplit_cols)
        .select(*_INDEX_COLUMNS)
    )
    if oversized_shards.rows:
        split_df, split_bytes = _split_shards(
            lookup_join(passages.frame, oversized_shards, "shard", "left_semi"),
            length,
            max_shard_bytes,
        )
        index_input = index_input.union(split_df.withColumn("index", -1 - col("index")))
        total_bytes = total_bytes + split_bytes
    partitioned_df = index_input.repartition(
        estimate_num_tasks(places.sparkSession, total_bytes, _TASK_BYTES), "index"
    )
    schema = f"shard bigint, digest bigint, first int, windows {_RANGES_TYPE}"
    return materialize_with_stats(
        partitioned_df.groupBy("index").applyInArrow(
            lambda group: _find_passage_repeats(group, length), schema
        )
    )


def _split_shards(
    passages: DataFrame, length: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Partition passage chunks across indexes along with their witnesses. Also return the estimated size in bytes.

    A chunk appears at most once per index; otherwise it would match itself as a duplicate.
    """
    chunk_start = explode(
        sequence(lit(0), octet_length("text") - length, lit(_PIECE_WINDOWS))
    )
    chunk_text = substring("text", col("first") + 1, _PIECE_WINDOWS + length - 1)
    chunked_df = passages.withColumn("first", chunk_start).withColumns(
        {"text": chunk_text, "owner": monotonically_increasing_id()}
    )
    chunks = materialize_with_stats(chunked_df, load=F.sum(_passage_index_bytes()))
    resolved_spans = resolve_spans(
        chunks.frame,
        partial(_generate_window_spans, length),
        _assign_witnesses,
        chunks.totals["load"],
    )
    witness_pairs = materialize_with_stats(
        resolved_spans.select(
            "owner", explode(array_distinct("verdicts")).alias("witness")
        )
    )

    total_bytes = chunks.totals["load"] * (1 + witness_pairs.rows / chunks.rows)
    owner_partition, witness_partition = (
        _hash_partition_id(name, total_bytes, min(max_bytes, _INDEX_BYTES))
        for name in ("owner", "witness")
    )
    remote_witnesses = witness_pairs.frame.where(
        owner_partition != witness_partition
    ).select(owner_partition.alias("index"), col("witness").alias("owner"))
    witnesses = lookup_join(remote_witnesses.distinct(), chunks, "owner").withColumn(
        "is_witness", lit(True)
    )
    candidates = chunks.frame.withColumns(
        {"index": owner_partition, "is_witness": lit(False)}
    )
    return (
        candidates.select(*_INDEX_COLUMNS).union(
            witnesses.withColumn("twice", lit(False)).select(*_INDEX_COLUMNS)
        ),
        total_bytes,
    )


def _passage_index_bytes() -> Column:
    """Return the number of bytes a passage adds to its index."""
    return octet_length("text") * (1 + col("twice").cast("bigint"))


def _hash_partition_id(key: str, total: float, size: int = _INDEX_BYTES) -> Column:
    return pmod(xxhash64(key), lit(math.ceil(total / size)))


def _find_passage_repeats(passages: pa.Table, length: int) -> pa.Table:
    text = passages["text"]
    index_texts = TextBuffer.of(
        pa.chunked_array([*text.chunks, *text.filter(passages["twice"]).chunks])
    )
    bounds = index_texts.bounds[: len(passages) + 1]
    is_repeated = (
        RunLengthIndex.build(index_texts).matching_statistics(length)[: bounds[-1]]
        == length
    )
    windows = runs_by_text(*find_true_runs(is_repeated, bounds), bounds)
    repeats = passages.select(["shard", "digest", "first"]).append_column(
        "windows", windows
    )
    return repeats.filter(~to_vector(passages["is_witness"]))


def _window_blocks(texts: TextBuffer, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, block)`` pairs, with blocks overlapping so that each window fits in exactly one."""
    for offset in range(0, len(texts.data) - length + 1, _WINDOWS_PER_BLOCK):
        yield offset, texts.data[offset : offset + _WINDOWS_PER_BLOCK + length - 1]


def _anchor_bytes(length: int) -> int:
    return math.ceil(_ANCHOR_FRACTION * length)


def _generate_anchor_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Generate one span per run of consecutive windows sharing an anchor occurrence, keyed by the anchor."""
    ngram_size = _anchor_bytes(length)
    powers, inverse_powers = (
        np.cumprod(np.full(_WINDOWS_PER_BLOCK + length, base, np.uint64))
        for base in (GOLDEN_RATIO_64, pow(GOLDEN_RATIO_64, -1, 2**64))
    )
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        doc_ids = to_vector(batch["doc_id"])
        for offset, data in _window_blocks(texts, length):
            prefix_sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
            ngram_hashes = (
                prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
            ) * inverse_powers[: len(prefix_sums) - ngram_size]
            anchors = _sliding_minimum(ngram_hashes, length - ngram_size + 1)

            is_span_start = run_start_mask(anchors)
            is_span_start[1:] |= ngram_hashes[: len(anchors) - 1] == anchors[:-1]
            is_span_start[
                texts.bounds[
                    (texts.bounds >= offset)
                    & (texts.bounds < offset + len(is_span_start))
                ]
                - offset
            ] = True
            span_bounds = offset + np.flatnonzero(np.append(is_span_start, True))
            text_indices = np.searchsorted(texts.bounds, span_bounds[:-1], "right") - 1
            spans = new_spans(
                key=anchors[span_bounds[:-1] - offset],
                owner=doc_ids[text_indices],
                start=span_bounds[:-1] - texts.bounds[text_indices],
                length=np.minimum(
                    span_bounds[1:], texts.bounds[text_indices + 1] - length + 1
                )
                - span_bounds[:-1],
            )
            yield spans[spans["length"] > 0]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _assign_shards(
    most_copies: int, spans: np.ndarray, final: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Assign spans to shards by anchor.

    A frequent anchor is resolved immediately, leaving a zero-length sentinel span to flag its other occurrences.
    """
    is_run_start = run_start_mask(spans["key"])
    group_ids = np.cumsum(is_run_start) - 1
    first_spans = spans[is_run_start]
    is_frequent = (np.bincount(group_ids) > most_copies) | (
        np.bincount(group_ids, spans["length"] == 0) > 0
    )
    position_hashes = hash_pairs(
        first_spans["owner"].astype(np.uint64),
        (first_spans["start"] // _SHARD_STRIDE).astype(np.uint64),
    )
    shards = np.where(is_frequent, first_spans["key"], position_hashes)[group_ids]
    is_resolved = is_frequent[group_ids] | final
    first_spans["length"] = 0
    return np.concatenate(
        [spans[~is_resolved], first_spans[is_frequent]]
    ), with_verdict(spans[is_resolved], shards[is_resolved])


def _generate_window_spans(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Generate one span per window. Duplicate passages need no witness, so their spans have zero length."""
    for batch in split_batches(batches):
        texts = TextBuffer.of(batch["text"])
        chunk_ids = to_vector(batch["owner"])
        is_duplicate = to_vector(batch["twice"])
        for offset, data in _window_blocks(texts, length):
            key, value = (hash_windows(data, length, seed) for seed in (0, 1))
            positions = offset + np.arange(len(key))
            text_indices = np.searchsorted(texts.bounds, positions, "right") - 1
            spans = new_spans(
                key=key,
                value=value,
                owner=chunk_ids[text_indices],
                start=positions - texts.bounds[text_indices],
            )
            spans["length"] = ~is_duplicate[text_indices]
            yield spans[positions + length <= texts.bounds[text_indices + 1]]


def _assign_witnesses(spans: np.ndarray, _final: bool) -> tuple[np.ndarray, np.ndarray]:
    """Among identical windows, assign the first as the witness for the rest and the second as the witness for the first.

    Any duplicate is a valid witness, so repeated windows are resolved immediately. A zero-length sentinel span is
    retained as the witness for later occurrences.
    """
    is_run_start = run_start_mask(spans["key"], spans["value"])
    is_duplicate = ~singleton_run_mask(is_run_start)
    first_spans = spans[is_run_start]
    witnesses = np.where(
        is_run_start,
        np.roll(spans["owner"], -1),
        first_spans["owner"][np.cumsum(is_run_start) - 1],
    )
    first_spans["length"][is_duplicate[is_run_start]] = 0
    return first_spans, with_verdict(spans[is_duplicate], witnesses[is_duplicate])


def _remove_byte_ranges(
    text: pa.Array, starts: pa.Array, ends: pa.Array, length: int
) -> pa.StructArray:
    texts = TextBuffer.of(text)
    removed = covered_runs(starts, ends, length, texts.bounds)
    fields = [
        texts.lengths,
        runs_by_text(*removed, texts.bounds),
        texts.without(*removed),
    ]
    return pa.StructArray.from_arrays(fields, ["n_bytes", "removed", "remaining"])
