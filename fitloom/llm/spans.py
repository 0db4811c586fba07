"""Group and resolve text spans by key across a corpus.

A corpus has a span for every few words, so spans are shuffled as packed arrays, one row per task and key bucket.
A rule resolves what it can map-side, which reduces a hot key to a few spans per task before the shuffle.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, zip_with

from fitloom.llm.arrays import singleton_run_mask, find_true_runs, mix64, run_start_mask
from fitloom.plans.batches import ArrowColumn, list_column, to_vector
from fitloom.plans.partitioning import get_parallelism

SPAN_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("value", "<u8"),
        ("owner", "<i8"),
        ("start", "<i4"),
        ("length", "<i4"),
    ]
)

# A rule takes the spans with non-unique keys, sorted by key, value, owner and start, and a final-pass flag. It
# returns the spans pending further comparison and the resolved spans, whose key holds their verdict.
SpanRule = Callable[[np.ndarray, bool], tuple[np.ndarray, np.ndarray]]

_PACKED_SCHEMA = "bucket int, settled boolean, spans binary"
_SPANS_AT_ONCE = 400_000


def new_spans(**fields: np.ndarray | int) -> np.ndarray:
    """Create a span array from the given fields. Omitted fields default to 0."""
    spans = np.zeros(len(fields["start"]), SPAN_DTYPE)
    for name, values in fields.items():
        spans[name] = values
    return spans


def with_verdict(spans: np.ndarray, verdict: np.ndarray | int) -> np.ndarray:
    """Return the spans keyed by verdict, dropping zero-length placeholders."""
    marked = new_spans(
        key=verdict, owner=spans["owner"], start=spans["start"], length=spans["length"]
    )
    return marked[marked["length"] > 0]


def mark_copies(spans: np.ndarray, _final: bool) -> tuple[np.ndarray, np.ndarray]:
    """Resolve every span that shares its key and value with another span. Implements `SpanRule`."""
    is_run_start = run_start_mask(spans["key"], spans["value"])
    is_duplicate = ~singleton_run_mask(is_run_start)
    representatives = spans[is_run_start]
    representatives["length"][is_duplicate[is_run_start]] = 0
    return representatives, with_verdict(spans[is_duplicate], 0)


def total_length() -> Column:
    """Sum the lengths of a row's spans."""
    lengths = zip_with("starts", "ends", lambda start, end: end - start)
    return aggregate(lengths, lit(0), lambda acc, length: acc + length)


def resolve_spans(
    texts: DataFrame,
    generate_spans: Callable[[Iterable[pa.RecordBatch]], Iterable[np.ndarray]],
    rule: SpanRule,
    expected_spans: float,
) -> DataFrame:
    """Apply ``rule`` to the spans of each key, merge adjacent resolved spans, and return one row per owner.

    ``generate_spans`` yields the disjoint spans of a partition of ``texts``, about ``expected_spans`` across all
    partitions. The result has ``owner`` and the array columns ``starts``, ``ends`` and ``verdicts``.
    """
    buckets = max(
        4 * get_parallelism(texts.sparkSession),
        math.ceil(2 * expected_spans / _SPANS_AT_ONCE),
    )

    def pack_by_owner(settled: np.ndarray) -> pa.RecordBatch:
        merged = _merge_adjacent(settled)
        return _pack_spans(
            merged, merged["owner"].astype(np.uint64), buckets, settled=True
        )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for spans in _concat_chunks(generate_spans(batches)):
            pending, settled = _apply_rule(rule, spans, final=False)
            yield _pack_spans(pending, pending["key"], buckets, settled=False)
            yield pack_by_owner(settled)

    def reduce_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = np.zeros(0, SPAN_DTYPE)
        max_pending = _SPANS_AT_ONCE
        for batch in batches:
            yield batch.filter(batch["settled"])
            pending = np.concatenate(
                [
                    pending,
                    _unpack_spans(batch["spans"].filter(pc.invert(batch["settled"]))),
                ]
            )
            if len(pending) > max_pending:
                pending, settled = _apply_rule(rule, pending, final=False)
                max_pending = max(max_pending, 2 * len(pending))
                yield pack_by_owner(settled)
        yield pack_by_owner(_apply_rule(rule, pending, final=True)[1])

    resolved_df = (
        texts.mapInArrow(map_partition, _PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(reduce_bucket, _PACKED_SCHEMA)
    )
    output_schema = (
        "owner bigint, starts array<int>, ends array<int>, verdicts array<bigint>"
    )
    return resolved_df.groupBy("bucket").applyInArrow(_group_by_owner, output_schema)


def covered_runs(
    starts: ArrowColumn, ends: ArrowColumn, width: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of positions covered by windows, given each text's ranges of window starts in any order."""
    offsets = np.repeat(
        bounds[:-1], to_vector(pc.fill_null(pc.list_value_length(starts), 0))
    )
    deltas = np.zeros(bounds[-1] + 1, np.int32)
    np.add.at(deltas, offsets + to_vector(pc.list_flatten(starts)), 1)
    np.add.at(deltas, offsets + to_vector(pc.list_flatten(ends)) + width - 1, -1)
    return find_true_runs(np.cumsum(deltas[:-1], dtype=np.int32) > 0, bounds)


def runs_by_text(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Group sorted runs into one list of ``start``/``end`` structs per text, with offsets relative to that text."""
    counts = np.diff(np.searchsorted(starts, bounds))
    offsets = np.repeat(bounds[:-1], counts)
    endpoints = [(positions - offsets).astype(np.int32) for positions in (starts, ends)]
    return list_column(pa.StructArray.from_arrays(endpoints, ["start", "end"]), counts)


def _concat_chunks(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for part in parts:
        buffer.append(part)
        count += len(part)
        if count >= _SPANS_AT_ONCE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _apply_rule(
    rule: SpanRule, spans: np.ndarray, final: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``rule`` to spans with non-unique keys. Most keys are unique, so most spans skip the full sort."""
    order = np.argsort(spans["key"])
    is_unique = singleton_run_mask(run_start_mask(spans["key"][order]))
    pending, settled = rule(
        _sort_spans(spans.take(order[~is_unique]), "key", "value", "owner", "start"),
        final,
    )
    return np.concatenate([spans.take(order[is_unique]), pending]), settled


def _sort_spans(spans: np.ndarray, *fields: str) -> np.ndarray:
    return spans.take(np.lexsort([spans[name] for name in reversed(fields)]))


def _merge_adjacent(spans: np.ndarray) -> np.ndarray:
    spans = _sort_spans(spans, "owner", "start")
    is_run_start = run_start_mask(spans["owner"], spans["key"])
    is_run_start[1:] |= spans["start"][1:] != (spans["start"] + spans["length"])[:-1]
    merged = spans[is_run_start]
    merged["length"] = np.add.reduceat(spans["length"], np.flatnonzero(is_run_start))
    return merged


def _pack_spans(
    spans: np.ndarray, keys: np.ndarray, buckets: int, settled: bool
) -> pa.RecordBatch:
    """Serialize spans into one row per bucket. Bytes are transposed so the shuffle codec compresses unused ones."""
    bucket_ids = (mix64(keys) % buckets).astype(np.int32)
    order = np.argsort(bucket_ids)
    bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
    span_bytes = spans.take(order).view(np.uint8).reshape(-1, SPAN_DTYPE.itemsize)
    packed = pa.array(
        [
            span_bytes[start:end].T.tobytes()
            for start, end in pairwise([*bucket_starts, len(order)])
        ],
        pa.binary(),
    )
    flags = np.full(len(bucket_starts), settled)
    return pa.record_batch(
        {"bucket": bucket_ids[order[bucket_starts]], "settled": flags, "spans": packed}
    )


def _unpack_spans(packed: ArrowColumn) -> np.ndarray:
    planes = [
        np.frombuffer(part, np.uint8).reshape(SPAN_DTYPE.itemsize, -1)
        for part in packed.to_pylist()
    ]
    return (
        np.concatenate(planes, axis=1).T.copy().view(SPAN_DTYPE).ravel()
        if planes
        else np.zeros(0, SPAN_DTYPE)
    )


def _group_by_owner(packed: pa.Table) -> pa.Table:
    spans = _merge_adjacent(_unpack_spans(packed["spans"]))
    owners, counts = np.unique(spans["owner"], return_counts=True)
    columns = {
        "starts": spans["start"],
        "ends": spans["start"] + spans["length"],
        "verdicts": spans["key"].astype("i8"),
    }
    return pa.table(
        {"owner": owners}
        | {name: list_column(values, counts) for name, values in columns.items()}
    )
