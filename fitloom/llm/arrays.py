"""Vectorized text, word and hash operations on flat NumPy arrays, avoiding per-word Python overhead."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.plans.batches import ArrowColumn, to_vector

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Small enough for a slice's working arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into a single hash."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def hash_windows(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` values by doubling. Different seeds give independent hashes."""
    hashes = mix64(values.astype(np.uint64) + (seed + 1) * GOLDEN_RATIO_64 % 2**64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        current_width = current_width + step
    return hashes


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def singleton_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask selecting runs of length one, given the output of `run_start_mask`."""
    return is_run_start & np.roll(is_run_start, -1)


def distinct_per_group(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct values and distinct counts for consecutive groups sized by ``counts``. Sorts in place."""
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        values[start:end].sort()
    group_ids = np.repeat(np.arange(len(counts)), counts)
    is_first = run_start_mask(group_ids, values)
    return values[is_first], np.bincount(group_ids[is_first], minlength=len(counts))


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs of True, split at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask > continues_run[:-1]),
        np.flatnonzero(mask > continues_run[1:]) + 1,
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    return np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )


def _keep_leading_bytes(chunks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    masks = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)
    return chunks & masks[np.minimum(lengths, 8)]


def hash_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice ``data[start:end]``.

    Seed 0 is the fastest and is sufficient for feature hashing, but a difference in the leading bytes can cancel out a
    difference in length. Use nonzero seeds, which are independent, wherever equal hashes are treated as equal bytes.
    """
    chunks = uint64_windows(data)
    lengths = ends - starts
    salt = seed * GOLDEN_RATIO_64 % 2**64
    first_chunks = _keep_leading_bytes(chunks[starts], lengths)
    hashes = hash_pairs(
        lengths.astype(np.uint64), mix64(first_chunks + salt) if seed else first_chunks
    )
    long_indices = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_indices] - 1) // 8
    slice_indices = np.repeat(long_indices, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = _keep_leading_bytes(
        chunks[starts[slice_indices] + offsets], lengths[slice_indices] - offsets
    )
    np.add.at(
        hashes,
        slice_indices,
        hash_pairs(offsets.astype(np.uint64), mix64(tail_chunks + salt)),
    )
    return hashes


@dataclass(frozen=True)
class WordBuffer:
    """Words of a batch of texts as byte ranges. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends, seed)

    def as_column(self) -> pa.LargeBinaryArray:
        """Return each word's bytes by splitting at all word boundaries and taking every other segment."""
        offsets = np.append(0, np.column_stack([self.starts, self.ends]))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).take(
            np.arange(1, len(offsets), 2)
        )


@dataclass(frozen=True)
class TextBuffer:
    """Texts in a contiguous byte buffer. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``; nulls are stored as empty."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: ArrowColumn) -> Self:
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lower_ascii(self) -> Self:
        return TextBuffer(
            self.data + (self.data - ord("A") < 26) * np.uint8(32), self.bounds
        )

    def words(self, word_mask: np.ndarray | None = None) -> WordBuffer:
        """Tokenize into runs of bytes selected by ``word_mask``, which defaults to all non-whitespace bytes."""
        if word_mask is None:
            word_mask = (self.data != ord(" ")) & (self.data - ord("\t") > 4)
        starts, ends = find_true_runs(word_mask, self.bounds)
        return WordBuffer(self.data, starts, ends, np.searchsorted(starts, self.bounds))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Return the texts with the given byte ranges removed. Ranges must be sorted, disjoint and not span texts."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        remaining_bytes = self.data[
            np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        ]
        bounds = (
            self.bounds
            - counts_to_offsets(ends - starts)[np.searchsorted(starts, self.bounds)]
        )
        buffers = [
            None,
            pa.py_buffer(bounds.astype(np.int32)),
            pa.py_buffer(remaining_bytes),
        ]
        return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def slice_by_size(sizes: np.ndarray, limit: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is less than ``limit`` plus one row."""
    starts = np.flatnonzero(run_start_mask(counts_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def slice_by_text_bytes(
    column: ArrowColumn, limit: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Split a column into slices of about ``limit`` bytes without splitting any text."""
    return slice_by_size(to_vector(pc.fill_null(pc.binary_length(column), 0)), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``limit`` bytes of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_text_bytes(batch["text"], limit)
    )
