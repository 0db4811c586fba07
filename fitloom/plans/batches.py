"""Helpers for converting Arrow batches to NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_vector(column: ArrowColumn) -> np.ndarray:
    """Convert a flat Arrow column to a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def to_ragged(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened elements and the length of each list."""
    return to_vector(pc.list_flatten(column)), to_vector(pc.list_value_length(column))


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    elements = to_vector(pc.list_flatten(column))
    return elements.reshape(len(column), len(elements) // max(1, len(column)))


def list_column(elements: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a list column from flattened elements and list lengths. Inverse of `to_ragged`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), elements
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Buffer batches and yield them as a table whenever the row or byte limit is reached."""
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        num_bytes += batch.nbytes
        if num_rows >= max_rows or num_bytes >= max_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)
