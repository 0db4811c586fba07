"""Compute the Gram matrix, the sufficient statistics for least-squares and ridge regression.

Each row is augmented to ``z = (features, 1, target)``. A ``(row, col, value)`` table stores the upper triangle
of the sum of ``z z^T``. Its size depends only on the features, and tables from disjoint sets of rows can be summed.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.operators.one_hot import UNSEEN_CODE
from fitloom.plans.batches import list_column, to_matrix, to_ragged, rebatch, to_vector
from fitloom.plans.partitioning import get_shuffle_partitions

NOISE_TOLERANCE = 1e-11
"""With features scaled to unit norm, directions with eigenvalues below this are rounding error and get zero weight."""

_SCHEMA = "row int, col int, value double"
_PACKED_SCHEMA = "part int, cells array<bigint>, values array<double>"
_CHUNK_ROWS = 200_000
_CHUNK_BYTES = 32 << 20

_Cells = tuple[np.ndarray, np.ndarray, np.ndarray]


def cross_products(encoded_df: DataFrame, target: Column, width: int) -> DataFrame:
    """Compute the Gram matrix from the ``numbers`` and ``codes`` columns, which together encode ``width`` features.

    Each chunk has a partial sum for most matrix entries, so the sums are shuffled as a few arrays instead of one row each.
    """
    input_df = encoded_df.select(
        "numbers", "codes", target.cast("double").alias("target")
    )
    num_partitions = get_shuffle_partitions(input_df.sparkSession)
    packed_df = input_df.mapInArrow(
        partial(_partition_products, width=width, parts=num_partitions), _PACKED_SCHEMA
    )
    return packed_df.repartitionById(num_partitions, "part").mapInArrow(
        _sum_packed_cells, _SCHEMA
    )


def add_products(products_df: DataFrame) -> DataFrame:
    """Sum a union of Gram matrix tables element-wise."""
    return products_df.groupBy("row", "col").agg(F.sum("value").alias("value"))


def extract_cells(table: pa.Table) -> _Cells:
    """Return the row indices, column indices and values of Gram matrix entries as NumPy arrays."""
    return tuple(to_vector(table[name]) for name in ("row", "col", "value"))


def _partition_products(
    batches: Iterable[pa.RecordBatch], width: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial cross products, packed by shuffle partition.

    Entries are emitted one categorical column at a time, as all columns together produce far more entries than rows.
    """
    chunks = rebatch(batches, _CHUNK_ROWS, _CHUNK_BYTES)
    for left, right, values in (
        entries for chunk in chunks for entries in _chunk_products(chunk, width)
    ):
        row = np.minimum(left, right)
        col = np.maximum(left, right)
        valid = np.flatnonzero(row != UNSEEN_CODE)
        partition_ids = ((row + col) % parts).astype(np.min_scalar_type(parts))
        order = valid[np.argsort(partition_ids[valid], kind="stable")]
        counts = np.bincount(partition_ids[valid], minlength=parts)
        list_arrays = {
            "cells": list_column((row << 32 | col)[order], counts),
            "values": list_column(values[order], counts),
        }
        yield pa.record_batch({"part": np.arange(parts, dtype=np.int32)} | list_arrays)


def _sum_packed_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, values = np.zeros(0, np.int64), np.zeros(0)
    for chunk in rebatch(batches, _CHUNK_ROWS, _CHUNK_BYTES):
        keys, inverse = np.unique(
            np.append(keys, to_ragged(chunk["cells"])[0]), return_inverse=True
        )
        values = np.bincount(
            inverse, np.append(values, to_ragged(chunk["values"])[0])
        ).astype(float)
    yield pa.record_batch(
        {
            "row": (keys >> 32).astype(np.int32),
            "col": keys.astype(np.int32),
            "value": values,
        }
    )


def _chunk_products(chunk: pa.Table, width: int) -> Iterator[_Cells]:
    """Yield numeric cross products by matrix multiplication, and one-hot ones as per-category sums and counts."""
    numeric = to_matrix(chunk["numbers"])
    dense = np.vstack([numeric.T, np.ones(len(numeric)), to_vector(chunk["target"])])
    dense_indices = np.append(np.arange(numeric.shape[1]), [width, width + 1])
    upper = np.triu_indices(len(dense))
    yield dense_indices[upper[0]], dense_indices[upper[1]], (dense @ dense.T)[upper]

    factorized = (
        np.unique(codes, return_inverse=True) for codes in to_matrix(chunk["codes"]).T
    )
    columns = [
        (np.where(codes == UNSEEN_CODE, UNSEEN_CODE, codes + numeric.shape[1]), inverse)
        for codes, inverse in factorized
    ]
    for i, (indices, inverse) in enumerate(columns):
        sums = np.concatenate([np.bincount(inverse, values) for values in dense])
        entries = [
            (np.repeat(dense_indices, len(indices)), np.tile(indices, len(dense)), sums)
        ]
        for other_indices, other_inverse in columns[i:]:
            stride = len(other_indices)
            pair_keys, counts = _count_keys(
                inverse * stride + other_inverse, len(indices) * stride
            )
            entries.append(
                (
                    indices[pair_keys // stride],
                    other_indices[pair_keys % stride],
                    counts,
                )
            )
        yield tuple(map(np.concatenate, zip(*entries)))


def _count_keys(keys: np.ndarray, upper_bound: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and their counts. All keys must be less than ``upper_bound``."""
    if upper_bound > 4 * len(keys):
        return np.unique(keys, return_counts=True)
    counts = np.bincount(keys)
    distinct_keys = np.flatnonzero(counts)
    return distinct_keys, counts[distinct_keys]
