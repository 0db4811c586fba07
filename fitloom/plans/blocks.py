"""Rows packed into NumPy blocks, for iterative solvers that scan the same data hundreds of times.

Blocks are stored in an RDD because an iteration gains nothing from query optimization and would take longer
to plan than to run. Lost blocks are recomputed from their lineage like any other partition.
"""

import gc
import math
import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

_UPDATES_PER_CHECKPOINT = 12
_ARRAYS_PER_SUM = 32
_COLUMNS_PER_SUM = 1 << 16
_MALLOC_WARMUP_BYTES = 31 << 20


def stream_blocks(
    frame: DataFrame, pack: Callable[[Iterator[pa.RecordBatch]], Iterable[Any]]
) -> RDD:
    """Pack each partition's Arrow batches into zero or more blocks."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"block": [cloudpickle.dumps(block)]})
            for block in pack(batches)
        )

    return frame.mapInArrow(pack_partition, "block binary").rdd.map(
        lambda row: pickle.loads(row.block)
    )


def pack_blocks(
    frame: DataFrame, pack: Callable[[Iterable[pa.RecordBatch]], Any]
) -> RDD:
    """Pack each non-empty partition into one block. The caller is responsible for partition sizing."""
    return stream_blocks(
        frame,
        lambda batches: (pack(chain([first], batches)) for first in islice(batches, 1)),
    )


def persist_blocks(blocks: RDD) -> RDD:
    """Persist the blocks in executor memory, spilling to disk as needed."""
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def sum_arrays(arrays: RDD) -> np.ndarray | int:
    """Sum same-shaped arrays, or return 0 if there are none. Tree aggregation limits task and driver fan-in."""
    depth = math.ceil(math.log(max(2, arrays.getNumPartitions()), _ARRAYS_PER_SUM))
    return arrays.treeAggregate(0, np.add, np.add, depth)


def sum_compressed(matrices: RDD) -> np.ndarray | int:
    """Like `sum_arrays`, for the output of `deflate`. Matrices collected directly reach the driver compressed."""
    if matrices.getNumPartitions() > _ARRAYS_PER_SUM:
        return sum_arrays(matrices.map(_decompress))
    return sum(map(_decompress, matrices.collect()))


def sum_sparse(matrices: RDD, width: int) -> np.ndarray | int:
    """Like `sum_arrays`, for float64 matrices with ``width`` columns, many of which are all zero.

    Each column range is summed in one task, so the driver receives only the nonzero columns, once each.
    """
    num_chunks = math.ceil(width / _COLUMNS_PER_SUM)
    chunks = matrices.flatMap(
        lambda matrix: enumerate(
            map(deflate, np.array_split(matrix, num_chunks, axis=1))
        )
    )
    sums = (
        chunks.groupByKey(num_chunks)
        .mapValues(lambda parts: deflate(sum(map(_decompress, parts))))
        .collectAsMap()
    )
    return np.hstack([_decompress(sums[i]) for i in range(num_chunks)]) if sums else 0


def deflate(matrix: np.ndarray) -> tuple[tuple[int, int], np.ndarray, bytes]:
    """Compress the nonzero columns. Byte shuffling lets the unused bytes of integer values compress away."""
    nonzero_mask = matrix.any(axis=0)
    byte_planes = (
        matrix[:, nonzero_mask].ravel().view(np.uint8).reshape(-1, matrix.itemsize).T
    )
    return (
        matrix.shape,
        np.packbits(nonzero_mask),
        zlib.compress(byte_planes.tobytes(), 1),
    )


def _decompress(deflated: tuple[tuple[int, int], np.ndarray, bytes]) -> np.ndarray:
    shape, packed_mask, payload = deflated
    matrix = np.zeros(shape)
    values = (
        np.frombuffer(zlib.decompress(payload), np.uint8)
        .reshape(matrix.itemsize, -1)
        .T.ravel()
        .view(float)
    )
    matrix[:, np.unpackbits(packed_mask, count=shape[1]).view(bool)] = values.reshape(
        shape[0], -1
    )
    return matrix


class StatefulBlocks:
    """Cached blocks that keep state across iterations, checkpointed periodically to truncate their lineage."""

    def __init__(self, blocks: RDD) -> None:
        self._held, self._updates = [], 0
        self._hold(blocks)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for blocks in self._held:
            blocks.unpersist()

    @property
    def blocks(self) -> RDD:
        return self._held[-1]

    def advance(self, update: Callable[[Any], Any]) -> None:
        """Lazily apply ``update`` to every block. It runs as part of the next iteration."""
        self._updates += 1
        self._hold(self.blocks.map(update))

    def _hold(self, blocks: RDD) -> None:
        self._held.append(persist_blocks(blocks))
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            blocks.checkpoint()
        # The next iteration computes the new RDD from its parent, so only older RDDs can be unpersisted.
        if len(self._held) > 2:
            self._held.pop(0).unpersist()


def broadcast_task(
    context: SparkContext, task: Callable[..., Any]
) -> Callable[..., Callable[[Any], Any]]:
    """Broadcast a task function to avoid pickling it and its dependencies again on every iteration.

    ``broadcast_task(...)(a, b)`` returns a function that maps a block to ``task(block, a, b)``.
    """
    task_broadcast = context.broadcast(_PickleByValue(task))

    def bind(*args: Any) -> Callable[[Any], Any]:
        def run(block: Any) -> Any:
            task_fn = task_broadcast.value
            # Workers run GC after every task. Unless frozen, loaded modules take longer to scan than the task to run.
            if not gc.get_freeze_count():
                gc.freeze()
            return task_fn(block, *args)

        return run

    return bind


def retain_freed_memory() -> None:
    """Let this process reuse the pages of freed arrays instead of allocating new ones at every step of a task.

    glibc malloc retains up to twice the size of the largest freed allocation under 32 MiB, even if it was never used.
    """
    np.empty(_MALLOC_WARMUP_BYTES, np.uint8)


class _PickleByValue:
    """Wrapper that unpickles to its value, even where this package is not installed."""

    def __init__(self, value: Any) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
