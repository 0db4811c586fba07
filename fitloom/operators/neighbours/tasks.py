"""Executor-side search functions: routing queries, searching a tile, and merging partial results.

A *probe* is a query point paired with one metric. A *route* is a probe with the ``regions`` to search and a
``radius``, an upper bound on the cost of its nearest neighbours. A *list* holds up to k neighbours of a probe,
nearest first. Before the merge it is *packed* into one binary value, which Spark shuffles without decoding it.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator

from fitloom.operators.neighbours.balls import build_tile_index
from fitloom.operators.neighbours.metric import Metric, Points
from fitloom.operators.neighbours.regions import RegionStats
from fitloom.operators.neighbours.tiles import chunks, top_k_indices
from fitloom.plans.batches import list_column, to_vector

PROBE_KEY = ["point_id", "metric_no"]
PROBE_COLUMNS = [*PROBE_KEY, "numbers", "codes"]
_KEY_SCHEMA = "point_id long, metric_no int"
ROUTE_SCHEMA = f"{_KEY_SCHEMA}, numbers array<double>, codes array<int>, radius double, regions array<int>"
LIST_SCHEMA = f"{_KEY_SCHEMA}, neighbour_ids array<long>, labels array<int>, distances array<double>"
PACKED_SCHEMA = f"{_KEY_SCHEMA}, entries binary"

# A null label is packed as NaN.
_ENTRY_DTYPE = np.dtype(
    [("neighbour_ids", "<i8"), ("labels", "<f8"), ("distances", "<f8")]
)
# Entries per merge batch, sized to fit in the CPU cache.
_MERGE_BATCH_SIZE = 1 << 15


def _build_routes(
    probes: pa.Table, radius: np.ndarray, region_masks: Iterable[np.ndarray]
) -> pa.Table:
    """Build routes from consecutive chunks of a boolean mask that selects the regions to search for each probe."""
    regions, lengths = zip(
        *(
            (np.nonzero(mask)[1].astype(np.int32), mask.sum(axis=1))
            for mask in region_masks
        )
    )
    region_lists = list_column(np.concatenate(regions), np.concatenate(lengths))
    return (
        probes.select(PROBE_COLUMNS)
        .append_column("radius", pa.array(radius))
        .append_column("regions", region_lists)
    )


def _pack_neighbours(
    probes: pa.Table, probe_indices: np.ndarray, entries: np.ndarray
) -> pa.Table:
    """Pack flattened entries, ordered by probe index, into one binary value per probe. Empty lists are dropped."""
    lengths = np.bincount(probe_indices, minlength=len(probes))
    buffers = map(
        pa.py_buffer, (np.append(0, lengths.cumsum()) * _ENTRY_DTYPE.itemsize, entries)
    )
    values = pa.Array.from_buffers(
        pa.large_binary(), len(probes), [None, *buffers]
    ).cast(pa.binary())
    return probes.select(PROBE_KEY).append_column("entries", values).filter(lengths > 0)


def _entry_counts(packed: pa.Table | pa.RecordBatch) -> np.ndarray:
    return to_vector(pc.binary_length(packed["entries"])) // _ENTRY_DTYPE.itemsize


def _decode_entries(packed: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(to_vector(packed["entries"])), _ENTRY_DTYPE)


def _unpack_neighbours(packed: pa.Table) -> pa.Table:
    entries = _decode_entries(packed)
    lengths = _entry_counts(packed)
    ids, labels, distances = (
        np.ascontiguousarray(entries[name]) for name in _ENTRY_DTYPE.names
    )
    flat_columns = ids, pa.array(labels, from_pandas=True).cast(pa.int32()), distances
    list_columns = (list_column(values, lengths) for values in flat_columns)
    return pa.table(
        [*packed.select(PROBE_KEY).columns, *list_columns],
        [*PROBE_KEY, *_ENTRY_DTYPE.names],
    )


@dataclass(frozen=True)
class SearchTasks:
    """Task functions for one ``k``-nearest-neighbour search. ``compared`` accumulates the number of pairs compared."""

    regions: RegionStats
    metrics: Sequence[Metric]
    k: int
    compared: Accumulator

    def _by_metric(self, probes: pa.Table) -> Iterator[tuple[Metric, pa.Table, Points]]:
        metric_indices = to_vector(probes["metric_no"])
        for metric_index in np.unique(metric_indices):
            metric = self.metrics[metric_index]
            metric_probes = probes.filter(metric_indices == metric_index)
            yield metric, metric_probes, metric.view(Points.of(metric_probes))

    def _route(
        self,
        batches: Iterable[pa.RecordBatch],
        select_regions: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[pa.RecordBatch]:
        """Route probes with an infinite radius. ``select_regions`` maps region distances to a selection mask."""
        for batch in batches:
            for metric, probes, queries in self._by_metric(
                pa.Table.from_batches([batch])
            ):
                query_chunks = map(
                    queries.part, chunks(queries.count, self.regions.count)
                )
                region_masks = (
                    select_regions(self.regions.remoteness(chunk, metric))
                    for chunk in query_chunks
                )
                yield from _build_routes(
                    probes, np.full(queries.count, np.inf), region_masks
                ).to_batches()

    def route_home(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Route each probe to its closest region."""
        return self._route(
            batches,
            lambda distances: distances.argmin(axis=1)[:, None]
            == np.arange(self.regions.count),
        )

    def route_to_closest(
        self, batches: Iterable[pa.RecordBatch], count: int
    ) -> Iterator[pa.RecordBatch]:
        """Route each probe to its ``count`` closest regions, adding more if needed to cover k points."""

        def select_closest(distances: np.ndarray) -> np.ndarray:
            order = distances.argsort(axis=1, kind="stable")
            sizes = self.regions.sizes[order]
            sorted_mask = (np.arange(self.regions.count) < count) | (
                sizes.cumsum(axis=1) - sizes < self.k
            )
            mask = np.empty_like(sorted_mask)
            np.put_along_axis(mask, order, sorted_mask, axis=1)
            return mask

        return self._route(batches, select_closest)

    def _within(
        self, queries: Points, metric: Metric, radius: np.ndarray
    ) -> Iterator[np.ndarray]:
        for chunk in chunks(queries.count, self.regions.count):
            yield self.regions.lower_bounds(queries.part(chunk), metric) <= radius[
                chunk, None
            ]

    def route_within_radius(
        self, routed_probes: pa.Table, points: pa.Table
    ) -> pa.Table:
        """Compute each probe's search radius from a tile, and route it to every region that intersects that radius."""
        routes, points = [], points.sort_by("ball")
        for metric, probes, queries in self._by_metric(routed_probes):
            tile = build_tile_index(points, metric)
            radius = tile.radius(queries, self.k)
            self.compared.add(tile.compared)
            routes.append(
                _build_routes(probes, radius, self._within(queries, metric, radius))
            )
        return pa.concat_tables(routes)

    def nearest_in_tile(self, routed_probes: pa.Table, points: pa.Table) -> pa.Table:
        """Return each probe's nearest neighbours within a tile."""
        return _unpack_neighbours(self.packed_in_tile(routed_probes, points))

    def packed_in_tile(self, routed_probes: pa.Table, points: pa.Table) -> pa.Table:
        """Return the same neighbour lists as `nearest_in_tile`, packed for `merge_lists`."""
        points = points.sort_by("ball")
        results, (ids, labels) = [], (
            to_vector(pc.list_flatten(points[name])) for name in ("ids", "labels")
        )
        for metric, probes, queries in self._by_metric(routed_probes):
            tile = build_tile_index(points, metric)
            query_indices, row_indices, distances = tile.nearest(
                queries, self.k, to_vector(probes["radius"])
            )
            self.compared.add(tile.compared)
            results.append(
                _pack_neighbours(
                    probes,
                    query_indices,
                    np.rec.fromarrays(
                        [ids.take(row_indices), labels.take(row_indices), distances],
                        _ENTRY_DTYPE,
                    ),
                )
            )
        return pa.concat_tables(results)

    def merge_lists(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Merge packed lists into one list per probe, in chunks to bound memory. Input must be sorted by probe."""
        pending: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            chunk_ids = _entry_counts(batch).cumsum() // max(
                _MERGE_BATCH_SIZE, 8 * self.k
            )
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(batch)]
            ):
                merged = self._merge(
                    pa.Table.from_batches([*pending, batch[start:end]])
                )
                yield from _unpack_neighbours(merged[:-1]).to_batches()
                pending = merged[-1:].cast(batch.schema).to_batches()
        if pending:
            yield from _unpack_neighbours(pa.Table.from_batches(pending)).to_batches()

    def _merge(self, packed: pa.Table) -> pa.Table:
        is_first = np.any(
            [np.diff(to_vector(packed[name]), prepend=-1) != 0 for name in PROBE_KEY],
            axis=0,
        )
        probe_indices = np.repeat(np.cumsum(is_first) - 1, _entry_counts(packed))
        entries = _decode_entries(packed)
        top_k = top_k_indices(
            probe_indices, entries["distances"], entries["neighbour_ids"], self.k
        )
        return _pack_neighbours(
            packed.select(PROBE_KEY).filter(is_first).combine_chunks(),
            probe_indices[top_k],
            entries.take(top_k),
        )
