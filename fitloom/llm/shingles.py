"""Hashed word shingle sets for documents, with exact Jaccard comparison for small groups."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from fitloom.llm.arrays import (
    TextBuffer,
    counts_to_offsets,
    distinct_per_group,
    hash_windows,
    singleton_run_mask,
    concat_ranges,
    run_start_mask,
)
from fitloom.plans.batches import ArrowColumn

_CELLS_PER_CHUNK = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets concatenated into one flat array, sorted within each set."""

    elements: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, text: ArrowColumn, width: int) -> Self:
        """Build each text's distinct ``width``-word shingles after ASCII lowercasing. A shorter text is one shingle."""
        words = TextBuffer.of(text).lower_ascii().words()
        offsets = counts_to_offsets(words.counts + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes(seed=1)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return cls(
            *distinct_per_group(
                hash_windows(padded, width)[concat_ranges(offsets[:-1], counts)], counts
            )
        )

    def split(self, group_sizes: np.ndarray) -> list[Self]:
        """Split the sets into consecutive groups of the given sizes."""
        split_indices = counts_to_offsets(group_sizes)[1:-1]
        groups = zip(
            np.split(self.elements, counts_to_offsets(self.sizes)[split_indices]),
            np.split(self.sizes, split_indices),
        )
        return [ShingleSets(elements, sizes) for elements, sizes in groups]

    def similar_pairs(self, min_percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs of sets with a Jaccard similarity of at least ``min_percent`` percent."""
        n_sets = len(self.sizes)
        order = np.argsort(self.elements)
        is_run_start = run_start_mask(self.elements[order])
        is_shared = ~singleton_run_mask(is_run_start)
        set_ids = np.repeat(np.arange(n_sets), self.sizes)[order[is_shared]]
        columns = np.cumsum(is_run_start[is_shared]) - 1

        intersection = np.zeros((n_sets, n_sets), np.int64)
        chunk_width = _CELLS_PER_CHUNK // n_sets
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(columns // chunk_width)), len(columns)]
        ):
            incidence = np.zeros(
                (n_sets, columns[end - 1] - columns[start] + 1), np.float32
            )
            incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
            intersection += (incidence @ incidence.T).astype(np.int64)
        union = self.sizes[:, None] + self.sizes - intersection
        return np.nonzero(np.triu(100 * intersection >= min_percent * union, 1))
