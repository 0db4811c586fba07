"""The r-index (Gagie, Navarro and Prezza, 2020) of one shard of passages, and its matching statistics."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from fitloom.llm.arrays import TextBuffer, uint64_windows, run_start_mask

# Shorter prefixes often match by chance, which produces too many forks (see ``suffix_array``).
_MIN_FORK_DEPTH = 8
_SUFFIXES_PER_FORK = 4


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform (BWT), with the suffix array sampled at both ends of each run.

    The indexed text concatenates the passages, each followed by a unique terminator so that no match crosses a
    passage boundary. More repetitive passages produce fewer runs.
    """

    data: np.ndarray
    terminators: np.ndarray
    letters: np.ndarray
    lengths: np.ndarray
    first_suffixes: np.ndarray
    last_suffixes: np.ndarray

    @classmethod
    def build(cls, passages: TextBuffer) -> Self:
        n_passages = len(passages.lengths)
        data = np.insert(passages.data, passages.bounds[1:], 0)
        terminators = passages.bounds[1:] + np.arange(n_passages)
        text = data.astype(np.min_scalar_type(n_passages + 255)) + n_passages
        text[terminators] = np.arange(n_passages)
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        bounds = np.flatnonzero(np.append(run_start_mask(bwt), True))
        return cls(
            data,
            terminators,
            bwt[bounds[:-1]],
            np.diff(bounds),
            suffixes[bounds[:-1]],
            suffixes[bounds[1:] - 1],
        )

    def matching_statistics(self, limit: int) -> np.ndarray:
        """Return the length of the longest substring starting at each byte that also occurs elsewhere, up to ``limit``.

        A suffix's longest match is in the BWT row above or below it. Scanning a passage backwards, that neighbour
        stays adjacent while both rows are in the same run, and the match grows by one. At a run boundary the match
        restarts from the sample of the nearest run of the same symbol. Only these restarts read the text.
        """
        run_order = np.argsort(self.letters, kind="stable")
        same_symbol = np.flatnonzero(
            self.letters[run_order[1:]] == self.letters[run_order[:-1]]
        )
        upper_runs = run_order[same_symbol]
        lower_runs = run_order[same_symbol + 1]
        restart_lengths = self._common_prefixes(
            self.last_suffixes[upper_runs] - 1,
            self.first_suffixes[lower_runs] - 1,
            limit,
        )
        lcp_above = self._stream(self.first_suffixes, lower_runs, restart_lengths)
        lcp_below = self._stream(self.last_suffixes, upper_runs, restart_lengths)
        return np.delete(
            np.minimum(np.maximum(lcp_above, lcp_below), limit), self.terminators
        )

    def _stream(
        self, samples: np.ndarray, matched_runs: np.ndarray, restart_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute match lengths on one side, restarting just before each sample and adding one per step backwards."""
        sampled_lcp = np.full(len(self.data), -1)
        sampled_lcp[samples - 1] = 0
        sampled_lcp[samples[matched_runs] - 1] = restart_lengths
        positions = np.flatnonzero(sampled_lcp >= 0)
        return np.repeat(
            positions + sampled_lcp[positions], np.diff(positions, prepend=-1)
        ) - np.arange(len(self.data))

    def _common_prefixes(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        chunks = uint64_windows(self.data)
        ends = np.repeat(self.terminators, np.diff(self.terminators, prepend=-1))
        max_lengths = np.minimum(
            np.minimum(ends[left] - left, ends[right] - right), limit
        )
        match_lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = chunks[left[active] + offset] ^ chunks[right[active] + offset]
            match_lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            offset += 8
            active = active[(diff_bits == 0) & (offset < max_lengths[active])]
        return np.minimum(match_lengths, max_lengths)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes in sorted order. The last symbol must be unique.

    Prefix doubling alone would re-sort all suffixes for each doubling of the longest repeat. Instead, it stops once
    few tied suffixes are *forks*, whose tie group the next symbol splits. Sorting the forks resolves all other ties.
    """
    size = len(text)
    ranks, depth = text.astype(np.uint32), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = max(2, (64 - size.bit_length()) // rank_bits)
        keys = ranks.astype(np.uint64)
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys[: max(0, size - i * depth)] |= ranks[i * depth :]
        order, keys = _sort(keys, ranks_per_key * rank_bits)
        is_group_start = run_start_mask(keys)
        if is_group_start.all():
            return order
        ranks[order] = group_ids = np.cumsum(is_group_start, dtype=np.uint32)
        depth *= ranks_per_key
        if depth >= _MIN_FORK_DEPTH:
            next_ranks = ranks[1:].take(order, mode="clip")
            is_split = np.zeros(size + 1, bool)
            is_split[group_ids[run_start_mask(next_ranks) > is_group_start]] = True
            forks = np.flatnonzero(is_split.take(ranks))
            if len(forks) * _SUFFIXES_PER_FORK <= size:
                return _break_ties(ranks, forks)


def _break_ties(ranks: np.ndarray, forks: np.ndarray) -> np.ndarray:
    """Resolve ties using a reduced text of one symbol per fork; tied suffixes are equally far from their next fork."""
    keys = ranks.astype(np.uint64)
    rank_bits = len(ranks).bit_length()
    fork_bits = len(forks).bit_length()
    order, pairs = _sort(keys[forks] << rank_bits | keys[forks + 1], 2 * rank_bits)
    reduced_text, fork_ranks = np.empty((2, len(forks)), np.uint32)
    reduced_text[order] = np.cumsum(run_start_mask(pairs))
    fork_ranks[suffix_array(reduced_text)] = np.arange(len(forks))
    keys <<= fork_bits
    keys[: forks[-1] + 1] |= fork_ranks.repeat(np.diff(forks, prepend=-1))
    return _sort(keys, rank_bits + fork_bits)[0]


def _sort(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and sorted values of keys that are ``bits`` bits wide. May overwrite ``keys``."""
    index_bits = len(keys).bit_length()
    if bits + index_bits > 64:
        order = np.argsort(keys)
        return order, keys[order]
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    keys >>= index_bits
    return order, keys
