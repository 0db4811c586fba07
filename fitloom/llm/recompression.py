"""Recompression (Jeż, 2015): a locally consistent parse, where equal word spans get the same interior symbols.

Each round replaces every run of a symbol with one symbol, then does the same for every left-right pair. A symbol's
id is a hash of its children, and its side (left or right) is a hash of its id and the round. All tasks therefore
derive the same grammar without coordination.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice
from typing import Self

import numpy as np

from fitloom.llm.arrays import hash_pairs, hash_windows, mix64, run_start_mask

# Phrases of this many words rarely match by chance, so longer ones get no extra priority as anchors.
_MIN_DISTINCTIVE_WORDS = 5
_PHRASE_SYMBOLS = 3
_KEEP_FRACTION_PER_ROUND = 3 / 4
_POSITION_MASK = 2**32 - 1


@dataclass(frozen=True)
class CompressionLevel:
    """A word sequence encoded as symbols; symbol ``i`` covers the words from ``edges[i]`` to ``edges[i + 1]``.

    The words from ``needs_from[i]`` to ``needs_to[i]`` are its context: they produce the symbol wherever they occur.
    """

    names: np.ndarray
    edges: np.ndarray
    needs_from: np.ndarray
    needs_to: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray) -> Self:
        offsets = np.arange(len(hashes) + 1, dtype=np.int32)
        return cls(hashes, offsets, offsets[:-1], offsets[1:])

    def compress_runs(self) -> Self:
        """Encode each run by its symbol and length. Its context includes both neighbours, which delimit the run."""
        cuts = np.flatnonzero(np.append(run_start_mask(self.names), True))
        symbols = self.names[cuts[:-1]]
        lengths = np.diff(cuts)
        long_runs = np.flatnonzero(lengths > 1)
        symbols[long_runs] = hash_pairs(
            symbols[long_runs], lengths[long_runs].astype(np.uint64)
        )
        return self._merged(symbols, cuts, looks_back=True, looks_ahead=True)

    def compress_pairs(self, seed: int) -> Self:
        """Merge adjacent left-right pairs. An unpaired symbol depends on the neighbour it failed to pair with."""
        is_left = mix64(self.names + seed) >= 2**63
        is_cut = np.ones(len(self.names) + 1, bool)
        is_cut[1:-1] = is_left[:-1] <= is_left[1:]
        cuts = np.flatnonzero(is_cut)
        right_idx = np.flatnonzero(~is_cut)
        symbols = self.names.copy()
        symbols[right_idx - 1] = hash_pairs(
            self.names[right_idx - 1], self.names[right_idx]
        )
        return self._merged(
            symbols[cuts[:-1]], cuts, ~is_left[cuts[:-1]], is_left[cuts[1:] - 1]
        )

    def _merged(
        self,
        symbols: np.ndarray,
        cuts: np.ndarray,
        looks_back: np.ndarray | bool,
        looks_ahead: np.ndarray | bool,
    ) -> Self:
        context_starts = np.concatenate([self.edges[:1] - 1, self.needs_from])[
            cuts[:-1] + 1 - looks_back
        ]
        context_ends = np.concatenate([self.needs_to, self.edges[-1:] + 1])[
            cuts[1:] - 1 + looks_ahead
        ]
        return CompressionLevel(symbols, self.edges[cuts], context_starts, context_ends)


def levels(hashes: np.ndarray) -> Iterator[CompressionLevel]:
    """Yield the uncompressed word level, then the level produced by each compression round."""
    level = CompressionLevel.of_words(hashes)
    for seed in count(1):
        yield level
        level = level.compress_runs().compress_pairs(seed)


def window_anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor hash and anchor occurrence id for each window of ``width`` words.

    An anchor is a phrase of adjacent symbols, at any level, whose context lies within the window. The longest is
    selected, with ties broken by the number of windows covered. Equal windows therefore have the same anchor at the
    same offset, and adjacent windows usually share one. Compression runs until a window has about ten symbols.
    """
    n_windows = len(hashes) - width + 1
    n_symbols = min(_PHRASE_SYMBOLS, width)
    n_rounds = max(1, round(math.log(10 / width, _KEEP_FRACTION_PER_ROUND)))
    candidates = []
    for level in islice(levels(hashes), n_rounds + 1):
        first_window = level.needs_to[n_symbols - 1 :] - width
        last_window = level.needs_from[: 1 - n_symbols]
        valid = np.flatnonzero(
            np.maximum(first_window, 0) <= np.minimum(last_window, n_windows - 1)
        )
        lengths = level.edges[valid + n_symbols] - level.edges[valid]
        candidates.append(
            (
                hash_windows(level.names, n_symbols)[valid],
                lengths,
                first_window[valid],
                last_window[valid],
            )
        )
    phrase_hashes, lengths, first_window, last_window = map(
        np.concatenate, zip(*candidates)
    )
    rank = np.minimum(lengths, _MIN_DISTINCTIVE_WORDS) << 8 | np.minimum(
        last_window - first_window, 255
    )
    priority = (
        rank.astype(np.uint64) << 52
        | phrase_hashes >> 44 << 32
        | np.arange(len(phrase_hashes), dtype=np.uint64)
    )
    best = _max_covering_value(
        priority,
        np.maximum(first_window, 0),
        np.minimum(last_window, n_windows - 1),
        n_windows,
    )
    anchor_idx = (best & _POSITION_MASK).astype(np.int64)
    return phrase_hashes[anchor_idx], anchor_idx


def _max_covering_value(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Return the maximum value whose inclusive range covers each position, using a reverse sparse table."""
    powers = np.frexp((ends - starts + 1).astype(np.float32))[1].astype(np.int64) - 1
    blocks = np.zeros((powers.max() + 1, size), np.uint64)
    np.maximum.at(blocks.ravel(), powers * size + starts, values)
    np.maximum.at(blocks.ravel(), powers * size + ends + 1 - (1 << powers), values)
    for power in range(len(blocks) - 1, 0, -1):
        half = 1 << power - 1
        parents = blocks[power]
        children = blocks[power - 1]
        np.maximum(children, parents, out=children)
        np.maximum(children[half:], parents[:-half], out=children[half:])
    return blocks[0]
