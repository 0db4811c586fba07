"""SetSketch (Ertl, 2021): 16-bit registers that support merging, LSH banding and similarity estimation."""

from dataclasses import dataclass

import numpy as np

from fitloom.llm.arrays import GOLDEN_RATIO_64, mix64

_POINTS_PER_CHUNK = 1 << 14
_BISECTION_STEPS = 20


@dataclass(frozen=True)
class SetSketch:
    """Sketch whose registers each store ``floor(1 - log_base(x))`` for the minimum exponential draw ``x`` in a set.

    With a base this close to 1, the register collision probability of two sets approximates their Jaccard similarity.
    """

    registers: int
    base: float = 1.001
    rate: float = 20.0

    def of(self, elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Compute one row of registers per set from the concatenated element hashes.

        Each element generates ascending points with exponential spacings, assigns each to a random register, and
        stops once it can no longer lower any register minimum. A large set thus costs about one point per element.
        """
        minima = np.full((len(sizes), self.registers), np.inf)
        set_ids = np.repeat(np.arange(len(sizes)), sizes)
        last_points = np.zeros(len(elements))
        n_drawn = 0
        while len(elements):
            steps = max(1, min(n_drawn, _POINTS_PER_CHUNK // len(elements)))
            random_bits = mix64(
                elements
                + np.arange(n_drawn, n_drawn + steps, dtype=np.uint64)[:, None]
                * GOLDEN_RATIO_64
            )
            points = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
            points[0] += last_points
            points = np.cumsum(points, axis=0) if steps > 1 else points
            register_ids = (random_bits & 2**24 - 1).view(
                np.int64
            ) * self.registers >> 24
            np.minimum.at(
                minima.ravel(),
                (set_ids * self.registers + register_ids).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
            elements = elements[active]
            set_ids = set_ids[active]
            last_points = points[-1][active]
            n_drawn = n_drawn + steps
        levels = np.floor(
            1 - np.log(minima / (self.rate * self.registers)) / np.log(self.base)
        )
        return np.clip(levels, 0, 2**16 - 1).astype("<u2")

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def compare(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> "JointEvidence":
        """Compare sketches row by row and return the statistics needed to estimate Jaccard similarity."""
        n_higher = (left > right).sum(axis=1)
        n_lower = (left < right).sum(axis=1)
        counts = np.stack([n_higher, n_lower, self.registers - n_higher - n_lower])
        return JointEvidence(counts, left_sizes / (left_sizes + right_sizes), self.base)


@dataclass(frozen=True)
class JointEvidence:
    """Per-pair counts of higher, lower and equal left registers, and the left set's fraction of the summed sizes."""

    counts: np.ndarray
    share: np.ndarray
    base: float

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = np.stack(
            [
                self.share - (1 - self.share) * similarity,
                1 - self.share - self.share * similarity,
            ]
        )
        mismatch_probs = -np.log1p(
            -exclusive_fractions * (self.base - 1) / self.base
        ) / np.log(self.base)
        probs = np.vstack([mismatch_probs, 1 - mismatch_probs.sum(axis=0)])
        return (self.counts * np.log(np.maximum(probs, 1e-300))).sum(axis=0)

    def similarity(self) -> np.ndarray:
        """Find the maximum-likelihood Jaccard similarity. The log-likelihood is concave up to the set size ratio."""
        low = np.zeros(len(self.share))
        high = np.minimum(self.share, 1 - self.share) / np.maximum(
            self.share, 1 - self.share
        )
        for _ in range(_BISECTION_STEPS):
            mid, step = (low + high) / 2, (high - low) / 1024
            is_increasing = self.log_likelihood(mid + step) > self.log_likelihood(mid)
            low = np.where(is_increasing, mid, low)
            high = np.where(is_increasing, high, mid + step)
        return (low + high) / 2

    def may_reach(self, threshold: float, z_score: float = 5.0) -> np.ndarray:
        """Return False only where a likelihood-ratio test rejects similarity >= ``threshold`` at ``z_score``."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (2 * log_ratio <= z_score**2)
