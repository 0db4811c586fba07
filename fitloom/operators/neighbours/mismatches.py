"""Categorical mismatch counts (Hamming distances) between queries and a tile's cohorts, using one bit per cohort."""

import numpy as np


class MismatchCounts:
    """Bit-sliced mismatch counts for all query-cohort pairs, stored as one bit plane per binary digit.

    Both inputs have one row of codes per categorical feature. Each distinct query code is compared with the cohorts
    only once, and only the requested pairs are materialized.
    """

    def __init__(self, queries: np.ndarray, cohorts: np.ndarray):
        self._digits = []
        self._is_cohort = np.packbits(
            np.ones(cohorts.shape[1], bool), bitorder="little"
        )
        for num_features, (query_codes, cohort_codes) in enumerate(
            zip(queries, cohorts), 1
        ):
            unique_codes, inverse = np.unique(
                query_codes.astype(cohort_codes.dtype), return_inverse=True
            )
            carry = np.packbits(
                unique_codes[:, None] != cohort_codes, axis=1, bitorder="little"
            ).take(inverse, axis=0)
            for plane in self._digits:
                plane ^= carry
                carry &= ~plane
            if num_features.bit_length() > len(self._digits):
                self._digits.append(carry)

    def up_to(
        self, query_idx: np.ndarray, max_mismatches: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return, in order, the (query, cohort) index pairs with at most ``max_mismatches`` for the given queries."""
        max_mismatches = np.reshape(max_mismatches, (-1, 1))
        exceeds_limit = np.zeros((len(query_idx), len(self._is_cohort)), np.uint8)
        for bit_pos, plane in enumerate(self._digits):
            count_bits = plane.take(query_idx, axis=0)
            limit_bit_unset = np.where(max_mismatches >> bit_pos & 1, 0, 0xFF).astype(
                np.uint8
            )
            exceeds_limit &= count_bits | limit_bit_unset
            exceeds_limit |= count_bits & limit_bit_unset
        within_limit = ~exceeds_limit & self._is_cohort
        nonzero_bytes = np.flatnonzero(within_limit != 0)
        set_bits = np.flatnonzero(
            np.unpackbits(within_limit.take(nonzero_bytes), bitorder="little").view(
                bool
            )
        )
        row_idx, byte_idx = np.divmod(
            nonzero_bytes.take(set_bits >> 3), within_limit.shape[1]
        )
        return query_idx.take(row_idx), byte_idx << 3 | set_bits & 7

    def of(self, query_idx: np.ndarray, cohort_idx: np.ndarray) -> np.ndarray:
        """Return the mismatch counts for the given (query, cohort) index pairs."""
        byte_idx = query_idx * len(self._is_cohort) + (cohort_idx >> 3)
        bit_idx = cohort_idx & 7
        return sum(
            (plane.take(byte_idx) >> bit_idx & 1) << bit_pos
            for bit_pos, plane in enumerate(self._digits)
        )
