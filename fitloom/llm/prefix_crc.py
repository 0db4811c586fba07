"""Compute the CRC-32 of any substring from prefix CRCs built in a single scan.

A CRC is linear over GF(2): ``crc(a + b) = shift(crc(a), len(b)) ^ crc(b)``, where a shift by ``n`` multiplies by
``x ** (8 * n)`` modulo the CRC polynomial. The CRC of ``data[start:end]`` is therefore the CRC of ``data[:end]`` XOR
the shifted CRC of ``data[:start]``, which takes only a few table lookups even for long substrings.
"""

import zlib
from itertools import accumulate

import numpy as np

# The IEEE 802.3 CRC-32 polynomial in reflected (bit-reversed) form.
_POLYNOMIAL = 0xEDB88320
_LANE_BYTES = 64
_DIGIT_BITS = 6
_RADIX = 1 << _DIGIT_BITS


class PrefixCrc:
    """Lookup tables for computing and shifting prefix CRCs.

    A linear map on CRCs is stored as 256 entries for each of the four CRC bytes. ``_shifts[k]`` holds one such table
    per multiple of ``_RADIX ** k`` bytes, so a shift takes one step per base-``_RADIX`` digit of its length.
    """

    def __init__(self) -> None:
        byte_values = np.arange(256, dtype=np.uint32)
        self._remainders = byte_values
        for _ in range(8):
            self._remainders = (self._remainders >> 1) ^ (
                self._remainders & 1
            ) * np.uint32(_POLYNOMIAL)
        self._identity = np.concatenate([byte_values << 8 * byte for byte in range(4)])
        self._next_unit = (self._identity >> 8) ^ self._remainders.take(
            self._identity & 255
        )
        self._shifts: list[np.ndarray] = []

    def running(self, data: np.ndarray) -> np.ndarray:
        """Return the CRC of ``data[:i]`` for every ``i`` from 0 to ``len(data)``, vectorized over fixed-size lanes."""
        lanes = np.pad(data, (0, _LANE_BYTES - len(data) % _LANE_BYTES)).reshape(
            -1, _LANE_BYTES
        )
        full_lanes = lanes[:-1].view(f"V{_LANE_BYTES}").ravel().tolist()
        lane_start_crcs = accumulate(
            full_lanes, lambda crc, lane: zlib.crc32(lane, crc), initial=0
        )
        registers = np.empty(lanes.T.shape, np.uint32)
        registers[0] = ~np.fromiter(lane_start_crcs, np.uint32, len(lanes))
        for previous, current, column in zip(
            registers, registers[1:], np.ascontiguousarray(lanes.T)
        ):
            np.bitwise_xor(
                previous >> 8,
                self._remainders.take(previous.astype(np.uint8) ^ column),
                out=current,
            )
        return ~registers.T.ravel()[: len(data) + 1]

    def between(
        self, prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the CRC of each ``data[start:end]``, given the prefix CRCs from `running`."""
        return prefix_crcs.take(ends) ^ self._shift(
            prefix_crcs.take(starts), ends - starts
        )

    def _shift(
        self, crcs: np.ndarray, lengths: np.ndarray, digit: int = 0
    ) -> np.ndarray:
        if digit == len(self._shifts):
            self._tabulate_digit()
        shifted = _apply_lookup_tables(
            self._shifts[digit], crcs, (lengths & _RADIX - 1) * len(self._identity)
        )
        if len(remaining := np.flatnonzero(lengths >= _RADIX)):
            shifted[remaining] = self._shift(
                shifted[remaining], lengths[remaining] >> _DIGIT_BITS, digit + 1
            )
        return shifted

    def _tabulate_digit(self) -> None:
        multiples = accumulate(
            range(_RADIX),
            lambda table, _: _apply_lookup_tables(self._next_unit, table),
            initial=self._identity,
        )
        *tables, self._next_unit = multiples
        self._shifts.append(np.concatenate(tables))


def _apply_lookup_tables(
    tables: np.ndarray, crcs: np.ndarray, offsets: np.ndarray | int = 0
) -> np.ndarray:
    """Map each CRC through the lookup table that starts at its offset in ``tables``."""
    mapped = np.zeros_like(crcs)
    for byte in range(4):
        mapped ^= tables[256 * byte :].take(offsets + (crcs >> 8 * byte & 255))
    return mapped
