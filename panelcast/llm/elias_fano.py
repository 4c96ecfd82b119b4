"""Elias-Fano encoding of non-decreasing integers, searchable without decoding.

Each value is split into low bits, which are stored verbatim, and high bits, whose gaps are
unary-coded. A sequence of n values below u takes about 2 + log2(u / n) bits per value.
"""

from __future__ import annotations

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets

# Lookup table giving the position of the n-th set bit of each byte value.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_TABLE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable").ravel()
_HEADER_BYTES = 24
# The low bits of a value are fetched with one unaligned 64-bit read.
_MAX_LOW_BITS = 56


def encode(values: np.ndarray) -> bytes:
    """Encode values as a header (count, low-bit width, high-part bytes), high part and low part."""
    values = values.astype("<i8")
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), _MAX_LOW_BITS)
    unary = np.zeros(((max_value >> width) + count + 2) // 64 * 64 + 64, bool)
    unary[(values >> width) + np.arange(count)] = True
    high = np.packbits(unary, bitorder="little").tobytes()
    low_bits = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), 1, count=width, bitorder="little"
    )
    low = np.packbits(low_bits.ravel(), bitorder="little").tobytes()
    padding = bytes(8 + -len(low) % 8)
    return np.array([count, width, len(high)], "<i8").tobytes() + high + low + padding


class EliasFano:
    """A zero-copy view of an encoded buffer, which may be memory-mapped."""

    def __init__(self, encoded: bytes | memoryview) -> None:
        data = np.frombuffer(encoded, np.uint8)
        self._count, self._width, high_bytes = data[:_HEADER_BYTES].view("<i8").tolist()
        high, low = np.split(data[_HEADER_BYTES:], [high_bytes])
        self._high = high.view("<u8")
        self._low = np.ndarray(len(low) - 7, "<i8", low, strides=1)
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._high))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        high = self._select(positions, zeros=False) - positions
        return (high << self._width) | self._low_bits(positions)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = np.minimum(values >> self._width, self._zeros_before[-1] - 1)
        low = values & ((1 << self._width) - 1)
        # The elements with a given high part lie between two consecutive zeros of the unary code.
        prev_high = np.maximum(high - 1, 0)
        start = np.where(high > 0, self._select(prev_high, zeros=True) - prev_high, 0)
        end = self._select(high, zeros=True) - high

        is_match = np.zeros(len(values), bool)
        active = np.flatnonzero(start < end)
        while len(active):
            mid = (start[active] + end[active]) // 2
            diff = self._low_bits(mid) - low[active]
            start[active[diff < 0]] = mid[diff < 0] + 1
            end[active[diff >= 0]] = mid[diff >= 0]
            is_match[active[diff == 0]] = True
            active = active[start[active] < end[active]]
        return start, is_match

    def _low_bits(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self._width
        return (self._low[bit_offsets >> 3] >> (bit_offsets & 7)) & (
            (1 << self._width) - 1
        )

    def _select(self, ranks: np.ndarray, zeros: bool) -> np.ndarray:
        """Return the position of the n-th one bit (or zero bit, if `zeros`) in the unary code."""
        prefix_counts = self._zeros_before if zeros else self._ones_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        bits = ~self._high[word_idx] if zeros else self._high[word_idx]
        remaining = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offset = np.zeros(len(ranks), np.uint8)
        for half_dtype in (np.uint32, np.uint16, np.uint8):
            lower_popcount = np.bitwise_count(bits.astype(half_dtype))
            in_upper_half = remaining >= lower_popcount
            shift = in_upper_half * np.uint8(np.iinfo(half_dtype).bits)
            bits = (bits >> shift).astype(half_dtype)
            remaining -= lower_popcount * in_upper_half
            bit_offset += shift
        return (
            64 * word_idx
            + bit_offset
            + _SELECT_TABLE[8 * bits.astype(np.int64) + remaining]
        )
