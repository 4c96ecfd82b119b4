"""Sets of word shingles, with their fingerprints and MinHash signatures."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    to_list_array,
    window_hashes,
)
from panelcast.llm.words import EncodedWords

_PARITY_BITS = 2048


@dataclass(frozen=True)
class ShingleSets:
    """The distinct 64-bit shingle hashes of each text in a batch."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build ASCII-lowercased shingles of `width` words; a shorter text is a single shingle."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        # Zero-pad each text so that one shorter than a shingle still fills a window.
        offsets = lengths_to_offsets(words.lengths + width - 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.lengths)] = words.hashes()
        windows = window_hashes(padded, width)
        counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
        shingle_sets = [
            distinct(windows[start : start + count])
            for start, count in zip(offsets, counts)
        ]
        return cls(
            np.concatenate(shingle_sets),
            np.array([len(shingles) for shingles in shingle_sets], np.int64),
        )

    def as_lists(self) -> pa.Array:
        return to_list_array(self.hashes.view(np.int64), self.sizes)

    def fingerprints(self) -> pa.Array:
        """Return the SHA-256 digest of each shingle set."""
        shingle_sets = np.split(self.hashes, lengths_to_offsets(self.sizes)[1:-1])
        return pa.array(
            [hashlib.sha256(shingles).digest() for shingles in shingle_sets],
            pa.binary(),
        )

    def parities(self) -> pa.Array:
        """Return a bitmap per set, as 64-bit words, marking buckets with an odd hash count."""
        buckets = (self.hashes % _PARITY_BITS).astype(np.int64)
        bitmaps = np.zeros((len(self.sizes), _PARITY_BITS // 64), np.int64)
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        np.bitwise_xor.at(bitmaps, (set_indices, buckets // 64), 1 << (buckets % 64))
        return to_list_array(
            bitmaps.ravel(), np.full(len(self.sizes), bitmaps.shape[1])
        )

    def min_hashes(self, n_permutations: int, first_seed: int = 1) -> np.ndarray:
        """Return a matrix of 16-bit MinHash values, one row per set and column per permutation."""
        multipliers = mix64(np.arange(first_seed, first_seed + n_permutations)).astype(
            np.uint32
        ) | np.uint32(1)
        values = self.hashes.astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        offsets = lengths_to_offsets(self.sizes)[non_empty]
        signatures = np.zeros((len(self.sizes), n_permutations), np.uint32)
        for index, multiplier in enumerate(multipliers):
            signatures[non_empty, index] = np.minimum.reduceat(
                values * multiplier, offsets
            )
        return mix64(signatures).astype(np.uint16)
