"""A BM25 inverted index, searched by block-max WAND (Ding and Suel, 2011).

The search returns every entry whose score reaches a threshold. Scores are normalized by the entry's
score against its own terms, so one threshold suits entries of any length and vocabulary. Queries
are processed in batches, as a matrix with one row per query and one column per cursor.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import (
    distinct,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_lengths,
)

K1 = 1.2
B = 0.75
BLOCK_SIZE = 16
# Upper bounds are compared with a small tolerance so that rounding errors cannot prune a result.
_SCORE_TOLERANCE = 1e-4
_WIDTH_STEP = 8


class CollectionStats(NamedTuple):
    """Collection-wide BM25 statistics: document frequencies (`holders`), entry and word counts."""

    holders: np.ndarray
    n_entries: int
    n_words: int

    @classmethod
    def of(
        cls, terms: np.ndarray, lengths: np.ndarray, n_terms: int
    ) -> CollectionStats:
        posting_terms = distinct(segment_ids(lengths) * n_terms + terms) % max(
            n_terms, 1
        )
        return cls(
            np.bincount(posting_terms, minlength=n_terms), len(lengths), len(terms)
        )


class Bm25Index:
    """A BM25 index built from the concatenated term IDs of all entries and the entries' lengths.

    When indexing one shard of a collection, pass `global_stats` to make scores comparable.

    Postings are numbered by entry and then term, so sorting cursors by posting ID sorts them
    by entry. Exhausted cursors point to a final sentinel posting with no entry and zero impact.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        n_terms: int,
        global_stats: CollectionStats | None = None,
    ) -> None:
        self.size = len(lengths)
        global_stats = global_stats or CollectionStats.of(terms, lengths, n_terms)
        occurrences = np.sort(segment_ids(lengths) * n_terms + terms)
        is_run_start = run_start_mask(occurrences)
        entries, terms = np.divmod(occurrences[is_run_start], max(n_terms, 1))
        term_freqs = run_lengths(is_run_start)
        doc_freqs = np.bincount(terms, minlength=n_terms)
        idf = np.log1p(
            (global_stats.n_entries - global_stats.holders + 0.5)
            / (global_stats.holders + 0.5)
        )
        length_norm = K1 * (
            1 - B + B * lengths * global_stats.n_entries / max(global_stats.n_words, 1)
        )
        scores = (
            idf[terms] * term_freqs * (K1 + 1) / (term_freqs + length_norm[entries])
        )
        impacts = scores / np.bincount(entries, scores)[entries]

        self._rest = len(entries)
        self.entries = np.append(entries, self.size).astype(np.int32)
        self.terms = np.append(terms, n_terms)
        self.impacts = np.append(impacts, 0.0)

        # Build the posting lists, terminate each with the sentinel, and split them into blocks.
        sentinel_keys = self._key(np.arange(n_terms + 1), self.size)
        keys = np.concatenate([self._key(terms, entries), sentinel_keys])
        order = np.argsort(keys)
        self._list_keys, self._lists = keys[order], np.minimum(
            order, self._rest
        ).astype(np.int32)
        list_lengths = np.append(doc_freqs, 0) + 1
        list_starts = lengths_to_offsets(list_lengths)[:-1]
        self._heads = self._lists[list_starts]
        list_impacts = self.impacts[self._lists]
        is_block_start = (concat_ranges(0, list_lengths) % BLOCK_SIZE == 0) | (
            self._lists == self._rest
        )
        self._block_starts = np.flatnonzero(is_block_start)
        self._block_bounds = np.maximum.reduceat(list_impacts, self._block_starts)
        self._block_keys = self._list_keys[np.roll(is_block_start, -1)]

        # For each posting, store its block and the maximum impact from there to the end of its list.
        # Impacts are at most 1, so shifting each list down by 2 keeps it out of earlier lists' maxima.
        positions = np.argsort(self._lists, kind="stable")[: self._rest + 1]
        self._blocks = (np.cumsum(is_block_start) - 1)[positions]
        shifts = 2 * segment_ids(list_lengths)
        suffix_max = np.maximum.accumulate((list_impacts - shifts)[::-1])[::-1] + shifts
        self._list_bounds = suffix_max[positions].astype(np.float32)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all (query, entry, score) hits scoring at least `threshold`, which must be positive.

        `query_ids` and `terms` are parallel arrays of (query, term) pairs; duplicates count once.
        """
        pairs = distinct((query_ids.astype(np.int64) << 32) | self._heads[terms])
        is_run_start = run_start_mask(pairs >> 32)
        unique_ids = pairs[is_run_start] >> 32
        sizes = run_lengths(is_run_start)
        starts = np.flatnonzero(is_run_start)
        results = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))]
        widths = (sizes // _WIDTH_STEP + 1) * _WIDTH_STEP
        for width in distinct(widths):
            in_batch = widths == width
            cursors = np.full((in_batch.sum(), width), self._rest, np.int32)
            has_term = np.arange(width) < sizes[in_batch, None]
            cursors[has_term] = pairs[
                concat_ranges(starts[in_batch], sizes[in_batch])
            ].astype(np.int32)
            active_ids = unique_ids[in_batch]
            while len(active_ids):
                active_ids, cursors, hits = self._step(active_ids, cursors, threshold)
                results.append(hits)
        return tuple(map(np.concatenate, zip(*results)))

    def _step(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
        """Advance every query past its next pivot entry, dropping queries that have no pivot left."""
        cursors.sort(axis=1)
        reaches_threshold = np.cumsum(
            self._list_bounds.take(cursors), axis=1
        ) >= threshold * (1 - _SCORE_TOLERANCE)
        is_active = reaches_threshold[:, -1]
        query_ids = query_ids[is_active]
        cursors = cursors[is_active]
        n_active = int(is_active.sum())
        rows = np.arange(n_active)

        # The pivot is the first entry at which the lists' upper bounds reach the threshold.
        current_entries = self.entries.take(cursors)
        pivots = current_entries[rows, reaches_threshold[is_active].argmax(axis=1)]
        is_leading = current_entries <= pivots[:, None]
        n_leading = is_leading.sum(axis=1)
        cursor_rows = segment_ids(n_leading)
        offsets = lengths_to_offsets(n_leading)[:-1]
        postings = cursors[is_leading]

        # Shallow move: read only the maxima of the blocks that could contain the pivot.
        target_keys = self._key(self.terms.take(postings), np.repeat(pivots, n_leading))
        blocks = self._blocks_from(self._blocks.take(postings), target_keys)
        bounds = np.add.reduceat(self._block_bounds[blocks], offsets)
        is_candidate = bounds >= threshold * (1 - _SCORE_TOLERANCE)

        # If the pivot is pruned, skip past the earliest block end, or to the next list's entry if nearer.
        to_block_end = (
            np.minimum.reduceat(self._block_keys[blocks] - target_keys, offsets) + 1
        )
        skips = np.minimum(to_block_end, current_entries[rows, n_leading] - pivots)
        target_keys += np.repeat(np.where(is_candidate, 0, skips), n_leading)
        positions = self._places_in(self._blocks_from(blocks, target_keys), target_keys)
        at_pivot = is_candidate[cursor_rows] & (
            self._list_keys[positions] == target_keys
        )
        scores = np.bincount(
            cursor_rows[at_pivot],
            self.impacts[self._lists[positions[at_pivot]]],
            n_active,
        )
        cursors[is_leading] = self._lists[positions + at_pivot]

        is_hit = scores >= threshold
        return query_ids, cursors, (query_ids[is_hit], pivots[is_hit], scores[is_hit])

    def _blocks_from(self, blocks: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
        """Advance each block index in place until its block ends at or after the target key."""
        lagging = np.flatnonzero(self._block_keys[blocks] < target_keys)
        blocks[lagging] += 1
        lagging = lagging[self._block_keys[blocks[lagging]] < target_keys[lagging]]
        blocks[lagging] = np.searchsorted(self._block_keys, target_keys[lagging])
        return blocks

    def _places_in(self, blocks: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
        """Binary search each block for the position of the first posting at or after the target key."""
        positions = self._block_starts[blocks]
        step = BLOCK_SIZE // 2
        while step:
            positions += step * (
                self._list_keys.take(positions + (step - 1), mode="clip") < target_keys
            )
            step //= 2
        return positions

    def _key(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return terms * (self.size + 1) + entries
