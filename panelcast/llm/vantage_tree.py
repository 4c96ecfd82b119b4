"""A vantage-point tree (Yianilos, 1993) over 64-bit fingerprints.

Each node splits its points into those within the median Hamming distance of its vantage point and
those outside it. By the triangle inequality, a query that is `gap` bits from that boundary is at
least `gap` bits from every point on the other side.

Over all 64 bits this lower bound prunes poorly: most points are within four bits of any median,
so a search visits about n^0.75 leaves. Each node therefore measures distance on a few bits that
none of its ancestors used. Bounds on disjoint bits are additive along a path, so a search crosses
at most `radius` boundaries in total and visits at most about (log n)^radius / radius! leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from panelcast.llm.arrays import (
    mix64,
    segment_ids,
    concat_ranges,
    stable_argsort,
    segment_sums,
)

ALL_BITS = np.uint64(2**64 - 1)
LEAF_SIZE = 32
# Sentinel `spent` value for a query that is still on the path to its own leaf.
NO_NODE = -1

_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_VISITS_PER_BATCH = 1 << 14


class NodeVisits(NamedTuple):
    """A batch of (query, node) visits; `spent` is the distance lower bound accumulated so far."""

    queries: np.ndarray
    nodes: np.ndarray
    spent: np.ndarray

    def take(self, indices: np.ndarray | slice) -> NodeVisits:
        return NodeVisits(*(column[indices] for column in self))


@dataclass(frozen=True)
class VantagePointTree:
    """A tree stored as parallel arrays with one entry per node; the root is node 0.

    Points within `medians` of `vantages`, measured on the bits in `masks`, belong to child `inner`
    and the rest to child `inner + 1`. A leaf has `inner == 0` and holds the slice of `points` given
    by `starts` and `sizes`. `unused` holds the bits that no ancestor has split on. If a node's
    points are identical on all of those bits, it reuses earlier bits and resets the lower bound.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    unused: np.ndarray
    inner: np.ndarray
    vantages: np.ndarray
    masks: np.ndarray
    medians: np.ndarray

    @classmethod
    def grow(
        cls,
        points: np.ndarray,
        leaf_size: int = LEAF_SIZE,
        unused: np.uint64 = ALL_BITS,
        levels_below: float = 0.0,
    ) -> VantagePointTree:
        """Build a tree of distinct points breadth-first, reserving bits for `levels_below` more levels."""
        points = points[np.argsort(mix64(points))]
        starts = np.array([0])
        sizes = np.array([len(points)])
        unused = np.array([unused])
        levels, n_nodes = [], 0
        while len(sizes):
            n_nodes += len(sizes)
            to_split = np.flatnonzero(sizes > leaf_size)
            inner = np.zeros(len(sizes), np.int64)
            medians = np.zeros(len(sizes), np.int8)
            vantages, masks = np.zeros((2, len(sizes)), np.uint64)
            levels.append((starts, sizes, unused, inner, vantages, masks, medians))
            starts = starts[to_split]
            sizes = sizes[to_split]
            unused = unused[to_split]

            indices = concat_ranges(starts, sizes)
            node_ids = segment_ids(sizes)
            node_points = points[indices]
            depths = np.ceil(np.log2(sizes / leaf_size)) + levels_below
            inner[to_split], vantages[to_split] = (
                n_nodes + 2 * np.arange(len(to_split)),
                points[starts],
            )
            masks[to_split], unused = _select_split_bits(
                node_points, sizes, unused, depths
            )
            distances = np.bitwise_count(
                (node_points ^ points[starts][node_ids]) & masks[to_split][node_ids]
            )
            medians[to_split], n_inside = _find_balanced_splits(
                distances, node_ids, sizes
            )
            points[indices] = node_points[
                stable_argsort(2 * node_ids + (distances > medians[to_split][node_ids]))
            ]

            starts = np.stack([starts, starts + n_inside], axis=1).ravel()
            sizes = np.stack([n_inside, sizes - n_inside], axis=1).ravel()
            unused = np.repeat(unused, 2)
        return cls(points, *map(np.concatenate, zip(*levels)))

    def reach(
        self, queries: np.ndarray, lower_bounds: np.ndarray, radius: int
    ) -> Iterator[NodeVisits]:
        """Yield the leaves that may contain a point within `radius` of each query, in bounded batches.

        Each pair only needs to be found in one direction, so a query marked `NO_NODE` only crosses
        boundaries from inside to outside. The reverse case is covered by the inner points' queries.
        """
        pending = [
            NodeVisits(
                queries, np.zeros(len(queries), np.int64), lower_bounds.astype(np.int8)
            )
        ]
        while pending:
            visits = pending.pop()
            if (count := len(visits.nodes)) > _VISITS_PER_BATCH:
                pending += [
                    visits.take(slice(count // 2)),
                    visits.take(slice(count // 2, None)),
                ]
            elif count:
                is_leaf = self.inner[visits.nodes] == 0
                if is_leaf.any():
                    yield visits.take(np.flatnonzero(is_leaf))
                    visits = visits.take(np.flatnonzero(~is_leaf))
                pending.append(self._descend(visits, radius))

    def pairs(
        self, queries: np.ndarray, lower_bounds: np.ndarray, radius: int
    ) -> Iterator[np.ndarray]:
        """Yield (2, n) arrays of (query, point) pairs within `radius`, without duplicates."""
        width = max(self.sizes[self.inner == 0].max(), 1)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(self.points, (0, width)), width
        )
        for visits in self.reach(queries, lower_bounds, radius):
            differences = windows[self.starts[visits.nodes]]
            differences ^= visits.queries[:, None]
            rows, offsets = np.divmod(
                np.flatnonzero(np.bitwise_count(differences) <= radius), width
            )
            matches = visits.take(rows)
            neighbours = matches.queries ^ differences[rows, offsets]
            is_new = (matches.spent != NO_NODE) | (matches.queries < neighbours)
            yield np.stack([matches.queries, neighbours])[
                :, is_new & (offsets < self.sizes[matches.nodes])
            ]

    def _descend(self, visits: NodeVisits, radius: int) -> NodeVisits:
        """Advance each query to the near child, and also to the far child unless it can be pruned."""
        queries, nodes, lower_bounds = visits
        masks = self.masks[nodes]
        signed_gaps = np.bitwise_count((queries ^ self.vantages[nodes]) & masks).view(
            np.int8
        )
        signed_gaps -= self.medians[nodes]
        is_outside = signed_gaps > 0
        on_own_path = lower_bounds == NO_NODE
        lower_bounds = lower_bounds * (
            on_own_path | ((masks & ~self.unused[nodes]) == 0)
        )
        far_bounds = (
            lower_bounds + on_own_path + np.maximum(signed_gaps, 1 - signed_gaps)
        )
        inner = self.inner[nodes]
        far_indices = np.flatnonzero(
            (far_bounds <= radius) & ~(on_own_path & is_outside)
        )
        near_visits = NodeVisits(queries, inner + is_outside, lower_bounds)
        far_visits = NodeVisits(queries, inner + ~is_outside, far_bounds).take(
            far_indices
        )
        return NodeVisits(*map(np.concatenate, zip(near_visits, far_visits)))


def _select_split_bits(
    node_points: np.ndarray, sizes: np.ndarray, unused: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's split mask of highest-variance unused bits, and the bits left unused.

    The mask has an odd number of bits, since only then does the median split uniformly
    distributed points in half.
    """
    bit_counts = np.stack(
        [segment_sums((node_points & bit) > 0, sizes, np.int64) for bit in _BIT_MASKS],
        axis=1,
    )
    scaled_variance = (
        4 * bit_counts * (sizes[:, None] - bit_counts) / sizes[:, None] ** 2
    )
    is_unused = (unused[:, None] & _BIT_MASKS) > 0
    needs_reset = ~(scaled_variance * is_unused).any(axis=1)
    scaled_variance *= is_unused | needs_reset[:, None]
    widths = np.maximum((scaled_variance.sum(axis=1) / depths - 1) // 2 * 2 + 1, 1)
    ranks = np.argsort(-scaled_variance, axis=1, kind="stable").argsort(axis=1)
    masks = (_BIT_MASKS * (ranks < widths[:, None])).sum(axis=1)
    return masks, np.where(needs_reset, ALL_BITS, unused) & ~masks


def _find_balanced_splits(
    distances: np.ndarray, node_ids: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distance that splits each node most evenly, and the number of points within it."""
    n_distances = len(_BIT_MASKS) + 1
    counts = np.bincount(
        node_ids * n_distances + distances, minlength=len(sizes) * n_distances
    )
    cumulative_counts = counts.reshape(-1, n_distances).cumsum(axis=1)
    medians = np.abs(2 * cumulative_counts - sizes[:, None]).argmin(axis=1)
    return medians, cumulative_counts[np.arange(len(sizes)), medians]
