"""k²-trees (Brisaboa, Ladra and Navarro, 2009) with k = 2, over tiles of a sparse matrix.

A tile has `SIDE` rows and is split horizontally into square blocks. Each square is recursively
subdivided into quadrants, down to single cells. One bit per quadrant marks it as non-empty, and
empty quadrants have no children. Bits are stored in level order, so the rank of a set bit locates
its children.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import run_start_mask

HEIGHT = 6
SIDE = 1 << HEIGHT
_EMPTY = -1
_SQUARES_PER_BATCH = 4


def encode(rows: np.ndarray, columns: np.ndarray) -> tuple[int, bytes, np.ndarray]:
    """Encode distinct cells, returning the number of squares, the bitmap and the leaf order."""
    morton_codes = columns.astype(np.int64) // SIDE
    n_squares = int(morton_codes.max(initial=-1)) + 1
    for shift in reversed(range(HEIGHT)):
        morton_codes = (
            4 * morton_codes + 2 * (rows >> shift & 1) + (columns >> shift & 1)
        )
    leaf_order = np.argsort(morton_codes)
    nodes, levels = morton_codes[leaf_order], []
    for _ in range(HEIGHT):
        is_first_child = run_start_mask(nodes // 4)
        bits = np.zeros((is_first_child.sum(), 4), bool)
        bits[np.cumsum(is_first_child) - 1, nodes % 4] = True
        levels.append(bits.ravel())
        nodes = nodes[is_first_child] // 4
    square_bits = np.isin(np.arange(n_squares), nodes)
    return (
        n_squares,
        np.packbits(np.concatenate([square_bits, *reversed(levels)])).tobytes(),
        leaf_order,
    )


@dataclass(frozen=True)
class Quadtree:
    """A tile decoded for traversal.

    `squares` and each level's `children[node, lower, right]` hold the index of a quadrant on the
    next level, or -1 if it is empty. `rows` holds the matrix row of each leaf.
    """

    squares: np.ndarray
    children: list[np.ndarray]
    rows: np.ndarray

    @classmethod
    def decode(cls, n_squares: int, bitmap: bytes) -> Quadtree:
        bits, remaining_bits = np.split(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)) > 0, [n_squares]
        )
        squares = _rank_set_bits(bits)
        children = []
        rows = np.zeros(bits.sum(), np.int64)
        for _ in range(HEIGHT):
            bits, remaining_bits = np.split(remaining_bits, [4 * len(rows)])
            children.append(_rank_set_bits(bits).reshape(-1, 2, 2))
            parents, lower, _ = np.nonzero(bits.reshape(-1, 2, 2))
            rows = 2 * rows[parents] + lower
        return cls(squares, children, rows)

    def common_leaves(self, other: Quadtree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs of leaves from this tree and `other` that share a column, in bounded batches.

        Both trees are traversed in lockstep, and a pair of quadrants is pruned as soon as either
        is empty. A self-join yields each unordered pair once, including each leaf with itself.
        """
        width = min(len(self.squares), len(other.squares))
        shared_squares = np.flatnonzero(
            np.minimum(self.squares[:width], other.squares[:width]) != _EMPTY
        )
        for start in range(0, len(shared_squares), _SQUARES_PER_BATCH):
            squares = shared_squares[start : start + _SQUARES_PER_BATCH]
            left = self.squares[squares]
            right = other.squares[squares]
            for left_children, right_children in zip(self.children, other.children):
                left, right = np.broadcast_arrays(
                    left_children[left][:, :, None, :],
                    right_children[right][:, None, :, :],
                )
                keep_mask = (left != _EMPTY) & (
                    right >= left if other is self else right != _EMPTY
                )
                left, right = left[keep_mask], right[keep_mask]
            yield left, right


def _rank_set_bits(bits: np.ndarray) -> np.ndarray:
    return np.where(bits, np.cumsum(bits, dtype=np.int32) - 1, _EMPTY)
