"""An LSH forest (Bawa, Condie and Ganesan, 2005), implemented by sorting MinHash signatures.

Each tree labels a document with its own few MinHash digits. Sorting by label makes every subtree
a contiguous run of rows, so no tree is materialized. A *region* is the shallowest subtree with at
most `leaf_size` documents: it is deep where documents are dense and shallow where they are sparse.
A document's candidates are its neighbours in its region, which share the longest prefix with it:
all of them in a shallow region, and only the adjacent ones in a dense region, where a few edges
are enough to connect a cluster. The sort uses range partitioning, so even a skewed subtree with a
third of all rows is spread over many tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, posexplode

from panelcast.llm.arrays import hash_rows, run_start_mask, run_lengths, to_list_array
from panelcast.llm.frames import coalesce_batches
from panelcast.llm.shingles import ShingleSets

# A label is two 64-bit integers of four 16-bit digits each. Neighbours share at least the first integer.
MIN_DEPTH = 4
MAX_DEPTH = 8
_DIGIT_BITS = 16
_ROWS_PER_RANGE = 500_000


@dataclass(frozen=True)
class LshForest:
    """Generates candidate pairs of similar documents from MinHash label prefixes.

    Two sets with similarity s share a prefix in some tree with probability 1 - (1 - s^4)^trees.
    With 32 trees, the false negative rate is 5 in a million at 0.75 and 5 in 100 million at 0.8.
    """

    trees: int = 32
    leaf_size: int = 16

    def labels(self, shingle_sets: ShingleSets) -> dict[str, pa.Array]:
        """Return the upper and lower halves of the label for each set and tree."""
        halves = (
            shingle_sets.min_hashes(self.trees * MAX_DEPTH)
            .view(np.int64)
            .reshape(-1, 2)
        )
        counts = np.full(len(shingle_sets.sizes), self.trees)
        return {
            "upper": to_list_array(halves[:, 0], counts),
            "lower": to_list_array(halves[:, 1], counts),
        }

    def trees_at(self, depth: int, similarity: float) -> int:
        """Return the tree count that preserves recall at `similarity` if `depth` digits must match."""
        base_log_miss, deep_log_miss = (
            math.log1p(-(min(similarity, 0.99) ** n)) for n in (MIN_DEPTH, depth)
        )
        return math.ceil(self.trees * base_log_miss / deep_log_miss)

    def deep_labels(
        self, shingle_sets: ShingleSets, depth: int, n_trees: int
    ) -> pa.Array:
        """For each set and tree, hash `depth` MinHash digits not used by any shallower tree."""
        offsets = ((depth << 32) + tree * depth for tree in range(n_trees))
        labels = [
            hash_rows(*shingle_sets.min_hashes(depth, offset).T) ^ offset
            for offset in offsets
        ]
        counts = np.full(len(shingle_sets.sizes), n_trees)
        return to_list_array(np.stack(labels, axis=1).view(np.int64).ravel(), counts)

    def neighbours(self, labels_df: DataFrame) -> DataFrame:
        """Return distinct candidate pairs (doc_id, other) from rows of (doc_id, upper, lower).

        A null `other` flags a *crowded* document: in some tree, it shares its label prefix with
        documents outside its region, so its candidates may be incomplete.
        """
        entries_df = labels_df.select(
            "doc_id", posexplode(arrays_zip("upper", "lower")).alias("tree", "label")
        ).select("tree", "label.upper", "label.lower", "doc_id")
        sorted_df = entries_df.repartitionByRange(
            *entries_df.columns
        ).sortWithinPartitions(*entries_df.columns)
        id_type = labels_df.schema["doc_id"].dataType.simpleString()
        return sorted_df.mapInArrow(
            self._scan, f"doc_id {id_type}, other {id_type}"
        ).distinct()

    def _scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in coalesce_batches(batches, _ROWS_PER_RANGE, len):
            prefix_lengths = common_prefix_lengths(
                *(column.to_numpy() for column in chunk.columns[:3])
            )
            depths = region_depths(prefix_lengths, self.leaf_size)
            window_sizes = np.where(depths == MIN_DEPTH, self.leaf_size - 1, 1)
            left_indices, right_indices = _pairs_within_window(
                np.cumsum(prefix_lengths < depths), window_sizes
            )
            # The first and last subtrees may continue in another partition.
            subtree_ids = np.cumsum(prefix_lengths < MIN_DEPTH)
            is_crowded = (
                (depths > MIN_DEPTH)
                | (subtree_ids == 1)
                | (subtree_ids == subtree_ids[-1])
            )

            doc_ids = chunk["doc_id"].combine_chunks()
            crowded_ids = doc_ids.filter(is_crowded).unique()
            yield pa.record_batch(
                {
                    "doc_id": crowded_ids,
                    "other": pa.nulls(len(crowded_ids), doc_ids.type),
                }
            )
            pair_ids = doc_ids.take(left_indices), doc_ids.take(right_indices)
            yield pa.record_batch(
                {
                    "doc_id": pc.max_element_wise(*pair_ids),
                    "other": pc.min_element_wise(*pair_ids),
                }
            )


def common_prefix_lengths(
    tree_ids: np.ndarray, upper: np.ndarray, lower: np.ndarray
) -> np.ndarray:
    """Count the leading digits each sorted label shares with the previous one; 0 below `MIN_DEPTH`."""
    prefix_lengths = np.full(len(tree_ids), MIN_DEPTH)
    for digit in range(MAX_DEPTH - MIN_DEPTH):
        prefix_lengths += ~run_start_mask(lower >> (digit * _DIGIT_BITS))
    return np.where(run_start_mask(tree_ids) | run_start_mask(upper), 0, prefix_lengths)


def region_depths(prefix_lengths: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return the smallest depth at which each label's subtree fits `leaf_size`, capped at `MAX_DEPTH`."""
    depths = np.full(len(prefix_lengths), MIN_DEPTH)
    for depth in range(MIN_DEPTH, MAX_DEPTH):
        subtree_sizes = run_lengths(prefix_lengths < depth)
        depths += np.repeat(subtree_sizes > leaf_size, subtree_sizes)
    return depths


def _pairs_within_window(
    region_ids: np.ndarray, window_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each index with the following indices that are in its region and within its window."""
    offsets = range(1, int(window_sizes.max(initial=1)) + 1)
    left_indices = [
        np.flatnonzero(
            (region_ids[offset:] == region_ids[:-offset])
            & (window_sizes[:-offset] >= offset)
        )
        for offset in offsets
    ]
    right_indices = [indices + offset for indices, offset in zip(left_indices, offsets)]
    return np.concatenate(left_indices), np.concatenate(right_indices)
