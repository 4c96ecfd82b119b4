"""Near-duplicate clustering by Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated first. The top levels of a vantage-point tree then partition them into
shards, and each is also sent as a query to the other shards within its search radius. A task builds
the rest of the tree for one shard and streams the queries through it. The search is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from panelcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_lengths,
    stable_argsort,
    segment_sums,
    to_binary_array,
)
from panelcast.llm.frames import (
    coalesce_batches,
    salted_join,
    store,
    compute_text_struct,
)
from panelcast.llm.vantage_tree import NO_NODE, LEAF_SIZE, VantagePointTree
from panelcast.llm.words import split_words
from panelcast.operators.components import connected_components, label_components

_SEED = 42
_SAMPLE_PER_SHARD = 64
_ENTRIES_PER_CHUNK = 1 << 20
_MESSAGE_SCHEMA = "shard long, is_visit boolean, fingerprints binary, spent binary"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class HammingSearch:
    """Distributed search for fingerprint pairs that differ in at most `radius` bits.

    `min_shards` and `shard_rows` are approximate bounds on the shard count and shard size. Shard
    boundaries come from a sample of 64 fingerprints per shard, capped at `max_sample` in total.
    Sampling only affects shard balance; every fingerprint is indexed and searched.
    """

    radius: int = 4
    shard_rows: int = 4_000_000
    min_shards: int = 32
    max_sample: int = 2_000_000

    def pairs(self, fingerprints: DataFrame) -> DataFrame:
        """Return each matching pair (fingerprint, other) once.

        `fingerprints` must be deduplicated and materialized.
        """
        return self._search(fingerprints, spanning=False)

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return far fewer edges (fingerprint, other) with the same connectivity as `pairs`."""
        return self._search(fingerprints, spanning=True)

    def _search(self, fingerprints: DataFrame, spanning: bool) -> DataFrame:
        points_df = fingerprints.select("fingerprint")
        top = self._top_of_tree(points_df)
        # Shards are small but compute-heavy, so AQE must not coalesce their partitions.
        return (
            points_df.mapInArrow(partial(self._route, top=top), _MESSAGE_SCHEMA)
            .repartition(int((top.inner == 0).sum()), "shard")
            .sortWithinPartitions("shard", "is_visit")
            .mapInArrow(
                partial(self._search_shards, top=top, spanning=spanning),
                "fingerprint long, other long",
            )
        )

    def _top_of_tree(self, points_df: DataFrame) -> VantagePointTree:
        n_points = points_df.count()
        n_shards = max(math.ceil(n_points / self.shard_rows), self.min_shards)
        stride = max(
            math.ceil(n_points / min(n_shards * _SAMPLE_PER_SHARD, self.max_sample)), 2
        )
        sample_table = points_df.where(
            pmod(xxhash64("fingerprint"), lit(stride)) == 0
        ).toArrow()
        sample = sample_table["fingerprint"].to_numpy().view(np.uint64)
        samples_per_shard = max(math.ceil(len(sample) / n_shards), LEAF_SIZE // 2)
        levels_below = math.log2(samples_per_shard * stride / LEAF_SIZE)
        top = VantagePointTree.grow(
            sample, samples_per_shard, levels_below=levels_below
        )
        # Drop the sampled points; tasks only need the shard boundaries.
        return replace(top, points=sample[:0])

    def _route(self, batches: Batches, top: VantagePointTree) -> Batches:
        """Pack fingerprints into messages for their home shard and the other shards they query."""

        def iter_shard_assignments() -> Batches:
            for batch in batches:
                points = batch["fingerprint"].to_numpy().view(np.uint64)
                for assignments in top.reach(
                    points, np.full(len(points), NO_NODE), self.radius
                ):
                    yield pa.record_batch(assignments._asdict())

        for chunk in coalesce_batches(
            iter_shard_assignments(), _ENTRIES_PER_CHUNK, len
        ):
            points, shards, spent_radius = (
                column.to_numpy() for column in chunk.columns
            )
            routing_keys = 2 * shards + (spent_radius != NO_NODE)
            order = stable_argsort(routing_keys)
            is_run_start = run_start_mask(routing_keys[order])
            first_indices = order[is_run_start]
            sizes = run_lengths(is_run_start)
            yield pa.record_batch(
                {
                    "shard": shards[first_indices],
                    "is_visit": spent_radius[first_indices] != NO_NODE,
                    "fingerprints": to_binary_array(points[order], sizes),
                    "spent": to_binary_array(spent_radius[order], sizes),
                }
            )

    def _search_shards(
        self, batches: Batches, top: VantagePointTree, spanning: bool
    ) -> Batches:
        pair_batches = (
            pa.record_batch(
                list(endpoints.view(np.int64)), names=["fingerprint", "other"]
            )
            for shard, messages in groupby(
                _split_batches_by_key(batches), lambda batch: batch["shard"][0].as_py()
            )
            for endpoints in self._search_shard(messages, top.unused[shard])
        )
        for pairs in coalesce_batches(pair_batches, _ENTRIES_PER_CHUNK, len):
            yield from (
                _build_spanning_edges(pairs) if spanning else pairs
            ).combine_chunks().to_batches()

    def _search_shard(
        self, messages: Batches, unused_bits: np.uint64
    ) -> Iterator[np.ndarray]:
        """Index a shard's own fingerprints and yield the matching pairs for all its queries.

        The shard's own fingerprints sort first. They include its sampled points, so the tree is
        always built before queries from other shards arrive.
        """
        for is_visit, batches in groupby(
            messages, lambda batch: batch["is_visit"][0].as_py()
        ):
            if not is_visit:
                batches = list(batches)
                shard_points = pa.Table.from_batches(batches)["fingerprints"]
                tree = VantagePointTree.grow(
                    from_binary_array(shard_points, np.uint64)[0], unused=unused_bits
                )
            for chunk in coalesce_batches(
                batches, 8 * _ENTRIES_PER_CHUNK, lambda batch: batch.nbytes
            ):
                queries, _ = from_binary_array(chunk["fingerprints"], np.uint64)
                spent_radius, _ = from_binary_array(chunk["spent"], np.int8)
                yield from tree.pairs(queries, spent_radius, self.radius)


def group_by_fingerprint(
    documents: DataFrame,
    search: HammingSearch = HammingSearch(),
    *,
    width: int = 4,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning (key, fingerprint, component_id, kept) per input row.

    The fingerprint is a signed 64-bit SimHash of all `width`-word shingles, regardless of text
    length. `component_id` is the smallest key in the row's connected component, and `kept` is true
    for rows with that key. Null, empty or blank text has fingerprint 0 and is matched as usual.
    Duplicate rows and rows that share a key are each clustered by their own text. A row with a
    null key is still clustered, but is kept only if all keys in its component are null. Other
    columns are ignored, and empty input gives empty output.
    """
    simhash = compute_text_struct(
        text, lambda batch: {"value": compute_simhashes(batch, width)}, "value long"
    )
    hashed_df = documents.select(
        col(key).alias("doc_id"), simhash["value"].alias("fingerprint")
    )
    hashed_df = store(hashed_df, "fingerprints")
    distinct_df = store(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "classes"
    )

    roots_df = connected_components(search.links(distinct_df)).toDF(
        "fingerprint", "root"
    )
    clustered_df = distinct_df.join(roots_df, "fingerprint", "left")
    clustered_df = store(
        clustered_df.withColumn("root", coalesce("root", "fingerprint")), "classes"
    )
    component_ids_df = clustered_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    labeled_df = salted_join(clustered_df.drop("first"), component_ids_df, "root")
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return salted_join(hashed_df, labeled_df, "fingerprint").select(
        col("doc_id").alias(key), "fingerprint", "component_id", is_kept
    )


def compute_simhashes(texts: pa.Array, width: int) -> np.ndarray:
    """Compute each text's SimHash by strict bitwise majority over its shingles' XXH64 hashes.

    A shingle is `width` consecutive words, ASCII-lowercased and joined by single spaces. Repeated
    shingles count each time, and a text with fewer than `width` words is a single shingle.
    """
    words, word_counts = split_words(pc.ascii_lower(texts))
    data, word_sizes = from_binary_array(pc.binary_replace_slice(words, 0, 0, " "))
    byte_offsets = lengths_to_offsets(word_sizes)
    text_offsets = lengths_to_offsets(word_counts)
    n_shingles = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = concat_ranges(text_offsets[:-1], n_shingles)
    stops = np.minimum(starts + width, np.repeat(text_offsets[1:], n_shingles))
    spans = map(
        slice, _iter_ints(byte_offsets[starts] + 1), _iter_ints(byte_offsets[stops])
    )
    shingles = map(data.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )

    byte_planes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    bit_counts = [
        segment_sums(plane >> bit & 1, n_shingles, np.uint32)
        for plane in byte_planes
        for bit in range(8)
    ]
    majority = np.stack(bit_counts, axis=1) > n_shingles[:, None] // 2
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _iter_ints(values: np.ndarray) -> Iterable[int]:
    """Iterate over the values as Python integers, converting one chunk at a time."""
    starts = range(0, len(values), 1 << 12)
    return chain.from_iterable(
        values[start : start + starts.step].tolist() for start in starts
    )


def _split_batches_by_key(batches: Batches) -> Batches:
    """Split sorted message batches wherever `shard` or `is_visit` changes."""
    for batch in batches:
        is_visit = batch["is_visit"].to_numpy(zero_copy_only=False)
        is_run_start = run_start_mask(batch["shard"].to_numpy()) | run_start_mask(
            is_visit
        )
        yield from map(
            batch.slice, np.flatnonzero(is_run_start), run_lengths(is_run_start)
        )


def _build_spanning_edges(pairs: pa.Table) -> pa.Table:
    """Reduce pairs to one edge per non-root fingerprint, to the smallest in its component."""
    endpoints = np.stack([column.to_numpy() for column in pairs.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[label_components(node_indices.reshape(endpoints.shape), len(nodes))]
    return pa.table([nodes, roots], names=pairs.column_names).filter(nodes != roots)
