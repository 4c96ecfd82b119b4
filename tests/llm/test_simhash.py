"""Test SimHash grouping and Hamming search against brute-force references on synthetic texts."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import jobs
from panelcast.llm.simhash import HammingSearch, group_by_fingerprint
from panelcast.llm.vantage_tree import NO_NODE, VantagePointTree
from tests.llm.samples import apply_random_edits, lower_ascii, prose, split_words
from tests.rows import rows_to_dict


def reference_fingerprint(text):
    words = split_words(lower_ascii(text))
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def brute_force_pairs(points, radius=4):
    points = np.sort(np.asarray(points, np.uint64))
    within_radius = np.triu(np.bitwise_count(points[:, None] ^ points) <= radius, 1)
    return sorted(map(tuple, points[np.argwhere(within_radius)].tolist()))


def reference_component_roots(points, pairs):
    components = {point: [point] for point in points}
    for left, right in pairs:
        if components[left] is not components[right]:
            merged = components[left] + components[right]
            components.update(dict.fromkeys(merged, merged))
    return {point: min(members) for point, members in components.items()}


def to_unsigned_pairs(pairs):
    return sorted(tuple(sorted(point % 2**64 for point in pair)) for pair in pairs)


def make_clustered_points(seed, n_scattered=1_500):
    """Generate random points with neighbours 1 to 6 bits away, a dense hypercube and a long chain."""
    rng = Random(seed)
    points = [rng.getrandbits(64) for _ in range(n_scattered)]
    for point in points[:]:
        points.append(
            point ^ sum(1 << n for n in rng.sample(range(64), rng.randint(1, 6)))
        )
    points += [points[0] ^ rng.getrandbits(12) << 52 for _ in range(1_200)]
    for _ in range(300):
        points.append(points[-1] ^ sum(1 << n for n in rng.sample(range(64), 4)))
    return np.unique(np.array(points, np.uint64))


def find_tree_pairs(tree, points, radius):
    batches = tree.pairs(points, np.full(len(points), NO_NODE), radius)
    return to_unsigned_pairs(pair for batch in batches for pair in batch.T.tolist())


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_tree_finds_each_pair_within_radius_once(radius):
    points = make_clustered_points(radius)
    assert find_tree_pairs(
        VantagePointTree.grow(points), points, radius
    ) == brute_force_pairs(points, radius)


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 1023) | st.integers(0, 2**64 - 1), max_size=80),
    st.integers(1, 4),
    st.integers(0, 2**64 - 1),
)
def test_tree_is_exact_when_unused_bits_are_exhausted(points, leaf_size, unused_bits):
    points = np.array(list(points), np.uint64)
    tree = VantagePointTree.grow(points, leaf_size, np.uint64(unused_bits))
    assert tree.sizes[tree.inner == 0].max() <= leaf_size
    assert find_tree_pairs(tree, points, 4) == brute_force_pairs(points)


def test_leaf_visits_grow_sublinearly_with_tree_size():
    def mean_leaves_per_query(n_points):
        points = np.random.default_rng(0).integers(0, 2**64, n_points, np.uint64)
        visits = VantagePointTree.grow(points).reach(
            points[:500], np.full(500, NO_NODE), 4
        )
        return sum(len(batch.nodes) for batch in visits) / 500

    assert mean_leaves_per_query(640_000) < 6 * mean_leaves_per_query(40_000)


@pytest.mark.parametrize(
    "search", [HammingSearch(), HammingSearch(shard_rows=40, min_shards=1)]
)
def test_search_finds_pairs_across_shard_boundaries(frame, search):
    points = make_clustered_points(11)
    df = frame(
        "fingerprint long", [(point,) for point in points.view(np.int64)]
    ).repartition(3)
    expected = brute_force_pairs(points)
    assert to_unsigned_pairs(search.pairs(df).collect()) == expected

    edges = to_unsigned_pairs(search.links(df).collect())
    assert reference_component_roots(
        points.tolist(), edges
    ) == reference_component_roots(points.tolist(), expected)
    assert len(edges) < len(expected) / 3


def test_groups_match_brute_force_on_dirty_rows_and_near_duplicates(frame, rough_rows):
    rng = Random(5)
    originals = [prose(rng, 300) for _ in range(8)]
    texts = [apply_random_edits(rng, rng.choice(originals), n % 5) for n in range(150)]
    texts += ["a b c", "A  b\nC", "a b c d", "a b c d e", "É", "é", "go on " * 40]
    rows = [*rough_rows, *enumerate(texts, 100)]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    roots = reference_component_roots(
        set(fingerprints), brute_force_pairs(list(set(fingerprints)))
    )
    assert len(set(roots.values())) < len(roots)

    def min_doc_id(root):
        doc_ids = [
            doc_id for (doc_id, _), fp in zip(rows, fingerprints) if roots[fp] == root
        ]
        return min(set(doc_ids) - {None}, default=None)

    actual = group_by_fingerprint(frame("doc_id long, text string", rows)).collect()
    assert Counter(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id, _ in actual
    ) == Counter(
        (doc_id, fp, min_doc_id(roots[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_handles_custom_column_names_name_collisions_and_empty_input(frame):
    schema = "root string, first string, Fingerprint int, text int, lane int"
    df = frame(
        schema, [("b", "same", 1, 2, 3), ("a", "Same", 4, 5, 6), ("c", "else", 7, 8, 9)]
    )
    groups_df = group_by_fingerprint(df, key="root", text="first")
    assert rows_to_dict(groups_df, "root", "component_id") == {
        "a": "a",
        "b": "a",
        "c": "c",
    }
    assert group_by_fingerprint(df.limit(0), key="root", text="first").isEmpty()


def test_job_formats_fingerprints_as_16_hex_digits(spark, documents, tmp_path):
    texts = [None, *"some of these start with a zero or a high bit".split()]
    documents(texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows_to_dict(
        jobs.simhash_groups(spark, tmp_path), "doc_id", "fingerprint"
    ) == {n: f"{reference_fingerprint(text):016x}" for n, text in enumerate(texts)}
