from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import near_duplicates
from panelcast.llm.forest import LshForest, common_prefix_lengths, region_depths
from panelcast.llm.frames import store
from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import near_duplicate_groups
from panelcast.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from panelcast.llm.shingles import ShingleSets
from tests.llm.samples import apply_random_edits, lower_ascii, prose, split_words
from tests.rows import plan_of


def brute_force_groups(texts: dict[int, str | None]) -> set[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingle_sets[doc_id] = {" ".join(words[start : start + 5]) for start in starts}
    groups = {doc_id: doc_id for doc_id in texts}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        overlap = (
            len(left_set & right_set) if groups[left_id] != groups[right_id] else 0
        )
        if overlap and 100 * overlap >= 75 * (len(left_set) + len(right_set) - overlap):
            low, high = sorted((groups[left_id], groups[right_id]))
            groups = {
                doc_id: low if group == high else group
                for doc_id, group in groups.items()
            }
    return {
        (doc_id, len(shingle_sets[doc_id]), groups[doc_id], groups[doc_id] == doc_id)
        for doc_id in texts
    }


@pytest.fixture(scope="module")
def crowded_texts() -> list[str | None]:
    rng = Random(2)
    original = prose(rng, 120)
    shared_prefix = prose(rng, 70)
    edit_chain = [prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    numbered_words = [f"w{i}" for i in range(16)]
    texts = [
        # A large cluster of variants without their original, so many pairs are near the threshold.
        *(apply_random_edits(rng, original, rng.randint(2, 6)) for _ in range(300)),
        *(f"{shared_prefix} {prose(rng, rng.randint(9, 60))}" for _ in range(200)),
        *edit_chain,
        *[prose(rng, 40)] * 60,
        # Sharing 9 of 12 shingles is exactly the 75% Jaccard threshold; 8 of 12 is below it.
        *(
            " ".join(words)
            for words in (numbered_words, numbered_words[:13], numbered_words[4:])
        ),
        *(
            "Two words",
            "two\tWORDS",
            "two words more",
            "É a",
            "é a",
            "",
            "",
            None,
            None,
            " ",
        ),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "forest", [LshForest(), LshForest(leaf_size=2)], ids=["default", "tiny_leaves"]
)
def test_groups_match_brute_force(documents, crowded_texts, forest):
    actual = find_duplicate_groups(
        documents(crowded_texts).repartition(5), forest=forest
    ).collect()
    assert len(actual) == len(crowded_texts)
    assert set(map(tuple, actual)) == brute_force_groups(dict(enumerate(crowded_texts)))


def test_prefix_filter_alone_finds_all_groups_when_buckets_overflow(
    documents, crowded_texts
):
    class OverflowingForest(LshForest):
        def neighbours(self, labelled_df):
            return labelled_df.selectExpr("doc_id", "CAST(NULL AS long) AS other")

    # Overlapping windows of one text, so hardly any of them is representative of another.
    rng = Random(15)
    words = prose(Random(16), 400).split()
    starts = [rng.randrange(340) for _ in range(70)]
    texts = crowded_texts + [
        " ".join(words[start : start + rng.randint(30, 60)]) for start in starts
    ]
    actual = find_duplicate_groups(
        documents(texts), forest=OverflowingForest()
    ).collect()
    assert set(map(tuple, actual)) == brute_force_groups(dict(enumerate(texts)))


def make_templated_pages(count: int) -> list[str]:
    """Build pages from a header and 12 slots of 10 paragraph options; 10% are variants of others."""
    rng = Random(count)
    header = prose(rng, 200)
    slots = [[prose(rng, 20) for _ in range(10)] for _ in range(12)]
    pages = [[rng.choice(slot) for slot in slots] for _ in range(count - count // 10)]
    for page in pages[: count // 10]:
        keep_mask = [rng.random() < 0.85 for _ in page]
        pages.append(
            [
                old if keep else rng.choice(slot)
                for old, keep, slot in zip(page, keep_mask, slots)
            ]
        )
    return [" ".join([header, *page]) for page in pages]


def test_deeper_trees_limit_candidate_pairs_for_templated_pages(documents, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def spy_confirmed(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", spy_confirmed)
    texts = make_templated_pages(800)
    actual = find_duplicate_groups(documents(texts)).collect()
    assert set(map(tuple, actual)) == brute_force_groups(dict(enumerate(texts)))
    assert len(pair_counts) > 2 and sum(pair_counts[1:]) < 10 * len(texts)


def test_variants_of_one_original_skip_deeper_trees(documents, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError(
            "the prefix filter makes fewer pairs than deeper trees make labels"
        )

    # Each text has eleven edits of its own, plus one edit shared with seven other texts.
    rng, original, texts = Random(4), [f"w{i}" for i in range(400)], []
    for i in range(640):
        words, batch = original.copy(), i // 8
        for position in rng.sample(range(10, 395, 5), 11):
            words[position] = f"own{i}"
        words[4] = f"shared{batch}"
        texts.append(" ".join(words))
    texts += [apply_random_edits(rng, text, 3) for text in texts[:20]]

    monkeypatch.setattr(near_duplicates, "_deep_entries", fail_if_called)
    actual = find_duplicate_groups(documents(texts)).collect()
    assert set(map(tuple, actual)) == brute_force_groups(dict(enumerate(texts)))


def test_parity_filter_keeps_threshold_pairs_and_drops_dissimilar_pairs(
    spark, documents
):
    lengths = (404, 304, 244)
    texts = [
        " ".join(f"{n}w{k}" for k in range(length))
        for n in range(50)
        for length in lengths
    ]
    candidates_df = spark.range(len(texts)).selectExpr(
        "id AS doc_id", "true AS crowded", "1 AS mentions"
    )
    config = near_duplicates.SimilarityConfig()
    shingle_sets = near_duplicates._compute_shingle_sets(
        documents(texts), candidates_df, config
    )
    pairs_df = candidates_df.where("doc_id % 3 > 0").selectExpr(
        "doc_id", "doc_id - doc_id % 3 AS other"
    )
    filtered_pairs = near_duplicates._filter_by_parity(
        pairs_df, shingle_sets, config
    ).collect()
    assert sorted(row.doc_id for row in filtered_pairs) == list(range(1, len(texts), 3))


def test_deep_trees_preserve_recall_at_threshold():
    texts = [
        " ".join(f"{n}w{k}" for k in range(length))
        for n in range(200)
        for length in (44, 34)
    ]
    n_trees = LshForest().trees_at(12, 0.75)
    labels = LshForest().deep_labels(ShingleSets.of(pa.array(texts), 5), 12, n_trees)
    left, right = (
        labels.flatten().to_numpy().reshape(200, 2, n_trees).transpose(1, 0, 2)
    )
    assert (left == right).any(axis=1).all()
    assert (left == right).mean() == pytest.approx(0.75**12, rel=0.15)


def test_job_groups_match_brute_force(spark, regular_dir):
    texts = dict(
        read_table(spark, regular_dir, "documents").select("doc_id", "text").collect()
    )
    actual = near_duplicate_groups(spark, regular_dir).collect()
    assert set(map(tuple, actual)) == brute_force_groups(texts)


def test_minhash_collision_rate_matches_jaccard_similarity():
    words = [f"w{i}" for i in range(404)]
    shingle_sets = ShingleSets.of(pa.array([" ".join(words), " ".join(words[:304])]), 5)
    left, right = shingle_sets.min_hashes(8000)
    assert np.mean(left == right) == pytest.approx(0.75, abs=0.02)
    assert (left == right).reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.75**4, abs=0.03
    )


def test_region_depth_increases_only_where_labels_are_dense():
    upper = np.array([1, 1, 2, 2, 2, 2, 3])
    lower = np.array([0, 9 << 48, 0, 1, 1 << 32, 1 << 48, 0])
    prefix_lengths = common_prefix_lengths(np.zeros(7), upper, lower)
    assert prefix_lengths.tolist() == [0, 4, 0, 7, 5, 4, 0]
    assert region_depths(prefix_lengths, leaf_size=2).tolist() == [4, 4, 6, 6, 6, 5, 4]


def test_returns_one_result_per_dirty_row(frame, rough, rough_rows):
    long_text = rough_rows[8][1]
    doc_21_text = rough_rows[-3][1]
    null_id_text = rough_rows[-2][1]
    extra_rows = [
        (30, apply_random_edits(Random(3), long_text, 500)),
        (10, doc_21_text),
        (31, null_id_text),
    ]
    df = rough.unionByName(
        frame("doc_id long, text string", extra_rows), allowMissingColumns=True
    )
    actual = (
        find_duplicate_groups(df).select("doc_id", "component_id", "kept").collect()
    )
    assert Counter(map(tuple, actual)) == {
        **{(doc_id, doc_id, True): 1 for doc_id in (*range(9), 10, 31)},
        (30, 8, False): 1,
        (20, 20, True): 2,
        (21, 10, False): 2,
        (None, None, True): 2,
    }


def test_deduplication_keeps_all_columns_and_one_row_per_id(rough):
    deduplicated_df = drop_near_duplicates(rough.union(rough))
    assert deduplicated_df.columns == rough.columns
    id_counts = Counter(row.doc_id for row in deduplicated_df.collect())
    assert id_counts == Counter([*range(9), 20, 21, None, None])


def test_deduplication_does_not_shuffle_rows_with_unique_ids(documents):
    rng = Random(5)
    texts = [prose(rng, 60) for _ in range(20)]
    df = documents([*texts, *texts[:5]])
    deduplicated_df = drop_near_duplicates(
        store(df.union(df.where("doc_id IN (3, 22)")), "documents")
    )
    unique_ids_plan = plan_of(deduplicated_df).partition("Scan parquet")[0]
    assert "LeftAnti" in unique_ids_plan and "Exchange" not in unique_ids_plan
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(20))


def test_empty_input_returns_no_groups(documents):
    assert find_duplicate_groups(documents([])).collect() == []
