from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from panelcast.llm.inputs import read_table
from panelcast.llm.jobs import packed_pieces
from panelcast.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from panelcast.llm.packing_plan import (
    best_fit_decreasing,
    find_best_patterns,
    plan_packing,
)


def histogram(lengths, capacity: int) -> np.ndarray:
    return np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)


def assert_places_every_piece(plan, demand) -> None:
    placed = np.zeros_like(demand)
    for pattern, copies in plan.items():
        assert copies > 0 and 0 < sum(
            length * count for length, count in pattern
        ) < len(demand)
        for length, count in pattern:
            placed[length] += count * copies
    assert placed.tolist() == demand.tolist()


def validate_sequence_lengths(rows, capacity: int) -> Counter:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their lengths."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity and set(sequence_lengths) == set(
        range(len(sequence_lengths))
    )
    return sequence_lengths


def test_pricing_finds_highest_value_pattern_per_length():
    prices = np.zeros(13)
    prices[[2, 3, 5, 7]] = [0.1, 0.26, 0.4, 0.62]
    feasible = [n for n in product(range(7), repeat=4) if np.dot(n, [2, 3, 5, 7]) <= 12]
    expected = set()
    for i in range(4):
        best = max(
            (n for n in feasible if n[i]), key=lambda n: np.dot(n, prices[prices > 0])
        )
        expected.add(
            tuple((length, n) for length, n in zip([7, 5, 3, 2], best[::-1]) if n)
        )
    assert find_best_patterns(prices) == expected


def brute_force_min_sequences(lengths, capacity: int, loads: tuple = ()) -> int:
    if not lengths:
        return len(loads)
    next_states = {tuple(sorted((*loads, lengths[0])))}
    for i, load in enumerate(loads):
        if load + lengths[0] <= capacity:
            next_states.add(
                tuple(sorted((*loads[:i], load + lengths[0], *loads[i + 1 :])))
            )
    return min(
        brute_force_min_sequences(lengths[1:], capacity, state) for state in next_states
    )


@pytest.mark.parametrize("seed", range(5))
def test_small_plans_match_brute_force_optimum(seed):
    lengths = np.random.default_rng(seed).integers(3, 13, 10).tolist()
    assert plan_packing(histogram(lengths, 20)).total() == brute_force_min_sequences(
        lengths, 20
    )


def test_linear_program_solves_best_fit_worst_case():
    demand = histogram([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100) * 10**9
    assert best_fit_decreasing(demand, Counter()).total() == 11 * 10**9
    plan = plan_packing(demand)
    assert_places_every_piece(plan, demand)
    assert plan.total() == pytest.approx(9 * 10**9, rel=1e-3)


@pytest.mark.parametrize(
    "low, high, count", [(200, 500, 50_000), (1, 800, 3_000), (1, 4, 5_000)]
)
def test_plans_are_close_to_volume_lower_bound(low, high, count):
    lengths = np.random.default_rng(0).integers(low, high, count)
    plan = plan_packing(histogram(lengths, 1024))
    assert_places_every_piece(plan, histogram(lengths, 1024))
    assert plan.total() <= math.ceil(1.005 * lengths.sum() / 1024)


@pytest.mark.parametrize(
    "lengths, needed", [([], 0), ([1], 1), ([8] * 5, 5), ([5] * 3 + [3], 3)]
)
def test_plans_for_tiny_histograms(lengths, needed):
    plan = plan_packing(histogram(lengths, 8))
    assert_places_every_piece(plan, histogram(lengths, 8))
    assert plan.total() == needed


def test_splits_only_long_documents_with_remainder_first(documents, tokenizer):
    pieces_df = split_into_pieces(
        documents([None, "a b c", "a b c d", "a b c d e f g"]), tokenizer, 4
    )
    assert [tuple(row)[:4] for row in pieces_df.collect()] == [
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]


def expected_pieces(texts, plain_encoding, capacity: int):
    for doc_id, text in texts:
        token_ids = np.array([*plain_encoding(text).ids, 2], "<u4")
        ends = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def test_dirty_rows_round_trip_through_sequences(
    rough, rough_rows, tokenizer, plain_encoding
):
    packed_df = pack_pieces(split_into_pieces(rough, tokenizer, 64), 64)
    rows = packed_df.collect()
    sequences = assemble_sequences(packed_df).collect()
    assert {
        row.sequence_id: row.n_tokens for row in sequences
    } == validate_sequence_lengths(rows, 64)
    token_bytes = {row.sequence_id: bytes(row.ids) for row in sequences}
    actual = [
        (*row[:4], token_bytes[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in rows
    ]
    assert Counter(actual) == Counter(expected_pieces(rough_rows, plain_encoding, 64))


def test_job_packs_all_pieces_with_little_padding(spark, regular_dir, plain_encoding):
    rows = packed_pieces(spark, regular_dir).collect()
    texts = (
        read_table(spark, regular_dir, "documents").select("doc_id", "text").collect()
    )
    pieces = expected_pieces(texts, plain_encoding, 1024)
    expected = sorted((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert sorted(row[:5] for row in rows) == expected
    sequence_lengths = validate_sequence_lengths(rows, 1024)
    assert len(sequence_lengths) <= 1.005 * sequence_lengths.total() / 1024


def test_packing_preserves_extra_columns_and_is_independent_of_partitioning(frame):
    schema = "length int, rank long, lane string, offset string"
    pieces_df = frame(schema, [(1 + n % 7, n, None, "old") for n in range(200)])
    rows, repartitioned_rows = (
        sorted(pack_pieces(pieces_df.repartition(n), 8).collect()) for n in (1, 7)
    )
    assert rows == repartitioned_rows and rows[0].__fields__ == [
        "length",
        "rank",
        "lane",
        "sequence_id",
        "offset",
    ]
    assert sorted(row.rank for row in rows) == list(
        range(200)
    ) and validate_sequence_lengths(rows, 8)


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(
    frame, documents, tokenizer
):
    assert pack_pieces(split_into_pieces(documents([]), tokenizer)).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(frame("length int", [(0,), (4,), (9,), (None,)]), 8)
