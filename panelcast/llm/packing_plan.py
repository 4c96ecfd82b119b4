"""Plan the bin packing of pieces into sequences, using only the histogram of piece lengths.

A *pattern* is a multiset of lengths that fits into one sequence. The configuration linear program
(Gilmore and Gomory, 1961) chooses how often to use each pattern so that all pieces are covered by
the fewest sequences. Its size depends on the capacity, not on the number of pieces.

The LP is solved with multiplicative weights. Each length has a dual price, which increases while
the length is under-covered and decreases while it is over-covered. A pattern's usage increases
while its lengths are under-covered or their total price exceeds the cost of one sequence. Column
generation adds new patterns by solving a knapsack problem over the prices. The fractional solution
is then rounded, and best-fit decreasing packs the remaining pieces.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import compress

import numpy as np

from panelcast.llm.arrays import lengths_to_offsets, segment_ids

Pattern = tuple[tuple[int, int], ...]
"""(length, piece count) pairs, sorted by descending length."""

PRICING_PASSES = 36
REFINEMENT_PASSES = 4
STEPS_PER_PASS = 100
# Prices must update much more slowly than usage, or the two would oscillate.
_PRIMAL_STEP_SIZE = 10.0
_DUAL_STEP_SIZE = 0.001
# A pattern's initial and minimum usage, as fractions of the maximum that the histogram allows.
_INITIAL_USAGE = 0.01
_MIN_USAGE = 1e-4
_ROUND_UP_THRESHOLDS = (1.0, 0.75, 0.5, 0.25, 0.05)


def plan_packing(demand: np.ndarray) -> Counter[Pattern]:
    """Return the number of sequences per pattern, such that every piece is packed exactly once.

    `demand[n]` is the number of pieces of length n, and the last index is the capacity. The plan
    has at most `(PRICING_PASSES + 6) * capacity` patterns.
    """
    patterns, usage = solve_relaxation(demand)
    plans = [
        best_fit_decreasing(demand, _round_solution(demand, patterns, usage, threshold))
        for threshold in _ROUND_UP_THRESHOLDS
    ]
    return min(plans, key=Counter.total)


def solve_relaxation(demand: np.ndarray) -> tuple[list[Pattern], np.ndarray]:
    """Approximately solve the LP relaxation, returning patterns and their fractional usage."""
    # The initial best-fit patterns are never pruned, so the LP always stays feasible.
    initial_plan = best_fit_decreasing(demand, Counter())
    patterns = list(initial_plan)
    usage = np.array(list(initial_plan.values()), float)
    capacity = len(demand) - 1
    prices = np.where(demand > 0, np.arange(capacity + 1) / capacity, 0.0)
    rng = np.random.default_rng(0)
    for pass_index in range(PRICING_PASSES + REFINEMENT_PASSES if patterns else 0):
        if pass_index < PRICING_PASSES:
            # Jitter the prices so the many ties between patterns break differently on each pass.
            candidates = find_best_patterns(
                prices * rng.uniform(1, 1.0005, len(prices))
            )
            patterns += sorted(candidates.difference(patterns))
        pattern_ids, lengths, counts = _constraint_matrix_entries(patterns)
        max_usage = np.minimum.reduceat(
            demand[lengths] / counts, lengths_to_offsets(np.bincount(pattern_ids))[:-1]
        )
        usage = np.concatenate([usage, _INITIAL_USAGE * max_usage[len(usage) :]])

        for _ in range(STEPS_PER_PASS):
            coverage = np.bincount(lengths, counts * usage[pattern_ids], len(demand))
            shortfall = np.log(np.maximum(demand, 1) / np.maximum(coverage, 1e-9))
            prices *= np.exp(_DUAL_STEP_SIZE * shortfall.clip(-1, 1))
            profit = np.bincount(pattern_ids, counts * prices[lengths]) - 1
            pattern_shortfall = (
                np.bincount(pattern_ids, counts * lengths * shortfall[lengths])
                / capacity
            )
            usage *= np.exp(
                np.clip(_PRIMAL_STEP_SIZE * profit, -0.5, 0.5) + pattern_shortfall
            )
            usage = np.maximum(usage, _MIN_USAGE * max_usage)

        keep_mask = (usage > _MIN_USAGE * max_usage) | (
            np.arange(len(usage)) < len(initial_plan)
        )
        patterns = list(compress(patterns, keep_mask))
        usage = usage[keep_mask]
    return patterns, usage


def find_best_patterns(prices: np.ndarray) -> set[Pattern]:
    """For each length with a non-zero price, find the highest-value pattern that contains it.

    All lengths share one unbounded knapsack table, which covers every remaining capacity.
    """
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    best_length = [0] * (capacity + 1)
    for space in range(1, capacity + 1):
        # Choosing a zero-price length represents leaving that much space empty.
        candidate_values = prices[1 : space + 1] + best_value[space - 1 :: -1]
        best_length[space] = int(candidate_values.argmax()) + 1
        best_value[space] = candidate_values[best_length[space] - 1]

    patterns = set()
    for length in np.flatnonzero(prices).tolist():
        piece_counts = Counter([length])
        space = capacity - length
        while best_value[space] > 0:
            piece_counts[best_length[space]] += bool(prices[best_length[space]])
            space -= best_length[space]
        patterns.add(_to_pattern(piece_counts))
    return patterns


def best_fit_decreasing(
    demand: np.ndarray, partial_plan: Counter[Pattern]
) -> Counter[Pattern]:
    """Complete a plan by packing each remaining piece, longest first, into the tightest fit.

    Sequences with the same pattern are filled in bulk, so runtime is independent of piece counts.
    """
    capacity = len(demand) - 1
    remaining = demand.tolist()
    patterns_by_space: dict[int, Counter[Pattern]] = defaultdict(Counter)
    has_space = np.zeros(capacity + 1, bool)

    def update_count(pattern: Pattern, delta: int) -> None:
        space = capacity - sum(length * count for length, count in pattern)
        patterns_by_space[space][pattern] += delta
        if not patterns_by_space[space][pattern]:
            del patterns_by_space[space][pattern]
        has_space[space] = bool(patterns_by_space[space])

    for pattern, n_sequences in partial_plan.items():
        update_count(pattern, n_sequences)
        for length, count in pattern:
            remaining[length] -= count * n_sequences
    update_count((), sum(remaining) + 1)

    for length in range(capacity, 0, -1):
        while remaining[length]:
            space = length + int(has_space[length:].argmax())
            pattern, available = next(iter(patterns_by_space[space].items()))
            per_sequence = min(space // length, remaining[length])
            n_sequences = min(available, remaining[length] // per_sequence)
            update_count(pattern, -n_sequences)
            update_count(
                _to_pattern(Counter(dict(pattern)) + Counter({length: per_sequence})),
                n_sequences,
            )
            remaining[length] -= per_sequence * n_sequences
    del patterns_by_space[capacity]
    return Counter(
        {
            pattern: n
            for patterns in patterns_by_space.values()
            for pattern, n in patterns.items()
        }
    )


def _round_solution(
    demand: np.ndarray, patterns: Sequence[Pattern], usage: np.ndarray, threshold: float
) -> Counter[Pattern]:
    """Round usage to integers without exceeding demand: down first, then up by largest fraction."""
    remaining, plan = demand.tolist(), Counter()
    fractions, integer_parts = np.modf(usage)
    floors = [
        (index, int(integer_parts[index]))
        for index in np.argsort(-usage, kind="stable")
    ]
    by_fraction = np.argsort(-fractions, kind="stable")
    increments = [(index, 1) for index in by_fraction if fractions[index] >= threshold]
    for index, requested in floors + increments:
        pattern = patterns[index]
        if n_sequences := min(
            requested, *(remaining[length] // count for length, count in pattern)
        ):
            plan[pattern] += n_sequences
            for length, count in pattern:
                remaining[length] -= count * n_sequences
    return plan


def _to_pattern(piece_counts: Counter[int]) -> Pattern:
    return tuple(sorted((+piece_counts).items(), reverse=True))


def _constraint_matrix_entries(
    patterns: Sequence[Pattern],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the LP constraint matrix in COO format: pattern index, length and piece count."""
    lengths, counts = np.array([entry for pattern in patterns for entry in pattern]).T
    return (
        segment_ids(np.array([len(pattern) for pattern in patterns])),
        lengths,
        counts,
    )
