"""A keyed Feistel permutation of mixed-radix numbers, implemented as a native column expression.

A value is an array of symbols, each less than its own radix. Rounds alternate between the halves
of the array, shifting each symbol in one half by a keyed hash of the other half. Every round is
invertible, so distinct values never collide, and the permutation can be reversed with the key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    conv,
    floor,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    substring,
    transform,
    when,
)

ROUNDS = 10


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once however often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(
    symbols: Column, radices: Column, key: Column, *, inverse: bool = False
) -> Column:
    """Apply the permutation to arrays of longs whose i-th symbol is in `range(radices[i])`."""
    midpoint = floor(size(radices) / 2)

    def apply_round(state: Column, round_index: Column) -> Column:
        updates_left_half = round_index % 2 == 0

        def is_in_active_half(index: Column) -> Column:
            return (index < midpoint) == updates_left_half

        def shift_active_half(seed: Column) -> Column:
            def shift_symbol(symbol: Column, index: Column) -> Column:
                digest = sha2(concat(seed, index.cast("string")), 256)
                shift = conv(substring(digest, 1, 14), 16, 10).cast("long")
                shifted = pmod(
                    symbol - shift if inverse else symbol + shift, radices[index]
                )
                return when(is_in_active_half(index), shifted).otherwise(symbol)

            return transform(state, shift_symbol)

        inactive_half = F.filter(
            state, lambda _, index: ~is_in_active_half(index)
        ).cast("array<string>")
        tweak = round_index.cast("string"), radices.cast("array<string>")
        return let(
            sha2(concat_ws(",", key, *tweak, inactive_half), 256), shift_active_half
        )

    round_bounds = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    return aggregate(
        sequence(*map(lit, round_bounds)), symbols.cast("array<long>"), apply_round
    )
