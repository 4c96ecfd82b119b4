"""Arithmetic on measures. Undefined results are null, never NaN or infinite."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    floor,
    getbit,
    lit,
    log1p,
    md5,
    rint,
    sequence,
    signum,
    substring,
    when,
)

# Floating-point sums vary in their last bits between runs; digits beyond this precision are noise.
STABLE_ROUNDING_DECIMALS = 6


def all_positive(*col_names: str) -> Column:
    """Check that all columns are greater than 0. As a filter, this also drops nulls."""
    return reduce(operator.and_, (col(col_name) > 0 for col_name in col_names))


def round_to_decimals(value: Column, decimals: int) -> Column:
    """Round in floating point, since Spark's `round` allocates a BigDecimal for every value."""
    return rint(value * 10.0**decimals) / 10.0**decimals + 0.0


def half_even(value: Column, decimals: int = 0) -> Column:
    """Apply banker's rounding for reports.

    Floating-point summation error is removed first, so 2.5000000001 and 2.4999999999 are both
    treated as ties. Adding 0.0 normalizes negative zero.
    """
    scaled = rint(value * 10.0**STABLE_ROUNDING_DECIMALS)
    return (
        rint(scaled / 10.0 ** (STABLE_ROUNDING_DECIMALS - decimals)) / 10.0**decimals
        + 0.0
    )


def clip_upper(value: Column, upper_bound: float) -> Column:
    """Cap values at `upper_bound`. Unlike `least`, this preserves nulls."""
    return when(value > upper_bound, upper_bound).otherwise(value)


def set_bit_positions(mask: Column) -> Column:
    """Return the positions of the set bits in a long, least significant first."""
    return F.filter(
        sequence(lit(0), lit(63)), lambda position: getbit(mask, position) == 1
    )


def deterministic_jitter(width: float, seed: int, *key: str) -> Column:
    """Return a uniform value in [-width, width) that depends only on the seed and the row's key.

    Unlike `rand`, the result is stable across task retries, repartitioning and reruns.
    """
    key_parts = [coalesce(concat(lit("="), col(col_name)), lit("")) for col_name in key]
    digest = md5(concat_ws("|", lit(str(seed)), *key_parts))
    uniform = conv(substring(digest, 1, 12), 16, 10).cast("bigint") / float(16**12)
    return (uniform * 2 - 1) * width


def magnitude_bucket(value: Column) -> Column:
    """Assign an order-preserving log-scale bucket, about 0.4% wide, without needing the range.

    The full range of doubles maps to a few hundred thousand buckets, so a table with one row
    per bucket has a bounded size regardless of the data.
    """
    return floor(signum(value) * log1p(F.abs(value) * 1e12) * 256)
