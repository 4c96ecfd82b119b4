"""Aggregates with map-side partial aggregation, so no single task gets all rows of a hot key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    lit,
    min_by,
    when,
    xxhash64,
)


def total(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0."""
    return coalesce(F.sum(value), lit(0.0))


def sum_columns_or_zero(*col_names: str) -> list[Column]:
    """Apply `total` to each column, keeping the column names."""
    return [total(col_name).alias(col_name) for col_name in col_names]


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum a column over rows matching `condition`; null if there are no non-null values."""
    return F.sum(when(condition, col(col_name)))


def sum_if_or_zero(condition: Column, col_name: str) -> Column:
    """Sum a column over rows matching `condition`; 0 if there are no non-null values."""
    return total(when(condition, col(col_name)))


def first_non_null_values(*col_names: str, order: Column | None = None) -> list[Column]:
    """Return each column's first non-null value by `order` (default: the sheet's `row_no`)."""
    sort_key = col("row_no") if order is None else order
    return [
        min_by(col_name, when(col(col_name).isNotNull(), sort_key)).alias(col_name)
        for col_name in col_names
    ]


def first_row(*col_names: str) -> list[Column]:
    """Return the values from the row with the lowest `row_no`, including nulls."""
    return [min_by(col_name, "row_no").alias(col_name) for col_name in col_names]


def row_set_digest(*cols: Column | str) -> list[Column]:
    """Return `n_rows` and `digest`, an order-independent fingerprint of a set of distinct rows."""
    return [count("*").alias("n_rows"), bit_xor(xxhash64(*cols)).alias("digest")]
