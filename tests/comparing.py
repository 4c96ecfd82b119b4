"""Helpers for comparing Spark results with DuckDB queries over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from panelcast.sources.schemas import SCHEMAS


def get_regular_data_dir() -> str | None:
    """Return the regular test data folder, or None if TEST_DATA_DIR is not set."""
    return (
        f"{os.environ['TEST_DATA_DIR']}/sf0.01"
        if "TEST_DATA_DIR" in os.environ
        else None
    )


def run_sql(query: str, data_dir: object) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point sum error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in expected.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_list(expected_col.type):
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        assert actual_col.type == expected_col.type, f"{name} has another type"
        if pa.types.is_floating(expected_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-6, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name} differs: {actual_col.diff(expected_col)[:300]}"


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_keys, float_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            float_keys[name] = pc.round(column, 3)
        elif not pa.types.is_nested(column.type):
            exact_keys[name] = column
    sort_keys = pa.table({**exact_keys, **float_keys})
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
