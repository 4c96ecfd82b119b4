"""Tests for jackknife standard errors of national estimates against a full projection per fold."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, md5

from panelcast import Study
from panelcast.operators import influence, projection
from panelcast.operators.numbering import numbered
from panelcast.plans.projection.jobs import (
    national_projection_error,
    trace_projection_sources,
)
from panelcast.plans.statements import SqlStatementRegistry
from panelcast.session import session_settings
from tests.comparing import assert_same_rows, run_sql
from tests.rough_tables import write_tables
from tests.rows import (
    approx_values,
    rows_to_dict,
    make_fact_row,
    plan_of,
    make_universe_row,
)

KEY = ["sale_quarter", "market", "packid"]


def project_without_fold(fold, data_dir):
    statements = SqlStatementRegistry()
    statement = f"""
        WITH left_out AS (
            FROM ({statements["sampled_facilities"]})
            QUALIFY (row_number() OVER (ORDER BY facility) - 1) % 20 = {fold}
        ) FROM ({statements["replicate_figures"]})
    """
    *key_columns, amounts = run_sql(statement, data_dir).to_pydict().values()
    return dict(zip(zip(*key_columns), amounts))


def test_standard_errors_match_twenty_separate_projections(spark, data_dir):
    full_sample, *replicates = (
        project_without_fold(fold, data_dir) for fold in range(-1, 20)
    )
    amounts = np.array(list(full_sample.values()))
    replicate_amounts = np.array(
        [[replicate.get(key, 0.0) for key in full_sample] for replicate in replicates]
    )
    expected = {
        **dict(zip(KEY, zip(*full_sample))),
        "amount": amounts,
        "replicate_mean": replicate_amounts.mean(axis=0),
        "standard_error": np.sqrt(
            19 / 20 * ((replicate_amounts - amounts) ** 2).sum(axis=0)
        ),
    }
    assert_same_rows(national_projection_error(spark, data_dir), pa.table(expected))


@pytest.fixture
def country(tmp_path):
    """Write a district with two of four facilities sampled and an unsampled city of equal size."""
    universe = [
        *(make_universe_row(name, 10) for name in "ABCD"),
        make_universe_row("far", 40, "Q", "K"),
    ]
    panel = [make_fact_row("A", "201901", 10), make_fact_row("B", "201901", 30)]
    return write_tables(tmp_path, panel_facts=panel, facility_universe=universe)


def test_leave_one_out_with_two_facilities(spark, country):
    errors_df = national_projection_error(spark, country, Study(jackknife_folds=2))
    # Projecting from A alone gives 80; from B alone, 240.
    assert rows_to_dict(
        errors_df, "packid", "amount replicate_mean standard_error"
    ) == approx_values(dict.fromkeys(["1000002", None], (160, 160, 80)))


def test_traces_sale_contribution_through_pool_to_uncovered_city(spark, country):
    contributions_df = trace_projection_sources(spark, country)
    assert rows_to_dict(
        contributions_df, "facility", "pool_amount uncovered_amount national_share"
    ) == {
        "A": (10, 20, 0.25),
        "B": (30, 60, 0.75),
    }


def test_rows_are_numbered_in_order_across_partitions(spark):
    df = spark.range(1_000).select(md5(col("id").cast("string")).alias("code"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_numbers = rows_to_dict(numbered(df, "code"), "code", "number")
    assert [row_numbers[code] for code in sorted(row_numbers)] == list(range(1_000))
    assert numbered(df.limit(0), "code").isEmpty()


def test_packs_are_not_duplicated_per_replicate_or_auto_broadcast(frame, monkeypatch):
    captured = {}
    original_count_packs = projection.count_packs

    def spy_count_packs(sold_packs, factors):
        counts_df = original_count_packs(sold_packs, factors)
        captured.update(rows=sold_packs.count(), plan=plan_of(counts_df))
        captured["packs"] = rows_to_dict(
            counts_df.where("replicate < 4"), "district replicate", "n_packs"
        )
        return counts_df

    monkeypatch.setattr(projection, "count_packs", spy_count_packs)
    sales = [("A", "1"), ("A", "2"), ("B", "2"), ("unlisted", "3"), ("unlisted", "4")]
    panel = frame(
        "panel_facts",
        [make_fact_row(facility, "201901", 1, packid=pack) for facility, pack in sales],
    )
    universe_rows = [
        make_universe_row("A", 1),
        make_universe_row("B", 2),
        make_universe_row("X", 3),
        make_universe_row("Y", 4, district="E"),
    ]
    universe_df = frame(
        "facility_universe",
        [{"row_no": n, **row} for n, row in enumerate(universe_rows)],
    )
    influence.compute_jackknife_errors(panel, universe_df, frame("city_list", []))
    assert captured["rows"] == 4 and "Broadcast" not in captured["plan"]
    expected = {"D": [4, 3, 4, 2], "E": [2, 1, 2, 2]}
    assert captured["packs"] == {
        (d, r): n for d, counts in expected.items() for r, n in enumerate(counts)
    }
