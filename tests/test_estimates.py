"""Tests for approximation and forecast jobs against exact results and held-out sales."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from panelcast.operators.market_views import estimate_pack_reach
from panelcast.plans.backtests.jobs import forecast_silent_province
from panelcast.plans.imputation.jobs import (
    approximate_growth_quantiles,
    approximate_nearest_donors,
)
from panelcast.plans.markets.jobs import approximate_pack_reach
from panelcast.plans.statements import SqlStatementRegistry
from panelcast.sources.tables import OutputTables
from tests.comparing import assert_same_rows, run_sql
from tests.rough_tables import write_table
from tests.rows import rows_to_dict, make_fact_row

STATEMENTS = SqlStatementRegistry()


def test_approximate_donors_are_close_to_exact_knn_in_other_provinces(spark, data_dir):
    facilities = (
        run_sql(STATEMENTS["facility_month_matrix"], data_dir).drop_null().to_pydict()
    )
    vectors = np.array(facilities["profile"])
    provinces = np.array(facilities["province"])
    vectors /= vectors.std(axis=0, ddof=1)
    distances = np.linalg.norm(vectors[:, None] - vectors, axis=2)
    distances[provinces[:, None] == provinces] = np.inf
    index_of = facilities["facility"].index
    sorted_distances = np.sort(distances)

    actual = approximate_nearest_donors(spark, data_dir).collect()
    assert (
        len({(row.facility, row.donor) for row in actual})
        == len(actual)
        == 3 * len(vectors)
    )
    for row in actual:
        assert row.distance == pytest.approx(
            distances[index_of(row.facility), index_of(row.donor)]
        )
    is_close = [
        row.distance
        <= 1.1 * sorted_distances[index_of(row.facility), row.knn_level - 1]
        for row in actual
    ]
    assert np.mean(is_close) >= 0.9


def test_approximate_quantiles_have_rank_error_within_half_a_percent(spark, data_dir):
    statement = f"""
        SELECT sale_year, coalesce(market, 'ALL') AS market, list(least(next_amount / amount, 3))
        FROM ({STATEMENTS["year_pairs"]}) pairs
        WHERE next_amount IS NOT NULL
        GROUP BY sale_year, ROLLUP (pairs.market)
    """
    exact = zip(*run_sql(statement, data_dir).to_pydict().values())
    estimates_df = approximate_growth_quantiles(spark, data_dir)
    actual = rows_to_dict(estimates_df, "sale_year market", "n_values q25 q75 q90")
    for year, market, values in exact:
        n, *quantiles = actual.pop((year, market))
        assert n == len(values)
        values.sort()
        for p, estimate in zip((0.25, 0.75, 0.9), quantiles):
            low = max(math.floor((p - 0.005) * n), 1)
            high = min(math.ceil((p + 0.005) * n) + 1, n)
            assert values[low - 1] <= estimate <= values[high - 1]
    assert not actual


def test_pack_reach_is_exact_at_low_cardinality(spark, data_dir):
    statement = """
        SELECT packid, period_label, count(*) AS n_rows, count(DISTINCT facility) AS n_facilities
        FROM (SELECT *, unnest([sale_quarter, sale_year, 'ALL']) AS period_label FROM panel_facts)
        WHERE packid IS NOT NULL
        GROUP BY ALL
    """
    assert_same_rows(
        approximate_pack_reach(spark, data_dir), run_sql(statement, data_dir)
    )


def test_pack_reach_is_accurate_and_deterministic_at_high_cardinality(frame):
    ids_by_month = {
        "201901": range(30_000),
        "201907": range(20_000, 26_000),
        "202001": range(50_000),
    }
    facts = [
        make_fact_row(f"F{n}", month, 1)
        for month, ids in ids_by_month.items()
        for n in ids
    ]
    panel = frame("panel_facts", facts)
    actual = rows_to_dict(
        estimate_pack_reach(panel.coalesce(1)), "period_label", "n_facilities"
    )
    exact = {"2019Q1": 30_000, "2019Q3": 6_000, "2019": 30_000, "2020Q1": 50_000}
    assert actual == pytest.approx(exact | {"2020": 50_000, "ALL": 50_000}, rel=0.05)
    assert (
        rows_to_dict(
            estimate_pack_reach(panel.repartition(7)), "period_label", "n_facilities"
        )
        == actual
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, tmp_path):
    monthly_sales = run_sql(STATEMENTS["monthly_sales"], data_dir).to_pylist()
    sales = {
        (row["facility"], row["sale_month"]): row["amount"] for row in monthly_sales
    }
    forecasts = forecast_silent_province(spark, data_dir, tmp_path).collect()

    forecast_error = baseline_error = 0.0
    for row in forecasts:
        assert 0 <= row.predicted_amount < math.inf
        last_year_amount = sales[row.facility, str(int(row.sale_month) - 100)]
        assert row.last_year_amount == pytest.approx(last_year_amount)
        if (actual := sales.get((row.facility, row.sale_month))) is not None:
            forecast_error += abs(row.predicted_amount - actual)
            baseline_error += abs(last_year_amount - actual)
    assert 0 < forecast_error < baseline_error
    reported = OutputTables(spark, tmp_path)["forecast_errors"].read().first()
    assert (reported.forecast_error, reported.last_year_error) == pytest.approx(
        (forecast_error, baseline_error)
    )


def test_held_out_rows_do_not_leak_into_forecast(spark, rough_dir, tmp_path):
    panel = pq.read_table(f"{rough_dir}/panel_facts.parquet").to_pylist()
    training_rows = [
        row for row in panel if row["province"] != "樾原" or row["sale_year"] < "2020"
    ]
    write_table(tmp_path, "panel_facts", training_rows)
    assert_same_rows(
        forecast_silent_province(spark, tmp_path),
        forecast_silent_province(spark, rough_dir),
    )
