"""Tests for weight calibration, using a dense Newton's method reference and synthetic data."""

import numpy as np
import pytest

from panelcast.operators.calibration import MARGINS, build_margin_report, rake_weights
from panelcast.plans.projection.jobs import calibrate_projection
from panelcast.plans.statements import SqlStatementRegistry
from panelcast.sources.tables import OutputTables
from tests.comparing import run_sql
from tests.rough_tables import write_tables
from tests.rows import approx_values, rows_to_dict, make_fact_row, make_universe_row

CITIES = [{"city": f"T{tier}", "city_tier": float(tier)} for tier in (1, 2, 3)]


def solve_reference_weights(facilities):
    """Solve for the log calibration factors, with one equation per province and per tier."""
    tiers = facilities.tier.copy()
    for _, rows in facilities.groupby("province"):
        sample_counts = rows.groupby("tier").flag_sample.sum()
        eligible_tiers = sample_counts.index[sample_counts >= sample_counts.max() / 10]
        tiers[rows.index] = [
            min(eligible_tiers, key=lambda t: abs(t - tier)) for tier in rows.tier
        ]
    margins = facilities.province.to_numpy(), tiers.to_numpy()
    design = np.hstack(
        [values[:, None] == np.unique(values) for values in margins]
    ).astype(float)
    est = facilities.est.to_numpy()
    weights = (facilities.expansion * facilities.flag_sample).values
    for _ in range(60):
        jacobian = design.T @ (design * (weights * est)[:, None])
        step = np.linalg.lstsq(jacobian, design.T @ (est - weights * est), rcond=1e-12)[
            0
        ]
        weights = weights * np.exp(design @ step / 2)
    sampled = facilities.assign(tier=tiers, weight=weights)[facilities.flag_sample == 1]
    return {
        row.facility: (row.tier, row.expansion, row.weight)
        for row in sampled.itertuples()
    }


def test_weights_match_dense_reference_solution(spark, data_dir, tmp_path):
    statements = SqlStatementRegistry()
    outputs = OutputTables(spark, tmp_path)
    members_sql = f"""
        SELECT facility, province, coalesce(first_tier, 1) AS tier, est, flag_sample, expansion
        FROM ({statements["pool_members"]})
        JOIN ({statements["pool_coverage"]}) USING (province, sample_city, sample_district)
        LEFT JOIN ({statements["first_city_tiers"]}) USING (city)
    """
    expected = solve_reference_weights(run_sql(members_sql, data_dir).to_pandas())
    weights_df = calibrate_projection(spark, data_dir, outputs.folder)
    assert rows_to_dict(
        weights_df, "facility", "tier base_weight weight"
    ) == approx_values(expected)
    assert all(row.met for row in outputs["calibration_targets"].read().collect())
    total_sales = outputs["calibrated_sales"].read().groupBy().sum("amount").first()[0]
    assert total_sales == pytest.approx(
        weights_df.groupBy().sum("calibrated_amount").first()[0]
    )


def test_sparse_tier_merges_into_lower_numbered_neighbour_on_tie(spark, tmp_path):
    sample_counts = {"T1": 11, "T2": 1, "T3": 2}
    sampled = {
        f"{city}-{n}": city
        for city, count in sample_counts.items()
        for n in range(count)
    }
    universe = [make_universe_row(name, 1, city=city) for name, city in sampled.items()]
    universe += [
        make_universe_row("unsampled", 12, city="T2"),
        make_universe_row("abroad", 5, province="Q", city="T3"),
    ]
    panel = [
        make_fact_row(name, "201901", 3, city=city) for name, city in sampled.items()
    ]
    panel[0]["packid"] = None
    input_dir = write_tables(
        tmp_path, panel_facts=panel, facility_universe=universe, city_list=CITIES
    )
    outputs = OutputTables(spark, tmp_path / "out")
    weights_df = calibrate_projection(spark, input_dir, outputs.folder).where(
        "facility LIKE '%-0'"
    )
    assert rows_to_dict(
        weights_df, "facility", "tier weight calibrated_amount"
    ) == approx_values({"T1-0": (1, 1, 0), "T2-0": (1, 13, 39), "T3-0": (3, 1, 3)})
    assert rows_to_dict(
        outputs["uncalibrated_parts"].read(), "province", "reason tier est"
    ) == {
        "P": ("thin_tier", 1, 13),
        "Q": ("no_sample", None, 5),
    }


def test_reports_conflicting_and_unsampled_margins(frame):
    # P and tier 1 share their only sampled facility but have different targets; tier 3 has none.
    facilities = [
        ("P", 1, 1.0, 1.0),
        ("P", 2, 5.0, None),
        ("Q", 2, 1.0, 1.0),
        ("Q", 3, 2.0, None),
    ]
    df = frame("province string, tier int, est double, base_weight double", facilities)
    report_df = build_margin_report(rake_weights(df, MARGINS, "est"), MARGINS, "est")
    assert rows_to_dict(
        report_df.where("NOT met"), "label", "target reached"
    ) == approx_values({"P": (6, 1), "Q": (3, 6), "3": (2, 0)})
