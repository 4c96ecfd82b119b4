"""Tests for gap filling by matrix factorization, using held-out months and synthetic series."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from panelcast.operators import gap_filling
from panelcast.operators.factorization import MonthModel
from panelcast.plans.imputation.jobs import fill_reporting_gaps
from panelcast.plans.statements import SqlStatementRegistry
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables
from tests.comparing import assert_same_rows, run_sql


def test_recovers_synthetic_patterns_with_randomly_missing_values(frame):
    rng = np.random.default_rng(0)
    months = np.arange(36)
    patterns = np.stack([np.sin(months * np.pi / 6), np.sign(months - 20.5)])
    ground_truth = np.exp(
        8 + rng.normal(size=(400, 1)) + 0.4 * rng.normal(size=(400, 2)) @ patterns
    )
    missing_mask = rng.random(ground_truth.shape) < 0.3
    rows = [
        *enumerate(np.where(missing_mask, None, ground_truth).tolist()),
        (400, [None] * 36),
    ]
    series_df = frame("id int, sales array<double>", rows).repartition(3)
    estimates = MonthModel.fit(series_df, "sales", 36).estimates("sales")
    *predicted, all_null_prediction = (
        row[1] for row in sorted(series_df.select("id", estimates).collect())
    )
    assert np.median(np.abs(np.log(predicted / ground_truth))[missing_mask]) < 0.06
    assert np.log(all_null_prediction).mean() == pytest.approx(8, abs=0.2)


def test_estimates_outperform_facility_means_on_held_out_months(
    spark, regular_dir, tmp_path
):
    filled_df = fill_reporting_gaps(spark, regular_dir, tmp_path)
    expected = run_sql(SqlStatementRegistry()["reported_months"], regular_dir)
    assert_same_rows(filled_df.drop("filled_amount"), expected)

    filled_pdf = filled_df.toPandas()
    observed = filled_pdf[filled_pdf.status == "observed"]
    assert (observed.filled_amount == observed.actual_amount).all()
    assert np.isfinite(np.log(filled_pdf.filled_amount)).all()
    facility_means = observed.groupby("facility").actual_amount.mean().rename("usual")
    held_out = filled_pdf[filled_pdf.status == "held_out"].join(
        facility_means, "facility", "inner"
    )
    errors = OutputTables(spark, tmp_path)["filling_errors"].read().first()
    assert errors.n_months == len(held_out)
    for metric, estimate in {
        "model_error": held_out.filled_amount,
        "mean_error": held_out.usual,
    }.items():
        assert errors[metric] == pytest.approx(
            (estimate - held_out.actual_amount).abs().sum()
        )
    assert errors.model_error < min(errors.mean_error, errors.donor_error)


def test_held_out_amounts_do_not_leak_into_estimates(spark, rough_dir):
    def fill_gaps(panel):
        return gap_filling.filled_months(gap_filling.split_histories(panel))

    panel = InputTables(spark, rough_dir)["panel_facts"]
    filled_df = fill_gaps(panel)
    expected = run_sql(SqlStatementRegistry()["reported_months"], rough_dir)
    assert_same_rows(filled_df.drop("filled_amount"), expected)
    inflated_amount = expr("if(status = 'held_out', 1000, 1) * amount")
    perturbed_df = panel.join(filled_df, ["facility", "sale_month"]).withColumn(
        "amount", inflated_amount
    )
    assert_same_rows(
        fill_gaps(perturbed_df).drop("actual_amount"), filled_df.drop("actual_amount")
    )
    assert fill_gaps(panel.limit(0)).isEmpty()
