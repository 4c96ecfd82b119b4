"""Jobs that backtest the estimators against actual sales."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.periods import Months
from panelcast.operators import backtests, donors, forecast, projection, universe
from panelcast.sources.inputs import InputTables
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study

log = logging.getLogger(__name__)


def projection_backtest(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Backtest size-based projection by leave-one-out over each district's sampled facilities."""
    inputs = InputTables(spark, data_dir)
    sample = inputs["panel_facts"].where(study.reporting.hold())
    facilities = universe.build_universe(inputs["facility_universe"], sample)
    return backtests.compute_leave_one_out_errors(
        sample, facilities, Months.of_year(study.backtest_year)
    )


def projection_sampling_error(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate the standard error of projections by province and market to flag small samples."""
    inputs = InputTables(spark, data_dir)
    sample = inputs["panel_facts"].where(study.reporting.hold())
    universe_df = universe.build_universe(inputs["facility_universe"], sample)
    facilities = materialize(universe_df, "universe")
    matches = projection.match_sampled_districts(
        universe.compute_district_sizes(facilities)
    )
    return backtests.compute_sampling_errors(
        sample, facilities, projection.build_pools(matches, study)
    )


def donor_count_backtest(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Backtest donor-growth imputation on an observed year for several donor counts."""
    panel = InputTables(spark, data_dir)["panel_facts"]
    return backtests.compute_errors_by_donor_count(
        panel, study.backtest_year, study=study
    )


def forecast_silent_province(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Hold out a province's current year and predict it from the provinces that reported.

    Writes and returns `forecast`. Also writes `forecast_errors`, which compares the forecast
    error with a baseline that repeats the previous year.
    """
    panel = InputTables(spark, data_dir)["panel_facts"]
    outputs = OutputTables(spark, out_dir)
    province = study.backtest_province
    holdout_months = Months(
        Months.of_year(study.backtest_year + 1).first, study.reporting.last
    )
    predictions = outputs["forecast"].write(
        forecast.forecast(panel, province, holdout_months, study)
    )

    actuals = donors.filter_to_provinces(panel, province).where(holdout_months.hold())
    errors = forecast.forecast_errors(predictions, actuals, study)
    log.info(
        "held-out errors: %s", outputs["forecast_errors"].write(errors).first().asDict()
    )
    return predictions
