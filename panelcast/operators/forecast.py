"""Forecast facility sales in a non-reporting province from the provinces that kept reporting.

A facility's monthly sales are noisy, so repeating the same month of last year is a poor forecast.
The model starts from the facility's `level`, its mean over the last year, and estimates two terms
from the other provinces by least squares on the log scale:

    log(sales / level) = month effect + slope * momentum

The month effect captures seasonality and shocks. Momentum, the log ratio of the last quarter's
mean to the level, captures the facility's own trend.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    regr_avgx,
    regr_avgy,
    regr_sxx,
    regr_sxy,
    size,
    try_divide,
)

from panelcast.functions.lookups import lookup
from panelcast.functions.periods import Months, add_years
from panelcast.operators import donors
from panelcast.study import STUDY, Study

_RECENT_MONTHS = 3
# Clip momentum to this magnitude so that one outlier quarter cannot dominate a forecast.
_MAX_MOMENTUM = 0.7


def _compute_mean_sales(months: Months) -> Column:
    reported = array_compact(donors.get_reported_sales(months))
    return try_divide(donors.array_sum(reported), size(reported))


def _with_features(histories: DataFrame, forecast_months: Months) -> DataFrame:
    last_year = Months.year_ending(forecast_months.shifted(-1).first)
    recent_months = Months(last_year.labels[-_RECENT_MONTHS], last_year.last)
    trend = coalesce(
        log(try_divide(_compute_mean_sales(recent_months), "level")), lit(0.0)
    )
    momentum = greatest(least(trend, lit(_MAX_MOMENTUM)), lit(-_MAX_MOMENTUM))
    return histories.withColumn("level", _compute_mean_sales(last_year)).withColumn(
        "momentum", momentum
    )


def _fit_forecast_model(
    training_df: DataFrame, forecast_months: Months
) -> tuple[dict[str, float], float]:
    """Fit the month effects and the shared slope from four regression aggregates per month."""
    outcome = log(try_divide("amount", "level"))
    momentum = col("momentum")
    month_stats = (
        training_df.select(
            "level", momentum, explode("sales").alias("sale_month", "amount")
        )
        .where(forecast_months.hold() & outcome.isNotNull())
        .groupBy("sale_month")
        .agg(
            regr_avgy(outcome, momentum).alias("outcome"),
            regr_avgx(outcome, momentum).alias("momentum"),
            regr_sxy(outcome, momentum).alias("sxy"),
            regr_sxx(outcome, momentum).alias("sxx"),
        )
        .collect()
    )
    # The 1 is a ridge penalty that keeps the slope near 0 when there are few training facilities.
    slope = sum(row.sxy for row in month_stats) / (
        1 + sum(row.sxx for row in month_stats)
    )
    return {
        row.sale_month: row.outcome - slope * row.momentum for row in month_stats
    }, slope


def forecast(
    panel: DataFrame, province: str, forecast_months: Months, study: Study = STUDY
) -> DataFrame:
    """Forecast up to a year of sales for facilities that reported the same months a year earlier.

    The province's own rows from the start of `forecast_months` onwards are ignored.
    """
    in_province = col("province").eqNullSafe(province)
    masked_panel = panel.where(
        ~(in_province & (col("sale_month") >= forecast_months.first))
    )
    base_months = forecast_months.shifted(-12)
    histories = donors.materialize_histories(
        masked_panel, Months(base_months.first, forecast_months.last), study
    )
    features = _with_features(histories, forecast_months)
    month_effects, slope = _fit_forecast_model(
        features.where(~in_province), forecast_months
    )

    month_effect = coalesce(lookup(month_effects, col("sale_month")), lit(0.0))
    predicted = greatest("level", lit(0.0)) * exp(
        month_effect + slope * col("momentum")
    )
    return (
        features.where(in_province)
        .select("*", explode("sales").alias("sale_month", "last_year_amount"))
        .where(base_months.hold())
        .withColumn("sale_month", add_years(col("sale_month"), 1))
        .select(
            "facility",
            "sale_month",
            "last_year_amount",
            predicted.alias("predicted_amount"),
        )
    )


def forecast_errors(
    predictions: DataFrame, actual_df: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Return one row with the total absolute errors of the forecast and a last-year baseline."""

    def sum_absolute_error(estimate_col: str) -> Column:
        return F.sum(F.abs(col(estimate_col) - col("amount")))

    actual_sales = donors.monthly_sales(actual_df, study)
    return predictions.join(actual_sales, ["facility", "sale_month"]).agg(
        count("*").alias("n_rows"),
        F.sum("amount").alias("actual_amount"),
        sum_absolute_error("predicted_amount").alias("forecast_error"),
        sum_absolute_error("last_year_amount").alias("last_year_error"),
    )
