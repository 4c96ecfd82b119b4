"""Impute each facility's unreported months and evaluate the estimates on held-out months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from panelcast.functions.periods import Months
from panelcast.operators import donors
from panelcast.operators.factorization import MonthModel
from panelcast.operators.joins import join_on
from panelcast.operators.numbering import numbered
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

OBSERVED = "observed"
HELD_OUT = "held_out"
MISSING = "missing"
# One in every _N_FOLDS quarters is held out from training; which one varies by facility.
_N_FOLDS = 10


def split_histories(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return each facility's `fold`, `actual` monthly sales and `visible` training subset."""
    months = study.history
    quarter_indices = [
        len(Months(months.first, label).quarters) - 1 for label in months.labels
    ]
    training_sales = zip_with(
        "actual",
        lit(quarter_indices),
        lambda amount, quarter: when((col("fold") + quarter) % _N_FOLDS != 0, amount),
    )
    return materialize(
        numbered(donors.materialize_histories(panel, months, study), "facility")
        .withColumns(
            {
                "fold": col("number") % _N_FOLDS,
                "actual": donors.get_reported_sales(months),
            }
        )
        .select("facility", "fold", "actual", training_sales.alias("visible")),
        "split-histories",
    )


def filled_months(histories: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return every facility and month with its `status`, imputing missing and held-out months."""
    month_labels = study.history.labels
    model = MonthModel.fit(histories, "visible", len(month_labels))
    status = when(col("actual").isNull(), MISSING).when(
        col("visible").isNull(), HELD_OUT
    )
    return (
        histories.withColumns(
            {"sale_month": lit(month_labels), "estimate": model.estimates("visible")}
        )
        .select(
            "facility",
            inline(arrays_zip("sale_month", "actual", "visible", "estimate")),
        )
        .select(
            "facility",
            "sale_month",
            status.otherwise(OBSERVED).alias("status"),
            col("actual").alias("actual_amount"),
            coalesce("visible", "estimate").alias("filled_amount"),
        )
    )


def compute_holdout_errors(
    histories: DataFrame, filled: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Sum the absolute errors of the model and of the facility-mean and nearest-donor baselines.

    Errors cover the held-out months of facilities with at least one training month. The donor
    baseline falls back to the facility's mean where none of its donors has a training value.
    """
    training_sales = array_compact("visible")
    mean = try_divide(donors.array_sum(training_sales), size(training_sales))
    observed_histories = histories.withColumn("mean", mean).where(
        col("mean").isNotNull()
    )
    estimates = {
        "model": col("filled_amount"),
        "mean": col("mean"),
        "donor": coalesce("borrowed", "mean"),
    }
    return (
        filled.where(col("status") == HELD_OUT)
        .join(observed_histories.select("facility", "mean"), "facility")
        .join(
            _estimate_from_donors(observed_histories, study),
            ["facility", "sale_month"],
            "left",
        )
        .agg(
            count("*").alias("n_months"),
            F.sum("actual_amount").alias("actual_amount"),
            *(
                F.sum(F.abs(estimate - col("actual_amount"))).alias(f"{name}_error")
                for name, estimate in estimates.items()
            ),
        )
    )


def _estimate_from_donors(histories: DataFrame, study: Study) -> DataFrame:
    """Compute `borrowed` per facility and month: the weighted mean of donors in other folds."""
    month_labels = lit(study.history.labels)
    # Fill gaps with the facility's mean, or facilities would be matched on their missing months.
    mean_imputed = transform("visible", lambda amount: coalesce(amount, col("mean")))
    profiles = histories.withColumn(
        "sales", map_from_arrays(month_labels, mean_imputed)
    )
    profiles = materialize(profiles, "levelled-histories")
    searches = {"gaps": donors.Search(lit(True), lit(True), study.history)}
    neighbours = donors.find_nearest_donors(
        profiles, searches, study.donor_count, apart_by="fold", exact=study.exact_donors
    )
    donor_sales = profiles.select(col("facility").alias("donor"), "visible")
    sales_by_month = explode(map_from_arrays(month_labels, "visible")).alias(
        "sale_month", "amount"
    )
    return (
        join_on(neighbours, donor_sales, ["donor"])
        .select("facility", donors.closeness().alias("weight"), sales_by_month)
        .where(col("amount").isNotNull())
        .groupBy("facility", "sale_month")
        .agg((F.sum(col("amount") * col("weight")) / F.sum("weight")).alias("borrowed"))
    )
