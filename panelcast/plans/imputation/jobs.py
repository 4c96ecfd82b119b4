"""Jobs that select donors, compute growth rates and impute missing panel data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_values, size, try_divide

from panelcast.operators import donors, gap_filling, growth, imputation
from panelcast.session import run_concurrently
from panelcast.sources.inputs import InputTables
from panelcast.sources.schemas import FACT_KEY
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study

log = logging.getLogger(__name__)


def facility_month_matrix(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build each facility's zero-filled monthly sales profile, used for donor matching."""
    panel = InputTables(spark, data_dir)["panel_facts"]
    return donors.build_sales_histories(panel, study.reporting, study).select(
        "facility",
        "province",
        donors.profile(study.reporting).alias("profile"),
        size("sales").alias("n_months"),
        donors.array_sum(map_values("sales")).alias("total_amount"),
    )


def nearest_donors(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Find and weight the nearest donors in the capital for each stopped-province facility."""
    return imputation.stopped_province_donors(
        InputTables(spark, data_dir)["panel_facts"], study
    )


def approximate_nearest_donors(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Find each facility's donors in other provinces by approximate nearest-neighbour search."""
    panel = InputTables(spark, data_dir)["panel_facts"]
    has_province = col("province").isNotNull()
    return donors.find_nearest_donors(
        donors.materialize_histories(panel, study.reporting, study),
        {"all": donors.Search(has_province, has_province, study.reporting)},
        k=study.donor_count,
        apart_by="province",
        exact=False,
    ).drop("search")


def donor_growth(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Derive the stopped province's year-on-year growth per pack and month from its donors."""
    panel = InputTables(spark, data_dir)["panel_facts"]
    neighbours = materialize(
        imputation.stopped_province_donors(panel, study), "neighbours"
    )
    return growth.compute_donor_growth(panel, neighbours, study)


def audit_growth(spark: SparkSession, data_dir: str, study: Study = STUDY) -> DataFrame:
    """Derive national year-on-year growth per pack and quarter from the external audit."""
    return growth.compute_audit_growth(
        InputTables(spark, data_dir)["pack_audit"], study
    )


def growth_outlier_cleaning(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Clean panel growth rates: fill missing values, cap extremes and replace upper outliers."""
    panel = InputTables(spark, data_dir)["panel_facts"]
    raw_growth = try_divide("next_amount", "amount").alias("raw_growth")
    base_facts = growth.with_next_year_amount(panel).where(
        growth.get_base_months(study).hold()
    )
    cleaned = growth.clean_growth(
        base_facts.select(*FACT_KEY, "sale_year", raw_growth), study
    )
    return cleaned.select(
        *FACT_KEY, "raw_growth", "capped_growth", "replaced", "growth"
    )


def approximate_growth_quantiles(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate the quantiles used for outlier cleaning per year and market in a single pass."""
    return growth.estimate_growth_quantiles(
        InputTables(spark, data_dir)["panel_facts"], study
    )


def impute_stopped_province(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Impute the stopped province's sales using the growth of similar facilities in the capital.

    Writes the supporting tables `stopped_province_donors` and `donor_province_facts`.
    """
    panel = InputTables(spark, data_dir)["panel_facts"]
    outputs = OutputTables(spark, out_dir)
    capital_facts = panel.where(col("province") == study.capital)
    neighbours, _ = run_concurrently(
        spark,
        lambda: outputs["stopped_province_donors"].write(
            imputation.stopped_province_donors(panel, study)
        ),
        lambda: outputs["donor_province_facts"].write(capital_facts),
    )
    return imputation.stopped_province_rows(panel, neighbours, study)


def impute_with_audit_growth(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Impute the stopped province's sales using donor growth, falling back to audit growth."""
    inputs = InputTables(spark, data_dir)
    panel = inputs["panel_facts"]
    audit = inputs["pack_audit"]
    neighbours = materialize(
        imputation.stopped_province_donors(panel, study), "neighbours"
    )
    return imputation.impute_stopped_province_with_audit(
        panel, neighbours, audit, study
    )


def impute_missing_facilities(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Impute the missing months of paused facilities from their prior year and their peers."""
    return imputation.impute_paused_facilities(
        InputTables(spark, data_dir)["panel_facts"], study
    )


def impute_missing_market(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Impute the market that one province does not report, using similar facilities elsewhere."""
    return imputation.missing_market_rows(
        InputTables(spark, data_dir)["panel_facts"], study
    )


def complete_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Combine the observed facts and all three imputations for the reporting period.

    Writes `completed_panel` partitioned by year and returns it as read back.
    """
    completed = imputation.completed_panel(
        InputTables(spark, data_dir)["panel_facts"], study
    )
    return OutputTables(spark, out_dir)["completed_panel"].write(
        completed, partition_by="sale_year"
    )


def imputed_share(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute the imputed share of sales per province, quarter and market."""
    completed = imputation.completed_panel(
        InputTables(spark, data_dir)["panel_facts"], study
    )
    return imputation.compute_imputed_shares(completed)


def roll_forward_to_horizon(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Impute sales to the end of the reporting period for facilities that stopped reporting."""
    return imputation.impute_stopped_facilities(
        InputTables(spark, data_dir)["panel_facts"], study
    )


def fill_reporting_gaps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Fit a model to panel sales and impute every month that a facility did not report.

    A tenth of the quarters are held out from training and also predicted. Writes and returns
    `filled_months`. Also writes `filling_errors`, which compares the holdout error with the
    facility-mean and nearest-donor baselines.
    """
    panel = InputTables(spark, data_dir)["panel_facts"]
    outputs = OutputTables(spark, out_dir)
    histories = gap_filling.split_histories(panel, study)
    filled = outputs["filled_months"].write(gap_filling.filled_months(histories, study))
    errors = outputs["filling_errors"].write(
        gap_filling.compute_holdout_errors(histories, filled, study)
    )
    log.info("held-out errors: %s", errors.first().asDict())
    return filled
