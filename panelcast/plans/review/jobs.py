"""Jobs that build tables for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelcast import codebook
from panelcast.operators import deliveries, report, reviews
from panelcast.operators.imputation import OBSERVED
from panelcast.plans.projection import jobs as projection
from panelcast.plans.reporting.jobs import (
    REPORT_INPUTS,
    final_report,
    report_stage,
    stored_lookups,
)
from panelcast.plans.stages import StagedPipeline
from panelcast.sources.inputs import InputTables
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study


def audit_market_review(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Unpivot the wide external audit into quarterly rows for the defined markets.

    Writes and returns `audited_markets`.
    """
    inputs = InputTables(spark, data_dir)
    audit_sales = reviews.audited_markets(
        inputs["pack_audit"], inputs["market_defs"], study
    )
    return OutputTables(spark, out_dir)["audited_markets"].write(audit_sales)


def projection_vs_audit(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compare projected national sales with the external audit by pack and quarter."""
    inputs = InputTables(spark, data_dir)
    audit_sales = reviews.audited_markets(
        inputs["pack_audit"], inputs["market_defs"], study
    )
    return reviews.compare_with_audit(
        projection.project_nation(spark, data_dir, study), audit_sales
    )


def price_check_matrix(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Pivot each delivered pack's unit price by quarter to highlight price jumps.

    Writes and returns `price_matrix`, with the largest packs of each market first.
    """
    quarterly_rows = deliveries.filter_quarterly_rows(
        InputTables(spark, data_dir)["deliveries"]
    )
    return OutputTables(spark, out_dir)["price_matrix"].write(
        reviews.price_matrix(quarterly_rows, study)
    )


def report_price_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Check a draft report's quarterly prices and missing market definitions before delivery.

    Writes the `final_report` stages, `unreported_definitions` and `report_price_matrix`, and
    returns the price matrix. After manual price overrides, a rerun rebuilds only the report stage.
    """
    outputs = OutputTables(spark, out_dir)
    draft_report = final_report(spark, data_dir, outputs.folder, study).withColumns(
        {"delivery_id": lit(0), "packcode": col("packid")}
    )
    missing_definitions = reviews.undelivered_definitions(
        draft_report, InputTables(spark, data_dir)["market_defs"]
    )
    outputs["unreported_definitions"].write(missing_definitions.drop("delivery_id"))
    price_matrix = reviews.price_matrix(draft_report, study)
    return outputs["report_price_matrix"].write(price_matrix.drop("delivery_id"))


def report_sales_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Reconcile quarterly market sales from the observed panel to the reported national total.

    Imputation and the two projections add sales. Pricing drops unpriced sales and scales down the
    stopped province. The split allocates classes across markets, and the report excludes data not
    shown to the client. Station sales are listed separately and excluded from all national totals.

    Writes the `final_report` stages and `sales_bridge`, and returns the latter.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputTables(spark, out_dir)
    inputs.check("panel_facts", *projection.PROJECTION_INPUTS, *REPORT_INPUTS)
    pipeline = StagedPipeline(inputs, outputs, study)
    completed_panel = projection.build_panel_stage(pipeline)
    province_sales, national_sales = projection.compute_projected_sales(
        pipeline, completed_panel
    )
    priced_sales = projection.build_projection_stage(
        pipeline, completed_panel, national_sales
    )
    city_sales = report.city_figures(priced_sales, stored_lookups(inputs, study), study)
    materialized_city_sales = materialize(city_sales, "city-figures")
    reported_sales = report_stage(pipeline, priced_sales, materialized_city_sales)
    is_centre = col("channel") == codebook.CENTRE_CHANNEL
    bridge = reviews.sales_bridge(
        {
            "observed": completed_panel.where(col("flag") == OBSERVED),
            "completed": completed_panel,
            "sample": province_sales,
            "nation": national_sales,
            "priced": priced_sales.where(is_centre),
            "station": priced_sales.where(col("channel") == codebook.STATION_CHANNEL),
            "split": materialized_city_sales.where(is_centre),
            "reported": reported_sales.where(col("province") == codebook.NATIONAL),
        }
    )
    return outputs["sales_bridge"].write(bridge)


def missing_market_definitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the molecules in the market definitions that are missing from each delivery.

    Writes and returns `undelivered_definitions`.
    """
    inputs = InputTables(spark, data_dir)
    missing_definitions = reviews.undelivered_definitions(
        inputs["deliveries"], inputs["market_defs"]
    )
    return OutputTables(spark, out_dir)["undelivered_definitions"].write(
        missing_definitions
    )


def unbought_market_share(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Compute the share of a market for which no data was purchased, by molecule and route.

    Writes and returns `unbought_shares`.
    """
    inputs = InputTables(spark, data_dir)
    shares = reviews.unbought_shares(inputs["market_defs"], inputs["pack_audit"], study)
    return OutputTables(spark, out_dir)["unbought_shares"].write(shares)
