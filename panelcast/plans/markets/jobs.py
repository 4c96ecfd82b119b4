"""Jobs that run market analyses on the panel as reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import market_views
from panelcast.sources.inputs import InputTables
from panelcast.study import STUDY, Study


def market_allocation(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Allocate the sales of classes shared by two markets, retaining the unallocated values."""
    inputs = InputTables(spark, data_dir)
    return market_views.allocate_markets(
        inputs["panel_facts"], inputs["pack_audit"], study
    )


def national_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales to city and national totals in one table, with each city's share."""
    return market_views.aggregate_city_and_national_sales(
        InputTables(spark, data_dir)["panel_facts"]
    )


def moving_annual_totals(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Compute rolling four-quarter totals per city and pack, with year-on-year growth."""
    return market_views.compute_rolling_year_totals(
        InputTables(spark, data_dir)["panel_facts"], study
    )


def product_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's market share and rank per city and quarter."""
    inputs = InputTables(spark, data_dir)
    return market_views.compute_product_shares(
        inputs["panel_facts"], inputs["pack_audit"]
    )


def approximate_pack_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct facility count for each pack to flag small samples."""
    return market_views.estimate_pack_reach(InputTables(spark, data_dir)["panel_facts"])
