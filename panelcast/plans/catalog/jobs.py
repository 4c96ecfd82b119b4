"""Jobs that build lookup tables for packs and procurement awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import awards, catalog, market_views
from panelcast.sources.inputs import InputTables
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study


def standard_pack_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the audit and pack master into one row per pack; the audit takes precedence."""
    inputs = InputTables(spark, data_dir)
    return catalog.build_standard_packs(inputs["pack_audit"], inputs["pack_master"])


def merge_pack_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the newer edition of the pack master into the older one and report the changes.

    Writes and returns `merged_pack_master`.
    """
    merged = catalog.merge_editions(InputTables(spark, data_dir)["pack_master"])
    return OutputTables(spark, out_dir)["merged_pack_master"].write(merged)


def pack_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every pack description in use into dosage form, strength and dose count."""
    inputs = InputTables(spark, data_dir)
    table_names = ("pack_audit", "pack_master", "deliveries")
    return catalog.parse_pack_descriptions(inputs[name] for name in table_names)


def therapy_classes(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Assign each sold pack its two market-specific therapy classes."""
    inputs = InputTables(spark, data_dir)
    return market_views.classify_packs(
        inputs["panel_facts"], inputs["pack_audit"], study
    )


def award_sheet_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse serial dates and hand-entered pack IDs in award sheets; invalid values become null."""
    parsed_awards = awards.readable_awards(InputTables(spark, data_dir)["award_sheets"])
    return parsed_awards.select(
        "row_no", "sheet", "packid", "award_date", "start_date", "lead_days"
    )


def award_dimension(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Build national and city award lists per molecule and pack from the award sheets."""
    inputs = InputTables(spark, data_dir)
    return awards.award_list(inputs["award_sheets"], inputs["pack_audit"], study)


def materialize_awards(inputs: InputTables, study: Study) -> DataFrame:
    """Materialize `award_dimension` so its size is known when planning joins to large tables."""
    awards_df = awards.award_list(inputs["award_sheets"], inputs["pack_audit"], study)
    return materialize(awards_df, "awards")
