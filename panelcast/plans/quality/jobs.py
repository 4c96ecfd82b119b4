"""Jobs that detect data quality issues in the inputs before they reach a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.functions.packs import extract_product_id
from panelcast.operators import facilities, feeds, quality, rules
from panelcast.operators.markets import SUBSTANCE_KEY
from panelcast.operators.pricing import OVERRIDE_KEY
from panelcast.operators.quality import DataQualityError, Lookup
from panelcast.operators.reshape import union_by_name
from panelcast.sources.inputs import InputTables
from panelcast.sources.schemas import SCHEMAS
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study


def input_rule_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the input constraints that all other jobs assume to hold."""
    inputs = InputTables(spark, data_dir)
    inputs.check(*SCHEMAS)
    return union_by_name(
        rules.count_rule_violations(name, inputs[name]) for name in SCHEMAS
    )


def pack_code_recode(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Trace how each pack code in the feed is padded, renumbered and recoded."""
    return quality.pack_code_trail(InputTables(spark, data_dir)["raw_feed"], study)


def feed_reject_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Classify every line of the named feeds as accepted or rejected, with a rejection reason.

    Writes rejected lines to `feed_quarantine`, then writes and returns the `feed_statuses` totals.
    Raises `DataQualityError` if the accepted lines plus the quarantined lines, as read back from
    storage, do not reconcile with the input row count.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputTables(spark, out_dir)
    lines = feeds.filter_named_lines(inputs["raw_feed"])
    coded_names = facilities.get_coded_names(inputs["facility_list"])
    classified = quality.classified_lines(
        lines, coded_names, inputs["market_defs"], study
    )
    is_accepted = col("status") == quality.ACCEPTED
    quarantine = outputs["feed_quarantine"].write(classified.where(~is_accepted))
    accounted_lines = classified.where(is_accepted).unionByName(quarantine)
    status_totals = outputs["feed_statuses"].write(
        quality.status_totals(accounted_lines)
    )

    accounted_count = status_totals.agg(F.sum("n_lines")).first()[0] or 0
    input_count = lines.count()
    if accounted_count != input_count:
        raise DataQualityError(
            f"{input_count} lines were read but {accounted_count} are accounted for"
        )
    return status_totals


def feed_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure duplication within and across extracts, and the prices of the duplicated lines."""
    return quality.feed_overlaps(InputTables(spark, data_dir)["raw_feed"])


def unmapped_facility_names(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """List unmapped facility names, whose sales are dropped, and suggest unambiguous matches."""
    inputs = InputTables(spark, data_dir)
    lines = feeds.filter_named_lines(inputs["raw_feed"])
    return quality.unmapped_names(lines, inputs["facility_list"], study)


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys with multiple values, which would duplicate or misattribute sales."""
    inputs = InputTables(spark, data_dir)
    inputs.check(
        "facility_list", "city_list", "pack_audit", "market_defs", "price_overrides"
    )
    facility_names = facilities.explode_facility_names(inputs["facility_list"])
    products = inputs["pack_audit"].withColumn(
        "prodid", extract_product_id(col("packid"))
    )
    return quality.key_conflicts(
        {
            "name_to_code": Lookup(
                facility_names, facilities.NAME_ADDRESS_KEY, "facility"
            ),
            "name_to_district": Lookup(
                facility_names, ["province", "city", "hospital"], "district"
            ),
            "code_to_district": Lookup(
                inputs["facility_list"].dropna(subset=["facility"]),
                ["facility"],
                "district",
            ),
            "city_to_tier": Lookup(inputs["city_list"], ["city"], "city_tier"),
            "product_to_molecule": Lookup(products, ["prodid"], "molecule"),
            "molecule_to_market": Lookup(
                inputs["market_defs"], SUBSTANCE_KEY, "market"
            ),
            "override": Lookup(inputs["price_overrides"], OVERRIDE_KEY, "row_no"),
        }
    )


def panel_reporting_gaps(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Find the months in which panel facilities reported no data, to decide what to impute."""
    return quality.reporting_gaps(
        InputTables(spark, data_dir)["panel_facts"], study.history
    )


def twin_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find panel data that is duplicated across facility codes and therefore double-counted."""
    return quality.twins(InputTables(spark, data_dir)["panel_facts"])
