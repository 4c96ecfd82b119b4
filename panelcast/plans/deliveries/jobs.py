"""Jobs that correct delivered reports and convert them to the client's format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from panelcast import codebook
from panelcast.operators import deliveries
from panelcast.operators.report import FIGURES
from panelcast.plans.catalog.jobs import materialize_awards
from panelcast.plans.reporting.jobs import final_report
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study

_ROW_KEY = ["row_no", "delivery_id"]
_ROW_SLICE_COLUMNS = [*_ROW_KEY, "channel", "city", "period_label"]


def adjust_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Remove injectables from delivered rows, fix their labels and refresh their award flags.

    Writes and returns `adjusted_deliveries`.
    """
    inputs = InputTables(spark, data_dir)
    awards = materialize_awards(inputs, study)
    df = deliveries.adjusted(deliveries.identified(inputs["deliveries"]), awards)
    pack_cols = [
        "market",
        "packid",
        "molecule",
        "product",
        "brand",
        "in_procurement",
        "awarded",
    ]
    adjusted = df.select(*_ROW_SLICE_COLUMNS, *pack_cols, *FIGURES)
    return OutputTables(spark, out_dir)["adjusted_deliveries"].write(adjusted)


def fill_delivery_names(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    market: str = codebook.VENOUS,
) -> DataFrame:
    """Fill missing local product names and routes for one market from the newer pack master.

    Writes and returns `filled_deliveries`.
    """
    inputs = InputTables(spark, data_dir)
    df = deliveries.identified(inputs["deliveries"].where(col("market") == market))
    filled = deliveries.with_filled_names(df, inputs["pack_master"]).select(
        *_ROW_KEY,
        "packid",
        "product",
        "brand",
        "product_cn",
        "route",
        "n_filled",
        "amount",
    )
    return OutputTables(spark, out_dir)["filled_deliveries"].write(filled)


def merge_delivery_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Map the class labels of delivered rows to the client's categories and add company names.

    Writes and returns `categorized_deliveries`.
    """
    inputs = InputTables(spark, data_dir)
    df = deliveries.with_categories(inputs["deliveries"], inputs["pack_master"], study)
    label_cols = ["packcode", "market", "category1", "category2", "corp", "corp_cn"]
    categorized = df.select(*_ROW_SLICE_COLUMNS, *label_cols, "amount", "units")
    return OutputTables(spark, out_dir)["categorized_deliveries"].write(categorized)


def label_award_rounds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Label each delivered row with the procurement tender that covers its molecule.

    Writes and returns `labelled_deliveries`.
    """
    inputs = InputTables(spark, data_dir)
    awards = materialize_awards(inputs, study)
    labelled = deliveries.with_tender_label(inputs["deliveries"], awards, study).select(
        *_ROW_KEY,
        "city",
        "period_label",
        "packcode",
        "molecule",
        "route",
        "round_label",
        "amount",
    )
    return OutputTables(spark, out_dir)["labelled_deliveries"].write(labelled)


def export_final_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export deliveries as sorted CSV files in the client's format, partitioned by delivery.

    Writes `exported_deliveries` and returns it as read back. The sort uses range partitioning,
    so a large delivery is written by many tasks and file name order preserves the sort order.
    """
    df = deliveries.identified(InputTables(spark, data_dir)["deliveries"])
    categorized = df.withColumnsRenamed({"class2": "category1", "class3": "category2"})
    sorted_df = (
        deliveries.in_client_terms(categorized)
        .select(*_ROW_KEY, *deliveries.CLIENT_COLUMNS)
        .orderBy("delivery_id", *deliveries.CLIENT_SORT_KEY, "row_no")
    )
    csv_table = OutputTables(spark, out_dir).csv("exported_deliveries")
    return csv_table.write(sorted_df, partition_by="delivery_id")


def client_delivery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Build the final report, apply all corrections and export the client's files.

    The export covers every quarter of the report, or those from `Study.first_delivered_quarter`
    onward, plus the last two rolling years.

    Writes the stages of `final_report`, then `client_delivery` as sorted CSV files with the
    client's headers. Returns the export as read back, with the library's column names.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputTables(spark, out_dir)
    report = final_report(spark, data_dir, outputs.folder, study)
    pack_master = inputs["pack_master"]
    awards = materialize_awards(inputs, study)
    headers = codebook.DELIVERY_HEADERS
    df = (
        deliveries.convert_report_to_delivery(report, study)
        .transform(deliveries.identified)
        .transform(deliveries.with_filled_names, pack_master)
        .transform(deliveries.adjusted, awards)
        .transform(deliveries.with_categories, pack_master, study)
        .transform(deliveries.with_tender_label, awards, study)
        .transform(deliveries.in_client_terms)
        .orderBy("period_type", *deliveries.CLIENT_SORT_KEY)
        .select(*headers)
    )
    return (
        outputs.csv("client_delivery").write(df.toDF(*headers.values())).toDF(*headers)
    )


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much each delivery revised previously delivered market totals."""
    return deliveries.compute_revisions(InputTables(spark, data_dir)["deliveries"])
