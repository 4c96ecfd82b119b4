"""Tests for the result tables and side outputs that jobs write."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from panelcast.plans.deliveries.jobs import export_final_delivery
from panelcast.plans.imputation.jobs import impute_stopped_province
from panelcast.plans.quality.jobs import feed_reject_audit
from panelcast.plans.review.jobs import price_check_matrix
from panelcast.plans.statements import SqlStatementRegistry
from panelcast.session import session_settings
from panelcast.sources.inputs import InputTables
from panelcast.sources.tables import OutputTables, Table
from tests.comparing import assert_same_rows, run_sql

MATRIX_ORDER = ["delivery_id", "channel", "city", "market", "-total_amount"]
COALESCING_DISABLED = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputTables(spark, tmp_path)


def test_imputation_writes_donors_and_donor_province_facts(spark, rough_dir, outputs):
    impute_stopped_province(spark, rough_dir, outputs.folder)
    expected_donors = run_sql(SqlStatementRegistry()["nearest_donors"], rough_dir)
    assert_same_rows(outputs["stopped_province_donors"].read(), expected_donors)
    expected_facts = run_sql("FROM panel_facts WHERE province = '玄京'", rough_dir)
    assert_same_rows(outputs["donor_province_facts"].read(), expected_facts)


@pytest.mark.parametrize(
    ("job", "table", "order"),
    [
        (price_check_matrix, "price_matrix", MATRIX_ORDER),
    ],
)
def test_reports_are_sorted_across_output_files(
    spark, rough_dir, outputs, job, table, order
):
    with session_settings(spark, COALESCING_DISABLED):
        job(spark, rough_dir, outputs.folder)
    (folder,) = outputs[table].locations()
    files = sorted(Path(folder).glob("*.parquet"))
    sort_keys = [
        (name.lstrip("-"), "descending" if "-" in name else "ascending")
        for name in order
    ]
    written = pa.concat_tables(map(pq.read_table, files)).select(
        [name for name, _ in sort_keys]
    )
    assert len(files) > 1
    assert written.equals(written.sort_by(sort_keys))


def test_each_delivery_is_exported_as_sorted_csv_files(spark, rough_dir, outputs):
    with session_settings(spark, COALESCING_DISABLED):
        export_final_delivery(spark, rough_dir, outputs.folder)
        exported = export_final_delivery(spark, rough_dir, outputs.folder)

    def sort_key(row):
        columns = ("channel", "period_label", "city", "market", "packcode")
        return *(row[column] for column in columns), int(row["row_no"])

    row_counts = {}
    for folder in outputs.csv("exported_deliveries").locations():
        rows = []
        for path in sorted(Path(folder).glob("*.csv")):
            with path.open(encoding="utf-8", newline="") as file:
                reader = csv.DictReader(file)
                assert reader.fieldnames == exported.columns
                rows += reader
        assert rows == sorted(rows, key=sort_key)
        (delivery_id,) = {int(row["delivery_id"]) for row in rows}
        row_counts[delivery_id] = len(rows)
    deliveries = InputTables(spark, rough_dir)["deliveries"]
    assert row_counts == dict(deliveries.groupBy("delivery_id").count().collect())
