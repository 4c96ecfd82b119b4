"""Tests that bucketing facts by facility preserves rows and avoids shuffles."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from panelcast.operators.donors import build_sales_histories
from panelcast.operators.growth import with_next_year_amount
from panelcast.plans.imputation.jobs import facility_month_matrix
from panelcast.sources import buckets, scratch
from panelcast.sources.buckets import BucketSpec, get_facility_bucket_spec
from panelcast.sources.tables import Table
from panelcast.study import STUDY
from tests.rows import rows_to_dict, plan_of

BUCKET_SPEC = BucketSpec("key", ["month"], 3)


def detect_shuffles(panel):
    plans = map(
        plan_of,
        (build_sales_histories(panel, STUDY.history), with_next_year_amount(panel)),
    )
    return ["Exchange" in plan for plan in plans]


def test_updates_preserve_bucketing_across_versions(spark, frame, tmp_path):
    table = Table(spark, os.path.relpath(tmp_path / "it's 100% odd"))
    rows = [
        (key, "2019", month, 1) for key in range(20) for month in ("01", "a/b c", None)
    ]
    table.write(
        frame("key int, year string, month string, n long", rows),
        "year",
        buckets=BUCKET_SPEC,
    )
    for _ in range(2):
        table.update(
            "month",
            ["a/b c"],
            lambda df: df.withColumn("n", expr("if(month = 'a/b c', n * 10, n)")),
        )
    totals_df = table.read().groupBy("key").agg(F.sum("n").alias("n"))
    assert "Exchange" not in plan_of(totals_df)
    assert rows_to_dict(totals_df, "key", "n") == dict.fromkeys(range(20), 102)
    assert table.write(table.read().limit(0), "year", buckets=BUCKET_SPEC).isEmpty()


def test_scratch_cleanup_drops_catalog_tables_but_keeps_data_files(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path / "shared"))
    monkeypatch.setattr(scratch, "_CATALOG_PREFIX", "of_this_test")
    table = Table(spark, tmp_path / "table")
    table.write(frame("key int, month string", [(1, "01")]), buckets=BUCKET_SPEC)
    assert spark.catalog.listTables(pattern="of_this_test*")
    scratch.cleanup_scratch(spark)
    assert not spark.catalog.listTables(pattern="of_this_test*")
    assert table.read().collect() == [(1, "01")]


@pytest.mark.parametrize("n_rows, count", [(50_001, 5_001), (2_000_000, 100_000)])
def test_bucket_count_scales_with_row_count(spark, monkeypatch, n_rows, count):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    assert get_facility_bucket_spec(spark.range(n_rows)).count == count


def test_buckets_are_small_enough_to_sort_in_memory(spark):
    n_rows = 5_000_000 * spark.sparkContext.defaultParallelism
    assert n_rows / get_facility_bucket_spec(spark.range(n_rows)).count <= 1_000_000
