"""Tests for the streaming jobs. Each job call restarts from the previous call's checkpoint."""

import shutil
from datetime import UTC, datetime, timedelta
from itertools import count

import pytest

from panelcast.session import session_settings
from panelcast.sources.tables import Table
from panelcast.streaming import jobs
from tests.rough_tables import write_table
from tests.rows import rows_to_dict, line, partition_versions, plan_of


@pytest.fixture
def land(tmp_path):
    """Return a function that writes feed lines as one file and returns the landing directory."""
    batch_ids = count()

    def write_batch(*lines):
        folder = tmp_path / "landing" / str(next(batch_ids))
        folder.mkdir(parents=True)
        write_table(folder, "raw_feed", list(lines))
        return folder.parent

    return write_batch


@pytest.fixture
def lookups(tmp_path):
    location = {"province": "P", "city": "C", "district": "D"}
    facility_rows = [
        {"row_no": n, "facility": f"F{n}", "hospital": f"H{n}", **location}
        for n in (1, 2)
    ]
    write_table(tmp_path, "facility_list", facility_rows)
    write_table(
        tmp_path, "market_defs", [{"atc3": "C08A", "molecule": "M", "market": "HTN"}]
    )
    return tmp_path


def test_batch_rewrites_only_month_partitions_with_new_sales(
    spark, land, lookups, tmp_path
):
    table = Table(spark, tmp_path / "out" / "streamed_facts")
    first_batch = [line(month, month, 5) for month in (201901, 201902, 201903)]
    for lines in (first_batch, [line(1, 201902, 5), line(2, 201903, 6)]):
        jobs.update_feed_facts(spark, land(*lines), lookups, tmp_path / "out")
    assert partition_versions(table) == {"201901": 2, "201902": 2, "201903": 3}


def test_latest_price_uses_arrival_time_not_batch_order(spark, land, tmp_path):
    landing_dir = land(
        line(1, 201903, 30, volume=3.0), line(2, 201903, 12), line(3, 201904, 9)
    )
    jobs.update_running_prices(spark, landing_dir, tmp_path / "out")
    land(line(4, 201901, 8, volume=None), line(5, 201901, -1))
    prices = jobs.update_running_prices(spark, landing_dir, tmp_path / "out")
    assert rows_to_dict(
        prices, "sale_quarter", "n_lines mean_price latest_price latest_line_no"
    ) == {
        "2019Q1": (3, 50 / 8, 12, 2),
        "2019Q2": (1, 9, 9, 3),
    }


def test_lines_arriving_at_or_after_utc_quarter_close_are_late(spark, land, tmp_path):
    quarter_close = datetime(2020, 2, 1, tzinfo=UTC)
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        landing_dir = land(
            line(1, 201912, 1, landed_at=quarter_close - timedelta(microseconds=1)),
            line(2, 201910, 2, landed_at=quarter_close),
        )
        jobs.update_late_lines(spark, landing_dir, tmp_path / "out")
        land(line(3, 201911, -8, landed_at=quarter_close + timedelta(hours=71)))
        lateness = jobs.update_late_lines(spark, landing_dir, tmp_path / "out")
    assert lateness.collect() == [("main", "2019Q4", 1, 2, 1, -6, 2)]
    late_lines = spark.read.parquet(str(tmp_path / "out" / "late_lines"))
    assert rows_to_dict(late_lines, "line_no", "days_late") == {2: 0, 3: 2}


def test_late_line_backfills_gap_without_resetting_inactivity(
    spark, land, lookups, tmp_path
):
    def process_batch(*lines):
        activity = jobs.update_silent_facilities(
            spark, land(*lines), lookups, tmp_path / "out"
        )
        return sorted(activity.collect())

    assert process_batch(line(1, 201909, 1), line(2, 201911, 0)) == [
        ("F1", 201909, 201911, 2, 0, False)
    ]
    assert process_batch(line(3, 201910, 1), line(4, 202002, 1, hospital="H2")) == [
        ("F1", 201909, 201911, 3, 3, True),
        ("F2", 202002, 202002, 1, 0, False),
    ]


def test_batch_is_merged_and_partitioned_by_month_in_one_shuffle(
    spark, land, lookups, tmp_path, monkeypatch
):
    jobs.update_feed_facts(spark, land(line(1, 201901, 5)), lookups, tmp_path / "out")
    original_replace = Table.replace_partitions
    plans = []

    def replace_partitions_spy(table, df, *args, **kwargs):
        plans.append(plan_of(df))
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace_partitions", replace_partitions_spy)
    facts = jobs.update_feed_facts(
        spark, land(line(2, 201901, 7)), lookups, tmp_path / "out"
    )
    assert rows_to_dict(facts, "sale_month", "amount n_lines") == {"201901": (12, 2)}
    assert [plan.partition("Union")[0].count("Exchange") for plan in plans] == [1]
