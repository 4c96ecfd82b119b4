"""Helpers for building input rows and inspecting results in tests."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrame

from panelcast import Months
from panelcast.sources.tables import Table

BROADCAST_DISABLED = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_BROADCAST_THRESHOLD = {"spark.sql.autoBroadcastJoinThreshold": "1"}


def make_fact_row(
    facility: str, month: str, amount: float, **overrides: object
) -> dict[str, object]:
    """Build a panel_facts row."""
    return {
        "facility": facility,
        "sale_year": month[:4],
        "sale_quarter": Months(month, month).quarters[0],
        "sale_month": month,
        "province": "P",
        "city": "C",
        "district": "D",
        "market": "HTN",
        "packid": "1000002",
        "units": 1.0,
        "amount": float(amount),
        **overrides,
    }


def line(
    line_no: int, month: int, amount: float, **overrides: object
) -> dict[str, object]:
    """Build a raw_feed row."""
    return {
        "line_no": line_no,
        "feed": "main",
        "landed_at": datetime(month // 100, month % 100, 28, tzinfo=UTC),
        "sale_year": month // 100,
        "sale_quarter": Months(str(month), str(month)).quarters[0],
        "sale_month": month,
        "province": "P省",
        "city": "C市",
        "district": "D",
        "hospital": "H1",
        "atc4": "C08A1",
        "molecule": "M",
        "packcode": "1000002",
        "price": 2.0,
        "volume": 1.0,
        "amount": float(amount),
        **overrides,
    }


def make_delivery_row(
    row_no: int, delivery_id: int = 1, **overrides: object
) -> dict[str, object]:
    """Build a deliveries row."""
    return {
        "row_no": row_no,
        "delivery_id": delivery_id,
        "channel": "CHC",
        "city": "C",
        "period_type": "QTR",
        "period_label": "2019Q1",
        "market": "HTN",
        "packcode": "1000002",
        "amount": 1.0,
        **overrides,
    }


def make_universe_row(facility, size, province="P", city="C", district="D"):
    """Build a facility_universe row."""
    location = {"province": province, "city": city, "district": district}
    return {"facility": facility, "drug_income": float(size), **location}


def approx_values(expected: dict) -> dict:
    return {key: pytest.approx(value) for key, value in expected.items()}


def partition_versions(table: Table) -> dict[str, int]:
    """Map each partition of a table to the version that wrote its files."""
    return {
        value: int(folder[1:9]) for value, folder in table.manifest().folders.items()
    }


def rows_to_dict(rows: DataFrame, key: str, value: str) -> dict[object, object]:
    """Collect a dict from space-separated key and value columns; multiple columns give a tuple."""

    def get_values(row, columns):
        values = tuple(row[name] for name in columns.split())
        return values if len(values) > 1 else values[0]

    collected = rows.collect()
    result = {get_values(row, key): get_values(row, value) for row in collected}
    assert len(result) == len(collected), f"{key} is not unique"
    return result


def plan_of(rows: DataFrame) -> str:
    """Return the physical plan; after `rows.collect()`, this is the final adaptive (AQE) plan."""
    return rows._jdf.queryExecution().executedPlan().toString()


def count_shuffles_with_column(rows: DataFrame, column: str) -> int:
    """Count the shuffles that include a column. The DataFrame must not have been collected yet."""
    explain = rows.sparkSession._jvm.PythonSQLUtils.explainString
    plan = explain(rows._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput .*[ \[]{column}#", plan))
