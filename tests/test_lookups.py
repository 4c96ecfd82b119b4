"""Tests that small materialized lookup tables are broadcast to avoid shuffling the sales."""

import pytest

from panelcast.operators import joins
from panelcast.operators.pricing import PriceHierarchy
from panelcast.session import session_settings
from tests.rows import (
    BROADCAST_DISABLED,
    TINY_BROADCAST_THRESHOLD,
    rows_to_dict,
    make_fact_row,
    plan_of,
    count_shuffles_with_column,
)


def test_repricing_does_not_shuffle_sales(spark, frame):
    hierarchy = PriceHierarchy(frame("panel_facts", [make_fact_row("A", "201901", 10)]))
    sales = frame(
        "panel_facts",
        [
            make_fact_row("B", "201901", 50),
            make_fact_row("C", "201907", 70, province="Q"),
        ],
    )
    with session_settings(spark, TINY_BROADCAST_THRESHOLD):
        repriced = hierarchy.reprice(sales)
        assert count_shuffles_with_column(repriced, "amount") == 0
        assert rows_to_dict(repriced, "facility", "price_level units") == {
            "B": (1, 5),
            "C": (6, 7),
        }


@pytest.mark.parametrize(
    "n_rows, settings, is_broadcast",
    [
        (3, TINY_BROADCAST_THRESHOLD, True),
        (4, TINY_BROADCAST_THRESHOLD, False),
        (3, BROADCAST_DISABLED, False),
    ],
)
def test_only_small_lookups_are_broadcast(
    spark, monkeypatch, n_rows, settings, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", 3)
    with session_settings(spark, settings):
        joined = spark.range(10).join(
            joins.broadcast_if_small(spark.range(n_rows)), "id"
        )
        assert ("Broadcast" in plan_of(joined)) == is_broadcast
        assert joined.count() == n_rows
