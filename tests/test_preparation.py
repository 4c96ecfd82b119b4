"""Data preparation tests on inputs small enough to verify by hand."""

import pytest

from panelcast.operators import facilities, feeds
from panelcast.session import session_settings
from panelcast.sources.buckets import BucketSpec
from tests.rough_tables import write_table
from tests.rows import (
    BROADCAST_DISABLED,
    rows_to_dict,
    make_fact_row,
    line,
    count_shuffles_with_column,
)

REGISTER_SCHEMA = (
    "facility string, hospital string, alias_name string, province string, city string"
)


@pytest.fixture
def register(frame):
    def make_register(*entries):
        numbered_rows = [(n, *entry) for n, entry in enumerate(entries)]
        return frame(
            f"row_no bigint, {REGISTER_SCHEMA}, district string", numbered_rows
        )

    return make_register


@pytest.fixture
def market_defs(frame):
    markets = [
        ("C08A", "HTN"),
        ("C08A", "HTN"),
        ("C08A", "IHD"),
        ("C08A", None),
        ("A10C", "X"),
    ]
    return frame(
        "market_defs", [{"atc3": a, "molecule": "M", "market": m} for a, m in markets]
    )


def test_name_map_keeps_first_official_and_first_alias_code_per_name(register):
    facility_list = register(
        ("F3", "other", "H", "P", "C", None),
        (None, "H", None, "P", "C", None),
        ("F2", "H", "H", "P", "C", None),
        ("F1", "H", None, "P", "C", None),
    )
    assert rows_to_dict(
        facilities.name_map(facility_list), "hospital facility", "is_official"
    ) == {
        ("other", "F3"): True,
        ("H", "F3"): False,
        ("H", "F2"): True,
    }


def test_line_is_counted_once_per_market_of_its_molecule(frame, register, market_defs):
    lines = [
        line(7, 201901, 10, volume=None),
        line(3, 201901, 10, volume=5.0, price=9.0, province="P", feed="venous"),
        line(4, 201901, 10, volume=None, price=0.0),
        line(5, 201901, -10),
        line(6, 201901, 10, atc4="A10C1"),
        line(8, 201901, 10, hospital="H1 "),
    ]
    name_map = facilities.name_map(register(("F", "H1", None, "P", "C", "D")))
    facts = feeds.build_named_facts(frame("raw_feed", lines), name_map, market_defs)
    assert rows_to_dict(facts, "line_no market", "units") == {
        (3, "HTN"): 5,
        (3, "IHD"): 5,
    }


def test_packs_are_recoded_before_facility_location_is_resolved(
    frame, register, market_defs
):
    lines = [
        line(1, 201901, 1, packcode="1065108", district=None),
        line(2, 201901, 2, packcode="1065108", city="市辖区"),
        line(3, 201901, 4, packcode="1065102", city="市辖区"),
    ]
    entries = [("F", "H1", None, "P", "C", None), ("F", "H1", None, "P", "玄京", "D")]
    name_map = facilities.name_map(register(*entries))
    facts = feeds.combine_facts(
        [feeds.build_named_facts(frame("raw_feed", lines), name_map, market_defs)]
    )
    assert rows_to_dict(
        facts.where("market = 'HTN'"), "packid", "city district amount"
    ) == {
        "1065102": ("C", "D", 5),
        "1065106": ("C", "D", 2),
    }


def test_build_named_facts_shuffles_once(spark, frame, register, market_defs):
    lines = [line(n, 201901, 1 + n % 2, district=None) for n in range(4)]
    feed = frame("raw_feed", [*lines, line(4, 201901, 1, hospital=None, district=None)])
    name_map = facilities.name_map(register(("F", "H1", None, "P", "C", None)))
    with session_settings(spark, BROADCAST_DISABLED):
        facts = feeds.build_named_facts(feed, name_map, market_defs.hint("broadcast"))
        assert count_shuffles_with_column(facts, "amount") == 1
        assert rows_to_dict(facts.where("market = 'HTN'"), "line_no", "amount") == {
            0: 1,
            1: 2,
        }


def test_combine_facts_shuffles_once(frame, monkeypatch):
    shuffle_counts = []
    original_materialize = feeds.materialize

    def materialize_spy(df, label):
        shuffle_counts.append(count_shuffles_with_column(df, "packid"))
        return original_materialize(df, label)

    monkeypatch.setattr(feeds, "materialize", materialize_spy)
    facts = frame(
        "panel_facts",
        [make_fact_row("F", "201901", 1), make_fact_row("F", "201901", 2)],
    )
    combined = feeds.combine_facts([facts.selectExpr("*", "1L AS line_no"), facts])
    assert sum(shuffle_counts) + count_shuffles_with_column(combined, "packid") == 1
    assert rows_to_dict(combined, "facility", "amount") == {"F": 6}


def test_aggregation_preserves_bucketing_with_more_shuffle_partitions_than_buckets(
    spark, frame
):
    facts = frame(
        "panel_facts",
        [make_fact_row("F", "201901", 1), make_fact_row("F", "201901", 2, city="Z")],
    )
    bucket_spec = BucketSpec("facility", ["sale_month"], 3)
    with session_settings(spark, BROADCAST_DISABLED):
        lines = facts.selectExpr("*", "bigint(amount) AS line_no")
        bucketed = bucket_spec.deal(feeds.combine_facts([lines], buckets=bucket_spec))
        assert count_shuffles_with_column(bucketed, "packid") == 1
        assert rows_to_dict(bucketed, "facility", "city amount") == {"F": ("C", 3)}
