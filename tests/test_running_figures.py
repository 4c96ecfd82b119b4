"""Tests that incremental updates to stored aggregates match a full rebuild, on synthetic facts."""

import pyarrow.parquet as pq
import pytest

from panelcast import Study
from panelcast.operators.running_figures import IncrementalAggregates
from panelcast.sources.tables import OutputTables, Table
from panelcast.study import Codes
from tests.rough_tables import write_table
from tests.rows import rows_to_dict, make_fact_row


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputTables(spark, tmp_path / "out")


@pytest.fixture
def panel(frame, outputs):
    facts = [
        make_fact_row("A", "201901", 0.1),
        make_fact_row("A", "201902", 0.2),
        make_fact_row("A", "202001", 8),
    ]
    facts.append(make_fact_row("B", "201902", 4, city=None))
    outputs["panel"].write(frame("panel_facts", facts), "sale_month")
    return outputs["panel"]


@pytest.fixture
def follow(frame, outputs, panel):
    packs = frame("packid string, atc3 string", [("1000002", "C07A")])
    return lambda study=Study(): IncrementalAggregates(
        outputs["figures"], panel, packs, study
    )


def get_city_amounts(aggregates):
    cities = aggregates.read().where("figure = 'city'")
    return rows_to_dict(cities, "period_label city", "amount previous_amount")


def test_changed_market_split_recomputes_all_periods(follow):
    follow().catch_up()
    aggregates = follow(Study(codes=Codes(market_split={"C07": {"HTN": 0.5}})))
    assert aggregates.catch_up() == ["2019", "2019Q1", "2020", "2020Q1"]
    assert get_city_amounts(aggregates)["2020Q1", "C"] == (4, 6)
