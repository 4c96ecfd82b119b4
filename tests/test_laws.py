"""Invariants that hold for any input, checked against the edge-case tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from panelcast import Months, Study
from panelcast.operators import (
    facilities,
    feeds,
    growth,
    imputation,
    pricing,
    projection,
)
from panelcast.operators.neighbours import nearest_neighbours
from panelcast.plans.imputation.jobs import audit_growth, nearest_donors
from panelcast.sources.inputs import InputTables
from panelcast.sources.schemas import LOCATION_COLUMNS, SchemaError
from tests.comparing import assert_same_rows
from tests.rows import rows_to_dict

NEXT_QUARTER_STUDY = Study(
    history=Months("201701", "202012"), reporting=Months("201801", "202012")
)


@pytest.fixture
def inputs(spark, rough_dir):
    return InputTables(spark, rough_dir)


def total_amount(df):
    return df.agg(F.sum("amount")).first()[0]


def test_duplicate_feed_lines_do_not_change_facts(inputs):
    feed = inputs["raw_feed"]
    name_map = facilities.name_map(inputs["facility_list"])
    duplicated = feed.union(feed.withColumn("line_no", col("line_no") + 1_000_000))
    markets = inputs["market_defs"]
    assert_same_rows(
        *(
            feeds.build_named_facts(lines, name_map, markets)
            for lines in (feed, duplicated)
        )
    )


@pytest.mark.parametrize("rate", [1e-9, 7.3])
def test_donors_do_not_depend_on_currency(inputs, rate):
    panel = inputs["panel_facts"]
    converted = panel.withColumn("amount", col("amount") * rate)
    assert_same_rows(*map(imputation.stopped_province_donors, (panel, converted)))


def test_proportional_weights_sum_to_one_with_custom_donor_count(spark, rough_dir):
    donors = nearest_donors(
        spark, rough_dir, Study(donor_count=5, weight_scheme="proportional")
    )
    per_target = donors.groupBy("facility").agg(count("*"), F.round(F.sum("weight"), 9))
    assert per_target.drop("facility").distinct().collect() == [(5, 1)]


def test_projection_preserves_observed_sales(inputs):
    panel = inputs["panel_facts"].dropna(subset=["packid"])
    projected = projection.project_to_provinces(panel, inputs["facility_universe"])
    assert total_amount(projected.sales().where("flag_sample = 1")) == total_amount(
        panel
    )
    n_packs = count_distinct("market", "packid").alias("n_packs")
    assert_same_rows(
        projected.pack_counts(),
        projected.sales().groupBy(LOCATION_COLUMNS).agg(n_packs),
    )


def test_every_price_level_covers_all_sales(inputs):
    levels = pricing.compute_price_levels(inputs["panel_facts"])
    totals = levels.groupBy("price_level").agg(F.sum("amount").alias("amount"))
    expected = dict.fromkeys(range(1, 7), total_amount(inputs["panel_facts"]))
    assert rows_to_dict(totals, "price_level", "amount") == expected


def test_audit_missing_a_study_quarter_raises_schema_error(spark, rough_dir):
    with pytest.raises(SchemaError, match="amount_2020q4"):
        audit_growth(spark, rough_dir, NEXT_QUARTER_STUDY)
