"""Tests that each study option and label mapping has the expected effect, on synthetic rows."""

import json

import pytest

from panelcast import Study
from panelcast.operators import deliveries, feeds, reviews
from panelcast.plans.projection.jobs import project_sample
from tests.rough_tables import write_tables
from tests.rows import (
    rows_to_dict,
    make_delivery_row,
    make_fact_row,
    line,
    make_universe_row,
)

MARKETS = [{"atc3": "C08A", "molecule": "M", "market": "HTN"}]


def load_study_via_json(**settings):
    return Study.from_settings(json.loads(json.dumps(settings)))


def test_city_placeholder_can_be_resolved_from_province(frame):
    lines = frame("raw_feed", [line(1, 201901, 1, province="沧浦市", city="市辖区")])
    assert feeds.standardize_lines(lines).first().city == "玄京"
    study = load_study_via_json(placeholder_follows_province=True)
    assert feeds.standardize_lines(lines, study).first().city == "沧浦"


def test_districts_with_same_name_can_pool_projection_ratios(spark, tmp_path):
    # The district in city C has 1 of 2 facilities sampled; the same-named one in city K has 4 of 5.
    universe = [make_universe_row(name, 10) for name in "Aa"] + [
        make_universe_row(name, 10, city="K") for name in "BCDEb"
    ]
    panel = [
        make_fact_row("A", "201901", 10),
        make_fact_row("A", "201902", 7),
        make_fact_row("B", "201903", 1, city="K"),
    ]
    panel += [make_fact_row(name, "201901", 35, city="K") for name in "BCDE"]
    input_dir = write_tables(tmp_path, panel_facts=panel, facility_universe=universe)

    def get_estimates(study):
        projected = project_sample(spark, input_dir, study).where("flag_sample = 0")
        return rows_to_dict(projected, "city sale_month", "amount")

    assert get_estimates(Study()) == {("C", "201901"): 10, ("C", "201902"): 7}
    pooled = get_estimates(load_study_via_json(pool_namesakes=True))
    assert pooled == {("C", "201901"): 30, ("K", "201901"): 30, ("C", "201902"): 7}


def test_category_labels_are_configurable(frame):
    rows = [
        make_delivery_row(1, class2="DIURETICS", class3="A+C FDC"),
        make_delivery_row(2, market="Diabetes", class2="BIGUANIDE"),
        make_delivery_row(3, market="Venous Disease", class2="TCM", route="口服液体"),
    ]
    labels = {
        "diabetes_category": "Sugar",
        "category1_labels": {"DIURETICS": "Water"},
        "category2_labels": {"BIGUANIDE": "BG"},
        "venous_category2": {"TCM": {"口服液体": "Herbal drink"}},
    }
    tables = frame("deliveries", rows), frame("pack_master", [])
    actual = deliveries.with_categories(*tables, load_study_via_json(codes=labels))
    assert rows_to_dict(actual, "row_no", "category1 category2") == {
        1: ("Water", "A+C FDC"),
        2: ("Sugar", "BG"),
        3: ("TCM", "Herbal drink"),
    }


def test_tender_labels_are_configurable(frame):
    rows = [
        make_delivery_row(1, molecule="M"),
        make_delivery_row(2, molecule="M", city="National"),
    ]
    rows = frame(
        "deliveries", [*rows, make_delivery_row(3, molecule="N", route="oral")]
    )
    awards = frame(
        "city string, molecule string, sheet int", [("C", "M", 5), ("National", "M", 5)]
    )

    def get_labels(**codes):
        labelled = deliveries.with_tender_label(
            rows, awards, load_study_via_json(codes=codes)
        )
        return rows_to_dict(labelled, "row_no", "round_label")

    assert get_labels() == {1: None, 2: None, 3: None}
    assert get_labels(tender_labels={"5": "V"}, tenders_by_route={}) == {
        1: "V",
        2: "V",
        3: None,
    }
    overrides = {
        "national_tender_labels": {"5": "IV"},
        "tenders_by_route": {"N": {"oral": "II"}},
    }
    assert get_labels(**overrides) == {1: None, 2: "IV", 3: "II"}


def test_dosage_form_routes_are_configurable(frame):
    substance = {"atc3": "C05C", "molecule": "M"}
    candidates = frame(
        "market_defs", [{**substance, "drug_kind": "西药", "mat_amount": 1.0}]
    )
    audit = frame("pack_audit", [{**substance, "pack_desc": "PATCH 5MG"}])
    assert reviews.unbought_shares(candidates, audit).first().route is None
    study = load_study_via_json(codes={"form_routes": {"西药": {"skin": ["PATCH"]}}})
    assert reviews.unbought_shares(candidates, audit, study).first().route == "skin"
