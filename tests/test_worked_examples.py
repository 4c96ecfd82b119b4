"""Test jobs on small synthetic tables against hand-calculated expected results."""

import math

import pytest

from panelcast import Study
from panelcast.plans.backtests import jobs as backtests
from panelcast.plans.catalog.jobs import award_dimension, merge_pack_master
from panelcast.plans.deliveries import jobs as deliveries
from panelcast.plans.imputation.jobs import roll_forward_to_horizon
from panelcast.plans.markets import jobs as markets
from panelcast.plans.projection.jobs import project_sample
from panelcast.plans.quality.jobs import pack_code_recode
from panelcast.plans.review import jobs as review
from panelcast.sources.tables import OutputTables
from tests.rough_tables import write_tables
from tests.rows import (
    approx_values,
    rows_to_dict,
    make_delivery_row,
    make_fact_row,
    line,
    make_universe_row,
)

ORAL = "口服固体"
SLOW_ORAL = "口服固体长效"
INJECTED = "注射用药"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_projection_backtest_uses_leave_one_out_within_district(run):
    panel = [
        make_fact_row("A", "201901", 10),
        make_fact_row("B", "201905", 50),
        make_fact_row("idle", "201801", 1),
    ]
    result = run(
        backtests.projection_backtest,
        panel_facts=[*panel, make_fact_row("single", "201901", 99, district="E")],
        facility_universe=[
            make_universe_row("A", 1),
            make_universe_row("B", 3),
            make_universe_row("idle", 2),
            make_universe_row("single", 1),
        ],
    )
    # Predictions: A = 1 * 50 / 5 = 10, B = 3 * 10 / 3 = 10, idle = 2 * 60 / 4 = 30.
    metrics = rows_to_dict(
        result, "market", "n_facilities actual_amount predicted_amount error_share"
    )
    assert metrics == approx_values({"HTN": (3, 60, 50, (0 + 40 + 30) / 60)})


def test_donor_count_backtest_weights_growth_by_inverse_distance(run):
    yearly_amounts = {
        "T": (10, 12),
        "twin": (10, 20),
        "near": (20, 20),
        "far": (30, 15),
    }
    panel = [
        make_fact_row(name, month, amount, province="樾原" if name == "T" else "玄京")
        for name, amounts in yearly_amounts.items()
        for month, amount in zip(("201801", "201901"), amounts)
    ]
    result = run(backtests.donor_count_backtest, panel_facts=panel)
    # Distances 0, 1 and 2 give weights 1, 1/2 and 1/3, so the growth factor is 35 / 30.
    expected_multi_donor = dict.fromkeys((3, 5, 10), (35 / 3, 1 / 36))
    expected = {0: (10, 2 / 12), 1: (20, 8 / 12), **expected_multi_donor}
    assert rows_to_dict(result, "k", "predicted_amount error_share") == approx_values(
        expected
    )


def test_sampling_error_is_null_when_not_estimable_and_totals_match_projection(run):
    sales = [
        ("A", 10, "P"),
        ("B", 30, "P"),
        ("lone", 5, "P"),
        ("only", 7, "Q"),
        ("all", 2, "R"),
    ]
    facilities_by_province = {
        "P": ["A", "B", "C", "D"],
        "Q": ["only", "E"],
        "R": ["all"],
    }
    tables = {
        "panel_facts": [
            make_fact_row(name, "201901", amount, province=province)
            for name, amount, province in sales
        ],
        "facility_universe": [
            make_universe_row(name, 1, province)
            for province, names in facilities_by_province.items()
            for name in names
        ],
    }
    errors_df = run(backtests.projection_sampling_error, **tables)
    metrics = rows_to_dict(
        errors_df, "province", "projected_amount standard_error unmeasured_share"
    )
    # P samples 2 of 4 facilities with residuals of +/-10: variance = 4^2 * (1 - 2/4) * 200 / 2 = 800.
    assert metrics == approx_values(
        {"P": (85, math.sqrt(800), 0), "Q": (14, None, 1), "R": (2, 0, 0)}
    )
    projected_totals = (
        run(project_sample, **tables).groupBy("province").sum("amount").collect()
    )
    assert dict(projected_totals) == {"P": 85, "Q": 14, "R": 2}


def test_roll_forward_applies_yearly_panel_growth_to_inactive_facility(run):
    active_sales = {"201803": 10, "201903": 50, "202003": 25, "202009": 1}
    panel = [
        make_fact_row("on", month, amount) for month, amount in active_sales.items()
    ]
    panel += [
        make_fact_row("off", "201712", 9),
        make_fact_row("off", "201803", 4),
        make_fact_row("off", "201812", 6),
    ]
    imputed_df = run(roll_forward_to_horizon, panel_facts=panel)
    assert rows_to_dict(imputed_df, "facility sale_month", "step_no growth amount") == {
        ("off", "201903"): (1, 3, 12),
        ("off", "202003"): (2, 0.5, 6),
        ("off", "201912"): (1, 1, 6),
    }


def test_merge_pack_master_does_not_overwrite_values_with_null(run):
    rows = [
        (1, "same", "X", ORAL),
        (2, "same", None, ORAL),
        (1, "changed", "X", None),
        (2, "changed禁用", None, ORAL),
        (1, "禁用retained", "X", None),
        (2, "added禁用", None, ORAL),
        (2, "added", "Y", INJECTED),
    ]
    master_rows = [
        dict(zip(("edition", "packid", "corp", "route"), row)) for row in rows
    ]
    merged_df = run(merge_pack_master, pack_master=master_rows)
    assert rows_to_dict(merged_df, "packid", "change_kind corp route disabled") == {
        "same": ("same", "X", ORAL, False),
        "changed": ("changed", "X", ORAL, True),
        "retained": ("retained", "X", None, True),
        "added": ("added", "Y", ORAL, False),
    }


def test_moving_annual_totals_treat_missing_quarters_as_zero(run):
    panel = [
        make_fact_row("A", "201702", 10),
        make_fact_row("A", "201803", 15),
        make_fact_row("B", "201804", 5),
    ]
    totals_df = run(markets.moving_annual_totals, panel_facts=panel)
    assert rows_to_dict(
        totals_df, "mat_label", "mat_amount previous_amount growth"
    ) == {
        "MAT18Q4": (20, 10, 2),
        "MAT19Q1": (5, 15, 1 / 3),
        **dict.fromkeys(("MAT19Q2", "MAT19Q3", "MAT19Q4"), (0, 20, 0)),
        "MAT20Q1": (0, 5, 0),
    }


def test_market_share_gives_tied_products_the_same_rank(run):
    sales = {"1111101": 1, "1111102": 3, "2222201": 4, None: 2}
    audit_rows = [
        {"packid": "1111109", "product": name} for name in (None, "FIRST", "SECOND")
    ]
    panel = [
        make_fact_row("A", "201901", amount, packid=packid)
        for packid, amount in sales.items()
    ]
    shares_df = run(
        markets.product_market_share, panel_facts=panel, pack_audit=audit_rows
    )
    assert rows_to_dict(shares_df, "prodid", "product share share_rank") == {
        "11111": ("FIRST", 0.4, 1),
        "22222": (None, 0.4, 1),
        None: (None, 0.2, 3),
    }


def test_unbought_market_share_counts_each_product_once_per_route(run):
    padded_brand = "HERB".ljust(19)
    candidates = [("西药", "M", None, 30.0), ("西药", "N", None, 40.0)]
    candidates.append(("中药", "H", f"{padded_brand}  XYZ", 7.0))
    packs = [("M", None, "TAB 5MG"), ("M", None, "CAP 5MG"), ("M", None, "AMP 2ML")]
    packs += [
        ("H", f"{padded_brand}XYZ", "OINT 9G"),
        ("H", f"{padded_brand}ABC", "PILL 9G"),
    ]
    definition_columns = ("drug_kind", "molecule", "product", "mat_amount")
    audit_columns = ("molecule", "product", "pack_desc")
    shares_df = run(
        review.unbought_market_share,
        market_defs=[
            dict(zip(definition_columns, row), atc3="C05C") for row in candidates
        ],
        pack_audit=[dict(zip(audit_columns, row), atc3="C05C") for row in packs],
    )
    assert rows_to_dict(shares_df, "molecule route", "mat_amount share") == {
        ("M", "口服"): (30, 0.3),
        ("M", "注射"): (30, 0.3),
        ("N", None): (40, 0.4),
        ("H", "外用"): (7, 1),
    }


AWARD_TABLES = {
    "award_sheets": [
        {"sheet": n, "province": "霁川", "pack_text": "60212"} for n in (3, 2)
    ],
    "pack_audit": [{"packid": "0060299", "molecule": "M"}],
}


def test_adjust_delivery_filters_injectables_and_adds_procurement_flags(run):
    rows = [
        make_delivery_row(
            1,
            city="霁州",
            packcode="60212",
            molecule="M",
            route=ORAL,
            product="J1J  J1J",
        ),
        make_delivery_row(
            2, packcode="60212", molecule="M", route=ORAL, product="J1J  XYZ"
        ),
        make_delivery_row(3, market="Diabetes", atc3="A10S", route=INJECTED),
        make_delivery_row(4, route=INJECTED),
        make_delivery_row(5),
    ]
    adjusted_df = run(deliveries.adjust_delivery, deliveries=rows, **AWARD_TABLES)
    assert rows_to_dict(
        adjusted_df, "row_no", "market packid product brand in_procurement awarded"
    ) == {
        1: ("HTN", "0060212", "JJJ  JJJ", "J1J", "4+7分子", "中标产品"),
        2: ("HTN", "0060212", "J1J  XYZ", "J1J", "4+7分子", None),
        3: ("OAD", "1000002", None, None, None, None),
    }


def test_fill_delivery_names_fills_only_nulls_from_latest_master_edition(run):
    master_values = [(1, "0000001", "old", ORAL), (2, "0000001", None, INJECTED)]
    master_values += [
        (2, "0000001", "new", ORAL),
        (2, "0000002禁用", "withdrawn", ORAL),
    ]
    master_rows = [
        dict(zip(("edition", "packid", "product_cn", "route"), row))
        for row in master_values
    ]
    venous_overrides = [
        {"packcode": "1"},
        {"packcode": "1", "product_cn": ""},
        {"packcode": "2"},
    ]
    rows = [
        make_delivery_row(n, market="Venous Disease", **row)
        for n, row in enumerate(venous_overrides)
    ]
    rows.append(make_delivery_row(9))
    filled_df = run(
        deliveries.fill_delivery_names, deliveries=rows, pack_master=master_rows
    )
    assert rows_to_dict(filled_df, "row_no", "product_cn route n_filled") == {
        0: ("new", INJECTED, 2),
        1: ("", INJECTED, 1),
        2: (None, None, 0),
    }


def test_delivery_categories_use_market_specific_mappings(run):
    rows = [
        make_delivery_row(
            1, market="Venous Disease", class2="TCM", route=ORAL, corp="X"
        ),
        make_delivery_row(2, market="OAD", class2="BIGUANIDE", class3="A+C FDC"),
        make_delivery_row(3, class2="DIURETICS", class3="A+C FDC"),
        make_delivery_row(4, class2="unlisted"),
    ]
    corp_rows = [{"corp": "X", "corp_cn": name} for name in (None, "甲", "乙")] + [
        {"corp_cn": "丙"}
    ]
    merged_df = run(
        deliveries.merge_delivery_categories, deliveries=rows, pack_master=corp_rows
    )
    assert rows_to_dict(merged_df, "row_no", "market category1 category2 corp_cn") == {
        1: ("Venous Disease", "TCM", "TCM Oral", "甲"),
        2: ("Diabetes", "OAD&GLP-1", "MET", None),
        3: ("HTN", "DU", "A+C", None),
        4: ("HTN", "unlisted", None, None),
    }


def test_label_award_rounds_uses_earliest_round_per_city(run):
    rows = [
        make_delivery_row(n, city=city, molecule="M")
        for n, city in enumerate(("霁州", "National", "C"))
    ]
    rows.append(make_delivery_row(3, molecule="TAVOMEZINE", route=SLOW_ORAL))
    labelled_df = run(deliveries.label_award_rounds, deliveries=rows, **AWARD_TABLES)
    assert rows_to_dict(labelled_df, "row_no", "round_label") == {
        0: "扩围",
        1: "4+7",
        2: None,
        3: "第二批",
    }


def test_study_settings_override_code_lists_and_capital(spark, tmp_path):
    feed_rows = [
        line(1, 201901, 1, city=city, packcode="3145210")
        for city in ("市辖区", "玄京市")
    ]
    input_dir = write_tables(
        tmp_path,
        raw_feed=feed_rows,
        panel_facts=[make_fact_row("A", "201901", 100)],
        award_sheets=[{"sheet": 1, "province": "N", "pack_text": "1000002"}],
        pack_audit=[{"packid": "1000002", "atc3": "C08A", "molecule": "M"}],
    )
    custom_capital_study = Study.from_settings({"capital": "N"})
    recodes = rows_to_dict(
        pack_code_recode(spark, input_dir, custom_capital_study), "city", "packid"
    )
    assert recodes == {"N": "3145208", "玄京": "3145210"}
    assert rows_to_dict(
        award_dimension(spark, input_dir, custom_capital_study), "city", "sheet"
    ) == {"National": 1, "N": 1}

    codes = {
        "pack_recodes": [["3145210", ["玄京"], "7"]],
        "market_split": {"C08": {"HTN": 0.5}},
    }
    study = Study.from_settings({"capital": "N", "codes": codes})
    recodes = rows_to_dict(pack_code_recode(spark, input_dir, study), "city", "packid")
    assert recodes == {"N": "3145210", "玄京": "7"}
    assert markets.market_allocation(spark, input_dir, study).first().amount == 50


@pytest.fixture(scope="module")
def country(tmp_path_factory):
    """Write a minimal national dataset and return its input and output directories.

    One facility is sampled, and an unsampled one in the same district is twice its size. An
    unsampled city is as large as both combined. The pack's unit price rises from 10 to 20, and
    its ATC class allocates 90% of sales to its market. The raw feed restates the later sale and
    includes a community health station.
    """
    location = {"province": "霁川", "city": "霁州", "district": "D"}
    pack_attrs = {"atc3": "C08A", "molecule": "M"}
    input_dir = write_tables(
        tmp_path_factory.mktemp("country"),
        panel_facts=[
            make_fact_row("A", "201801", 100, units=10.0, **location),
            make_fact_row("A", "202009", 200, units=10.0, **location),
            make_fact_row("A", "202009", 5, packid=None, **location),
        ],
        facility_universe=[
            make_universe_row("A", 1, **location),
            make_universe_row("B", 2, **location),
            make_universe_row("C", 3),
        ],
        facility_list=[{"facility": "A", "hospital": "H1", **location}],
        raw_feed=[
            line(1, 202009, 400, volume=20.0, **location),
            line(2, 201905, 100, volume=10.0, **location),
            line(3, 202009, 200, province="玄京市", hospital="服务站"),
        ],
        market_defs=[
            {**pack_attrs, "market": "HTN"},
            {**pack_attrs, "molecule": "unsold", "market": "HTN"},
        ],
        pack_audit=[{**pack_attrs, "packid": "1000002", "pack_desc": "TAB 5MG 28"}],
        pack_master=[{"edition": 1, "packid": "1000002", "route": ORAL}],
    )
    return input_dir, str(tmp_path_factory.mktemp("results"))


def test_sales_bridge_reconciles_panel_to_report(spark, country):
    assert sorted(review.report_sales_bridge(spark, *country).collect()) == [
        ("2018Q1", "HTN", 100, 100, 300, 600, 600, 0, 540, 540),
        ("2020Q3", "HTN", 205, 205, 600, 1200, 1200, 200, 1080, 1080),
    ]


def test_price_check_outputs_quarterly_prices_and_unreported_definitions(
    spark, country
):
    prices_df = review.report_price_check(spark, *country)
    value_columns = "total_amount price_2018q1 price_2019q1 price_2020q3"
    assert rows_to_dict(prices_df, "channel city", value_columns) == {
        ("CHC", "National"): (1620, 10, None, 20),
        ("CHC", "霁州"): (810, 10, None, 20),
        ("CHS", "玄京"): (180, None, None, 20),
    }
    unreported_df = OutputTables(spark, country[1])["unreported_definitions"].read()
    assert unreported_df.collect() == [("C08A", "unsold", "HTN")]


def test_client_delivery_includes_all_quarters_unless_first_quarter_is_set(
    spark, country
):
    def get_national_values(study):
        national_df = deliveries.client_delivery(spark, *country, study).where(
            "city = 'National'"
        )
        return rows_to_dict(national_df, "period_type period_label", "value_lc")

    expected_recent = {("QTR", "2020Q3"): 1080, ("MAT", "2020Q3"): 1080}
    assert get_national_values(Study()) == {("QTR", "2018Q1"): 540, **expected_recent}
    assert (
        get_national_values(Study(first_delivered_quarter="2018Q4")) == expected_recent
    )
