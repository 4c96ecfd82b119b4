"""Tests for imputation on panels small enough to verify by hand."""

import pytest

from panelcast import Study
from panelcast.operators import donors, growth, imputation
from tests.rough_tables import write_table
from tests.rows import rows_to_dict, make_fact_row

STOPPED = "沧浦"
CAPITAL = "玄京"
PAUSED = "炎岭"
PARTIAL = "碧屿"


def test_distance_is_scaled_by_donor_standard_deviation(frame):
    panel = [
        make_fact_row("T", "201701", 12, province=STOPPED),
        make_fact_row("T", "201701", 12, province=STOPPED, market="IHD"),
        make_fact_row("T", "201702", 999, province=STOPPED),
        *(
            make_fact_row(f"D{n}", "201701", 10 * n, province=CAPITAL)
            for n in (1, 2, 3)
        ),
        *(make_fact_row(f"D{n}", "201702", 5, province=CAPITAL) for n in (1, 2, 3)),
        make_fact_row("elsewhere", "201701", 12),
    ]
    donors_df = imputation.stopped_province_donors(frame("panel_facts", panel))
    expected = {(1, "D1"): 0.2, (2, "D2"): 0.8, (3, "D3"): 1.8}
    assert rows_to_dict(donors_df, "knn_level donor", "distance") == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("scheme", "weights"),
    [
        ("proportional", [4 / 7, 2 / 7, 1 / 7]),
        ("sequential", [4 / 7, 14 / 37, 0.25 / (4 / 7 + 14 / 37 + 0.25)]),
    ],
)
def test_donor_weighting_schemes(frame, scheme, weights):
    distances = [("T", 1, 0.0), ("T", 2, 1.0), ("T", 3, 3.0), ("single", 1, 9.0)]
    neighbours_df = frame("facility string, knn_level int, distance double", distances)
    actual = rows_to_dict(
        donors.with_donor_weights(neighbours_df, scheme), "facility knn_level", "weight"
    )
    assert [actual["T", level] for level in (1, 2, 3)] == pytest.approx(weights)
    assert actual["single", 1] == 1


def test_deduplication_ignores_floating_point_error_when_rounding_is_set(frame):
    sales = [
        make_fact_row("F", "201701", 0.1 + 0.2),
        make_fact_row("F", "201701", 0.3, market="IHD"),
    ]
    panel = frame("panel_facts", sales)
    assert donors.deduplicate_sales(panel).count() == 2
    assert donors.deduplicate_sales(panel, Study(amount_decimals=6)).count() == 1


def test_growth_outliers_are_replaced_per_year(frame):
    growth_by_year = {"2017": [None, 0.5, 1.1, 1.3, 2.0, 7.0], "2018": [1.0, 9.0]}
    rows = [
        (year, value) for year, values in growth_by_year.items() for value in values
    ]
    cleaned_df = growth.clean_growth(frame("sale_year string, raw_growth double", rows))
    actual = rows_to_dict(cleaned_df, "sale_year raw_growth", "growth")
    assert [actual["2017", value] for value in growth_by_year["2017"]] == pytest.approx(
        [1.0, 0.5, 1.1, 1.3, 2.0, 1.2]
    )
    assert (
        actual["2018", 9.0] == 3.0
    ), "with nothing between the quartiles, the cap stands"


def test_growth_compounds_and_packs_without_donor_sales_are_dropped(frame):
    donor_sales = {"201705": 10, "201805": 20, "201905": 10}
    panel = frame(
        "panel_facts",
        [
            make_fact_row("T", "201705", 7, province=STOPPED),
            make_fact_row("T", "201703", 1, province=STOPPED),
            *(
                make_fact_row("D", month, amount, province=CAPITAL)
                for month, amount in donor_sales.items()
            ),
        ],
    )
    imputed_df = imputation.stopped_province_rows(
        panel, imputation.stopped_province_donors(panel)
    )
    assert rows_to_dict(
        imputed_df, "sale_year sale_quarter sale_month", "units amount flag"
    ) == {
        ("2018", "2018Q2", "201805"): (2, 14, 1),
        ("2019", "2019Q2", "201905"): (1, 7, 1),
    }


def test_falls_back_to_audit_growth_without_donors(spark, frame, tmp_path):
    amounts = {"amount_2017q2": 0.0, "amount_2018q2": 10.0, "amount_2019q2": 15.0}
    write_table(tmp_path, "pack_audit", [{"row_no": 1, "packid": "1000002", **amounts}])
    audit_df = spark.read.parquet(str(tmp_path / "pack_audit.parquet"))
    panel = frame("panel_facts", [make_fact_row("T", "201705", 10, province=STOPPED)])
    neighbours_df = imputation.stopped_province_donors(panel)
    imputed_df = imputation.impute_stopped_province_with_audit(
        panel, neighbours_df, audit_df
    )

    first, second, third = imputed_df.orderBy("sale_month").collect()
    assert (first.growth_source, first.growth, first.amount) == ("audit", 3, 30)
    assert second.source_growth == 1.5
    assert second.amount == pytest.approx(30 * (1.5 + second.jitter))
    assert third.amount == pytest.approx(second.amount * third.jitter)


def test_paused_facilities_are_detected_or_configured(frame):
    sales = [("gone", "201811", 4), ("A", "201811", 10), ("A", "201911", 15)]
    panel = frame(
        "panel_facts", [make_fact_row(*sale, province=PAUSED) for sale in sales]
    )
    detected_df = imputation.impute_paused_facilities(panel)
    assert rows_to_dict(detected_df, "facility sale_month", "amount") == {
        ("gone", "201911"): 6
    }

    sales += [("B", "201811", 8), ("B", "201911", 1)]
    panel = frame(
        "panel_facts", [make_fact_row(*sale, province=PAUSED) for sale in sales]
    )
    configured_df = imputation.impute_paused_facilities(
        panel, Study(paused_facilities=("gone", "B"))
    )
    assert rows_to_dict(configured_df, "facility", "amount") == {"gone": 6, "B": 12}


def test_imputes_only_the_three_provinces_with_missing_data(frame):
    panel = [
        make_fact_row("gone", "201811", 4, province=PAUSED),
        make_fact_row("gone", "201812", 4, province=None),
        make_fact_row("stopped", "201803", 1, province=STOPPED),
        make_fact_row("stopped", "201802", 1, province=None),
        make_fact_row("lacking", "201801", 5, province=PARTIAL),
        make_fact_row("lacking", "201802", 5, province=None),
        make_fact_row("lender", "201801", 9, market="Venous Disease"),
    ]
    imputed_rows = (
        imputation.completed_panel(frame("panel_facts", panel))
        .where("flag = 1")
        .collect()
    )
    assert {row.province for row in imputed_rows} == {STOPPED, PAUSED, PARTIAL}


def test_missing_market_is_not_rescaled_when_a_donor_lacks_the_pack(frame):
    panel = [
        make_fact_row("T", "201801", 5, province=PARTIAL, city="own"),
        make_fact_row("A", "201801", 9),
        make_fact_row("B", "201801", 9),
        make_fact_row("A", "201701", 100, market="Venous Disease"),
    ]
    imputed_df = imputation.missing_market_rows(frame("panel_facts", panel))
    assert rows_to_dict(imputed_df, "facility city sale_month", "amount") == {
        ("T", "own", "201701"): 50
    }


def test_only_imputation_candidates_are_joined_to_paused_facilities(frame, monkeypatch):
    study = Study()
    panel = [
        make_fact_row("stopped", study.stopped_after, 1, province=STOPPED),
        make_fact_row("paused", study.pause.shifted(-12).first, 2, province=PAUSED),
        make_fact_row("elsewhere", "201901", 3),
    ]
    original_with_mark = imputation.with_mark
    joined_facilities = []

    def spy_with_mark(df, *args):
        joined_facilities.extend(row.facility for row in df.collect())
        return original_with_mark(df, *args)

    monkeypatch.setattr(imputation, "with_mark", spy_with_mark)
    completed_df = imputation.completed_panel(frame("panel_facts", panel), study)
    assert sorted(joined_facilities) == ["paused", "stopped"]
    assert {row.facility for row in completed_df.where("flag = 1").collect()} == {
        "paused",
        "stopped",
    }
