"""Projection and pricing tests on inputs small enough to verify by hand."""

import pytest
from panelcast.operators import projection, universe
from panelcast.operators.pricing import PriceHierarchy
from tests.rows import rows_to_dict, make_fact_row

LISTING_SCHEMA = (
    "facility string, province string, city string, district string, drug_income double"
)


@pytest.fixture
def listing(frame):
    def make_listing(*facilities):
        return frame(
            f"row_no bigint, {LISTING_SCHEMA}",
            [(n, *row) for n, row in enumerate(facilities)],
        )

    return make_listing


def test_unsampled_facility_sales_are_proportional_to_size(frame, listing):
    sample = [
        make_fact_row("A", "201901", 60),
        make_fact_row("idle", "201902", 3),
        make_fact_row("unlisted", "201901", 7),
    ]
    facilities = listing(
        ("A", "P省", "C市", "D", 10),
        ("idle", "P", "C", "D", 20),
        ("B", "P", "C", "D", 15),
        ("C", "P", "C", "E", 45),
        ("abroad", "Q", "K", "D", 10),
    )
    sales = projection.project_to_provinces(
        frame("panel_facts", sample), facilities
    ).sales()
    actual = rows_to_dict(
        sales.where("sale_month = '201901'"), "district flag_sample", "amount"
    )
    assert actual == {("D", 1): 67, ("D", 0): 30, ("E", 0): 90}


@pytest.mark.parametrize(("n_sampled", "flags"), [(3, {0, 1}), (4, {1})])
def test_pool_with_80_percent_sample_coverage_is_not_projected(
    frame, listing, n_sampled, flags
):
    sample = frame(
        "panel_facts", [make_fact_row(f"F{n}", "201901", 1) for n in range(n_sampled)]
    )
    facilities = listing(*((f"F{n}", "P", "C", "D", 10) for n in range(5)))
    sales = projection.project_to_provinces(sample, facilities).sales()
    assert rows_to_dict(sales, "flag_sample", "amount").keys() == flags


def test_pack_counts_include_projected_packs(frame, listing):
    sample = [
        make_fact_row("A", "201901", 1),
        make_fact_row("A", "201902", 1, packid="2"),
        *(
            make_fact_row("unlisted", "201901", 1, district="E", packid=pack)
            for pack in "23"
        ),
        make_fact_row("alone", "201901", 1, district="nowhere"),
    ]
    facilities = listing(
        *((name, "P", "C", district, 10) for name, district in zip("ABC", "DEF"))
    )
    projected = projection.project_to_provinces(
        frame("panel_facts", sample), facilities
    )
    counts = rows_to_dict(projected.pack_counts(), "district", "n_packs")
    assert counts == {"D": 2, "E": 3, "F": 2, "nowhere": 1}


def test_match_sampled_districts_breaks_ties_deterministically(frame, listing):
    sampled_districts = [
        ("B", "low", 10),
        ("B", "high", 30),
        ("A", "y", 50),
        ("A", "x", 50),
    ]
    sample = [
        make_fact_row(name, "201901", 1, city=city, district=name)
        for city, name, _ in sampled_districts
    ]
    districts = [*sampled_districts, ("B", "twenty", 20), ("B", "forty", 40)]
    facilities = listing(
        *((name, "P", city, name, size) for city, name, size in districts)
    )
    universe_df = universe.build_universe(facilities, frame("panel_facts", sample))
    matches = projection.match_sampled_districts(
        universe.compute_district_sizes(universe_df)
    )
    self_matches = {name: name for _, name, _ in sampled_districts}
    assert rows_to_dict(matches, "district", "sample_district") == self_matches | {
        "twenty": "high",
        "forty": "x",
    }


def test_price_hierarchy_falls_back_to_first_level_with_sales(frame):
    facts = [
        make_fact_row("A", "201901", 10),
        make_fact_row("A", "201904", 60, units=3.0),
        make_fact_row("B", "201907", 30, city="C2"),
        make_fact_row("C", "201910", 50, province=None, city="K"),
    ]
    expected = {
        ("P", "C", "2019Q1"): (1, 10),
        ("P", "C", "2019Q3"): (2, 17.5),
        ("P", None, "2019Q3"): (3, 30),
        ("P", "C3", "2019Q4"): (4, 20),
        ("Q", "K", "2019Q4"): (5, 50),
        (None, "K", "2019Q4"): (1, 50),
        ("P", "C", "2020Q1"): (None, None),
    }
    schema = "province string, city string, sale_quarter string, packid string, amount double"
    sales = frame(schema, [(*key, "1000002", 100.0) for key in expected])
    repriced = PriceHierarchy(frame("panel_facts", facts)).reprice(sales)
    assert (
        rows_to_dict(repriced, "province city sale_quarter", "price_level price")
        == expected
    )

    repriced_by_year = PriceHierarchy(frame("panel_facts", facts[:3])).reprice(
        sales.where("province = 'Q'")
    )
    assert rows_to_dict(repriced_by_year, "price_level", "price units") == {6: (20, 5)}
