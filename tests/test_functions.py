from datetime import date
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, struct

from panelcast import Months
from panelcast.functions import classes, numeric, packs, periods, text


@pytest.fixture
def check(frame):
    """Return a helper asserting that a column function maps each dict key to its value."""

    def assert_mapping(func, expected, data_type="string"):
        df = frame(f"value {data_type}", [(value,) for value in expected])
        assert dict(df.select("value", func(col("value"))).collect()) == expected

    return assert_mapping


def test_pack_ids_are_zero_padded_but_never_truncated(check):
    check(
        packs.pack_id,
        {"60212": "0060212", "12345678": "12345678", "": "0000000", None: None},
    )


def test_typed_pack_ids_must_be_integers(check):
    valid = {
        " 60212.0 ": "0060212",
        "000060212": "0060212",
        "0": "0000000",
        "100": "0000100",
    }
    invalid = dict.fromkeys(["60212.5", "6e4", "待定", "６０", "60212\n", "", None])
    check(packs.typed_pack_id, valid | invalid)


def test_renumbering_keeps_only_the_variant(check):
    check(
        packs.renumbered,
        {"4777502": "5890602", "06470029": "6489502", "1234567": "1234567"},
    )


def test_recodes_depend_on_city_and_do_not_chain(check):
    check(
        lambda pack: packs.recode_pack_id(pack, lit("玄京")),
        {"0243306": "0243304", None: None},
    )
    expected_by_city = {"玄京": "1065106", "樾宁": "1065102", None: "1065102"}
    check(lambda city: packs.recode_pack_id(lit("1065108"), city), expected_by_city)


def test_brand_strips_manufacturer_code(check):
    check(packs.brand, {"ALPHA PLUS         XYZ": "ALPHA PLUS", "AB": "", None: None})


def test_parses_pack_description_into_form_strength_and_size(check):
    expected = {
        "TAB SC 5MG 28": ("TAB SC", "5MG", 28),
        "  TAB\tSLOW 3%   20G　7.9": ("TAB SLOW", "3% 20G", 7),
        "CAP 5MG": ("CAP", "", None),
        "TAB 10MG 14 ": ("TAB", "10MG 14", None),
        "LIQ ５ML 3": ("LIQ", "５ML", 3),
        "TAB 1234567890": ("TAB", "", None),
        "5MG": ("", None, None),
        "PLAIN TAB": (None, None, None),
        None: (None, None, None),
    }
    check(
        lambda description: struct(*packs.parse_pack_description(description).values()),
        expected,
    )


def test_strips_suffixes_from_province_and_city_names(check):
    check(text.province_name, {"樾原省": "樾原", "玄京市": "玄京", None: None})
    check(
        lambda city: text.normalize_feed_city_name(city, "玄京"),
        {"市辖区": "玄京", "津市市": "津"},
    )


def test_half_even_matches_decimal_rounding(check):
    values = [Decimal(thousandths) / 1000 for thousandths in range(-2_000, 30_000, 5)]
    for decimals in (0, 2):
        step = Decimal(1).scaleb(-decimals)
        expected = {
            float(value): float(value.quantize(step, ROUND_HALF_EVEN))
            for value in values
        }
        check(
            lambda value, scale=decimals: numeric.half_even(value, scale),
            expected,
            "double",
        )


def test_half_even_tolerates_floating_point_error(check):
    check(
        numeric.half_even, {2.5 + 1e-10: 2.0, 3.5 - 1e-10: 4.0, 2.50001: 3.0}, "double"
    )


def test_clip_upper_preserves_nulls(check):
    check(
        lambda value: numeric.clip_upper(value, 3.0),
        {4.0: 3.0, -1.0: -1.0, None: None},
        "double",
    )


def test_jitter_is_uniform_and_independent_of_partitioning(spark):
    keys_df = spark.range(20_000).select(col("id").cast("string"))
    jitter = numeric.deterministic_jitter(0.05, 1, "id")
    jitter_by_id = dict(keys_df.select("id", jitter).collect())
    assert dict(keys_df.repartition(3).select("id", jitter).collect()) == jitter_by_id
    counts, _ = np.histogram(list(jitter_by_id.values()), bins=10, range=(-0.05, 0.05))
    assert counts.sum() == 20_000
    assert counts == pytest.approx(2_000, rel=0.1)


def test_magnitude_buckets_are_monotonic(frame):
    values = [-1e300, -7.0, -1e-20, 0.0, 1e-20, 0.5, 1.0, 1.01, 1e9, 1e300]
    df = frame("value double", [(value,) for value in values])
    buckets = dict(df.select("value", numeric.magnitude_bucket(col("value"))).collect())
    assert [buckets[value] for value in values] == sorted(buckets.values())
    assert buckets[1.0] < buckets[1.01]


def test_period_label_conversion_and_arithmetic(check):
    check(
        periods.quarter_of, {"201903": "2019Q1", "201910": "2019Q4", "201713": "2017"}
    )
    check(
        lambda label: periods.add_years(label, 2), {"2017": "2019", "2017Q2": "2019Q2"}
    )
    next_month = {"201912": "202001", "201901": "201902"}
    check(
        lambda month: periods.to_month_label(periods.to_month_index(month) + 1),
        next_month,
    )


def test_rolling_years_are_anchored_to_last_month(check):
    expected = {
        "2020Q3": "MAT20Q3",
        "2019Q4": "MAT20Q3",
        "2018Q4": "MAT19Q3",
        "2018Q3": None,
    }
    check(lambda quarter: periods.rolling_year_label(quarter, "202009"), expected)


def test_parses_spreadsheet_serial_dates(check):
    valid = {"43831": date(2020, 1, 1), " 43831.75 ": date(2020, 1, 1)}
    check(
        periods.spreadsheet_date,
        valid | dict.fromkeys(["43831.", "1234567", "四月", None]),
    )


def test_month_range_contains_only_valid_labels(check):
    month_range = Months("201711", "201802")
    assert month_range.labels == ["201711", "201712", "201801", "201802"]
    assert month_range.quarters == ["2017Q4", "2018Q1"]
    assert month_range.shifted(-12) == Months("201611", "201702")
    check(
        lambda _: month_range.hold("value"),
        {"201712": True, "201713": False, "201803": False},
    )
    with pytest.raises(ValueError, match="not a span"):
        Months("201802", "201711")


def test_therapy_classes_and_split_factor_depend_on_market(frame):
    expected = {
        ("HTN", "C08A", "C08A0", "M"): ("CCB", None, 0.9),
        ("IHD", "C07A", "C07A0", "M"): ("BB", None, 0.25),
        ("IHD", "C09D", "C09D3", "M"): (None, "A+C FDC", 1.0),
        ("HTN", "C09A", "C09B1", "M"): ("RAASi Plain", "ACEi PLAIN", 1.0),
        ("IHD", "C01D", None, "TAVOMEZINE"): ("TMZ", None, 1.0),
        ("IHD", "C01D", None, None): (None, None, 1.0),
        ("Venous Disease", "V03X", None, None): ("TCM", None, 1.0),
        ("HTN", None, None, None): (None, None, 1.0),
    }
    df = frame("market string, atc3 string, atc4 string, molecule string", expected)
    labels = struct(classes.class2(), classes.class3(), classes.market_split_factor())
    assert dict(df.select(struct("*"), labels).collect()) == expected


def test_unknown_manufacturer_type_has_null_labels(frame):
    expected = {"L": ("仿制", "Local"), "J": ("原研", "MNC"), None: (None, None)}
    df = frame("mnf_type string", [(mnf_type,) for mnf_type in expected])
    labels = struct(*classes.manufacturer_label_columns().values())
    assert dict(df.select("mnf_type", labels).collect()) == expected
