"""Input table schemas and column groups shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

PERIOD = ["sale_year", "sale_quarter", "sale_month"]
LOCATION_COLUMNS = ["province", "city", "district"]
MEASURE_COLUMNS = ["units", "amount"]
FACT_KEY = ["facility", "sale_month", "market", "packid"]
FACT_COLUMNS = [
    "facility",
    *PERIOD,
    *LOCATION_COLUMNS,
    "market",
    "packid",
    *MEASURE_COLUMNS,
]


class SchemaError(ValueError):
    """Raised when an input's columns or types do not match its declared schema."""


def _build_schema(*groups: tuple[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, dtype) for names, dtype in groups for name in names.split()]
    )


SCHEMAS = {
    "raw_feed": _build_schema(
        ("line_no", LONG),
        ("feed", TEXT),
        ("landed_at", TimestampType()),
        ("sale_year", INT),
        ("sale_quarter", TEXT),
        ("sale_month", INT),
        ("province city district hospital atc4 molecule packcode", TEXT),
        ("price volume amount", DOUBLE),
    ),
    "coded_feed": _build_schema(
        ("sale_month facility packcode", TEXT), ("units amount", DOUBLE)
    ),
    "panel_facts": _build_schema(
        (
            "facility sale_year sale_quarter sale_month province city district market packid",
            TEXT,
        ),
        ("units amount", DOUBLE),
    ),
    "facility_list": _build_schema(
        ("row_no", LONG), ("facility hospital alias_name province city district", TEXT)
    ),
    "facility_universe": _build_schema(
        ("row_no", LONG),
        ("facility province city district", TEXT),
        ("drug_income", DOUBLE),
    ),
    "deliveries": _build_schema(
        ("row_no delivery_id", LONG),
        (
            "channel province city period_type period_label market packcode atc3 molecule",
            TEXT,
        ),
        ("product pack_desc corp class2 class3 product_cn route", TEXT),
        ("amount units dosage_units", DOUBLE),
    ),
    "city_list": _build_schema(
        ("row_no", LONG), ("city", TEXT), ("city_tier", DOUBLE), ("city_en", TEXT)
    ),
    "market_defs": _build_schema(
        ("row_no", LONG),
        ("atc3 molecule market drug_kind product", TEXT),
        ("mat_amount", DOUBLE),
    ),
    "pack_audit": _build_schema(
        ("row_no", LONG),
        ("packid corp mnf_type atc3 atc4 molecule product pack_desc", TEXT),
    ),
    "pack_master": _build_schema(
        ("row_no", LONG),
        ("edition", INT),
        ("packid corp corp_cn mnf_type atc3 atc4 atc3_cn molecule molecule_cn", TEXT),
        ("product product_cn pack_desc route", TEXT),
    ),
    "award_sheets": _build_schema(
        ("row_no", LONG),
        ("sheet", INT),
        ("province city molecule_cn pack_text award_serial start_serial", TEXT),
    ),
    "price_overrides": _build_schema(
        ("row_no", LONG), ("channel city market molecule product packid", TEXT)
    ),
}

# Non-nullable columns, in addition to row_no and line_no.
REQUIRED_COLUMNS = {
    "raw_feed": ["feed", "landed_at", *PERIOD],
    "coded_feed": ["sale_month"],
    "panel_facts": ["facility", *PERIOD, "market", *MEASURE_COLUMNS],
    "deliveries": "delivery_id channel city period_type period_label market packcode".split(),
    "city_list": ["city"],
    "market_defs": ["atc3", "molecule"],
    "pack_audit": ["packid"],
    "pack_master": ["edition", "packid"],
    "award_sheets": ["sheet"],
    "price_overrides": ["channel", "city", "market", "packid"],
}

# Wide-format tables add one double column per measure each quarter, e.g. amount_2020q3.
QUARTERLY_MEASURES = {"pack_audit": ("units", "amount"), "price_overrides": ("price",)}


def quarter_column(measure: str, quarter: str) -> str:
    return f"{measure}_{quarter.lower()}"


def drop_fields(schema: StructType, *names: str) -> StructType:
    return StructType([field for field in schema if field.name not in names])
