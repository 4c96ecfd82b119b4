"""Data quality rules that jobs rely on but a schema cannot express."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, lit

from panelcast import codebook
from panelcast.functions.numeric import all_positive
from panelcast.functions.periods import is_valid_month, quarter_of, extract_year
from panelcast.operators.reshape import union_by_name
from panelcast.sources.schemas import (
    FACT_KEY,
    MEASURE_COLUMNS,
    LOCATION_COLUMNS,
    REQUIRED_COLUMNS,
)


def count_rule_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Return (input, rule, n_breaches) for each rule of an input table, including passing rules."""
    row_number_cols = [
        column for column in ("row_no", "line_no") if column in df.columns
    ]
    required_not_null = lit(True)
    for column in (*row_number_cols, *REQUIRED_COLUMNS.get(table_name, ())):
        required_not_null &= col(column).isNotNull()
    row_rules = {
        "required columns are filled": required_not_null,
        **_get_content_rules(table_name),
    }

    violation_exprs = [
        count_if(~condition.eqNullSafe(True)).alias(rule)
        for rule, condition in row_rules.items()
    ]
    counts = [
        df.agg(*violation_exprs).unpivot([], list(row_rules), "rule", "n_breaches")
    ]
    key = FACT_KEY if table_name == "panel_facts" else row_number_cols
    if key:
        counts.append(_count_duplicate_keys(df, key, "the key is unique"))
    if table_name == "panel_facts":
        locations = df.select("facility", *LOCATION_COLUMNS).distinct()
        counts.append(
            _count_duplicate_keys(locations, ["facility"], "a facility has one place")
        )
    return union_by_name(counts).select(
        lit(table_name).alias("input"), "rule", "n_breaches"
    )


def _get_content_rules(table_name: str) -> dict[str, Column]:
    month = col("sale_month").cast("string")
    is_valid_period = (
        is_valid_month(month)
        & (col("sale_quarter") == quarter_of(month))
        & (col("sale_year").cast("string") == extract_year(month))
    )
    prefix_pattern = (
        f"{codebook.QUARTERLY} |{codebook.ROLLING_YEAR} {codebook.ROLLING_YEAR}"
    )
    typed_label = concat_ws(" ", "period_type", "period_label")
    period_rule = "period labels are valid and agree"
    return {
        "raw_feed": {period_rule: is_valid_period},
        "panel_facts": {
            period_rule: is_valid_period,
            "measures are positive": all_positive(*MEASURE_COLUMNS),
        },
        "deliveries": {
            period_rule: typed_label.rlike(rf"\A({prefix_pattern})[0-9]{{4}}Q[1-4]\z")
        },
    }.get(table_name, {})


def _count_duplicate_keys(df: DataFrame, key: list[str], rule: str) -> DataFrame:
    """Return a single row with the number of keys that occur more than once."""
    duplicates = df.groupBy(key).count().where(col("count") > 1)
    return duplicates.agg(lit(rule).alias("rule"), count("*").alias("n_breaches"))
