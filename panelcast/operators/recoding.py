"""Restate panel history using facility merge and pack recode mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if

from panelcast.functions.aggregates import sum_columns_or_zero
from panelcast.operators.facilities import select_preferred_locations
from panelcast.operators.joins import join_on
from panelcast.operators.quality import DataQualityError, require_unique
from panelcast.sources.schemas import FACT_COLUMNS, MEASURE_COLUMNS, PERIOD
from panelcast.sources.scratch import materialize

MERGE_COLUMNS = ("facility", "replacement")
RULE_COLUMNS = ("city", "packid", "replacement")


def validate_code_mapping(mapping: DataFrame) -> DataFrame:
    """Deduplicate and validate a code mapping.

    Raises if a code or replacement is null, or a code has multiple replacements in one scope.
    """
    mapping = materialize(mapping.distinct(), "code-list")
    *scope_cols, code_col, replacement_col = mapping.columns
    if invalid_row := mapping.where(
        col(code_col).isNull() | col(replacement_col).isNull()
    ).first():
        raise DataQualityError(
            f"a code or its replacement is missing in {invalid_row.asDict()}"
        )
    require_unique(mapping, [*scope_cols, code_col])
    return mapping


def recode_panel(
    panel: DataFrame, facility_merges: DataFrame, pack_rules: DataFrame
) -> DataFrame:
    """Recode and re-aggregate the panel; `n_recoded` counts changed input rows per output row.

    Both mappings must come from `validate_code_mapping`. Each row is recoded once, so mappings
    are not transitive. A city-specific rule takes precedence over one with a null city. A merged
    facility takes each location column from the smallest old code with a non-null value.
    """
    city_rules = pack_rules.where(col("city").isNotNull()).withColumnRenamed(
        "replacement", "local"
    )
    global_rules = pack_rules.where(col("city").isNull()).select(
        "packid", "replacement"
    )
    new_packid = coalesce("local", "replacement", "packid")
    remapped = (
        panel.join(facility_merges, "facility", "left")
        .withColumn("old_code", col("facility"))
        .withColumn("facility", coalesce("replacement", "facility"))
        .drop("replacement")
    )
    is_changed = (col("facility") != col("old_code")) | (new_packid != col("packid"))
    totals = (
        remapped.join(city_rules, ["city", "packid"], "left")
        .join(global_rules, "packid", "left")
        .withColumns({"is_changed": is_changed, "packid": new_packid})
        .groupBy("facility", *PERIOD, "market", "packid")
        .agg(
            *sum_columns_or_zero(*MEASURE_COLUMNS),
            count_if("is_changed").alias("n_recoded"),
        )
    )
    locations = select_preferred_locations(remapped, "old_code")
    return join_on(totals, locations, ["facility"]).select(*FACT_COLUMNS, "n_recoded")
