"""Lookup tables derived from the manually maintained register of facility names and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)

from panelcast.functions.aggregates import first_non_null_values, first_row
from panelcast.operators.components import connected_components
from panelcast.operators.joins import join_on
from panelcast.sources.schemas import LOCATION_COLUMNS

NAME_ADDRESS_KEY = [*LOCATION_COLUMNS, "hospital"]


def explode_facility_names(register: DataFrame) -> DataFrame:
    """Explode each register row into one row per official name or alias, in column `hospital`."""
    names = array(
        struct(col("hospital"), lit(True).alias("is_official")),
        struct(col("alias_name").alias("hospital"), lit(False).alias("is_official")),
    )
    exploded = register.select("row_no", "facility", *LOCATION_COLUMNS, inline(names))
    return exploded.where(col("hospital").isNotNull())


def get_coded_names(register: DataFrame) -> DataFrame:
    """Return the official names and aliases that have a facility code."""
    return explode_facility_names(register.where(col("facility").isNotNull()))


def name_map(register: DataFrame) -> DataFrame:
    """Map each name and address to its facility code.

    The earliest row takes precedence. Official names and aliases are deduplicated separately, so
    a name maps to at most two codes.
    """
    earliest_codes = (
        get_coded_names(register)
        .groupBy(*NAME_ADDRESS_KEY, "is_official")
        .agg(*first_row("facility"))
    )
    return earliest_codes.groupBy(*NAME_ADDRESS_KEY, "facility").agg(
        F.max("is_official").alias("is_official")
    )


def resolve_facility_locations(names: DataFrame) -> DataFrame:
    """Pick one location per `name_map` code: official names first, then by alphabetical address."""
    nulls_last = [
        key for name in LOCATION_COLUMNS for key in (col(name).isNull(), col(name))
    ]
    return names.groupBy("facility").agg(
        *first_non_null_values(
            *LOCATION_COLUMNS, order=struct(~col("is_official"), *nulls_last)
        ),
        count_distinct(struct(*LOCATION_COLUMNS)).alias("n_addresses"),
        count_distinct("hospital").alias("n_names"),
    )


def group_linked_codes(register: DataFrame) -> DataFrame:
    """Group the codes that share a name and full address, directly or transitively.

    Each code is linked only to the smallest code with the same name, so a name shared by many
    codes adds one edge per code rather than one per pair.
    """
    names = get_coded_names(register).dropna(subset=LOCATION_COLUMNS)
    shared_names = (
        names.groupBy(NAME_ADDRESS_KEY)
        .agg(F.min("facility").alias("smallest"), F.max("facility").alias("largest"))
        .where(col("smallest") < col("largest"))
    )
    edges = join_on(names, shared_names, NAME_ADDRESS_KEY).select(
        "facility", "smallest"
    )
    components = connected_components(edges).toDF("facility", "group_code")
    grouped = (
        register.select("facility")
        .dropna()
        .distinct()
        .join(components, "facility", "left")
        .withColumn("group_code", coalesce("group_code", "facility"))
    )
    group_sizes = components.groupBy("group_code").agg(
        (count("*") + 1).alias("group_size")
    )
    return join_on(grouped, group_sizes, ["group_code"], "left").fillna(
        {"group_size": 1}
    )


def select_preferred_locations(df: DataFrame, rank_col: str) -> DataFrame:
    """Pick each facility's first non-null value per location column, by `rank_col` then value."""
    agg_exprs = [
        first_non_null_values(name, order=struct(rank_col, name))[0]
        for name in LOCATION_COLUMNS
    ]
    return (
        df.select("facility", rank_col, *LOCATION_COLUMNS)
        .distinct()
        .groupBy("facility")
        .agg(*agg_exprs)
    )


def get_panel_locations(panel: DataFrame) -> DataFrame:
    """Return one location per panel facility, ignoring nulls where another row has a value."""
    locations = panel.select("facility", *LOCATION_COLUMNS).distinct()
    return locations.groupBy("facility").agg(
        *(F.min(name).alias(name) for name in LOCATION_COLUMNS)
    )
