"""Build the universe: all facilities nationwide, with their size, location and city tier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    try_divide,
    when,
)

from panelcast import codebook
from panelcast.functions.aggregates import first_non_null_values, sum_if_or_zero
from panelcast.functions.text import normalize_city_name, province_name
from panelcast.operators.facilities import get_panel_locations
from panelcast.operators.joins import join_on, get_replicate_key
from panelcast.sources.schemas import LOCATION_COLUMNS
from panelcast.sources.scratch import materialize


def sized_facilities(facility_list: DataFrame) -> DataFrame:
    """Return one row per facility with positive income; `est` sums its deduplicated branches."""
    return (
        facility_list.where(col("facility").isNotNull() & (col("drug_income") > 0))
        .withColumns(
            {
                "province": province_name(col("province")),
                "city": normalize_city_name(col("city")),
            }
        )
        .groupBy("facility", *LOCATION_COLUMNS, "drug_income")
        .agg(F.min("row_no").alias("row_no"))
        .groupBy("facility")
        .agg(
            *first_non_null_values(*LOCATION_COLUMNS), F.sum("drug_income").alias("est")
        )
    )


def build_universe(facility_list: DataFrame, sample: DataFrame) -> DataFrame:
    """Return facilities with a size and complete location; `flag_sample` is 1 if in `sample`.

    A sampled facility takes its location from its facts. The facility list is only a fallback
    for a null city or district.
    """
    sample_locations = get_panel_locations(sample).select(
        "facility", struct(*LOCATION_COLUMNS).alias("reported")
    )
    return resolve_universe_locations(
        sized_facilities(facility_list).join(sample_locations, "facility", "left")
    )


def resolve_universe_locations(facilities: DataFrame) -> DataFrame:
    """Resolve locations and flag sampled facilities, as described in `build_universe`.

    Expects `sized_facilities` output with a `reported` location struct, null if not sampled.
    """
    is_sampled = col("reported").isNotNull()
    province = when(is_sampled, col("reported.province")).otherwise(col("province"))
    return facilities.select(
        *get_replicate_key(facilities, "facility"),
        province.alias("province"),
        coalesce("reported.city", "city").alias("city"),
        coalesce("reported.district", "district").alias("district"),
        "est",
        is_sampled.cast("int").alias("flag_sample"),
    ).dropna(subset=LOCATION_COLUMNS)


def compute_district_sizes(universe: DataFrame) -> DataFrame:
    """Aggregate facility counts and sizes per district.

    The result is materialized because district matching compares the sums exactly.
    """
    is_sampled = col("flag_sample") == 1
    sizes = universe.groupBy(get_replicate_key(universe, *LOCATION_COLUMNS)).agg(
        count("*").alias("n_facilities"),
        count_if(is_sampled).alias("n_sampled"),
        F.sum("est").alias("est"),
        avg("est").alias("mean_est"),
        sum_if_or_zero(is_sampled, "est").alias("sampled_est"),
        sum_if_or_zero(~is_sampled, "est").alias("unsampled_est"),
    )
    return materialize(sizes, "districts")


def _get_city_tiers(city_list: DataFrame) -> DataFrame:
    """Return each listed city's first non-null `city_tier` and its effective `tier`."""
    first_tiers = city_list.groupBy("city").agg(*first_non_null_values("city_tier"))
    return first_tiers.withColumn(
        "tier", coalesce("city_tier", lit(codebook.BLANK_TIER))
    )


def with_tier(df: DataFrame, city_list: DataFrame) -> DataFrame:
    """Add the effective `tier` of each row's city."""
    tiers = _get_city_tiers(city_list).select("city", "tier")
    return df.join(tiers, "city", "left").fillna({"tier": codebook.UNLISTED_TIER})


def build_tier_overview(city_list: DataFrame, facility_list: DataFrame) -> DataFrame:
    """Return all tiers of the cities in either list, with the tier source and facility count."""
    tier_source = when(col("city_tier").isNull(), "blank").otherwise("listed")
    default_tiers = _get_city_tiers(city_list).select(
        "city", "tier", tier_source.alias("tier_source")
    )
    listed_tiers = (
        city_list.join(default_tiers, "city")
        .select("city", coalesce("city_tier", "tier").alias("tier"), "tier_source")
        .distinct()
    )
    facility_counts = (
        facility_list.where(col("city").isNotNull())
        .groupBy(normalize_city_name(col("city")).alias("city"))
        .agg(count_distinct("facility").alias("n_facilities"))
    )
    return listed_tiers.join(facility_counts, "city", "full").fillna(
        {"tier": codebook.UNLISTED_TIER, "tier_source": "unlisted", "n_facilities": 0}
    )


def find_facilities_outside_universe(
    facility_list: DataFrame, sample: DataFrame
) -> DataFrame:
    """Return sampled facilities not in the universe, with the reason and province sales share."""
    sales = sample.groupBy("facility", *LOCATION_COLUMNS).agg(
        count("*").alias("n_rows"), F.sum("amount").alias("amount")
    )
    sales = materialize(sales, "facility-sales")
    province_totals = sales.groupBy("province").agg(
        F.sum("amount").alias("province_amount")
    )
    reason = when(F.max("drug_income") > 0, "no_place").otherwise("no_size")
    unmatched = (
        sales.join(build_universe(facility_list, sales), "facility", "left_anti")
        .groupBy("facility")
        .agg(
            *(F.min(name).alias(name) for name in LOCATION_COLUMNS),
            F.sum("n_rows").alias("n_rows"),
            F.sum("amount").alias("amount"),
        )
        .join(
            facility_list.groupBy("facility").agg(reason.alias("reason")),
            "facility",
            "left",
        )
        .fillna({"reason": "not_listed"})
    )
    share = try_divide("amount", "province_amount").alias("province_share")
    return join_on(unmatched, province_totals, ["province"]).select(
        "facility", *LOCATION_COLUMNS, "reason", "n_rows", "amount", share
    )
