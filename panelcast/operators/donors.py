"""Donor selection: find the facilities whose monthly sales are most similar to a target's."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    stddev_samp,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from panelcast.functions.lookups import lookup
from panelcast.functions.numeric import round_to_decimals
from panelcast.functions.periods import Months
from panelcast.operators.neighbour_graph import approximate_neighbours
from panelcast.operators.neighbours import nearest_neighbours
from panelcast.sources.schemas import LOCATION_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

# Relative tolerance for floating-point differences caused by summation order.
_SUM_TOLERANCE = 1e-13


class Search(NamedTuple):
    """A donor search: predicates that select targets and donors, and the months to compare."""

    is_target: Column
    is_donor: Column
    months: Months


def filter_to_provinces(panel: DataFrame, *provinces: str) -> DataFrame:
    """Keep rows in the given provinces, and rows with a null province that may belong to them."""
    return panel.where(col("province").isin(*provinces) | col("province").isNull())


def deduplicate_sales(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Deduplicate sales, which the panel repeats for every market of their molecule."""
    return panel.select(_get_sale_columns(study)).distinct()


def _get_sale_columns(study: Study) -> list[Column | str]:
    amount = col("amount")
    if study.amount_decimals is not None:
        amount = round_to_decimals(amount, study.amount_decimals)
    return ["facility", "sale_month", "packid", amount.alias("amount")]


def monthly_sales(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Sum the deduplicated sales amounts per facility and month."""
    sales = deduplicate_sales(panel, study)
    return sales.groupBy("facility", "sale_month").agg(F.sum("amount").alias("amount"))


def build_sales_histories(
    panel: DataFrame, months: Months, study: Study = STUDY
) -> DataFrame:
    """Return the location and a monthly `sales` map for each facility that reports in `months`."""
    is_sale = col("is_sale")
    masked_columns = {
        **{
            name: when(is_sale, col(name))
            for name in ("sale_month", "packid", "amount")
        },
        **{name: when(~is_sale, col(name)) for name in LOCATION_COLUMNS},
    }
    month_entry = when(col("sale_month").isNotNull(), struct("sale_month", "amount"))
    sales_by_month = map_from_entries(collect_list(month_entry)).alias("sales")
    # One scan yields both distinct sales and distinct locations (rows with a null month). Grouping
    # by location keeps the large aggregations hash-based; min() on strings would force a sort.
    return (
        panel.where(months.hold())
        .select(
            *_get_sale_columns(study),
            *LOCATION_COLUMNS,
            explode(lit([True, False])).alias("is_sale"),
        )
        .withColumns(masked_columns)
        .distinct()
        .groupBy("facility", "sale_month", *LOCATION_COLUMNS)
        .agg(F.sum("amount").alias("amount"))
        .groupBy("facility")
        .agg(*(F.min(name).alias(name) for name in LOCATION_COLUMNS), sales_by_month)
    )


def materialize_histories(
    panel: DataFrame, months: Months, study: Study = STUDY
) -> DataFrame:
    """Materialize `build_sales_histories` for reuse across the passes of a donor search."""
    return materialize(build_sales_histories(panel, months, study), "histories")


def has_reports_in(months: Months) -> Column:
    """Return whether a sales history contains any of the given months."""
    return arrays_overlap(map_keys("sales"), lit(months.labels))


def get_reported_sales(months: Months) -> Column:
    """Return a history's sales as an array in calendar order, with null for unreported months."""
    return transform(lit(months.labels), lambda month: try_element_at("sales", month))


def profile(months: Months) -> Column:
    """Return a history's sales as an array in calendar order, with 0 for unreported months."""
    return transform(
        get_reported_sales(months), lambda amount: coalesce(amount, lit(0.0))
    )


def array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def find_nearest_donors(
    histories: DataFrame,
    searches: Mapping[str, Search],
    k: int,
    apart_by: str | None = None,
    exact: bool = True,
) -> DataFrame:
    """Return each target's k nearest donors as (search, facility, knn_level, donor, distance).

    All searches run in the same passes over the data. Each includes only the facilities that
    report in its months. Every month is scaled by its standard deviation across donors, so that
    months are weighted equally; months with zero variance are ignored. Donors with the same
    `apart_by` value as the target are excluded. If `exact` is false, an approximate search over a
    neighbour graph is used, whose cost per target is nearly independent of the number of donors.
    """

    def build_search_entry(name: str, search: Search) -> Column:
        role_flags = search.is_target.alias("is_target"), search.is_donor.alias(
            "is_donor"
        )
        sales = profile(search.months).alias("profile")
        entry = struct(lit(name).alias("search"), *role_flags, sales)
        return when(has_reports_in(search.months), entry)

    entries = array_compact(
        array(*(build_search_entry(*item) for item in searches.items()))
    )
    group = (col(apart_by) if apart_by else lit(None)).cast("string").alias("group")
    profiles = histories.select(col("facility").alias("id"), group, inline(entries))
    month_stats = (
        profiles.where("is_donor")
        .select("search", posexplode("profile").alias("month", "amount"))
        .groupBy("search", "month")
        .agg(
            stddev_samp("amount").alias("spread"), F.max(F.abs("amount")).alias("size")
        )
        .where(col("spread") > _SUM_TOLERANCE * col("size"))
    )
    scales = {
        name: [0.0] * len(search.months.labels) for name, search in searches.items()
    }
    for name, month, stddev, _ in month_stats.collect():
        scales[name][month] = 1 / stddev

    vector = zip_with(
        "profile", lookup(scales, col("search")), lambda x, scale: x * scale
    )
    points = profiles.withColumn("vector", vector)
    find_neighbours = nearest_neighbours if exact else approximate_neighbours
    neighbours = find_neighbours(points.where("is_target"), points.where("is_donor"), k)
    return neighbours.toDF("search", "facility", "knn_level", "donor", "distance")


def get_target_key(df: DataFrame) -> list[str]:
    """Return the key columns that identify a target: `facility`, and `search` if present."""
    return [name for name in ("search", "facility") if name in df.columns]


def closeness() -> Column:
    """Return a donor's unnormalised weight: 1 at distance 0, decreasing with distance."""
    return 1 / (col("distance") + 1)


def with_donor_weights(neighbours: DataFrame, scheme: str) -> DataFrame:
    """Add each donor's `weight`.

    Proportional weights sum to 1. Sequential weights, which the delivered time series are based
    on, do not: they are normalised one at a time, nearest donor first, and each denominator uses
    the weights already computed in place of those donors' closeness.
    """
    target_window = (
        Window.partitionBy(get_target_key(neighbours))
        .orderBy("knn_level")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    if scheme == "proportional":
        return neighbours.withColumn(
            "weight", closeness() / F.sum(closeness()).over(target_window)
        )

    def append_weight(weights: Column, raw_weight: Column) -> Column:
        remaining = F.slice("closeness", size(weights) + 1, size("closeness"))
        return array_append(weights, raw_weight / array_sum(concat(weights, remaining)))

    weights = aggregate("closeness", array().cast("array<double>"), append_weight)
    return (
        neighbours.withColumn(
            "closeness", collect_list(closeness()).over(target_window)
        )
        .withColumn("weight", element_at(weights, col("knn_level")))
        .drop("closeness")
    )


def find_weighted_donors(
    histories: DataFrame, searches: Mapping[str, Search], study: Study = STUDY
) -> DataFrame:
    """Run `find_nearest_donors` with the study's donor count and apply its weighting scheme."""
    neighbours = find_nearest_donors(
        histories, searches, study.donor_count, exact=study.exact_donors
    )
    return with_donor_weights(neighbours, study.weight_scheme)
