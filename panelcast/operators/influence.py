"""Contribution of each sampled sale to the national estimate, and the estimate's standard error.

Once donors are assigned, the projection is linear: a sale has a weight of one for itself, plus a
weight for its pool and a weight for the uncovered cities. These weights depend only on the
district, so the projected rows are never built.

For the jackknife, the facilities are assigned to folds 1, 2, ... and replicate r omits fold r;
replicate 0 is the full sample. District matching runs for all replicates together and yields an
array of weights per district, so the facts are aggregated once rather than once per fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from panelcast.functions.aggregates import total
from panelcast.functions.lookups import lookup
from panelcast.functions.numeric import set_bit_positions
from panelcast.functions.periods import quarter_of
from panelcast.operators import nation, projection, universe
from panelcast.operators.donors import array_sum
from panelcast.operators.facilities import get_panel_locations
from panelcast.operators.joins import join_on
from panelcast.operators.numbering import numbered
from panelcast.operators.quantiles import compute_exact_quantiles
from panelcast.operators.reshape import union_by_name
from panelcast.session import run_concurrently, measured_broadcasts
from panelcast.sources.schemas import LOCATION_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

# Weights of a district's sale: in its pool, in uncovered cities directly, and in them via its pool.
_WEIGHT_COLUMNS = ["to_pool", "to_uncovered", "through_pool"]
_DISTRICT_KEY = ["replicate", *LOCATION_COLUMNS]
_MARKET_KEY = ["sale_quarter", "market"]


def traced_sales(
    sample: DataFrame, listing: DataFrame, city_list: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Compute observed and projected sales and national share per facility, quarter and market."""
    folds = materialize(get_panel_locations(sample).withColumn("fold", lit(1)), "folds")
    sales = _with_replicate_weights(sample, folds, 0, listing, city_list, study)
    amounts = [
        F.sum(col("amount") * weight) for weight in (1, *_get_replicate_weights(0))
    ]
    amount_cols = ["observed_amount", "pool_amount", "uncovered_amount"]
    contributions = materialize(
        sales.groupBy("facility", *_MARKET_KEY)
        .agg(*(amount.alias(name) for amount, name in zip(amounts, amount_cols)))
        .withColumn("total_amount", sum(map(col, amount_cols))),
        "traced-sales",
    )
    national_totals = contributions.groupBy(_MARKET_KEY).agg(
        F.sum("total_amount").alias("national")
    )
    share = try_divide("total_amount", "national").alias("national_share")
    return join_on(contributions, national_totals, _MARKET_KEY).select(
        *contributions.columns, share
    )


def compute_jackknife_errors(
    sample: DataFrame, listing: DataFrame, city_list: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Compute the national amount, replicate mean and standard error per quarter, market and pack.

    A null packid marks the market total. Facilities are assigned to folds round-robin, ordered by
    facility code.
    """
    n_folds = study.jackknife_folds
    locations = numbered(
        materialize(get_panel_locations(sample), "sampled-places"), "facility"
    )
    folds = locations.withColumn("fold", (col("number") % n_folds + 1).cast("int"))
    sales = _with_replicate_weights(sample, folds, n_folds, listing, city_list, study)

    replicate_cols = [f"replicate_{replicate}" for replicate in range(n_folds + 1)]
    weighted_amounts = (
        when(
            col("fold") != replicate,
            col("amount") * (1 + sum(_get_replicate_weights(replicate))),
        )
        for replicate in range(n_folds + 1)
    )
    amount = col(replicate_cols[0])
    replicates = array(replicate_cols[1:])
    sum_of_squares = array_sum(
        transform(replicates, lambda estimate: (estimate - amount) ** 2)
    )
    return (
        sales.groupBy(*_MARKET_KEY, "packid")
        .agg(
            *(
                total(weighted).alias(name)
                for weighted, name in zip(weighted_amounts, replicate_cols)
            )
        )
        .groupingSets([[*_MARKET_KEY, "packid"], _MARKET_KEY], *_MARKET_KEY, "packid")
        .agg(*(F.sum(name).alias(name) for name in replicate_cols))
        .select(
            *_MARKET_KEY,
            "packid",
            amount.alias("amount"),
            (array_sum(replicates) / n_folds).alias("replicate_mean"),
            sqrt(sum_of_squares * (n_folds - 1) / n_folds).alias("standard_error"),
        )
    )


def _get_replicate_weights(replicate: int) -> tuple[Column, Column]:
    """Return the pool weight and uncovered-city weight of a `_with_replicate_weights` row."""
    to_pool, direct, indirect = (
        coalesce(col(name)[replicate], lit(0.0)) for name in _WEIGHT_COLUMNS
    )
    in_pool = col("in_pool").cast("int")
    return to_pool * in_pool, direct + indirect * in_pool


def _with_replicate_weights(
    sample: DataFrame,
    folds: DataFrame,
    n_folds: int,
    listing: DataFrame,
    city_list: DataFrame,
    study: Study,
) -> DataFrame:
    """Add each sale's `fold` and its district's `_WEIGHT_COLUMNS`, as arrays by replicate."""
    if study.pool_namesakes:
        raise ValueError(
            "with pool_namesakes, a sale's weight is not that of its district"
        )
    replicate = explode(sequence(lit(0), lit(n_folds))).alias("replicate")
    reported_locations = folds.select(
        "facility", "fold", struct(*LOCATION_COLUMNS).alias("reported")
    )
    facility_sizes = universe.sized_facilities(listing).join(
        reported_locations, "facility", "left"
    )
    facility_sizes = materialize(facility_sizes, "sized-facilities")
    reported_in_replicate = when(col("fold") != col("replicate"), col("reported"))
    replicated = facility_sizes.select("*", replicate).withColumn(
        "reported", reported_in_replicate
    )

    sales = projection.with_universe_location(
        sample, universe.resolve_universe_locations(facility_sizes)
    )
    sales = sales.join(folds.select("facility", "fold"), "facility")

    def sum_by_replicate(name: str) -> Column:
        values = (when(col("replicate") == n, col(name)) for n in range(n_folds + 1))
        return array(*map(total, values)).alias(name)

    with measured_broadcasts(sample.sparkSession):
        districts, bitmasks = run_concurrently(
            sample.sparkSession,
            lambda: universe.compute_district_sizes(
                universe.resolve_universe_locations(replicated)
            ),
            lambda: _build_replicate_bitmasks(sales, n_folds),
        )
        weights = _compute_district_weights(districts, bitmasks, city_list, study)
        weight_arrays = materialize(
            weights.groupBy(LOCATION_COLUMNS).agg(
                *map(sum_by_replicate, _WEIGHT_COLUMNS)
            ),
            "weights",
        )
    weighted_sales = sales.join(weight_arrays, LOCATION_COLUMNS, "left")
    return weighted_sales.withColumn("sale_quarter", quarter_of(col("sale_month")))


def _build_replicate_bitmasks(sales: DataFrame, n_folds: int) -> DataFrame:
    """Build bitmasks of the replicates with a sale, per district-pack and per district-month."""

    def replicate_mask(fold: Column) -> Column:
        """Set all replicate bits; if all sales come from one fold, clear that replicate's bit."""
        fold_bits = bit_or(call_function("shiftleft", lit(1).cast("long"), fold))
        all_bits = expr(f"~shiftleft(-2L, {n_folds})")
        mask = when(F.min(fold) == F.max(fold), all_bits.bitwiseXOR(fold_bits))
        return mask.when(fold_bits.isNotNull(), all_bits).otherwise(0)

    pack_key = ["market", "packid"]
    grouping_sets = [[*LOCATION_COLUMNS, *pack_key], [*LOCATION_COLUMNS, "sale_month"]]
    bitmasks = sales.groupingSets(
        grouping_sets, *LOCATION_COLUMNS, *pack_key, "sale_month"
    ).agg(
        replicate_mask(col("fold")).alias("sold_in"),
        replicate_mask(when(col("in_pool"), col("fold"))).alias("pooled_in"),
    )
    return materialize(bitmasks, "selling-replicates")


def _compute_district_weights(
    districts: DataFrame, bitmasks: DataFrame, city_list: DataFrame, study: Study
) -> DataFrame:
    """Return partial `_WEIGHT_COLUMNS` that sum to the sale weights per replicate and district."""
    factors = projection.pool_factors(districts, study)
    is_month = col("sale_month").isNotNull()
    coverage = projection.count_packs(bitmasks.where(~is_month), factors)
    months = bitmasks.where(is_month).withColumn(
        "replicate", explode(set_bit_positions(col("sold_in")))
    )
    tiered = nation.tiered_districts(districts, coverage, months, city_list, study)
    matches = nation.size_matches(tiered)

    slope_caps = compute_exact_quantiles(
        matches, "slope", [study.slope_quantile], "replicate", "cells"
    )
    slope_cap = lookup(
        {replicate: values[0] for replicate, values in slope_caps.items()},
        col("replicate"),
    )
    uncovered_weights = (
        matches.where(~col("covered"))
        .groupBy("replicate", "tier", col("nearest").alias("est"))
        .agg(F.sum(least("slope", slope_cap)).alias("to_uncovered"))
    )
    donor_weights = join_on(
        nation.donors_among(tiered), uncovered_weights, ["replicate", "tier", "est"]
    )
    donor_weights = donor_weights.select(*_DISTRICT_KEY, "to_uncovered")
    pool_weights = factors.join(donor_weights, _DISTRICT_KEY, "left").select(
        "replicate", *projection.POOL_KEY, "factor", col("factor") * col("to_uncovered")
    )
    return union_by_name(
        [donor_weights, pool_weights.toDF(*_DISTRICT_KEY, "to_pool", "through_pool")]
    )
