"""Calibration of sampled facility weights to the known totals of the universe.

Pool-based projection may not reproduce the total size of a city tier, or of a province with fully
observed pools. Raking (Deming and Stephan, 1940) corrects this with one factor per province and
one per tier. Spark aggregates the facilities into one cell per province and tier. The cell count
is bounded by geography rather than by the number of facilities, so the fit runs on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    create_map,
    explode,
    lit,
    transform,
    when,
)

from panelcast.functions.aggregates import total
from panelcast.operators.joins import join_on
from panelcast.operators.projection import match_sampled_districts, build_pools
from panelcast.operators.universe import compute_district_sizes, with_tier
from panelcast.sources.schemas import MEASURE_COLUMNS, LOCATION_COLUMNS
from panelcast.study import STUDY, Study

MARGINS = ["province", "tier"]
TOLERANCE = 1e-9
MAX_CELLS = 1_000_000
_MAX_ITERATIONS = 50_000


def compute_base_weights(
    universe: DataFrame, city_list: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Add `listed_tier`, `tier` and `base_weight` to every facility of a materialized universe.

    The base weight is the pool's expansion factor for sampled facilities, and null otherwise. A
    tier with too few of its province's sampled facilities would need extreme raking factors, so it
    is collapsed into the nearest tier that has enough, with ties going to the lower tier number.
    `tier` is null in provinces with no sample.
    """
    facilities = with_tier(universe, city_list).withColumnRenamed("tier", "listed_tier")
    listed_tier = col("listed_tier")
    n_sampled = col("n_sampled")
    province_window = Window.partitionBy("province")
    has_enough_samples = n_sampled * study.thin_tier_ratio >= F.max(n_sampled).over(
        province_window
    )
    tier_distances = transform(
        "solid", lambda tier: array(F.abs(tier - listed_tier), tier)
    )
    tier_mapping = (
        facilities.groupBy("province", listed_tier)
        .agg(F.sum("flag_sample").alias("n_sampled"))
        .withColumn("solid", when(has_enough_samples & (n_sampled > 0), listed_tier))
        .withColumn("solid", collect_list("solid").over(province_window))
        .select("province", listed_tier, array_min(tier_distances)[1].alias("tier"))
    )
    # A sampled district's location is always the key of its own pool.
    expansion_factors = (
        build_pools(match_sampled_districts(compute_district_sizes(universe)), study)
        .select("province", "sample_city", "sample_district", lit(1), "expansion")
        .toDF(*LOCATION_COLUMNS, "flag_sample", "base_weight")
    )
    tiered_facilities = join_on(facilities, tier_mapping, ["province", "listed_tier"])
    return tiered_facilities.join(
        expansion_factors, [*LOCATION_COLUMNS, "flag_sample"], "left"
    )


def rake_weights(df: DataFrame, margins: Sequence[str], size_col: str) -> DataFrame:
    """Add `weight`, the product of `base_weight` and one raking factor per column in `margins`.

    Where feasible, the weighted sum of `size_col` for each value of each margin equals its total
    over all rows with that value, including rows without a base weight. Use `build_margin_report`
    to check whether the targets were met.
    """
    aggregations = F.sum(size_col).alias("target"), total(
        col("base_weight") * col(size_col)
    ).alias("seed")
    cells = (
        df.groupBy(*margins)
        .agg(*aggregations)
        .orderBy(*margins)
        .limit(MAX_CELLS + 1)
        .toArrow()
    )
    if len(cells) > MAX_CELLS:
        raise ValueError(f"{' by '.join(margins)} gives more than {MAX_CELLS} cells")
    margin_codes = [
        pc.index_in(cells[name], pc.unique(cells[name])).to_numpy() for name in margins
    ]
    factors = fit_raking_factors(
        cells["seed"].to_numpy(), cells["target"].to_numpy(), margin_codes
    )
    factor_table = cells.select(margins).append_column("factor", pa.array(factors))
    joined = join_on(df, df.sparkSession.createDataFrame(factor_table), margins)
    return joined.withColumn("weight", col("base_weight") * col("factor")).drop(
        "factor"
    )


def fit_raking_factors(
    seeds: np.ndarray, targets: np.ndarray, margin_codes: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute each cell's raking factor by iterative proportional fitting."""
    factors = np.ones(len(seeds))
    margin_targets = [np.bincount(codes, targets) for codes in margin_codes]
    for _ in range(_MAX_ITERATIONS):
        previous_factors = factors
        for codes, target_totals in zip(margin_codes, margin_targets):
            fitted_totals = np.bincount(codes, seeds * factors)
            factors = (
                factors
                * (
                    target_totals
                    / np.where(fitted_totals > 0, fitted_totals, target_totals)
                )[codes]
            )
        if (np.abs(factors - previous_factors) * seeds <= 1e-14 * targets).all():
            break
    return factors


def build_margin_report(
    df: DataFrame, margins: Sequence[str], size_col: str
) -> DataFrame:
    """Compare each margin's `target` with the weighted total `reached` after `rake_weights`.

    `met` is true where the two agree within the relative `TOLERANCE`.
    """
    map_entries = [
        part for name in margins for part in (lit(name), col(name).cast("string"))
    ]
    return (
        df.select(
            explode(create_map(*map_entries)).alias("margin", "label"),
            size_col,
            "weight",
        )
        .groupBy("margin", "label")
        .agg(
            F.sum(size_col).alias("target"),
            total(col("weight") * col(size_col)).alias("reached"),
        )
        .withColumn(
            "met", F.abs(col("reached") - col("target")) <= TOLERANCE * col("target")
        )
    )


def uncalibrated_parts(facilities: DataFrame) -> DataFrame:
    """Summarize the `compute_base_weights` rows in unsampled provinces or collapsed tiers."""
    reason = (
        when(col("tier").isNull(), "no_sample").otherwise("thin_tier").alias("reason")
    )
    return (
        facilities.where(~col("tier").eqNullSafe(col("listed_tier")))
        .groupBy("province", reason, "listed_tier", "tier")
        .agg(count("*").alias("n_facilities"), F.sum("est").alias("est"))
    )


def aggregate_weighted_sales(sample: DataFrame, weights: DataFrame) -> DataFrame:
    """Sum the sample's measures, weighted by facility, per province, month, market and pack."""
    return (
        sample.drop("province")
        .join(weights.select("facility", "province", "weight"), "facility")
        .groupBy("province", "sale_month", "market", "packid")
        .agg(
            *(F.sum(col(name) * col("weight")).alias(name) for name in MEASURE_COLUMNS)
        )
    )
