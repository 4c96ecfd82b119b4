"""Projection from the sampled facilities to all facilities in their provinces.

Districts are matched to sampled districts on the small district table. Sales are then joined to
that table once, and the large result needs no further aggregation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    when,
)

from panelcast.functions.aggregates import sum_if, sum_columns_or_zero
from panelcast.functions.numeric import set_bit_positions
from panelcast.operators.joins import (
    FanOutJoin,
    broadcast_if_small,
    join_on,
    get_replicate_key,
)
from panelcast.operators.nearest_value import join_nearest
from panelcast.operators.universe import compute_district_sizes, build_universe
from panelcast.session import run_concurrently
from panelcast.sources.schemas import MEASURE_COLUMNS, LOCATION_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

POOL_KEY = ["province", "sample_city", "sample_district"]
ITEM_KEY = ["sale_month", "market", "packid"]


@dataclass(frozen=True)
class SampleProjection:
    """Observed sales totals and the factors that project them to the sampled provinces."""

    districts: DataFrame
    observed: DataFrame
    factors: FanOutJoin

    def sales(self) -> DataFrame:
        """Return district sales, both observed (flag_sample 1) and estimated (0)."""
        pooled = self.observed.where(col("pool_amount").isNotNull()).select(
            *ITEM_KEY,
            *_alias_as_pool_key(),
            *(col(f"pool_{name}").alias(name) for name in MEASURE_COLUMNS),
        )
        estimated = convert_to_projection(
            self.factors.receive(pooled), 0, col("factor")
        )
        return convert_to_projection(self.observed, 1).unionByName(estimated)

    def pack_counts(self) -> DataFrame:
        """Count the distinct (market, pack) pairs, as `n_packs`, for each district with `sales`."""
        sold = self.observed.groupBy(*LOCATION_COLUMNS, "market", "packid").agg(
            lit(1).cast("long").alias("sold_in"),
            (count("pool_amount") > 0).cast("long").alias("pooled_in"),
        )
        return count_packs(materialize(sold, "sold-packs"), self.factors.table)


def count_packs(sold: DataFrame, factors: DataFrame) -> DataFrame:
    """Compute `n_packs` per district from `sold`, which has one row per district and pack.

    `sold_in` and `pooled_in` are bitmasks: bit r is set if the pack was sold or pooled,
    respectively, in replicate r. Without replicates, only bit 0 is used. This avoids duplicating
    packs per replicate. A district's count is its own packs plus its pool's, minus the overlap.
    """
    replicate_key = get_replicate_key(factors)
    pack_key = ["market", "packid"]
    replicate_bit = expr("shiftleft(1L, replicate)" if replicate_key else "1L")
    members = factors.groupBy(*POOL_KEY, "city", "district").agg(
        bit_or(replicate_bit).alias("member_in")
    )
    pooled = sold.where(col("pooled_in") != 0).select(
        *_alias_as_pool_key(), *pack_key, "pooled_in"
    )
    pool_mask = col("member_in").bitwiseAND(col("pooled_in"))

    district_counts = sold.groupBy(
        *LOCATION_COLUMNS, col("sold_in").alias("bits")
    ).count()
    pool_counts = members.join(pooled.groupBy(*POOL_KEY, "pooled_in").count(), POOL_KEY)
    overlap_correction = (
        sold.drop("pooled_in")
        .join(members, LOCATION_COLUMNS)
        .join(pooled, [*POOL_KEY, *pack_key])
        .groupBy(*LOCATION_COLUMNS, pool_mask.bitwiseAND(col("sold_in")))
        .agg(-count("*"))
    )
    counts = district_counts.union(
        pool_counts.select(*LOCATION_COLUMNS, pool_mask, "count")
    ).union(overlap_correction)
    replicated = counts.withColumn("replicate", explode(set_bit_positions(col("bits"))))
    return replicated.groupBy(*replicate_key, *LOCATION_COLUMNS).agg(
        F.sum("count").alias("n_packs")
    )


def _alias_as_pool_key() -> list[Column]:
    return [col(name).alias(key) for name, key in zip(LOCATION_COLUMNS, POOL_KEY)]


def match_sampled_districts(districts: DataFrame) -> DataFrame:
    """Match each district to the sampled district in its province that supplies its ratios.

    A sampled district matches itself. Any other matches the one with the closest mean facility
    size, with ties broken by city name, then larger size, then district name.
    """
    is_sampled = col("n_sampled") > 0
    sampled = districts.where(is_sampled)
    province_key = get_replicate_key(districts, "province")
    best_match_by_size = sampled.groupBy(
        *province_key, col("mean_est").alias("nearest")
    ).agg(F.min(struct("city", -col("mean_est"), "district")).alias("match"))
    with_nearest_size = join_nearest(
        districts.where(~is_sampled), sampled, "province", "mean_est"
    )
    unsampled_matches = (
        join_on(with_nearest_size, best_match_by_size, [*province_key, "nearest"])
        .groupBy(districts.columns)
        .agg(
            F.min("match")["city"].alias("sample_city"),
            F.min("match")["district"].alias("sample_district"),
            F.min(F.abs(col("mean_est") - col("nearest"))).alias("est_gap"),
        )
    )
    self_match_cols = {"sample_city": col("city"), "sample_district": col("district")}
    return sampled.withColumns({**self_match_cols, "est_gap": lit(0.0)}).unionByName(
        unsampled_matches
    )


def build_pools(matches: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return one row per sampled district, aggregated over the districts matched to it.

    A pool is not `projected` when nearly all of its facilities are already sampled.
    """
    expansion_factor = col("total_est") / col("sampled_est")
    return (
        matches.groupBy(get_replicate_key(matches, *POOL_KEY))
        .agg(
            count("*").alias("n_districts"),
            F.sum("n_facilities").alias("n_facilities"),
            F.sum("n_sampled").alias("n_sampled"),
            F.sum("est").alias("total_est"),
            F.sum("sampled_est").alias("sampled_est"),
        )
        .withColumn("coverage", col("n_sampled") / col("n_facilities"))
        .withColumn("projected", col("coverage") < study.full_coverage)
        .withColumn(
            "expansion", when(col("projected"), expansion_factor).otherwise(1.0)
        )
    )


def project_to_provinces(
    sample: DataFrame, listing: DataFrame, study: Study = STUDY
) -> SampleProjection:
    """Project a sample to all facilities in the provinces it covers.

    Unsampled facilities are assumed to have the same sales per unit of size as the sampled ones
    in their pool. At district level this reduces to the pool's sales times a single factor, so
    rows per facility and pack are never generated.
    """
    universe = materialize(build_universe(listing, sample), "universe")
    # When same-name districts are pooled, coverage is checked per pack, so keep every pool here.
    pooling_study = (
        replace(study, full_coverage=math.inf) if study.pool_namesakes else study
    )

    def match_districts() -> tuple[DataFrame, FanOutJoin]:
        districts = compute_district_sizes(universe)
        return districts, FanOutJoin(
            broadcast_if_small(pool_factors(districts, pooling_study)), POOL_KEY
        )

    observed, (districts, factors) = run_concurrently(
        sample.sparkSession,
        lambda: _aggregate_observed_sales(sample, universe),
        match_districts,
    )
    if study.pool_namesakes:
        observed = _merge_same_name_pools(
            observed, build_pools(match_sampled_districts(districts)), study
        )
    return SampleProjection(districts, observed, factors)


def _merge_same_name_pools(
    observed: DataFrame, pools: DataFrame, study: Study
) -> DataFrame:
    """Apply one sales-to-size ratio per item to all pools that sold it and share a district name.

    The item is not projected if those pools combined are almost fully sampled.
    """
    size_cols = ["n_facilities", "n_sampled", "sampled_est"]
    group_keys = ["district", *ITEM_KEY]
    with_sizes = observed.join(
        pools.select(*POOL_KEY, *size_cols).toDF(*LOCATION_COLUMNS, *size_cols),
        LOCATION_COLUMNS,
        "left",
    )
    is_pooled = col("pool_amount").isNotNull()
    ratios = (
        with_sizes.where(is_pooled)
        .groupBy(group_keys)
        .agg(
            (F.sum("n_sampled") / F.sum("n_facilities")).alias("coverage"),
            array(
                *(
                    F.sum(f"pool_{name}") / F.sum("sampled_est")
                    for name in MEASURE_COLUMNS
                )
            ),
        )
        .toDF(*group_keys, "coverage", "ratios")
        .where(col("coverage") < study.full_coverage)
    )
    pool_measures = {
        f"pool_{name}": when(is_pooled, col("sampled_est") * col("ratios")[i])
        for i, name in enumerate(MEASURE_COLUMNS)
    }
    merged = join_on(with_sizes, ratios, group_keys, "left").withColumns(pool_measures)
    return materialize(merged.select(observed.columns), "district-sales")


def with_universe_location(sample: DataFrame, universe: DataFrame) -> DataFrame:
    """Return sales with a non-null packid, using each facility's location from the universe.

    Facilities missing from the universe keep their original location and have `in_pool` false.
    """
    sampled = universe.where(col("flag_sample") == 1)
    locations = sampled.select(
        "facility", *(col(name).alias(f"home_{name}") for name in LOCATION_COLUMNS)
    )
    location_cols = {name: coalesce(f"home_{name}", name) for name in LOCATION_COLUMNS}
    return (
        sample.where(col("packid").isNotNull())
        .join(locations, "facility", "left")
        .withColumns({**location_cols, "in_pool": col("home_district").isNotNull()})
        .select(*sample.columns, "in_pool")
    )


def _aggregate_observed_sales(sample: DataFrame, universe: DataFrame) -> DataFrame:
    """Aggregate the sample by district. The pool_ measures exclude facilities of unknown size."""
    pool_aggs = (
        sum_if(col("in_pool"), name).alias(f"pool_{name}") for name in MEASURE_COLUMNS
    )
    sampled = broadcast_if_small(universe.where(col("flag_sample") == 1))
    totals = (
        with_universe_location(sample, sampled)
        .groupBy(*ITEM_KEY, *LOCATION_COLUMNS)
        .agg(*sum_columns_or_zero(*MEASURE_COLUMNS), *pool_aggs)
    )
    return materialize(totals, "district-sales")


def pool_factors(districts: DataFrame, study: Study) -> DataFrame:
    """Compute each estimated district's factor: its unsampled size over its pool's sampled size."""
    pool_key = get_replicate_key(districts, *POOL_KEY)
    matches = materialize(match_sampled_districts(districts), "district-matches")
    projected = (
        build_pools(matches, study).where("projected").select(*pool_key, "sampled_est")
    )
    factor = (col("unsampled_est") / col("sampled_est")).alias("factor")
    incomplete = matches.where(col("n_sampled") < col("n_facilities")).drop(
        "sampled_est"
    )
    factors = join_on(incomplete, projected, pool_key).select(
        *pool_key, "city", "district", factor
    )
    return materialize(factors, "pool-factors")


def convert_to_projection(
    rows: DataFrame, flag_sample: int, factor: Column | float = 1.0
) -> DataFrame:
    """Convert rows to the projection schema, scaling their measures by `factor`."""
    key_cols = [
        name
        for name in ("sale_month", *LOCATION_COLUMNS, "market", "packid")
        if name in rows.columns
    ]
    return rows.select(
        *key_cols,
        lit(flag_sample).alias("flag_sample"),
        *((col(name) * factor).alias(name) for name in MEASURE_COLUMNS),
    )
