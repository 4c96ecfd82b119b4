"""Estimator accuracy: backtests against known sales, and sampling errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from panelcast.functions.aggregates import total
from panelcast.functions.numeric import clip_upper
from panelcast.functions.periods import Months
from panelcast.operators import donors
from panelcast.operators.joins import join_on
from panelcast.operators.projection import POOL_KEY
from panelcast.operators.reshape import union_by_name
from panelcast.sources.schemas import LOCATION_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

DONOR_COUNTS = (0, 1, 3, 5, 10)


def _build_error_metrics(error: Column) -> list[Column]:
    return [
        F.sum("actual").alias("actual_amount"),
        F.sum("predicted").alias("predicted_amount"),
        try_divide(F.sum(error), F.sum("actual")).alias("error_share"),
    ]


def compute_leave_one_out_errors(
    panel: DataFrame, universe: DataFrame, months: Months
) -> DataFrame:
    """Compute the leave-one-out prediction error per province and market.

    Each facility is predicted as the sales of the other sampled facilities in its district times
    `odds`, the ratio of its size to theirs. For facilities with no sales in a market, the error
    equals the prediction, so it is derived from their summed odds without generating zero rows.
    """
    sampled = materialize(universe.where(col("flag_sample") == 1), "sampled-facilities")
    districts = (
        sampled.groupBy(LOCATION_COLUMNS)
        .agg(count("*").alias("members"), F.sum("est").alias("district_est"))
        .where(col("members") > 1)
    )
    odds = try_divide("est", col("district_est") - col("est")).alias("odds")
    facility_odds = join_on(sampled, districts, LOCATION_COLUMNS).select(
        "facility", *LOCATION_COLUMNS, odds
    )
    test_facilities = materialize(facility_odds, "tested-facilities")
    facility_sales = (
        panel.where(months.hold())
        .groupBy("facility", "market")
        .agg(F.sum("amount").alias("actual"))
        .join(test_facilities, "facility")
    )

    market_key = [*LOCATION_COLUMNS, "market"]
    district_sales = facility_sales.groupBy(market_key).agg(
        F.sum("actual").alias("sold")
    )
    predicted = col("odds") * (col("sold") - col("actual"))
    zero_sales_prediction = col("actual") * greatest(
        col("all_odds") - col("odds"), lit(0.0)
    )
    metrics = (
        join_on(facility_sales, district_sales, market_key)
        .groupBy(market_key)
        .agg(
            F.sum("actual").alias("actual"),
            F.sum("odds").alias("odds"),
            F.sum(predicted).alias("predicted"),
            F.sum(F.abs(predicted - col("actual"))).alias("error"),
        )
        .join(
            test_facilities.groupBy(LOCATION_COLUMNS).agg(
                F.sum("odds").alias("all_odds")
            ),
            LOCATION_COLUMNS,
        )
        .withColumns(
            {name: col(name) + zero_sales_prediction for name in ("predicted", "error")}
        )
        .groupBy("province", "market")
        .agg(*_build_error_metrics(col("error")))
    )
    facility_counts = test_facilities.groupBy("province").agg(
        count("*").alias("n_facilities")
    )
    return metrics.join(facility_counts, "province").select(
        "province", "market", "n_facilities", *metrics.columns[2:]
    )


def compute_sampling_errors(
    sample: DataFrame, universe: DataFrame, pools: DataFrame
) -> DataFrame:
    """Compute the standard error of the projected amount per province, quarter and market.

    Each pool is a stratum with a ratio estimator, whose variance is estimated from the residuals
    of its sampled facilities around their common ratio (Cochran, Sampling Techniques, chapter 6).
    Facilities outside the universe are treated as fully observed, with zero variance.

    Variance cannot be estimated for a projected pool with a single sampled facility. If such a
    pool has sales, the standard error is null. `unmeasured_share` is the share of the amount from
    these pools, and `measured_error` covers only the other pools (null if there are none).
    """
    group_key = ["province", "sale_quarter", "market"]
    pool_key_renames = dict(zip(LOCATION_COLUMNS, POOL_KEY))
    sampled = universe.where(col("flag_sample") == 1).withColumnsRenamed(
        pool_key_renames
    )
    amount, est = col("amount"), col("est")
    sales = materialize(
        sample.where(col("packid").isNotNull())
        .groupBy("facility", *group_key)
        .agg(F.sum(amount).alias("amount")),
        "quarterly-sales",
    )
    moments = (
        sales.groupBy("facility", "sale_quarter", "market")
        .agg(F.sum(amount).alias("amount"))
        .join(sampled, "facility")
        .groupBy(*POOL_KEY, "sale_quarter", "market")
        .agg(
            F.sum(amount).alias("y"),
            F.sum(amount * amount).alias("yy"),
            F.sum(est * amount).alias("xy"),
        )
        .join(sampled.groupBy(POOL_KEY).agg(F.sum(est * est).alias("xx")), POOL_KEY)
        .join(pools, POOL_KEY)
    )
    n = col("n_sampled")
    pool_size = col("n_facilities").cast("double")
    ratio = col("y") / col("sampled_est")
    projected = col("y") * col("expansion")
    residual_ss = col("yy") - 2 * ratio * col("xy") + ratio * ratio * col("xx")
    variance = (
        pool_size
        * (pool_size - n)
        / n
        * try_divide(greatest(residual_ss, lit(0.0)), n - 1)
    )
    variance = when(col("projected"), variance).otherwise(0.0)
    strata = moments.select(
        *group_key, projected.alias("amount"), variance.alias("variance")
    )
    strata = strata.withColumn("unmeasured", when(col("variance").isNull(), amount))
    unmatched_sales = sales.join(sampled, "facility", "left_anti").select(
        *group_key, "amount"
    )

    measured_error = sqrt(F.sum("variance"))
    standard_error = when(count("unmeasured") == 0, coalesce(measured_error, lit(0.0)))
    return (
        union_by_name([strata, unmatched_sales])
        .groupBy(group_key)
        .agg(
            F.sum(amount).alias("projected_amount"),
            standard_error.alias("standard_error"),
            try_divide(standard_error, F.sum(amount)).alias("relative_error"),
            try_divide(total("unmeasured"), F.sum(amount)).alias("unmeasured_share"),
            measured_error.alias("measured_error"),
        )
    )


def compute_errors_by_donor_count(
    panel: DataFrame,
    year: int,
    donor_counts: Sequence[int] = DONOR_COUNTS,
    study: Study = STUDY,
) -> DataFrame:
    """Compute the error of imputing the backtest province's `year` from k donors in the capital.

    Donors are selected on the previous year's sales. The nearest-neighbour search runs once, for
    the largest k, and is reused for the smaller values.
    """
    train_months = Months.of_year(year - 1)
    holdout_months = Months.of_year(year)
    province_sales = donors.filter_to_provinces(
        panel, study.backtest_province, study.capital
    )
    histories = donors.materialize_histories(
        province_sales, Months(train_months.first, holdout_months.last), study
    ).where(donors.has_reports_in(train_months) & donors.has_reports_in(holdout_months))
    train_total, holdout_total = (
        donors.array_sum(donors.profile(months))
        for months in (train_months, holdout_months)
    )
    is_target = col("province") == study.backtest_province
    is_donor = col("province") == study.capital
    exploded_k = explode(lit(list(donor_counts))).alias("k")

    donor_totals = histories.where(is_donor).select(
        col("facility").alias("donor"),
        train_total.alias("before"),
        holdout_total.alias("after"),
    )
    weighted_sums = (
        F.sum(col(name) * donors.closeness()) for name in ("after", "before")
    )
    searches = {"backtest": donors.Search(is_target, is_donor, train_months)}
    neighbours = donors.find_nearest_donors(
        histories, searches, max(1, *donor_counts), exact=study.exact_donors
    )
    growth = (
        neighbours.join(donor_totals, "donor")
        .select("*", exploded_k)
        .where(col("knn_level") <= col("k"))
        .groupBy("facility", "k")
        .agg(clip_upper(try_divide(*weighted_sums), study.growth_cap).alias("growth"))
    )
    error = F.abs(col("predicted") - col("actual"))
    return (
        histories.where(is_target)
        .select(
            "facility",
            train_total.alias("before"),
            holdout_total.alias("actual"),
            exploded_k,
        )
        .join(growth, ["facility", "k"], "left")
        .withColumn("predicted", col("before") * coalesce("growth", lit(1.0)))
        .groupBy("k")
        .agg(count("*").alias("n_targets"), *_build_error_metrics(error))
    )
