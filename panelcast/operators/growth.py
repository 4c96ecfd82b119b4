"""Compute and clean year-on-year growth factors, and apply them to roll sales forward."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    product,
    sequence,
    struct,
    substr,
    try_divide,
    when,
)

from panelcast.functions.aggregates import sum_if, total
from panelcast.functions.lookups import lookup
from panelcast.functions.numeric import clip_upper
from panelcast.functions.periods import Months, to_month_index, extract_year, add_years
from panelcast.operators.donors import deduplicate_sales, get_target_key
from panelcast.operators.joins import FanOutJoin
from panelcast.operators.quantiles import compute_exact_quantiles
from panelcast.sources.schemas import (
    MEASURE_COLUMNS,
    PERIOD,
    SchemaError,
    quarter_column,
)
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

SERIES_KEY = ["facility", "market", "packid"]
ALL_MARKETS = "ALL"

# Growth within this tolerance of a quantile is treated as equal to it.
_QUANTILE_TOLERANCE = 1e-9
# Approximate quantiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1_000


def get_base_months(study: Study) -> Months:
    """Return the history months that have a corresponding month one year later."""
    return Months(study.history.first, study.history.shifted(-12).last)


def with_next_year_amount(panel: DataFrame) -> DataFrame:
    """Add `next_amount`: the facility's sales of the pack twelve months later, or null.

    A window partition has one row per month, so it stays small even for the largest series.
    """
    series_window = Window.partitionBy(SERIES_KEY).orderBy(
        to_month_index(col("sale_month"))
    )
    return panel.withColumn(
        "next_amount", F.max("amount").over(series_window.rangeBetween(12, 12))
    )


def compute_panel_growth(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute capped growth per market, pack and month over facilities with sales in both years."""
    growth = clip_upper(
        try_divide(F.sum("next_amount"), F.sum("amount")), study.growth_cap
    )
    return (
        with_next_year_amount(panel)
        .where(col("next_amount").isNotNull())
        .groupBy("market", "packid", "sale_month")
        .agg(growth.alias("growth"))
    )


def compute_donor_growth(
    panel: DataFrame,
    neighbours: DataFrame,
    study: Study = STUDY,
    packs: DataFrame | None = None,
) -> DataFrame:
    """Compute growth per target, pack and base month from the weighted sales of its donors.

    A pack that the donors stopped selling has growth 0. `neighbours` should be materialized.
    If `packs` (distinct pairs of target and packid) is given, only those pairs are computed, so
    that the cost scales with the size of the targets rather than that of their donors.
    """
    target_key = get_target_key(neighbours)
    donor_facilities = neighbours.select(col("donor").alias("facility")).distinct()
    distinct_sales = deduplicate_sales(
        panel.join(donor_facilities, "facility", "left_semi"), study
    )
    donor_sales = distinct_sales.withColumnRenamed("facility", "donor")
    if packs is None:
        joined_sales = FanOutJoin(neighbours, ["donor"]).receive(donor_sales)
    else:
        # Wrap packid in a struct to make the join null-safe.
        pack_key = struct("packid").alias("pack")
        requested_packs = packs.join(neighbours, target_key).select(
            *target_key, pack_key, "donor", "weight"
        )
        fan_out_join = FanOutJoin(
            materialize(requested_packs, "wanted-packs"), ["donor", "pack"]
        )
        joined_sales = fan_out_join.receive(donor_sales.select("*", pack_key))

    month = col("sale_month")
    years = [str(year) for year in study.history.years]
    sales_by_year = (
        joined_sales.withColumn("amount", col("amount") * col("weight"))
        .groupBy(*target_key, "packid", substr(month, lit(5)).alias("month_of_year"))
        .agg(
            *(
                sum_if(extract_year(month) == year, "amount").alias(year)
                for year in years
            )
        )
    )
    amount_pairs = {
        base_year: (col(base_year), coalesce(next_year, lit(0.0)))
        for base_year, next_year in zip(years, years[1:])
    }
    return (
        _unpivot_growth(sales_by_year, "year", amount_pairs)
        .where(col("base_amount").isNotNull())
        .withColumn("sale_month", concat("year", "month_of_year"))
        .select(
            *target_key, "packid", "sale_month", "base_amount", "next_amount", "growth"
        )
    )


def compute_audit_growth(pack_audit: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute national growth per pack and base quarter in the external audit; null if base = 0."""
    base_months = get_base_months(study)
    quarter_by_column = {
        quarter_column("amount", label): label for label in study.history.quarters
    }
    if missing := sorted(quarter_by_column.keys() - set(pack_audit.columns)):
        raise SchemaError(f"the audit has no {', '.join(missing)}")
    pack_totals = pack_audit.groupBy("packid").agg(
        *(total(column).alias(label) for column, label in quarter_by_column.items())
    )
    amount_pairs = {
        base_quarter: (col(base_quarter), col(next_year_quarter))
        for base_quarter, next_year_quarter in zip(
            base_months.quarters, base_months.shifted(12).quarters
        )
    }
    growth = _unpivot_growth(pack_totals, "sale_quarter", amount_pairs)
    return growth.select(
        "packid", "sale_quarter", "base_amount", "next_amount", "growth"
    )


def _unpivot_growth(
    wide_df: DataFrame,
    period_col: str,
    amount_pairs: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    """Unpivot (base, next-year) amount column pairs to one row per base period and add `growth`."""
    period_structs = [
        struct(
            lit(label).alias(period_col),
            base_amount.alias("base_amount"),
            next_amount.alias("next_amount"),
        )
        for label, (base_amount, next_amount) in amount_pairs.items()
    ]
    long_df = wide_df.select("*", inline(array(*period_structs)))
    return long_df.withColumn("growth", try_divide("next_amount", "base_amount"))


def clean_growth(df: DataFrame, study: Study = STUDY) -> DataFrame:
    """Derive `capped_growth`, the `replaced` flag and the final `growth` from `raw_growth`.

    Null growth defaults to 1 and extreme growth is capped. Then, within each sale_year, values
    above the outlier quantile are replaced by the mean of the values between the central
    quantiles. Each search is cleaned separately.
    """
    value = col("capped_growth")
    batch = col("batch")
    capped_growth = clip_upper(coalesce("raw_growth", lit(1.0)), study.growth_cap)
    batch_key = concat_ws(
        " ", *(name for name in ("search", "sale_year") if name in df.columns)
    )
    df = materialize(
        df.withColumns({"capped_growth": capped_growth, "batch": batch_key}), "growth"
    )

    probabilities = (*study.central_quantiles, study.outlier_quantile)
    quantiles = compute_exact_quantiles(df, "capped_growth", probabilities, by="batch")
    lower, upper, outlier_threshold = (
        lookup(
            {key: batch_quantiles[i] for key, batch_quantiles in quantiles.items()},
            batch,
        )
        for i in range(len(probabilities))
    )
    central_df = df.where(
        value.between(lower - _QUANTILE_TOLERANCE, upper + _QUANTILE_TOLERANCE)
    )
    central_mean = lookup(
        dict(central_df.groupBy(batch).agg(avg(value)).collect()), batch
    )

    should_replace = (
        value > outlier_threshold + _QUANTILE_TOLERANCE
    ) & central_mean.isNotNull()
    growth = when(should_replace, central_mean).otherwise(value)
    return df.withColumns({"replaced": should_replace, "growth": growth}).drop("batch")


def explode_yearly_steps(base_df: DataFrame, horizon: str | Column) -> DataFrame:
    """Explode each base row into one row per yearly step that does not pass the `horizon` month.

    Each step has a `step_no` and the period labels that it starts from. Growth depends only on
    these labels, so it can be looked up for all steps at once instead of year by year.
    """
    n_steps = floor(
        (to_month_index(lit(horizon)) - to_month_index(col("sale_month"))) / 12
    )
    step_no = explode(sequence(lit(1), n_steps.cast("int"))).alias("step_no")
    return (
        base_df.where(n_steps >= 1)
        .select("*", col("sale_month").alias("base_month"), step_no)
        .withColumns(
            {name: add_years(col(name), col("step_no") - 1) for name in PERIOD}
        )
    )


def compound_growth(steps: DataFrame) -> DataFrame:
    """Apply cumulative `growth` to `explode_yearly_steps` rows and advance each by one year."""
    base_row_key = [*get_target_key(steps), "market", "packid", "base_month"]
    cumulative_window = Window.partitionBy(base_row_key).orderBy("step_no")
    scaled_measures = {name: col(name) * col("factor") for name in MEASURE_COLUMNS}
    shifted_periods = {name: add_years(col(name), 1) for name in PERIOD}
    return (
        steps.withColumn("factor", product("growth").over(cumulative_window))
        .withColumns({**scaled_measures, **shifted_periods})
        .drop("factor", "base_month")
    )


def estimate_growth_quantiles(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute approximate quantiles of capped growth per base year, by market and overall."""
    probabilities = [*study.central_quantiles, study.outlier_quantile]
    growth = clip_upper(try_divide("next_amount", "amount"), study.growth_cap)
    approx_quantiles = percentile_approx("growth", probabilities, _SKETCH_ACCURACY)
    quantile_columns = [
        col("quantiles")[i].alias(f"q{round(100 * probability)}")
        for i, probability in enumerate(probabilities)
    ]
    return (
        with_next_year_amount(panel)
        .select("sale_year", "market", growth.alias("growth"))
        .dropna(subset=["growth"])
        .groupingSets([["sale_year", "market"], ["sale_year"]], "sale_year", "market")
        .agg(count("*").alias("n_values"), approx_quantiles.alias("quantiles"))
        .fillna({"market": ALL_MARKETS})
        .select("sale_year", "market", "n_values", *quantile_columns)
    )
