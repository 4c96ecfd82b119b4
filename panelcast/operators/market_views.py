"""Market analyses of the panel.

Each analysis aggregates before it ranks or compares, so its windows span cities, quarters or
products and never facilities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    lit,
    rank,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from panelcast import codebook
from panelcast.functions.aggregates import (
    first_non_null_values,
    sum_if,
    sum_if_or_zero,
    sum_columns_or_zero,
)
from panelcast.functions.classes import class2, class3, market_split_factor
from panelcast.functions.numeric import round_to_decimals
from panelcast.functions.packs import extract_product_id
from panelcast.functions.periods import rolling_year_name
from panelcast.operators.catalog import with_audit_classes
from panelcast.operators.pricing import CITY_SERIES_KEY
from panelcast.sources.schemas import MEASURE_COLUMNS
from panelcast.study import STUDY, Study

CITY_MARKET_KEY = ["sale_quarter", "province", "city", "market"]
ALL_TIME = "ALL"

# Amounts that are equal when rounded to this many decimals share a rank.
_RANK_DECIMALS = 4
# Theta sketches are exact up to 2**12 distinct values, with a standard error of 1.6% above that.
_SKETCH_BITS = 12


def classify_packs(
    panel: DataFrame, audit: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Return the therapy classes and total amount of each sold pack per market."""
    pack_totals = panel.groupBy("market", "packid").agg(*sum_columns_or_zero("amount"))
    class_cols = [class2(study).alias("class2"), class3(study).alias("class3")]
    return with_audit_classes(pack_totals, audit).select(
        "market", "packid", "atc3", "atc4", "molecule", *class_cols, "amount"
    )


def allocate_markets(
    panel: DataFrame, audit: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Compute city market totals before and after splitting the classes shared by two markets."""
    factor = col("factor")
    return (
        with_audit_classes(panel, audit)
        .groupBy(*CITY_MARKET_KEY, "atc3")
        .agg(*sum_columns_or_zero(*MEASURE_COLUMNS))
        .withColumn("factor", market_split_factor(study))
        .groupBy(CITY_MARKET_KEY)
        .agg(
            *(F.sum(name).alias(f"{name}_raw") for name in ("amount", "units")),
            *(F.sum(col(name) * factor).alias(name) for name in ("amount", "units")),
            sum_if_or_zero(factor != 1, "amount").alias("split_amount_raw"),
        )
    )


def aggregate_city_and_national_sales(panel: DataFrame) -> DataFrame:
    """Aggregate quarterly pack sales per city and nationally, with each row's national share."""
    pack_key = ["sale_quarter", "market", "packid"]
    city_key = ["province", "city"]
    is_national = col("national")
    national_amount = F.max(when(is_national, col("amount"))).over(
        Window.partitionBy(pack_key)
    )
    return (
        panel.groupingSets([[*pack_key, *city_key], pack_key], *pack_key, *city_key)
        .agg(
            (grouping("city") == 1).alias("national"),
            *sum_columns_or_zero(*MEASURE_COLUMNS),
            count_distinct("facility").alias("n_facilities"),
        )
        .select(
            when(is_national, "nation").otherwise("city").alias("geo_level"),
            *pack_key,
            *(
                when(is_national, codebook.NATIONAL).otherwise(col(c)).alias(c)
                for c in city_key
            ),
            *MEASURE_COLUMNS,
            "n_facilities",
            try_divide("amount", national_amount).alias("national_share"),
        )
    )


def compute_rolling_year_totals(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Compute moving annual totals (MAT) per city and pack, with the prior year's for comparison.

    Every quarter that completes at least two full years of history is an anchor quarter.
    """
    quarters = study.history.quarters
    quarter = col("sale_quarter")
    anchor_totals = [
        struct(
            lit(quarters[end - 1]).alias("anchor_quarter"),
            lit(rolling_year_name(quarters[end - 1])).alias("mat_label"),
            sum_if(quarter.isin(quarters[end - 4 : end]), "amount").alias("mat_amount"),
            sum_if(quarter.isin(quarters[end - 4 : end]), "units").alias("mat_units"),
            sum_if(quarter.isin(quarters[end - 8 : end - 4]), "amount").alias(
                "previous_amount"
            ),
        )
        for end in range(8, len(quarters) + 1)
    ]
    total_cols = ["mat_amount", "mat_units", "previous_amount"]
    return (
        panel.groupBy(CITY_SERIES_KEY)
        .agg(array(*anchor_totals).alias("anchors"))
        .select(*CITY_SERIES_KEY, inline("anchors"))
        .dropna(how="all", subset=total_cols)
        .fillna(0.0, subset=total_cols)
        .withColumn("growth", try_divide("mat_amount", "previous_amount"))
    )


def compute_product_shares(panel: DataFrame, audit: DataFrame) -> DataFrame:
    """Compute each product's amount, share and rank per quarter, city and market."""
    prodid = extract_product_id(col("packid")).alias("prodid")
    product_names = audit.groupBy(prodid).agg(*first_non_null_values("product", "corp"))
    market_window = Window.partitionBy(CITY_MARKET_KEY)
    rank_window = market_window.orderBy(
        round_to_decimals(col("amount"), _RANK_DECIMALS).desc()
    )
    return (
        panel.groupBy(*CITY_MARKET_KEY, prodid)
        .agg(*sum_columns_or_zero("amount"))
        .withColumns(
            {
                "share": try_divide("amount", F.sum("amount").over(market_window)),
                "share_rank": rank().over(rank_window),
            }
        )
        .join(product_names, "prodid", "left")
        .select(
            *CITY_MARKET_KEY,
            "prodid",
            "product",
            "corp",
            "amount",
            "share",
            "share_rank",
        )
    )


def estimate_pack_reach(panel: DataFrame) -> DataFrame:
    """Estimate the distinct facility count per pack, by quarter, by year and over all time.

    Sketches are built once per quarter and merged for the longer periods. A union of theta
    sketches keeps the smallest hashes, so the estimate does not depend on row order.
    """
    period_cols = ["sale_quarter", "sale_year"]
    reach = theta_sketch_estimate(theta_union_agg("sketch", _SKETCH_BITS))
    return (
        panel.where(col("packid").isNotNull())
        .groupBy("packid", *period_cols)
        .agg(
            count("*").alias("n_rows"),
            # Hash first, because the sketch would skip a facility whose code is an empty string.
            theta_sketch_agg(xxhash64("facility"), _SKETCH_BITS).alias("sketch"),
        )
        .groupingSets(
            [*(["packid", period] for period in period_cols), ["packid"]],
            "packid",
            *period_cols,
        )
        .agg(F.sum("n_rows").alias("n_rows"), reach.alias("n_facilities"))
        .withColumn("period_label", coalesce(*period_cols, lit(ALL_TIME)))
        .select("packid", "period_label", "n_rows", "n_facilities")
    )
