"""Review tables that analysts check before a report is delivered."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    btrim,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
)

from panelcast import codebook
from panelcast.functions.aggregates import (
    sum_if,
    total,
    sum_if_or_zero,
    sum_columns_or_zero,
)
from panelcast.functions.lookups import invert_scoped_groups, lookup
from panelcast.functions.numeric import all_positive, half_even
from panelcast.functions.packs import extract_before_first_digit, normalize_product_name
from panelcast.functions.periods import quarter_of
from panelcast.operators.joins import join_on
from panelcast.operators.markets import (
    SUBSTANCE_KEY,
    get_active_definitions,
    join_markets,
    drop_unapproved_herbals,
)
from panelcast.operators.reshape import unpivot_quarters, union_by_name
from panelcast.sources.schemas import MEASURE_COLUMNS, quarter_column
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

MOLECULES_PER_LIST = 1_000


def audited_markets(
    audit: DataFrame, market_defs: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Unpivot the external audit by quarter, filtered to the report's markets and products."""
    attributes = ["atc3", "market", "molecule", "product", "pack_desc", "corp"]
    packs = drop_unapproved_herbals(join_markets(audit, market_defs), market_defs)
    return (
        unpivot_quarters(
            packs, ["packid", *attributes], MEASURE_COLUMNS, study.reporting.quarters
        )
        .groupBy("packid", "sale_quarter", *attributes)
        .agg(*sum_columns_or_zero(*MEASURE_COLUMNS))
        .where(all_positive(*MEASURE_COLUMNS))
    )


def compare_with_audit(projection: DataFrame, audit_sales: DataFrame) -> DataFrame:
    """Compare projected and audited national amounts using a full outer join."""
    join_key = ["sale_quarter", "market", "packid"]
    monthly_totals = projection.groupBy("sale_month", "market", "packid").agg(
        sum_if_or_zero(col("flag_sample") == 1, "amount").alias("observed_amount"),
        total("amount").alias("projected_amount"),
    )
    projected_totals = (
        monthly_totals.withColumn("sale_quarter", quarter_of(col("sale_month")))
        .groupBy(join_key)
        .agg(*sum_columns_or_zero("observed_amount", "projected_amount"))
    )
    audit_totals = audit_sales.groupBy(join_key).agg(
        total("amount").alias("audit_amount")
    )
    ratio = try_divide("projected_amount", "audit_amount")
    return projected_totals.join(audit_totals, join_key, "full").withColumn(
        "audit_ratio", ratio
    )


def sales_bridge(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Sum sales by quarter and market, with one `<stage>_amount` column per stage."""

    def aggregate_stage(name: str, df: DataFrame) -> DataFrame:
        period_col = "sale_quarter" if "sale_quarter" in df.columns else "sale_month"
        quarter = (
            col(period_col)
            if period_col == "sale_quarter"
            else quarter_of(col(period_col))
        )
        totals = df.groupBy(period_col, "market").agg(
            F.sum("amount").alias(f"{name}_amount")
        )
        return totals.withColumn("sale_quarter", quarter)

    by_quarter = union_by_name(
        aggregate_stage(*stage) for stage in stages.items()
    ).groupBy("sale_quarter", "market")
    return by_quarter.agg(*sum_columns_or_zero(*(f"{name}_amount" for name in stages)))


def price_matrix(quarterly_sales: DataFrame, study: Study = STUDY) -> DataFrame:
    """Pivot integer-rounded unit prices by quarter, with one row per delivered pack and city.

    Rows are sorted by delivery, channel, city and market, then by total amount descending.
    """
    price_cols = []
    for quarter in study.reporting.quarters:
        in_quarter = col("sale_quarter") == quarter
        price = try_divide(sum_if(in_quarter, "amount"), sum_if(in_quarter, "units"))
        price_cols.append(half_even(price).alias(quarter_column("price", quarter)))
    market_key = ["delivery_id", "channel", "city", "market"]
    pack_key = [*market_key, "molecule", "product", "packcode"]
    matrix = quarterly_sales.groupBy(pack_key).agg(
        total("amount").alias("total_amount"), *price_cols
    )
    # Materialize before sorting: a recomputed floating-point sum may differ in its last bit and
    # fall into a different range partition.
    return materialize(matrix, "price-matrix").orderBy(
        *market_key, desc("total_amount")
    )


def undelivered_definitions(
    deliveries: DataFrame, market_defs: DataFrame, bucket_size: int = MOLECULES_PER_LIST
) -> DataFrame:
    """Return, for each delivery, the market definitions whose molecule is missing from it.

    Defined molecules are hashed into buckets to limit array size. Each delivery's molecules are
    subtracted from those arrays, so only the missing ones are exploded into rows.
    """
    active_defs = get_active_definitions(market_defs)
    n_buckets = max(1, math.ceil(market_defs.count() / bucket_size))
    bucket_id = pmod(F.hash("molecule"), lit(n_buckets)).alias("list_no")
    expected_by_bucket = active_defs.groupBy(bucket_id).agg(
        collect_set("molecule").alias("wanted")
    )

    delivered_molecules = deliveries.select("delivery_id", "molecule").distinct()
    delivered_by_bucket = (
        delivered_molecules.join(active_defs, "molecule", "left_semi")
        .groupBy("delivery_id", bucket_id)
        .agg(collect_set("molecule").alias("found"))
    )
    missing_molecules = coalesce(array_except("wanted", "found"), "wanted")
    return (
        deliveries.select("delivery_id")
        .distinct()
        .withColumn("list_no", explode(sequence(lit(0), lit(n_buckets - 1))))
        .join(delivered_by_bucket, ["delivery_id", "list_no"], "left")
        .join(expected_by_bucket, "list_no")
        .select("delivery_id", explode(missing_molecules).alias("molecule"))
        .join(active_defs, "molecule")
        .select("delivery_id", *SUBSTANCE_KEY, "market")
    )


def unbought_shares(
    market_defs: DataFrame, audit: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Compute sales shares by drug kind, molecule and route for products with no purchased data.

    Routes are derived from the dosage forms of audit packs, matched by molecule for western drugs
    and by product for herbal ones. A product is counted once for each of its routes.
    """
    drug_kinds = list(study.codes.form_routes)
    drug_kind = col("drug_kind")
    is_herbal = drug_kind == codebook.HERBAL
    dosage_form = btrim(extract_before_first_digit(col("pack_desc")), lit(" \t"))
    route = lookup(
        invert_scoped_groups(study.codes.form_routes), drug_kind, dosage_form
    ).cast("string")
    join_key = ["drug_kind", *SUBSTANCE_KEY, "product"]
    routes = (
        audit.withColumn("drug_kind", explode(lit(drug_kinds)))
        .withColumn("product", when(is_herbal, col("product")))
        .select(*join_key, route.alias("route"))
        .distinct()
    )
    candidates = market_defs.where(
        col("market").isNull() & drug_kind.isin(drug_kinds)
    ).withColumn("product", when(is_herbal, normalize_product_name(col("product"))))
    totals = (
        join_on(candidates, routes, join_key, "left")
        .groupBy("drug_kind", *SUBSTANCE_KEY, "route")
        .agg(*sum_columns_or_zero("mat_amount"))
    )
    kind_total = F.sum("mat_amount").over(Window.partitionBy(drug_kind))
    return totals.withColumn("share", try_divide("mat_amount", kind_total))
