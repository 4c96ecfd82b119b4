"""Corrections and relabelling of delivered report rows.

The row-level transformations preserve all columns and never duplicate rows, so they can be chained.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    lag,
    lit,
    replace,
    struct,
    substring,
    try_divide,
    when,
)

from panelcast import codebook
from panelcast.functions.aggregates import (
    first_non_null_values,
    total,
    sum_columns_or_zero,
)
from panelcast.functions.lookups import flatten_nested_mapping, lookup, relabel
from panelcast.functions.numeric import (
    STABLE_ROUNDING_DECIMALS,
    half_even,
    round_to_decimals,
)
from panelcast.functions.packs import brand, pack_id
from panelcast.functions.periods import rolling_year_name, extract_year
from panelcast.functions.text import remove_substrings
from panelcast.operators.catalog import NEWER_EDITION, edition
from panelcast.operators.joins import with_mark
from panelcast.operators.report import FIGURES, RAW_FIGURES
from panelcast.study import STUDY, Study

# A later delivery overwrites earlier ones for each slice that it contains.
SLICE_KEY = ["channel", "city", "market", "period_label"]

# The client's column order, and the sort order of rows within a delivery.
CLIENT_COLUMNS = """
    channel city period_type report_year report_quarter period_label atc3 market category1
    category2 molecule brand product product_cn packcode pack_desc route corp value_lc units
    counting_units
""".split()
CLIENT_SORT_KEY = ["channel", "period_label", "city", "market", "packcode"]


def convert_report_to_delivery(report: DataFrame, study: Study = STUDY) -> DataFrame:
    """Convert a final report to delivery rows for its quarters and its last two rolling years.

    The award flag is dropped because it can change within a year; `adjusted` recomputes it.
    """
    is_delivered = col("sale_quarter") >= (study.first_delivered_quarter or "")
    year_labels = {
        rolling_year_name(quarter): codebook.ROLLING_YEAR + quarter
        for quarter in study.reporting.quarters
    }
    periods = create_map(
        *(lit(codebook.QUARTERLY), when(is_delivered, col("sale_quarter"))),
        *(lit(codebook.ROLLING_YEAR), lookup(year_labels, col("mat_label"))),
    )
    measure_cols = [*FIGURES, *RAW_FIGURES]
    rows = (
        report.withColumnRenamed("packid", "packcode")
        .select("*", explode(periods).alias("period_type", "period_label"))
        .where(col("period_label").isNotNull())
    )
    group_key = rows.drop("sale_quarter", "mat_label", "awarded", *measure_cols).columns
    return rows.groupBy(group_key).agg(
        *(half_even(F.sum(name), 2).alias(name) for name in measure_cols)
    )


def identified(deliveries: DataFrame) -> DataFrame:
    """Derive `packid` and `brand`, which the workbooks store only partially or implicitly."""
    return deliveries.withColumns(
        {"packid": pack_id(col("packcode")), "brand": brand(col("product"))}
    )


def filter_quarterly_rows(deliveries: DataFrame) -> DataFrame:
    """Return the quarterly rows with `packid`, `brand` and `sale_quarter` added."""
    rows = identified(deliveries.where(col("period_type") == codebook.QUARTERLY))
    return rows.withColumn("sale_quarter", col("period_label"))


def with_standard_market(rows: DataFrame) -> DataFrame:
    """Standardize the diabetes market name, since some workbooks use an alias."""
    aliases = {codebook.DIABETES_ALIAS: codebook.DIABETES}
    return rows.withColumn("market", relabel(aliases, col("market")))


def adjusted(rows: DataFrame, awards: DataFrame) -> DataFrame:
    """Drop injectables from `identified` rows, apply the client's spellings and refresh award flags.

    Rows with a null route are also dropped, since they might be injectables. Rows in
    `DELIVERED_INJECTABLE_CLASS` are kept regardless of route.
    """
    internal_code, client_code = codebook.FIRM_CODE_FIX
    product = col("product")
    client_product = replace(product, lit(internal_code), lit(client_code))
    cleaned = rows.where(
        (col("atc3") == codebook.DELIVERED_INJECTABLE_CLASS)
        | (col("route") != codebook.INJECTABLE_ROUTE)
    ).withColumns(
        {
            "market": relabel(
                {codebook.DIABETES: codebook.DIABETES_ALIAS}, col("market")
            ),
            "product": when(product.endswith(internal_code), client_product).otherwise(
                product
            ),
        }
    )
    flagged = with_mark(
        cleaned, awards.select("molecule"), "in_procurement", codebook.PROCURED_LABEL
    )
    awarded_packs = awards.select("city", "molecule", "packid")
    return with_mark(flagged, awarded_packs, "awarded", codebook.AWARDED_LABEL)


def with_filled_names(rows: DataFrame, master: DataFrame) -> DataFrame:
    """Fill null `product_cn` and `route` values in `identified` rows from the newer master edition.

    `n_filled` counts the values filled in each row.
    """
    fill_cols = ("product_cn", "route")
    master_values = (
        edition(master, NEWER_EDITION)
        .groupBy("packid")
        .agg(struct(*first_non_null_values(*fill_cols)).alias("known"))
    )
    is_filled = [
        col(name).isNull() & col("known")[name].isNotNull() for name in fill_cols
    ]
    filled_columns = {name: coalesce(name, col("known")[name]) for name in fill_cols}
    return (
        rows.join(master_values, "packid", "left")
        .withColumns(
            {"n_filled": sum(flag.cast("int") for flag in is_filled), **filled_columns}
        )
        .drop("known")
    )


def with_categories(
    rows: DataFrame, master: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Add the client's `category1` and `category2`, and the firm's local name, `corp_cn`."""
    class2, codes = col("class2"), study.codes
    is_venous = col("market") == codebook.VENOUS
    is_diabetes = col("market") == codebook.DIABETES
    category1 = (
        when(is_venous, class2)
        .when(is_diabetes, codes.diabetes_category)
        .otherwise(relabel(codes.category1_labels, class2))
    )
    subclass = when(is_diabetes, class2).otherwise(col("class3"))
    route_category = lookup(
        flatten_nested_mapping(codes.venous_category2), class2, col("route")
    )
    category2 = when(is_venous, route_category).otherwise(
        relabel(codes.category2_labels, subclass)
    )
    firm_names = master.groupBy("corp").agg(*first_non_null_values("corp_cn"))
    return (
        with_standard_market(rows)
        .withColumns({"category1": category1, "category2": category2})
        .join(firm_names, "corp", "left")
    )


def with_tender_label(
    rows: DataFrame, awards: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Add `round_label`, the earliest procurement tender that covers the molecule in the city."""
    earliest_tenders = awards.groupBy("city", "molecule").agg(
        F.min("sheet").alias("sheet")
    )
    sheet = col("sheet").cast("string")
    molecule = col("molecule")
    codes = study.codes
    national_labels = {**codes.tender_labels, **codes.national_tender_labels}
    route_label = lookup(
        flatten_nested_mapping(codes.tenders_by_route), molecule, col("route")
    )
    label = (
        when(molecule.isin(*codes.tenders_by_route), route_label)
        .when(col("city") == codebook.NATIONAL, lookup(national_labels, sheet))
        .otherwise(lookup(codes.tender_labels, sheet))
        .cast("string")
    )
    joined = rows.join(earliest_tenders, ["city", "molecule"], "left")
    return joined.withColumn("round_label", label).drop("sheet")


def in_client_terms(rows: DataFrame) -> DataFrame:
    """Derive the remaining `CLIENT_COLUMNS` for `identified` rows that have both category columns."""
    period = remove_substrings(col("period_label"), codebook.ROLLING_YEAR)
    fallback = when(
        col("market").isin(*codebook.CATEGORY_FILL_MARKETS), col("category1")
    )
    return rows.withColumns(
        {
            "period_label": period,
            "report_year": extract_year(period),
            "report_quarter": substring(period, 5, 2),
            "category2": coalesce("category2", fallback),
            "value_lc": col("amount"),
            "counting_units": col("dosage_units"),
        }
    )


def aggregate_pack_totals(deliveries: DataFrame) -> DataFrame:
    """Sum amount and units per delivery, slice and pack, and count the source rows."""
    return (
        with_standard_market(identified(deliveries))
        .groupBy(*SLICE_KEY, "packid", "delivery_id")
        .agg(*sum_columns_or_zero("amount", "units"), count("*").alias("n_rows"))
    )


def get_latest_slices(rows: DataFrame) -> DataFrame:
    """Return each slice's rows from the latest delivery that contains the slice."""
    latest_deliveries = rows.groupBy(SLICE_KEY).agg(
        F.max("delivery_id").alias("delivery_id")
    )
    return rows.join(
        latest_deliveries, [*SLICE_KEY, "delivery_id"], "left_semi"
    ).select(rows.columns)


def merge_slices(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `aggregate_pack_totals` output into the current latest slices.

    The merge is idempotent, and deliveries may arrive in any order.
    """
    incoming_keys = incoming.select(*SLICE_KEY, "delivery_id").distinct()
    unmatched_rows = current.join(incoming_keys, incoming_keys.columns, "left_anti")
    return get_latest_slices(incoming.unionByName(unmatched_rows))


def compute_revisions(deliveries: DataFrame) -> DataFrame:
    """Compare each slice's total per delivery with the previous delivery that contained the slice."""
    slice_window = Window.partitionBy(SLICE_KEY).orderBy("delivery_id")
    return (
        with_standard_market(deliveries)
        .groupBy(*SLICE_KEY, "delivery_id")
        .agg(
            round_to_decimals(total("amount"), STABLE_ROUNDING_DECIMALS).alias("amount")
        )
        .withColumns(
            {
                "previous_delivery_id": lag("delivery_id").over(slice_window),
                "previous_amount": lag("amount").over(slice_window),
            }
        )
        .withColumn("revision_ratio", try_divide("amount", "previous_amount"))
    )
