"""Panel mean prices, the price fallback hierarchy and manual price overrides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    floor,
    grouping,
    lag,
    lit,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from panelcast import codebook
from panelcast.functions.aggregates import first_row, sum_columns_or_zero
from panelcast.functions.lookups import lookup
from panelcast.functions.numeric import (
    STABLE_ROUNDING_DECIMALS,
    half_even,
    round_to_decimals,
)
from panelcast.functions.periods import quarter_of, extract_year
from panelcast.operators.joins import broadcast_if_small, join_on
from panelcast.operators.reshape import unpivot_quarters
from panelcast.sources.schemas import MEASURE_COLUMNS, PERIOD, LOCATION_COLUMNS
from panelcast.sources.scratch import new_scratch_path
from panelcast.sources.tables import Table
from panelcast.study import STUDY, Study

# Price lookups fall back through these scopes in order, trying the quarter and then the year in each.
GEO_SCOPES = (("province", "city"), ("province",), ())
PERIOD_COLUMNS = ("sale_quarter", "sale_year")

CITY_SERIES_KEY = ["province", "city", "market", "packid"]
OVERRIDE_KEY = ["channel", "city", "market", "molecule", "product", "packid"]


def mean_price() -> Column:
    """Return the volume-weighted mean price: total amount divided by total units."""
    return try_divide(F.sum("amount"), F.sum("units"))


def compute_price_levels(facts: DataFrame) -> DataFrame:
    """Compute each pack's totals and mean price at all six hierarchy levels in a single scan.

    Rolled-up location columns are null; `price_level` distinguishes them from unknown locations.
    """
    dimensions = [*GEO_SCOPES[0], *PERIOD_COLUMNS]
    levels = [[*scope, period] for scope in GEO_SCOPES for period in PERIOD_COLUMNS]
    grouping_label = concat_ws(
        " ", *(when(grouping(dim) == 0, dim) for dim in dimensions)
    )
    price_level = lookup(
        {" ".join(level): n for n, level in enumerate(levels, start=1)}, grouping_label
    )
    return (
        facts.groupBy("packid", *dimensions)
        .agg(*sum_columns_or_zero(*MEASURE_COLUMNS))
        .groupingSets([["packid", *level] for level in levels], "packid", *dimensions)
        .agg(
            price_level.alias("price_level"),
            mean_price().alias("price"),
            *sum_columns_or_zero(*MEASURE_COLUMNS),
        )
        .withColumn("period_label", coalesce(*PERIOD_COLUMNS))
        .select(
            "price_level",
            "packid",
            "period_label",
            *GEO_SCOPES[0],
            *MEASURE_COLUMNS,
            "price",
        )
    )


class PriceHierarchy:
    """A price lookup table materialized from `compute_price_levels`.

    Annual and quarterly prices share a row, so one join per scope fetches both. The table is
    partitioned by scope so that the coarser scopes can still be broadcast when the city scope
    is too large.
    """

    def __init__(self, facts: DataFrame) -> None:
        scope = floor((col("price_level") - 1) / len(PERIOD_COLUMNS)).alias("scope")
        year = extract_year(col("period_label")).alias("sale_year")
        price_entry = struct("period_label", struct("price_level", "price"))
        prices = (
            compute_price_levels(facts)
            .groupBy(scope, "packid", year, *GEO_SCOPES[0])
            .agg(map_from_entries(collect_list(price_entry)).alias("quotes"))
        )
        self._quotes = Table(
            facts.sparkSession, new_scratch_path(facts.sparkSession, "prices")
        )
        self._quotes.write(prices, partition_by="scope")

    def reprice(self, df: DataFrame) -> DataFrame:
        """Add the most specific available `price`, its `price_level` and the implied `units`.

        `df` needs packid, province, city, sale_quarter and amount. Prices from other years are
        never used.
        """
        priced_df = df.withColumn("sale_year", extract_year(col("sale_quarter")))
        best = col("best")
        candidates = [try_element_at("quotes", period) for period in PERIOD_COLUMNS]
        for scope_id, geo_cols in enumerate(GEO_SCOPES):
            join_keys = ["packid", "sale_year", *geo_cols]
            scope_prices = broadcast_if_small(
                self._quotes.read([scope_id]).select(*join_keys, "quotes")
            )
            # Keep only the best match so far, in case the next join has to shuffle the rows.
            updated_best = (
                coalesce(best, *candidates) if scope_id else coalesce(*candidates)
            )
            priced_df = (
                join_on(priced_df, scope_prices, join_keys, "left")
                .withColumn("best", updated_best)
                .drop("quotes")
            )

        return priced_df.withColumns(
            {
                "price_level": best["price_level"],
                "price": best["price"],
                "units": try_divide("amount", best["price"]),
            }
        ).drop("best")


def priced_projection(
    national: DataFrame,
    stations: DataFrame,
    price_hierarchy: PriceHierarchy,
    study: Study = STUDY,
) -> DataFrame:
    """Union both channels and derive units from the amount and the hierarchy price.

    Rows without a province, a price or a positive amount cannot be reported and are dropped.
    """
    is_stopped = col("province") == study.stopped_province
    centres = national.where(col("province").isNotNull()).withColumns(
        {
            "channel": lit(codebook.CENTRE_CHANNEL),
            "amount": col("amount")
            * when(is_stopped, study.stopped_scale).otherwise(1.0),
        }
    )
    sales = (
        centres.unionByName(stations)
        .where(col("amount") > 0)
        .withColumn("sale_quarter", quarter_of(col("sale_month")))
    )
    return (
        price_hierarchy.reprice(sales)
        .where(col("price").isNotNull())
        .select(
            "channel",
            *PERIOD,
            *LOCATION_COLUMNS,
            "market",
            "packid",
            "flag_sample",
            *MEASURE_COLUMNS,
            "price",
        )
    )


def find_duplicate_overrides(overrides: DataFrame) -> DataFrame:
    """Return the duplicate keys in the price sheet, with the row number that takes precedence."""
    return (
        overrides.groupBy(OVERRIDE_KEY)
        .agg(count("*").alias("n_rows"), F.min("row_no").alias("used_row_no"))
        .where(col("n_rows") > 1)
    )


def apply_price_overrides(
    df: DataFrame,
    overrides: DataFrame,
    study: Study = STUDY,
    suffixes: Sequence[str] = ("",),
) -> DataFrame:
    """Recompute rounded units and dosage units from manual prices, leaving amounts unchanged.

    Adds `overridden` and the override `price`. A blank or zero price yields null units, which is
    how the sheet excludes a row from the report. Each suffix names a set of measures to recompute.
    """
    join_keys = [*OVERRIDE_KEY, "sale_quarter"]
    prices = (
        unpivot_quarters(
            overrides, [*OVERRIDE_KEY, "row_no"], ["price"], study.reporting.quarters
        )
        .groupBy(join_keys)
        .agg(lit(True).alias("overridden"), *first_row("price"))
    )
    overridden, measures = col("overridden"), {}
    for suffix in suffixes:
        units = try_divide(f"amount{suffix}", "price")
        for name, value in (
            ("units", units),
            ("dosage_units", units * col("pack_size")),
        ):
            column = name + suffix
            measures[column] = half_even(when(overridden, value).otherwise(col(column)))
    return (
        join_on(df, prices, join_keys, "left")
        .fillna({"overridden": False})
        .withColumns(measures)
    )


def find_price_jumps(
    facts: DataFrame, low: float = 0.8, high: float = 1.25
) -> DataFrame:
    """Return quarters where a pack's city price is outside [low, high] times its previous price."""
    window = Window.partitionBy(CITY_SERIES_KEY).orderBy("sale_quarter")
    previous_price = lag("price").over(window)
    return (
        facts.groupBy(*CITY_SERIES_KEY, "sale_quarter")
        .agg(mean_price().alias("price"), *sum_columns_or_zero("amount"))
        .select(
            *CITY_SERIES_KEY,
            "sale_quarter",
            lag("sale_quarter").over(window).alias("previous_quarter"),
            "price",
            previous_price.alias("previous_price"),
            try_divide("price", previous_price).alias("price_ratio"),
            "amount",
        )
        .where(
            ~round_to_decimals(col("price_ratio"), STABLE_ROUNDING_DECIMALS).between(
                low, high
            )
        )
    )
