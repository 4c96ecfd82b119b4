"""Map molecules and products to markets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from panelcast import codebook
from panelcast.operators.joins import with_mark

SUBSTANCE_KEY = ["atc3", "molecule"]


def get_active_definitions(market_defs: DataFrame) -> DataFrame:
    """Return the distinct active (atc3, molecule, market). A molecule may be in two markets."""
    is_active = col("market").isNotNull() & ~col("atc3").isin(
        *codebook.EXCLUDED_CLASSES
    )
    return market_defs.where(is_active).select(*SUBSTANCE_KEY, "market").distinct()


def join_markets(df: DataFrame, market_defs: DataFrame) -> DataFrame:
    """Return a full copy of each row per market of its molecule, dropping unmatched rows."""
    return df.join(get_active_definitions(market_defs), SUBSTANCE_KEY)


def filter_to_markets(df: DataFrame, market_defs: DataFrame) -> DataFrame:
    """Semi-join to keep only the rows that `join_markets` matches, to avoid shuffling the rest."""
    return df.join(get_active_definitions(market_defs), SUBSTANCE_KEY, "left_semi")


def drop_unapproved_herbals(df: DataFrame, market_defs: DataFrame) -> DataFrame:
    """Drop herbal rows and rows with a null class, unless a market lists their product."""
    approved_products = market_defs.where(col("market").isNotNull()).select("product")
    flagged_df = with_mark(df, approved_products, "approved")
    filtered_df = flagged_df.where(
        (col("atc3") != codebook.HERBAL_CLASS) | col("approved")
    )
    return filtered_df.select(df.columns)
