"""Therapy classes, market split and manufacturer labels.

These expressions read the market, atc3, atc4, molecule and mnf_type columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, substring, when

from panelcast import codebook
from panelcast.functions.lookups import invert_groups, invert_scoped_groups, lookup
from panelcast.study import STUDY, Study


def extract_atc3(atc4: Column) -> Column:
    return substring(atc4, 1, 4)


def extract_atc2(atc3: Column) -> Column:
    return substring(atc3, 1, 3)


def class2(study: Study = STUDY) -> Column:
    """Return the second-level therapy class, which depends on the market."""
    market, atc3 = col("market"), col("atc3")
    split_market, split_atc3, focus_label, other_label = codebook.CLASS2_BY_MOLECULE
    atc2_market, atc2_code, atc2_label = codebook.CLASS2_BY_ATC2
    molecule_label = _if_else_or_null(
        col("molecule") == codebook.FOCUS_MOLECULE, focus_label, other_label
    )
    return (
        when((market == split_market) & (atc3 == split_atc3), molecule_label)
        .when((market == atc2_market) & (extract_atc2(atc3) == atc2_code), atc2_label)
        .otherwise(
            lookup(invert_scoped_groups(study.codes.class2_by_atc3), market, atc3)
        )
    )


def class3(study: Study = STUDY) -> Column:
    """Return the third-level therapy class, which is the same in all markets."""
    return coalesce(
        lookup(invert_groups(study.codes.class3_by_atc3), col("atc3")),
        lookup(invert_groups(study.codes.class3_by_atc4), col("atc4")),
    )


def market_split_factor(study: Study = STUDY) -> Column:
    """Return the share of a sale allocated to its market; 1 unless two markets share the class."""
    shares = {
        (market, atc2): float(share)
        for atc2, market_shares in study.codes.market_split.items()
        for market, share in market_shares.items()
    }
    return coalesce(lookup(shares, col("market"), extract_atc2(col("atc3"))), lit(1.0))


def manufacturer_label_columns() -> dict[str, Column]:
    """Return the origin and maker_type columns; both are null if mnf_type is null."""
    is_local = col("mnf_type") == codebook.LOCAL_MANUFACTURER_CODE
    return {
        "origin": _if_else_or_null(is_local, *codebook.ORIGIN_LABELS),
        "maker_type": _if_else_or_null(is_local, *codebook.MANUFACTURER_LABELS),
    }


def _if_else_or_null(condition: Column, if_true: str, if_false: str) -> Column:
    """Build an if/else expression that returns null when the condition is null."""
    return when(condition, if_true).when(~condition, if_false)
