"""Expressions for pack IDs, product names and pack descriptions.

A pack ID has seven digits; the first five are the product ID. A product name is a brand padded
to 19 characters plus a three-character firm code. A description looks like 'TAB SC 5MG 28'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    substring,
    trim,
    when,
)

from panelcast.functions.lookups import lookup
from panelcast.functions.text import WHITE_SPACE, normalize_whitespace, zero_pad
from panelcast.study import STUDY, Study

PACK_ID_WIDTH = 7
PRODUCT_ID_WIDTH = 5
BRAND_WIDTH = 19
FIRM_CODE_WIDTH = 3


def pack_id(code: Column) -> Column:
    """Normalize a code to a pack ID by restoring any missing leading zeros."""
    return zero_pad(code, PACK_ID_WIDTH)


def typed_pack_id(cell: Column) -> Column:
    """Parse a pack ID from a spreadsheet cell like ' 0060212.0'; null if it is not numeric."""
    trimmed = trim(cell)
    digits = regexp_replace(trimmed, r"\A0+|\.0\z", "")
    return when(trimmed.rlike(r"\A[0-9]+(\.0)?\z"), pack_id(digits))


def extract_product_id(packid: Column) -> Column:
    return substring(packid, 1, PRODUCT_ID_WIDTH)


def renumbered(packid: Column, study: Study = STUDY) -> Column:
    """Replace the product ID prefix of a pack ID if the product was renumbered."""
    new_product_id = lookup(study.codes.renumbered_products, extract_product_id(packid))
    pack_suffix = substring(
        packid, PRODUCT_ID_WIDTH + 1, PACK_ID_WIDTH - PRODUCT_ID_WIDTH
    )
    return coalesce(concat(new_product_id, pack_suffix), packid)


def recode_pack_id(packid: Column, city: Column, study: Study = STUDY) -> Column:
    """Correct a miscoded pack ID using the first matching rule; rules are never chained."""
    corrections = [
        when(
            (packid == old_id)
            & (city.isin(*map(study.place, cities)) if cities else True),
            new_id,
        )
        for old_id, cities, new_id in study.codes.pack_recodes
    ]
    return coalesce(*corrections, packid)


def brand(product: Column) -> Column:
    """Extract the brand from a product name by removing the firm code and padding."""
    return trim(left(product, length(product) - FIRM_CODE_WIDTH))


def normalize_product_name(product: Column) -> Column:
    """Remove padding beyond the standard width between the brand and the firm code."""
    return concat(left(product, lit(BRAND_WIDTH)), right(product, lit(FIRM_CODE_WIDTH)))


def extract_before_first_digit(description: Column) -> Column:
    """Return the untrimmed text before the first digit, or null if there is no digit."""
    return when(
        description.rlike(r"\p{Nd}"), regexp_extract(description, r"\A\P{Nd}*", 0)
    )


def parse_pack_description(description: Column) -> dict[str, Column]:
    """Split a description at its first digit and its last whitespace character.

    Returns the columns pack_form, strength and pack_size, each null if its delimiters are missing.
    """
    form = extract_before_first_digit(description)
    strength = regexp_extract(description, rf"(?s)\A\P{{Nd}}*+(.*){WHITE_SPACE}", 1)
    pack_size = regexp_extract(
        description, rf"{WHITE_SPACE}([0-9]{{1,9}})(?:\.[0-9]+)?\z", 1
    )
    return {
        "pack_form": normalize_whitespace(form),
        "strength": when(
            form.isNotNull() & description.rlike(WHITE_SPACE),
            normalize_whitespace(strength),
        ),
        "pack_size": pack_size.try_cast("int"),
    }
