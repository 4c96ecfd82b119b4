"""Normalization of manually entered text and place names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, lpad, regexp_replace, replace, trim, when

from panelcast import codebook

WHITE_SPACE = r"\p{IsWhite_Space}"


def remove_substrings(text: Column, *substrings: str) -> Column:
    """Remove all occurrences of the substrings, at any position."""
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def zero_pad(text: Column, width: int) -> Column:
    """Left-pad with zeros to `width`. Unlike a bare `lpad`, this never truncates longer values."""
    return when(length(text) < width, lpad(text, width, "0")).otherwise(text)


def normalize_whitespace(text: Column) -> Column:
    """Trim Unicode whitespace and collapse each internal run to a single space."""
    return trim(regexp_replace(text, WHITE_SPACE + "+", " "))


def province_name(province: Column) -> Column:
    """Remove the province suffix from a name, or the city suffix for a municipality."""
    return remove_substrings(province, codebook.PROVINCE_SUFFIX, codebook.CITY_SUFFIX)


def normalize_city_name(city: Column) -> Column:
    """Remove the city suffix from a name."""
    return remove_substrings(city, codebook.CITY_SUFFIX)


def normalize_feed_city_name(city: Column, replacement: Column | str) -> Column:
    """Like `normalize_city_name`, but replace the feeds' placeholder for a province-level city."""
    return when(city == codebook.CAPITAL_PLACEHOLDER, replacement).otherwise(
        normalize_city_name(city)
    )
