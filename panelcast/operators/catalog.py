"""The pack catalog, merged from the external audit and the editions of the pack master."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, every, lit, min_by, struct, when

from panelcast import codebook
from panelcast.functions.aggregates import first_non_null_values, first_row
from panelcast.functions.packs import parse_pack_description
from panelcast.functions.text import remove_substrings
from panelcast.operators.reshape import union_by_name

OLDER_EDITION, NEWER_EDITION = 1, 2

PACK_ATTRIBUTES = (
    "corp mnf_type atc3 atc4 atc3_cn molecule molecule_cn product product_cn pack_desc route"
).split()
_EDITED_ATTRIBUTES = ["corp", "molecule", "product", "product_cn", "pack_desc", "route"]
_LOCAL_NAMES = {"atc3": "atc3_cn", "molecule": "molecule_cn", "product": "product_cn"}


def edition(master: DataFrame, number: int) -> DataFrame:
    return master.where(col("edition") == number)


def _extract_disabled_flag(master: DataFrame) -> DataFrame:
    """Strip the withdrawn-pack marker from `packid` and record it in a `disabled` flag."""
    packid = col("packid")
    marker = codebook.DISABLED_MARKER
    return master.withColumns(
        {
            "disabled": packid.contains(marker),
            "packid": remove_substrings(packid, marker),
        }
    )


def build_standard_packs(audit: DataFrame, master: DataFrame) -> DataFrame:
    """Return one row per pack in either source, preferring non-null attributes from the audit.

    All packs of a class, molecule or product share its first non-null local name.
    """
    sources = [audit, _extract_disabled_flag(edition(master, OLDER_EDITION))]
    combined = union_by_name(
        source.withColumn("position", struct(lit(priority).alias("source"), "row_no"))
        for priority, source in enumerate(sources)
    ).select("position", "packid", *PACK_ATTRIBUTES)

    position, canonical_names = col("position"), {}
    for key_col, name_col in _LOCAL_NAMES.items():
        first_non_null = min_by(name_col, when(col(name_col).isNotNull(), position))
        canonical_names[name_col] = first_non_null.over(Window.partitionBy(key_col))
    standardized = combined.withColumns(canonical_names)
    return standardized.groupBy("packid").agg(
        *first_non_null_values(*PACK_ATTRIBUTES, order=position)
    )


def merge_editions(master: DataFrame) -> DataFrame:
    """Upsert the newer edition into the older one by `packid`; nulls never overwrite values."""
    records = (
        _extract_disabled_flag(master)
        .groupBy("packid", "edition")
        .agg(
            *first_non_null_values(*_EDITED_ATTRIBUTES),
            every("disabled").alias("disabled"),
        )
    )
    fields = [*_EDITED_ATTRIBUTES, "disabled"]
    old, new = (
        edition(records, number).select("packid", struct(*fields).alias(name))
        for number, name in ((OLDER_EDITION, "old"), (NEWER_EDITION, "new"))
    )
    merged_columns = {name: coalesce(f"new.{name}", f"old.{name}") for name in fields}
    old_attributes = struct(*(f"old.{name}" for name in _EDITED_ATTRIBUTES))
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "retained")
        .when(struct(*_EDITED_ATTRIBUTES) != old_attributes, "changed")
        .otherwise("same")
    )
    return (
        old.join(new, "packid", "full")
        .withColumns(merged_columns)
        .select(
            "packid", *_EDITED_ATTRIBUTES, change_kind.alias("change_kind"), "disabled"
        )
    )


def with_audit_classes(df: DataFrame, audit: DataFrame) -> DataFrame:
    """Add `atc3`, `atc4` and `molecule` from the first audit row for each pack."""
    classes = audit.groupBy("packid").agg(*first_row("atc3", "atc4", "molecule"))
    return df.join(classes, "packid", "left")


def parse_pack_descriptions(tables: Iterable[DataFrame]) -> DataFrame:
    """Return each distinct pack description in the tables with its parsed fields and row count."""
    parsed_columns = parse_pack_description(col("pack_desc"))
    return (
        union_by_name(table.select("pack_desc") for table in tables)
        .dropna()
        .groupBy("pack_desc")
        .agg(count("*").alias("n_rows"))
        .withColumns(parsed_columns)
        .select("pack_desc", *parsed_columns, "n_rows")
    )
