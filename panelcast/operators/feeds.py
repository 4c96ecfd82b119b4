"""Build facts from vendor feed lines: standardise, deduplicate, and join facility and market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, try_divide, when

from panelcast import codebook
from panelcast.functions.aggregates import first_non_null_values, sum_columns_or_zero
from panelcast.functions.classes import extract_atc3
from panelcast.functions.lookups import relabel
from panelcast.functions.numeric import all_positive
from panelcast.functions.packs import (
    pack_id,
    extract_product_id,
    recode_pack_id,
    renumbered,
)
from panelcast.functions.periods import quarter_of, extract_year
from panelcast.functions.text import normalize_feed_city_name, province_name
from panelcast.operators.facilities import NAME_ADDRESS_KEY, resolve_facility_locations
from panelcast.operators.joins import join_on
from panelcast.operators.markets import SUBSTANCE_KEY, filter_to_markets, join_markets
from panelcast.operators.reshape import union_by_name
from panelcast.operators.shares import estimate_task_count
from panelcast.sources.buckets import BucketSpec, get_facility_bucket_spec
from panelcast.sources.schemas import (
    FACT_COLUMNS,
    MEASURE_COLUMNS,
    PERIOD,
    LOCATION_COLUMNS,
)
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

# Deduplication keys for standardised lines, extended by the study's additional dedupe columns.
_SALE_KEYS = {
    "named": [*PERIOD, *NAME_ADDRESS_KEY, *SUBSTANCE_KEY, "packid", *MEASURE_COLUMNS],
    "city": [*PERIOD, "hospital", *SUBSTANCE_KEY, "packid", *MEASURE_COLUMNS],
    "station": [
        "sale_month",
        "district",
        "hospital",
        *SUBSTANCE_KEY,
        "packid",
        "amount",
    ],
}
CODED_SALE_KEY = ["sale_month", "facility", "packid", *MEASURE_COLUMNS]


def get_sale_key(kind: str, study: Study = STUDY) -> list[str]:
    """Return the deduplication key columns for the named, city or station feed."""
    return [
        *_SALE_KEYS[kind],
        *study.dedupe_columns.get(kind, codebook.DEDUPE_COLUMNS[kind]),
    ]


def standardize_lines(lines: DataFrame, study: Study = STUDY) -> DataFrame:
    """Normalise province and city names, and add the atc3, packid and units columns."""
    province = province_name(col("province"))
    fallback_city = province if study.placeholder_follows_province else study.capital
    return lines.withColumns(
        {
            "province": province,
            "city": normalize_feed_city_name(col("city"), fallback_city),
            "atc3": extract_atc3(col("atc4")),
            "packid": pack_id(col("packcode")),
            "units": coalesce("volume", try_divide("amount", "price")),
        }
    )


def filter_named_lines(feed: DataFrame) -> DataFrame:
    """Keep the lines that identify their facility by name and full address."""
    return feed.where(col("feed") != codebook.CITY_FEED)


def filter_valid_purchases(lines: DataFrame, study: Study = STUDY) -> DataFrame:
    """Standardise lines and keep positive units and amounts, dropping returns, zeros and nulls."""
    return standardize_lines(lines, study).where(all_positive(*MEASURE_COLUMNS))


def deduplicate_lines(lines: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key, with the lowest line_no among its duplicates."""
    return lines.groupBy(*key_columns).agg(F.min("line_no").alias("line_no"))


def convert_to_facts(
    sales: DataFrame, market_defs: DataFrame, study: Study, *extra_columns: str
) -> DataFrame:
    """Join sales that have a facility and location to their markets, in the panel schema."""
    period_labels = {name: col(name).cast("string") for name in PERIOD}
    return (
        join_markets(sales, market_defs)
        .withColumns({**period_labels, "packid": renumbered(col("packid"), study)})
        .select(*extra_columns, *FACT_COLUMNS)
    )


def with_sender_key(rows: DataFrame, salt: Column | None = None) -> DataFrame:
    """Replace the name and address columns with a `sender` struct, a null-safe join key."""
    if "sender" in rows.columns:
        return rows
    salt = (lit(None) if salt is None else salt).cast("int").alias("lane")
    return rows.withColumn("sender", struct(*NAME_ADDRESS_KEY, salt)).drop(
        *NAME_ADDRESS_KEY
    )


def deduplicate_by_sender(
    lines: DataFrame, n_partitions: int, study: Study = STUDY
) -> DataFrame:
    """Deduplicate the named feed, using a shuffle that a later join on `sender` can reuse.

    A name covers only one facility's lines. Null names may be common, so they are salted for skew.
    """
    sale_key = get_sale_key("named", study)
    salt = when(col("hospital").isNull(), F.hash(*PERIOD, *SUBSTANCE_KEY, "packid"))
    partitioned = with_sender_key(lines, salt).repartition(n_partitions, "sender")
    return deduplicate_lines(
        partitioned,
        ["sender", *(name for name in sale_key if name not in NAME_ADDRESS_KEY)],
    )


def with_facility_code(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Join standardised lines to every code for their name and address; drop unmatched lines."""
    matched = with_sender_key(lines).join(
        with_sender_key(names).select("sender", "facility"), "sender"
    )
    return matched.select("*", "sender.*").drop("sender", "lane")


def build_named_facts(
    feed: DataFrame, names: DataFrame, market_defs: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Build facts from the named feed, with one row per distinct sale, facility and market."""
    lines = filter_to_markets(
        filter_valid_purchases(filter_named_lines(feed), study), market_defs
    )
    sales = deduplicate_by_sender(lines, estimate_task_count(feed), study)
    return convert_to_facts(
        with_facility_code(sales, names), market_defs, study, "line_no"
    )


def get_named_feed_locations(
    feed: DataFrame, names: DataFrame, market_defs: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Return the facility locations in `build_named_facts`, with each sender's first line_no."""
    lines = filter_to_markets(
        filter_valid_purchases(filter_named_lines(feed), study), market_defs
    )
    senders = deduplicate_lines(lines, NAME_ADDRESS_KEY)
    return with_facility_code(senders, names).select(
        "line_no", "facility", *LOCATION_COLUMNS
    )


def build_city_facts(
    feed: DataFrame, names: DataFrame, market_defs: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Build city feed facts. With no districts, a sale joins all same-name facilities citywide."""
    lines = filter_valid_purchases(feed.where(col("feed") == codebook.CITY_FEED), study)
    in_city = (col("province") == study.paused_province) & (
        col("city") == study.paused_city
    )
    sales = deduplicate_lines(lines, get_sale_key("city", study)).join(
        names.where(in_city), "hospital"
    )
    return convert_to_facts(sales, market_defs, study, "line_no")


def build_coded_facts(
    coded_feed: DataFrame,
    names: DataFrame,
    pack_audit: DataFrame,
    market_defs: DataFrame,
    study: Study = STUDY,
) -> DataFrame:
    """Build facts from the feed with facility codes, joining the audit for missing molecules."""
    municipality = study.stopped_province
    month = col("sale_month")
    facility = col("facility")
    sales = (
        coded_feed.where(
            all_positive(*MEASURE_COLUMNS) & (facility != codebook.UNKNOWN_FACILITY)
        )
        .withColumn("packid", pack_id(col("packcode")))
        .select(CODED_SALE_KEY)
        .distinct()
        .withColumns(
            {
                "facility": relabel(study.codes.retired_facilities, facility),
                "sale_year": extract_year(month),
                "sale_quarter": quarter_of(month),
                "province": lit(municipality),
                "city": lit(municipality),
                "prodid": extract_product_id(col("packid")),
            }
        )
    )
    in_municipality = (col("province") == municipality) & (col("city") == municipality)
    districts = (
        resolve_facility_locations(names)
        .where(in_municipality)
        .select("facility", "district")
    )
    products = pack_audit.select(
        extract_product_id(col("packid")).alias("prodid"), *SUBSTANCE_KEY
    ).distinct()
    sales_with_district = join_on(sales, districts, ["facility"], "left")
    return convert_to_facts(
        sales_with_district.join(products, "prodid"), market_defs, study
    )


def combine_facts(
    sources: Sequence[DataFrame],
    study: Study = STUDY,
    buckets: BucketSpec | None = None,
) -> DataFrame:
    """Sum the facts of several feeds per facility, month, market and pack.

    Packs are recoded using the city on their own line. Each facility is then resolved to a single
    location: the first non-null, ordered by source, line_no and district. The lines are shuffled
    once, by facility; with `buckets`, this is the shuffle that the bucketed write needs anyway.
    """
    ranked = union_by_name(
        source.withColumn("source", lit(rank)) for rank, source in enumerate(sources)
    )
    lines = materialize(
        ranked.withColumn("packid", recode_pack_id(col("packid"), col("city"), study)),
        "placed-facts",
    )
    # Co-partition both sides, or the join would shuffle the totals to match the locations.
    repartition = (buckets or get_facility_bucket_spec(lines)).deal
    locations = (
        repartition(deduplicate_lines(lines, ["facility", "source", *LOCATION_COLUMNS]))
        .groupBy("facility")
        .agg(
            *first_non_null_values(
                *LOCATION_COLUMNS, order=struct("source", "line_no", "district")
            )
        )
    )
    totals = (
        repartition(lines)
        .groupBy("facility", *PERIOD, "market", "packid")
        .agg(*sum_columns_or_zero(*MEASURE_COLUMNS))
    )
    return totals.join(locations.hint("shuffle_hash"), "facility").select(FACT_COLUMNS)


def build_station_facts(
    feed: DataFrame, market_defs: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Aggregate the capital's service station sales per month and district, net of returns.

    The feed covers every station, so neither facility codes nor projection are needed. Reported
    volumes are ignored; units are derived from amount and price.
    """
    years = study.reporting.years
    lines = feed.where(
        col("feed").isin(*codebook.STATION_FEEDS)
        & (col("province") == study.capital + codebook.CITY_SUFFIX)
        & col("sale_year").between(years[0], years[-1])
        & col("hospital").contains(codebook.STATION_NAME_MARKER)
    )
    capital = lit(study.capital)
    units = min_by(try_divide("amount", "price"), "line_no").alias("units")
    sales = (
        standardize_lines(lines, study)
        .groupBy(get_sale_key("station", study))
        .agg(units)
    )
    return (
        join_markets(sales, market_defs)
        .groupBy(
            lit(codebook.STATION_CHANNEL).alias("channel"),
            col("sale_month").cast("string").alias("sale_month"),
            capital.alias("province"),
            capital.alias("city"),
            "district",
            "market",
            recode_pack_id(col("packid"), capital, study).alias("packid"),
        )
        .agg(lit(1).alias("flag_sample"), *sum_columns_or_zero(*MEASURE_COLUMNS))
    )
