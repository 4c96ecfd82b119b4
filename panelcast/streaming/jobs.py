"""Streaming jobs that read the landing folder and write checkpoints and tables to `out_dir`."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    lit,
    make_date,
    size,
    struct,
    substring,
    try_divide,
    unix_date,
    unix_seconds,
    when,
)

from panelcast.functions.aggregates import sum_if_or_zero, sum_columns_or_zero
from panelcast.functions.periods import to_month_index, extract_year
from panelcast.operators import facilities, feeds
from panelcast.operators.merges import upsert
from panelcast.operators.pricing import mean_price
from panelcast.operators.shares import repartition_by_month_slot, estimate_task_count
from panelcast.session import run_concurrently, session_settings
from panelcast.sources.inputs import InputTables
from panelcast.sources.schemas import FACT_KEY, MEASURE_COLUMNS
from panelcast.sources.scratch import materialize, temporary_folder
from panelcast.sources.tables import OutputTables, collect_distinct_periods
from panelcast.streaming.landing import feed_stream, first_arrivals
from panelcast.streaming.sinks import MergeSink, append_to_folder
from panelcast.study import STUDY, Study

_SECONDS_PER_DAY = 86_400
# The deduplication state holds every sale, so keep it on executor disk and checkpoint only changes.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def update_feed_facts(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    study: Study = STUDY,
) -> DataFrame:
    """Incrementally update monthly facts, deduplicating sales and restating months for late data.

    Updates and returns `streamed_facts`. Each micro-batch rewrites only the months with new sales.
    Previously seen sales are kept in the state store, so a batch looks up only its own keys. The
    facility list and market definitions are read from `data_dir`.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputTables(spark, out_dir)
    name_map_df = _materialize_name_map(inputs)
    lines_df = feeds.filter_named_lines(
        feed_stream(spark, landing_dir, files_per_batch)
    )
    sales_df = feeds.filter_valid_purchases(lines_df, study).select(
        feeds.get_sale_key("named", study)
    )

    def build_facts(df: DataFrame) -> DataFrame:
        facts_df = feeds.convert_to_facts(
            feeds.with_facility_code(df, name_map_df), inputs["market_defs"], study
        )
        return facts_df.select(
            *FACT_KEY, *MEASURE_COLUMNS, lit(1).cast("bigint").alias("n_lines")
        )

    def merge_sales(existing_df: DataFrame, new_sales_df: DataFrame) -> DataFrame:
        n_tasks = estimate_task_count(existing_df, new_sales_df)
        n_months = len(collect_distinct_periods(new_sales_df, "sale_month"))
        combined_df = repartition_by_month_slot(
            existing_df.unionByName(build_facts(new_sales_df)), n_tasks, n_months
        )
        agg_exprs = *sum_columns_or_zero(*MEASURE_COLUMNS), F.sum("n_lines").alias(
            "n_lines"
        )
        return combined_df.groupBy("slot", *FACT_KEY).agg(*agg_exprs).drop("slot")

    table = outputs["streamed_facts"]
    sink = MergeSink(
        table, build_facts(sales_df).schema, merge_sales, "sale_month", is_arranged=True
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_folder(spark, "new-sales") as path:
            # Read back in the job's own session: AQE is disabled in a stateful stream's session.
            batch_df.write.parquet(path)
            new_sales_df = spark.read.schema(batch_df.schema).parquet(path)
            sink.merge(
                new_sales_df,
                batch_id,
                collect_distinct_periods(new_sales_df, "sale_month"),
            )

    with session_settings(spark, _ROCKSDB_STATE_SETTINGS):
        return sink.drain(first_arrivals(sales_df), process_batch)


def update_running_prices(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the mean and latest price for each pack, province and quarter.

    Updates and returns `running_prices`.
    """
    key = ["packid", "province", "sale_quarter"]
    latest = F.max(
        struct("landed_at", "line_no", try_divide("amount", "units").alias("price"))
    )
    prices_df = (
        feeds.filter_valid_purchases(feed_stream(spark, landing_dir, files_per_batch))
        .where(col("packid").isNotNull())
        .groupBy(key)
        .agg(
            count("*").alias("n_lines"),
            mean_price().alias("mean_price"),
            latest["price"].alias("latest_price"),
            latest["line_no"].alias("latest_line_no"),
        )
    )
    table = OutputTables(spark, out_dir)["running_prices"]
    return MergeSink(table, prices_df.schema, partial(upsert, key=key)).drain(prices_df)


def update_late_lines(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    grace_months: int = 1,
) -> DataFrame:
    """Capture lines that arrive after their quarter closes and aggregate the restated amounts.

    Appends late lines to the Parquet folder `late_lines`; updates and returns `lateness`.
    """
    outputs = OutputTables(spark, out_dir)
    key = ["feed", "sale_quarter"]
    seconds_late = unix_seconds("landed_at") - _quarter_close_unix_time(
        col("sale_quarter"), grace_months
    )
    days_late = when(
        seconds_late >= 0, floor(seconds_late / _SECONDS_PER_DAY).cast("int")
    )
    lines_df = feed_stream(spark, landing_dir, files_per_batch).withColumn(
        "days_late", days_late
    )

    is_late = col("days_late").isNotNull()
    lateness_df = lines_df.groupBy(key).agg(
        count_if(~is_late).alias("n_on_time"),
        count_if(is_late).alias("n_late"),
        sum_if_or_zero(~is_late, "amount").alias("on_time_amount"),
        sum_if_or_zero(is_late, "amount").alias("late_amount"),
        F.max("days_late").alias("max_days_late"),
    )
    sink = MergeSink(outputs["lateness"], lateness_df.schema, partial(upsert, key=key))
    append_late_lines = partial(
        append_to_folder, lines_df.where(is_late), outputs.path("late_lines")
    )
    return run_concurrently(spark, partial(sink.drain, lateness_df), append_late_lines)[
        0
    ]


def update_silent_facilities(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    out_dir: str,
    files_per_batch: int | None = None,
    study: Study = STUDY,
    min_silent_months: int = 3,
) -> DataFrame:
    """Flag facilities whose last report lags the latest month by at least `min_silent_months`.

    Updates `reported_months`, which stores the set of months each facility has reported.
    """
    name_map_df = _materialize_name_map(InputTables(spark, data_dir))
    lines_df = feeds.filter_named_lines(
        feed_stream(spark, landing_dir, files_per_batch)
    )

    def aggregate_months(df: DataFrame) -> DataFrame:
        facility_months_df = feeds.standardize_lines(df, study).select(
            *facilities.NAME_ADDRESS_KEY, "sale_month"
        )
        reports_df = feeds.with_facility_code(
            facility_months_df.distinct(), name_map_df
        )
        return reports_df.groupBy("facility").agg(
            collect_set("sale_month").alias("months")
        )

    def merge_months(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        months = array_distinct(flatten(collect_list("months")))
        return (
            existing_df.unionByName(new_df)
            .groupBy("facility")
            .agg(months.alias("months"))
        )

    sink = MergeSink(
        OutputTables(spark, out_dir)["reported_months"],
        aggregate_months(lines_df).schema,
        merge_months,
    )
    reported_df = sink.drain(
        lines_df,
        lambda batch_df, batch_id: sink.merge(aggregate_months(batch_df), batch_id),
    )

    last_month = to_month_index(array_max("months"))
    months_silent = reported_df.agg(F.max(last_month)).scalar() - last_month
    return reported_df.select(
        "facility",
        array_min("months").alias("first_month"),
        array_max("months").alias("last_month"),
        size("months").alias("n_months"),
        months_silent.alias("months_silent"),
    ).withColumn("silent", col("months_silent") >= min_silent_months)


def _materialize_name_map(inputs: InputTables) -> DataFrame:
    """Materialize the facility name map to avoid recomputing it for every micro-batch."""
    return materialize(facilities.name_map(inputs["facility_list"]), "name-map")


def _quarter_close_unix_time(quarter: Column, grace_months: int) -> Column:
    """Return a quarter's close (midnight UTC) in Unix seconds, regardless of session time zone."""
    year_start = make_date(extract_year(quarter).cast("int"), lit(1), lit(1))
    month_offset = substring(quarter, 6, 1).cast("int") * 3 + grace_months
    return (
        unix_date(add_months(year_start, month_offset)).cast("bigint")
        * _SECONDS_PER_DAY
    )
