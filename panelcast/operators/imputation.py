"""Impute gaps in the panel: a stopped province, paused facilities and a missing market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
    when,
)

from panelcast.functions.aggregates import sum_if, total
from panelcast.functions.lookups import lookup
from panelcast.functions.numeric import all_positive, deterministic_jitter
from panelcast.functions.periods import Months, to_month_index
from panelcast.operators import growth
from panelcast.operators.donors import (
    Search,
    filter_to_provinces,
    has_reports_in,
    materialize_histories,
    get_target_key,
    find_weighted_donors,
)
from panelcast.operators.joins import FanOutJoin, join_on, with_mark
from panelcast.operators.reshape import union_by_name
from panelcast.session import run_concurrently
from panelcast.sources.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    MEASURE_COLUMNS,
    PERIOD,
    LOCATION_COLUMNS,
)
from panelcast.sources.scratch import materialize
from panelcast.study import STUDY, Study

OBSERVED, IMPUTED = 0, 1


def _is_in_province(province: str) -> Column:
    return col("province") == province


def _select_facts_with_flag(rows: DataFrame, flag: int) -> DataFrame:
    return rows.select(*FACT_COLUMNS, lit(flag).alias("flag"))


def _build_donor_searches(study: Study, *names: str) -> dict[str, Search]:
    """Return the named donor searches, out of "stopped", "paused" and "partial"."""
    is_listed = col("facility").isin(list(study.paused_facilities))
    is_paused = is_listed if study.paused_facilities else ~has_reports_in(study.pause)
    in_stopped = _is_in_province(study.stopped_province)
    in_paused = _is_in_province(study.paused_province)
    in_partial = _is_in_province(study.partial_province)
    searches = {
        "stopped": Search(
            in_stopped, _is_in_province(study.capital), study.stopped_history
        ),
        "paused": Search(
            in_paused & is_paused, in_paused & ~is_paused, study.before_pause
        ),
        "partial": Search(in_partial, ~in_partial, study.reporting),
    }
    return {name: searches[name] for name in names}


def _materialize_donors(histories: DataFrame, study: Study, *names: str) -> DataFrame:
    return materialize(
        find_weighted_donors(histories, _build_donor_searches(study, *names), study),
        "neighbours",
    )


def stopped_province_donors(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Find weighted donors in the capital for each facility of the stopped province."""
    filtered_panel = filter_to_provinces(panel, study.stopped_province, study.capital)
    histories = materialize_histories(filtered_panel, study.stopped_history, study)
    return find_weighted_donors(
        histories, _build_donor_searches(study, "stopped"), study
    ).drop("search")


def _with_donor_growth(
    steps: DataFrame, panel: DataFrame, neighbours: DataFrame, study: Study
) -> DataFrame:
    pack_key = [*get_target_key(neighbours), "packid"]
    rates = growth.compute_donor_growth(
        panel, neighbours, study, steps.select(pack_key).distinct()
    )
    raw_growth = rates.select(
        *pack_key, "sale_month", col("growth").alias("raw_growth")
    )
    return join_on(steps, raw_growth, [*pack_key, "sale_month"], "left")


def _is_year_before_stop(study: Study) -> Column:
    """Match the stopped province's last reported year, which is the base for extrapolation."""
    return (
        _is_in_province(study.stopped_province)
        & Months.year_ending(study.stopped_after).hold()
    )


def _is_year_before_pause(study: Study) -> Column:
    return _is_in_province(study.paused_province) & study.pause.shifted(-12).hold()


def _is_pause_base_row(study: Study) -> Column:
    """Match the `_with_paused_flag` rows used to impute the pause, in the paused province only."""
    return _is_year_before_pause(study) & col("paused")


def _with_paused_flag(
    panel: DataFrame, histories: DataFrame, study: Study
) -> DataFrame:
    targets = histories.where(
        _build_donor_searches(study, "paused")["paused"].is_target
    )
    return with_mark(panel, targets.select("facility"), "paused")


def _build_stopped_province_steps(
    panel: DataFrame, neighbours: DataFrame, study: Study
) -> DataFrame:
    steps = growth.explode_yearly_steps(
        panel.where(_is_year_before_stop(study)), study.reporting.last
    )
    return _with_donor_growth(
        steps, filter_to_provinces(panel, study.capital), neighbours, study
    )


def _extrapolate_positive_rows(steps: DataFrame, study: Study) -> DataFrame:
    extrapolated = growth.compound_growth(growth.clean_growth(steps, study))
    return _select_facts_with_flag(
        extrapolated.where(all_positive(*MEASURE_COLUMNS)), IMPUTED
    )


def stopped_province_rows(
    panel: DataFrame, neighbours: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Extrapolate the stopped province with donor growth, dropping packs donors stopped selling."""
    return _extrapolate_positive_rows(
        _build_stopped_province_steps(panel, neighbours, study), study
    )


def impute_stopped_province_with_audit(
    panel: DataFrame, neighbours: DataFrame, pack_audit: DataFrame, study: Study = STUDY
) -> DataFrame:
    """Like `stopped_province_rows`, but use national audit growth for packs that no donor sold.

    Jitter keeps such packs from growing at an identical rate in all facilities. All rows are
    returned, with their growth_source, source_growth, jitter and final growth.
    """
    is_launch = (col("base_amount") == 0) & (col("next_amount") > 0)
    national_growth = growth.compute_audit_growth(pack_audit, study).select(
        "packid",
        "sale_quarter",
        col("growth").alias("audited"),
        when(is_launch, study.growth_cap).alias("launch"),
    )
    donor_growth = col("raw_growth")
    audit_growth = coalesce("audited", "launch")
    source = when(donor_growth.isNotNull(), "donor").when(
        audit_growth.isNotNull(), "audit"
    )
    steps = (
        _build_stopped_province_steps(panel, neighbours, study)
        .join(national_growth, ["packid", "sale_quarter"], "left")
        .withColumn(
            "jitter",
            deterministic_jitter(study.jitter_width, study.jitter_seed, *FACT_KEY),
        )
        .withColumns(
            {
                "growth_source": source.otherwise("default"),
                "source_growth": coalesce(donor_growth, audit_growth, lit(1.0)),
                "raw_growth": coalesce(
                    donor_growth, col("audited") + col("jitter"), "launch"
                ),
            }
        )
    )
    extrapolated = growth.compound_growth(growth.clean_growth(steps, study))
    return extrapolated.select(
        *FACT_COLUMNS, "growth_source", "source_growth", "jitter", "growth"
    )


def impute_paused_facilities(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Impute the pause from prior-year sales and the growth of the province's other facilities."""
    panel = filter_to_provinces(panel, study.paused_province)
    histories = materialize_histories(
        panel, Months(study.before_pause.first, study.pause.last), study
    )
    neighbours = _materialize_donors(histories, study, "paused").drop("search")
    base_rows = _with_paused_flag(panel, histories, study).where(
        _is_pause_base_row(study)
    )
    steps = growth.explode_yearly_steps(base_rows, study.pause.last)
    return _extrapolate_positive_rows(
        _with_donor_growth(steps, panel, neighbours, study), study
    )


def missing_market_rows(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Impute the partial province's missing market from each facility's weighted donor sales."""
    histories = materialize_histories(panel, study.reporting, study)
    return _impute_market_from_donors(
        panel, histories, _materialize_donors(histories, study, "partial"), study
    )


def _impute_market_from_donors(
    panel: DataFrame, histories: DataFrame, neighbours: DataFrame, study: Study
) -> DataFrame:
    locations = histories.where(_is_in_province(study.partial_province)).select(
        "facility", *LOCATION_COLUMNS
    )
    donor_sales = panel.where(col("market") == study.missing_market).select(
        col("facility").alias("donor"), *PERIOD, "market", "packid", *MEASURE_COLUMNS
    )
    imputed_sales = (
        FanOutJoin(neighbours, ["donor"])
        .receive(donor_sales)
        .groupBy("facility", *PERIOD, "market", "packid")
        .agg(
            *(F.sum(col(name) * col("weight")).alias(name) for name in MEASURE_COLUMNS)
        )
    )
    return _select_facts_with_flag(imputed_sales.join(locations, "facility"), IMPUTED)


def completed_panel(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Return the observed and imputed rows of the reporting period, distinguished by `flag`.

    The three imputations are independent of each other's results. They share one pass over the
    panel and one donor search, and the two that extrapolate earlier sales share all their passes.
    """
    histories = materialize_histories(panel, study.history, study)
    neighbours = _materialize_donors(histories, study, "stopped", "paused", "partial")
    is_partial = col("search") == "partial"

    def impute_stopped_and_paused() -> DataFrame:
        is_stopped = _is_year_before_stop(study)
        is_paused = _is_pause_base_row(study)
        searches = array_compact(
            array(when(is_stopped, "stopped"), when(is_paused, "paused"))
        )
        # Filter first: Spark cannot push a predicate on the paused flag below the join, and
        # would shuffle every row.
        candidates = panel.where(is_stopped | _is_year_before_pause(study))
        base_rows = _with_paused_flag(candidates, histories, study).where(
            is_stopped | is_paused
        )
        horizons = {"stopped": study.reporting.last, "paused": study.pause.last}
        steps = growth.explode_yearly_steps(
            base_rows.withColumn("search", explode(searches)),
            lookup(horizons, col("search")),
        )
        donor_panel = filter_to_provinces(panel, study.capital, study.paused_province)
        donors = neighbours.where(~is_partial)
        return _extrapolate_positive_rows(
            _with_donor_growth(steps, donor_panel, donors, study), study
        )

    imputed_dfs = run_concurrently(
        panel.sparkSession,
        impute_stopped_and_paused,
        lambda: _impute_market_from_donors(
            panel, histories, neighbours.where(is_partial), study
        ),
    )
    return union_by_name(
        [_select_facts_with_flag(panel, OBSERVED), *imputed_dfs]
    ).where(study.reporting.hold())


def compute_imputed_shares(completed: DataFrame) -> DataFrame:
    """Compute observed and imputed amounts and facility counts per province, quarter and market."""
    group_key = ["province", "sale_quarter", "market"]
    per_facility = completed.groupBy(*group_key, "facility").agg(
        sum_if(col("flag") == OBSERVED, "amount").alias("observed"),
        sum_if(col("flag") == IMPUTED, "amount").alias("imputed"),
    )
    observed = total("observed")
    imputed = total("imputed")
    return per_facility.groupBy(group_key).agg(
        observed.alias("observed_amount"),
        imputed.alias("imputed_amount"),
        try_divide(imputed, observed + imputed).alias("imputed_share"),
        count("observed").alias("n_observed"),
        count("imputed").alias("n_imputed"),
    )


def impute_stopped_facilities(panel: DataFrame, study: Study = STUDY) -> DataFrame:
    """Extrapolate each stopped facility's last reported year using panel-wide growth."""
    horizon = study.reporting.last
    month_index = to_month_index(col("sale_month"))
    stopped_facilities = (
        panel.groupBy("facility")
        .agg(F.max(month_index).alias("last_month"))
        .where(col("last_month") < to_month_index(lit(horizon)))
    )
    base_rows = join_on(panel, stopped_facilities, ["facility"]).where(
        month_index > col("last_month") - 12
    )
    join_key = ["market", "packid", "sale_month"]
    rates = growth.compute_panel_growth(panel, study)
    steps = join_on(
        growth.explode_yearly_steps(base_rows, horizon), rates, join_key, "left"
    ).fillna({"growth": 1.0})
    return growth.compound_growth(steps).select(
        *FACT_KEY, "step_no", "growth", *MEASURE_COLUMNS
    )
