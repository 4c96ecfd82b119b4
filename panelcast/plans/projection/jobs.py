"""Jobs that project sample sales to all facilities nationwide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from panelcast.operators import (
    calibration,
    feeds,
    imputation,
    influence,
    nation,
    projection,
    universe,
)
from panelcast.operators.pricing import PriceHierarchy, priced_projection
from panelcast.operators.quality import DataQualityError
from panelcast.operators.unit_errors import with_repaired_units
from panelcast.plans.stages import StagedPipeline
from panelcast.session import run_concurrently
from panelcast.sources.inputs import InputTables
from panelcast.sources.schemas import LOCATION_COLUMNS
from panelcast.sources.scratch import materialize
from panelcast.sources.tables import OutputTables
from panelcast.study import STUDY, Study

PROJECTION_INPUTS = ("facility_universe", "city_list", "raw_feed", "market_defs")


def sample_universe(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Return one row per facility with its size, location and sample membership flag."""
    inputs = InputTables(spark, data_dir)
    return universe.build_universe(
        inputs["facility_universe"], _read_reporting_facts(inputs, study)
    )


def out_of_universe_sales(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """List sampled facilities missing from the universe; their sales are not scaled up."""
    inputs = InputTables(spark, data_dir)
    return universe.find_facilities_outside_universe(
        inputs["facility_universe"], _read_reporting_facts(inputs, study)
    )


def city_tier_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing city tiers and report cities with conflicting tiers or no tier."""
    inputs = InputTables(spark, data_dir)
    return universe.build_tier_overview(
        inputs["city_list"], inputs["facility_universe"]
    )


def match_sample_district(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Match each district in a sampled province to the sampled one closest in facility size."""
    return _build_district_matches(spark, data_dir, study).select(
        *LOCATION_COLUMNS,
        "n_facilities",
        "n_sampled",
        "mean_est",
        "sample_city",
        "sample_district",
        "est_gap",
    )


def pool_coverage(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Report how far each sampled district is extrapolated and where projection is disabled."""
    return projection.build_pools(
        _build_district_matches(spark, data_dir, study), study
    )


def project_sample(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Project sample sales to all facilities in the sampled provinces, in proportion to size."""
    return _build_province_projection(InputTables(spark, data_dir), study).sales()


def match_tier_district(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Match each district nationwide to the same-tier projected districts closest in size."""
    inputs = InputTables(spark, data_dir)
    return nation.match_tier_districts(
        _build_province_projection(inputs, study), inputs["city_list"], study
    )


def project_nation(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Extend the projection to unsampled cities by scaling comparable districts."""
    inputs = InputTables(spark, data_dir)
    return nation.project_to_nation(
        _build_province_projection(inputs, study), inputs["city_list"], study
    )


def calibrate_projection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Calibrate the sampled facilities' weights to the universe totals by province and tier.

    Writes target and achieved totals to `calibration_targets`, and unsampled provinces and sparse
    tiers to `uncalibrated_parts`. Raises `DataQualityError` if a target is not met. Otherwise
    writes `calibrated_sales` and `calibrated_weights`, and returns the latter.
    """
    inputs = InputTables(spark, data_dir)
    outputs = OutputTables(spark, out_dir)
    flagged_universe = materialize(sample_universe(spark, data_dir, study), "universe")
    base_weights = materialize(
        calibration.compute_base_weights(flagged_universe, inputs["city_list"], study),
        "weights",
    )
    raked_weights = calibration.rake_weights(
        base_weights.dropna(subset="tier"), calibration.MARGINS, "est"
    )
    margin_report = calibration.build_margin_report(
        raked_weights, calibration.MARGINS, "est"
    )
    unmet_target, _ = run_concurrently(
        spark,
        lambda: outputs["calibration_targets"]
        .write(margin_report)
        .where(~col("met"))
        .first(),
        lambda: outputs["uncalibrated_parts"].write(
            calibration.uncalibrated_parts(base_weights)
        ),
    )
    if unmet_target is not None:
        raise DataQualityError(
            f"no weights meet all targets: {unmet_target.margin} {unmet_target.label} reaches {unmet_target.reached}"
            f" of {unmet_target.target}; see {outputs.path('calibration_targets')}"
        )

    sales = _read_reporting_facts(inputs, study).where(col("packid").isNotNull())
    facility_amounts = sales.groupBy("facility").agg(F.sum("amount").alias("amount"))
    calibrated_amount = (col("weight") * coalesce("amount", lit(0.0))).alias(
        "calibrated_amount"
    )
    weights = outputs["calibrated_weights"].write(
        raked_weights.where(col("flag_sample") == 1)
        .join(facility_amounts, "facility", "left")
        .select(
            "facility",
            *calibration.MARGINS,
            "est",
            "base_weight",
            "weight",
            calibrated_amount,
        )
    )
    outputs["calibrated_sales"].write(
        calibration.aggregate_weighted_sales(sales, weights)
    )
    return weights


def national_projection_error(
    spark: SparkSession, data_dir: str, study: Study = STUDY
) -> DataFrame:
    """Estimate standard errors of the national projection with a delete-a-group jackknife.

    Each replicate omits a group of facilities and has its own pools, district matches, covered
    cities and slope cap.
    """
    inputs = InputTables(spark, data_dir)
    facility_universe = inputs["facility_universe"]
    cities = inputs["city_list"]
    return influence.compute_jackknife_errors(
        _read_reporting_facts(inputs, study), facility_universe, cities, study
    )


def trace_projection_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Attribute projected national sales to panel facilities to find markets driven by only a few.

    Writes and returns `projection_sources`.
    """
    inputs = InputTables(spark, data_dir)
    facility_universe = inputs["facility_universe"]
    cities = inputs["city_list"]
    attributed_sales = influence.traced_sales(
        _read_reporting_facts(inputs, study), facility_universe, cities, study
    )
    return OutputTables(spark, out_dir)["projection_sources"].write(attributed_sales)


def project_and_price(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, study: Study = STUDY
) -> DataFrame:
    """Impute, project nationally, add station sales and derive units from the best available price.

    Writes the `completed_panel` and `priced_projection` stages and returns the latter. A rerun
    with the same `out_dir` resumes from the last completed stage.
    """
    inputs = InputTables(spark, data_dir)
    inputs.check("panel_facts", *PROJECTION_INPUTS)
    pipeline = StagedPipeline(inputs, OutputTables(spark, out_dir), study)
    return build_projection_stage(pipeline, build_panel_stage(pipeline))


def build_panel_stage(
    pipeline: StagedPipeline, prepared_facts: DataFrame | None = None
) -> DataFrame:
    """Impute gaps in the previous stage's `prepared_facts`, or in the input panel if omitted."""
    input_names = ["panel_facts"] if prepared_facts is None else []
    panel = pipeline.inputs["panel_facts"] if prepared_facts is None else prepared_facts
    study = pipeline.study

    def build() -> DataFrame:
        facts = with_repaired_units(panel, study) if study.repair_units else panel
        return imputation.completed_panel(facts.select(panel.columns), study)

    return pipeline.run("completed_panel", input_names, build, partition_by="sale_year")


def compute_projected_sales(
    pipeline: StagedPipeline, completed_panel: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the completed panel's sales projected to the sampled provinces and nationwide."""
    inputs, study = pipeline.inputs, pipeline.study
    province_projection = projection.project_to_provinces(
        completed_panel, inputs["facility_universe"], study
    )
    return province_projection.sales(), nation.project_to_nation(
        province_projection, inputs["city_list"], study
    )


def build_projection_stage(
    pipeline: StagedPipeline,
    completed_panel: DataFrame,
    national_sales: DataFrame | None = None,
) -> DataFrame:
    """Project and price the completed panel, reusing `national_sales` if provided."""
    inputs, study = pipeline.inputs, pipeline.study

    def get_national_sales() -> DataFrame:
        return (
            compute_projected_sales(pipeline, completed_panel)[1]
            if national_sales is None
            else national_sales
        )

    def build() -> DataFrame:
        sales, price_hierarchy = run_concurrently(
            inputs.spark, get_national_sales, lambda: PriceHierarchy(completed_panel)
        )
        station_facts = feeds.build_station_facts(
            inputs["raw_feed"], inputs["market_defs"], study
        )
        return priced_projection(sales, station_facts, price_hierarchy, study)

    return pipeline.run(
        "priced_projection", PROJECTION_INPUTS, build, partition_by="sale_year"
    )


def _read_reporting_facts(inputs: InputTables, study: Study) -> DataFrame:
    return inputs["panel_facts"].where(study.reporting.hold())


def _build_district_matches(
    spark: SparkSession, data_dir: str, study: Study
) -> DataFrame:
    districts = universe.compute_district_sizes(sample_universe(spark, data_dir, study))
    return projection.match_sampled_districts(districts)


def _build_province_projection(
    inputs: InputTables, study: Study
) -> projection.SampleProjection:
    facility_universe = inputs["facility_universe"]
    return projection.project_to_provinces(
        _read_reporting_facts(inputs, study), facility_universe, study
    )
