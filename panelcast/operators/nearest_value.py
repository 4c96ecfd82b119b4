"""Nearest-value join on one numeric column, without a cross join within each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
)

from panelcast.functions.numeric import magnitude_bucket
from panelcast.operators.joins import get_replicate_key


def join_nearest(
    targets: DataFrame, candidates: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Add `nearest`: the closest `value_col` among the `candidates` in each target's group.

    A target halfway between two values gets a row for each; a target whose group has no candidate
    is dropped. Both sides should be materialized, so their doubles are identical on every read.

    The distinct values of both sides are sorted together to find the candidates just below and
    above each target. To keep a large group out of a single task, the sort runs within buckets of
    similar magnitude, and a per-bucket aggregate supplies candidates across bucket boundaries.
    """
    key = get_replicate_key(targets, group_col)
    candidate = col("offer")
    points = (
        targets.select(*key, value_col, lit(None).cast("double").alias("offer"))
        .unionByName(candidates.select(*key, value_col, col(value_col).alias("offer")))
        .groupBy(*key, value_col)
        .agg(F.max(candidate).alias("offer"))
        .withColumn("bucket", magnitude_bucket(col(value_col)))
    )

    preceding_buckets = Window.partitionBy(*key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    cross_bucket_bounds = (
        points.groupBy(*key, "bucket")
        .agg(F.min(candidate).alias("lowest"), F.max(candidate).alias("highest"))
        .select(
            *key,
            "bucket",
            F.max("highest")
            .over(preceding_buckets.orderBy("bucket"))
            .alias("far_below"),
            F.min("lowest")
            .over(preceding_buckets.orderBy(desc("bucket")))
            .alias("far_above"),
        )
    )

    within_bucket = Window.partitionBy(*key, "bucket").rowsBetween(
        Window.unboundedPreceding, 0
    )
    bounds = points.join(cross_bucket_bounds, [*key, "bucket"]).select(
        *key,
        value_col,
        coalesce(
            F.max(candidate).over(within_bucket.orderBy(value_col)), "far_below"
        ).alias("below"),
        coalesce(
            F.min(candidate).over(within_bucket.orderBy(desc(value_col))), "far_above"
        ).alias("above"),
    )

    min_distance = least(col(value_col) - col("below"), col("above") - col(value_col))
    closest_values = F.filter(
        array_distinct(array("below", "above")),
        lambda bound: F.abs(bound - col(value_col)) == min_distance,
    )
    nearest = bounds.select(*key, value_col, explode(closest_values).alias("nearest"))
    return targets.join(nearest, [*key, value_col])
