"""Exact quantiles that scale to any number of values.

Spark's `percentile` collects every distinct value of a group in one task, and its approximate
version would shift the outlier thresholds. Instead, each pass over the data builds a small
histogram, and the next pass refines only the bins that contain a target rank. Two passes are
usually enough; each additional pass narrows a bin by a factor of about a thousand.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    posexplode,
    rint,
    struct,
    when,
)

from panelcast.functions.numeric import magnitude_bucket
from panelcast.operators.joins import join_on
from panelcast.operators.reshape import union_by_name
from panelcast.sources.scratch import materialize

SPLITS_PER_PASS = 1_024


class _Bin(NamedTuple):
    low: float
    high: float
    weight: int
    rows: int


def compute_exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    by: str | None = None,
    weight: str | None = None,
    splits: int = SPLITS_PER_PASS,
) -> dict[Hashable, list[float]]:
    """Compute linearly interpolated quantiles of the non-null values in each group.

    `by` must be a low-cardinality column, such as the year; if omitted, the only group is None.
    `weight` names a column of integer frequency weights. `df` is scanned repeatedly and should
    be materialized.
    """
    values = df.select(
        (col(by) if by else lit(None).cast("string")).alias("group"),
        col(value_col).alias("value"),
        (col(weight) if weight else lit(1)).alias("weight"),
    ).where(col("value").isNotNull() & (col("weight") > 0))

    histograms = _collect_histograms(values, magnitude_bucket(col("value")))
    while coarse_bins := {
        (group, bin_)
        for group, bins in histograms.items()
        for probability in probabilities
        for bin_ in _find_bracketing_bins(bins, probability)[:2]
        if bin_.low < bin_.high
    }:
        refined = _collect_histograms(
            values, _refine_bin_key(sorted(coarse_bins, key=str), splits)
        )
        for group, bins in histograms.items():
            unchanged_bins = [bin_ for bin_ in bins if (group, bin_) not in coarse_bins]
            histograms[group] = sorted(unchanged_bins + refined.get(group, []))

    def interpolate(lower: _Bin, upper: _Bin, fraction: float) -> float:
        return lower.low + fraction * (upper.low - lower.low)

    return {
        group: [
            interpolate(*_find_bracketing_bins(bins, probability))
            for probability in probabilities
        ]
        for group, bins in histograms.items()
    }


def compute_group_medians(
    df: DataFrame, by: Sequence[str], value_col: str, splits: int = SPLITS_PER_PASS
) -> DataFrame:
    """Compute the exact `median` of each group's finite values, for any number and size of groups.

    Histograms are never collected to the driver. The bin containing each of a group's two middle
    ranks is refined iteratively until it holds a single distinct value.
    """
    value, low, high, rank = map(col, ["value", "low", "high", "rank"])
    finite_df = df.where(F.abs(value_col) < math.inf)
    value_counts = materialize(
        finite_df.groupBy(*by, col(value_col).alias("value")).count(), "values"
    )
    bin_aggs = [
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        F.sum("count").alias("weight"),
        count("*").alias("n_values"),
    ]
    middle_ranks = expr("array_distinct(array((weight - 1) DIV 2, weight DIV 2))")
    active_bins = (
        value_counts.groupBy(*by)
        .agg(*bin_aggs)
        .select("*", posexplode(middle_ranks).alias("hunt", "rank"))
    )

    bin_index = rint((value - low) / (high - low) * splits)
    sub_bin = when(col("n_values") <= splits, value).otherwise(bin_index).alias("part")
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*by, "hunt").orderBy("part")
    )
    resolved_dfs = []
    while True:
        active_bins = materialize(active_bins, "median-bins")
        resolved_dfs.append(active_bins.where(low == high).select(*by, low))
        if (active_bins := active_bins.where(low < high)).isEmpty():
            return (
                union_by_name(resolved_dfs).groupBy(*by).agg(avg(low).alias("median"))
            )
        active_bins = (
            join_on(value_counts, active_bins, by)
            .where(value.between(low, high))
            .groupBy(*by, "hunt", rank, sub_bin)
            .agg(*bin_aggs)
            .withColumn("rank", rank - (cumulative_weight - col("weight")))
            .where((rank >= 0) & (rank < col("weight")))
        )


def _collect_histograms(
    values: DataFrame, bin_key: Column
) -> dict[Hashable, list[_Bin]]:
    """Collect each group's bins in ascending order, ignoring rows with a null bin key."""
    summary = (
        values.withColumn("bin", bin_key)
        .where(col("bin").isNotNull())
        .groupBy("group", "bin")
        .agg(F.min("value"), F.max("value"), F.sum("weight"), count("*"))
        .drop("bin")
    )
    histograms = defaultdict(list)
    for group, *stats in summary.collect():
        histograms[group].append(_Bin(*stats))
    return {group: sorted(bins) for group, bins in histograms.items()}


def _find_bracketing_bins(
    bins: list[_Bin], probability: float
) -> tuple[_Bin, _Bin, float]:
    """Return the bins of the two ranks that bracket a quantile, and the interpolation fraction."""
    cumulative_weights = list(accumulate(bin_.weight for bin_ in bins))
    position = probability * (cumulative_weights[-1] - 1)
    lower = math.floor(position)
    upper = math.ceil(position)
    return (
        bins[bisect_right(cumulative_weights, lower)],
        bins[bisect_right(cumulative_weights, upper)],
        position - lower,
    )


def _refine_bin_key(coarse_bins: list[tuple[Hashable, _Bin]], splits: int) -> Column:
    """Build a key that splits each coarse bin into equal widths, or by value if it has few rows."""
    value = col("value")
    keys = []
    for i, (group, bin_) in enumerate(coarse_bins):
        in_bin = value.between(bin_.low, bin_.high) & col("group").eqNullSafe(group)
        fraction = (value - bin_.low) / (bin_.high - bin_.low)
        sub_bin = value if bin_.rows <= splits else rint(fraction * splits)
        keys.append(when(in_bin, struct(lit(i).alias("bin"), sub_bin.alias("part"))))
    return coalesce(*keys)
