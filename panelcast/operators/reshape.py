"""Union DataFrames and unpivot wide quarterly tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from panelcast.sources.schemas import SchemaError, quarter_column


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_quarters(
    wide_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    quarters: Sequence[str],
) -> DataFrame:
    """Unpivot to one row per input row and quarter, with `sale_quarter` and a column per measure.

    Quarters that lack any of the measure columns are skipped.
    """
    available_cols = set(wide_df.columns)
    quarter_structs = [
        struct(
            lit(quarter).alias("sale_quarter"),
            *(
                col(quarter_column(measure, quarter)).alias(measure)
                for measure in measures
            ),
        )
        for quarter in quarters
        if all(
            quarter_column(measure, quarter) in available_cols for measure in measures
        )
    ]
    if not quarter_structs:
        raise SchemaError(
            f"no {'/'.join(measures)} columns for {quarters[0]} to {quarters[-1]}"
        )
    return wide_df.select(*keys, inline(array(*quarter_structs)))
