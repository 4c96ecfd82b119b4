"""Global row numbering without shuffling the table into a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from panelcast.sources.scratch import materialize

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def numbered(df: DataFrame, key: str) -> DataFrame:
    """Add a zero-based row `number`, ordered by a unique key. `df` should be materialized.

    Rows are range-partitioned and sorted; only the partition sizes are collected to the driver.
    """
    indexed_df = df.orderBy(key).withColumn("number", monotonically_increasing_id())
    indexed_df = materialize(indexed_df, "numbered")
    partition_id = shiftright("number", _ROW_OFFSET_BITS)
    row_offset = col("number") % (1 << _ROW_OFFSET_BITS)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    partition_offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    return indexed_df.withColumn(
        "number", lit(list(partition_offsets))[partition_id.cast("int")] + row_offset
    )
