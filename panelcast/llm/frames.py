"""DataFrame helpers for passing text to Python workers and adding the results as columns."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import accumulate
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import bounded_slices
from panelcast.session import session_settings
from panelcast.sources.scratch import new_scratch_path, stored_at

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64
_OVERSAMPLING = 4
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

TextFunction = Callable[[pa.Array], Mapping[str, Any]]


def text_or_empty(name: str) -> Column:
    """Read a text column, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts of about `target_bytes` each, to bound a task's memory usage."""
    return bounded_slices(
        pc.binary_length(texts).to_numpy() + _ROW_OVERHEAD_BYTES, target_bytes
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    min_size: int,
    size_fn: Callable[[pa.RecordBatch], int],
) -> Iterator[pa.Table]:
    """Combine consecutive batches into non-empty tables of at least `min_size`; the last may be smaller."""
    buffer, buffered_size = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= min_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with up to about `target_bytes` of `text`, whatever the input batch size."""

    def estimate_bytes(batch: pa.RecordBatch) -> int:
        return batch.nbytes + _ROW_OVERHEAD_BYTES * len(batch)

    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], target_bytes // 8)
    )
    return coalesce_batches(sub_batches, target_bytes, estimate_bytes)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.select("*", struct.alias(temp_col))
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def compute_text_struct(text_col: str, func: TextFunction, schema_ddl: str) -> Column:
    """Apply `func` to arrays of whole texts, matching its outputs by name to a `schema_ddl` struct."""
    struct_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(struct_type)

    def apply(texts):
        batches = [
            pa.RecordBatch.from_pydict(func(texts[row_slice]), arrow_schema)
            for row_slice in iter_text_slices(texts)
        ]
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    return arrow_udf(apply, struct_type)(text_or_empty(text_col))


def with_text_fields(
    df: DataFrame, text_col: str, func: TextFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns that `func` computes from each row's text, without shuffling or dropping rows."""
    return with_struct_fields(df, compute_text_struct(text_col, func, schema_ddl))


def bounded_sample(
    df: DataFrame, max_rows: int, key: str, max_bytes: int | None = None
) -> DataFrame:
    """Sample up to `max_rows` distinct rows with the lowest key hashes, independent of partitioning.

    The sampled keys, excluding the last, total at most `max_bytes`. Rows are deduplicated, so a
    large group of duplicates cannot fill the sample. The hash threshold is derived from the row
    count, so few rows are shuffled and one sampling pass suffices unless nearly all are duplicates.
    """
    key_hash = xxhash64(key)
    fraction = _OVERSAMPLING * max_rows / max(df.count(), 1)
    while True:
        candidates_df = store(
            df.where(key_hash / 2.0**64 + 0.5 <= fraction).distinct(), "sample"
        )
        key_sizes_df = candidates_df.select(
            key_hash.alias("draw"), octet_length(text_or_empty(key))
        )
        lowest_hash_rows = key_sizes_df.orderBy("draw").limit(max_rows).collect()
        if len(lowest_hash_rows) == max_rows or fraction >= 1:
            break
        fraction *= _OVERSAMPLING
    if max_bytes is not None:
        max_rows = min(
            max_rows,
            bisect_right(
                list(accumulate(row[1] for row in lowest_hash_rows)), max_bytes
            )
            + 1,
        )
    return candidates_df.orderBy(key_hash, xxhash64(*candidates_df)).limit(max_rows)


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(df: DataFrame, summaries_df: DataFrame, key: str) -> DataFrame:
    """Join each row to the single summary row for its `key`, which is non-null and may be skewed.

    Rows are salted with a hash of all their columns, and each summary is replicated only for the
    salts its key uses. A rare key therefore costs one copy, while a hot key is spread over all tasks.
    `df` is read twice and should be materialized first.
    """
    salt_col = unique_column_name(df, unique_column_name(summaries_df, "lane"))
    salted_df = df.withColumn(
        salt_col, pmod(xxhash64(*df), lit(get_shuffle_partitions(df)))
    )
    replicated_df = salted_df.select(key, salt_col).distinct().join(summaries_df, key)
    return salted_df.join(replicated_df, [key, salt_col]).drop(salt_col)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table in the shared directory and return a DataFrame that reads it."""
    return materialize_at(new_scratch_path(df.sparkSession, label), df)


def materialize_at(path: str, df: DataFrame) -> DataFrame:
    """Like `store`, but write to `path`.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    """
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return stored_at(path, df)
