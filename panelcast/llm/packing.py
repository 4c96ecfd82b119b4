"""Pack tokenized documents into fixed-capacity training sequences.

`split_into_pieces` tokenizes and splits documents, `pack_pieces` assigns each piece a sequence and
offset, and `assemble_sequences` concatenates the pieces. Only the histogram of piece lengths is
collected to the driver; see `packing_plan`.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import segment_ids, concat_ranges, to_binary_array
from panelcast.llm.frames import store, text_or_empty, iter_text_slices
from panelcast.llm.packing_plan import Pattern, plan_packing
from panelcast.llm.tokenizer import ByteTokenizer

SEQUENCE_CAPACITY = 1024
END_OF_DOCUMENT_ID = 2

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "base",
)


def split_into_pieces(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    end_id: int = END_OF_DOCUMENT_ID,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into rows (key, piece, start, length, ids); `ids` is little-endian uint32.

    `end_id` is appended to every document, so a null or empty text yields one piece of length 1.
    Only documents longer than `capacity` are split, and every piece except possibly the first is
    full length. Duplicate rows and rows with a null key each produce their own pieces. Other
    columns are ignored, and empty input produces empty output.
    """
    schema = StructType(
        [documents.select(key).schema[0], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_text_slices(batch["text"]):
                ids, sizes = tokenizer.encode(batch["text"][span].to_pylist())
                ids = np.insert(ids, np.cumsum(sizes), end_id).astype("<u4")
                n_extra_pieces = sizes // capacity
                first_lengths = sizes % capacity + 1
                doc_indices = segment_ids(n_extra_pieces + 1)
                piece_indices = concat_ranges(0, n_extra_pieces + 1)
                lengths = np.where(
                    piece_indices == 0, first_lengths[doc_indices], capacity
                )
                starts = first_lengths[doc_indices] + piece_indices * capacity - lengths
                keys = batch["key"][span].take(doc_indices)
                columns = [
                    keys,
                    piece_indices,
                    starts,
                    lengths,
                    to_binary_array(ids, lengths),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    inputs = documents.select(col(key).alias("key"), text_or_empty(text).alias("text"))
    return inputs.mapInArrow(split_batches, schema)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and a gap-free `offset`, based on its `length`.

    Every row, including duplicates, gets exactly one position. Pieces of equal length are ordered
    by a hash of their columns, so the result does not depend on partitioning. Existing
    `sequence_id` and `offset` columns are overwritten, and other columns pass through. Raises
    `ValueError` if a length is null or outside 1 to `capacity`.
    """
    nested = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"),
        col("length").cast("long").alias("length"),
        xxhash64(struct("*").cast("string")).alias("draw"),
    )
    stored = store(nested, "pieces")
    demand = _length_histogram(stored, capacity)
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(plan_packing(demand)))

    rank = col("rank")
    matches_slot = (col("length") == col("slot_length")) & (rank >= col("first_rank"))
    # Safe to broadcast: the slot count is bounded by the capacity, not by the number of pieces.
    assigned = _rank_within_length(stored, demand).join(
        broadcast(slots), matches_slot & (rank < col("end_rank"))
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "base + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return rows (sequence_id, n_tokens, offsets, ids); `offsets` marks where attention resets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    offsets = col("parts.offset").alias("offsets")
    return grouped.select("sequence_id", "n_tokens", offsets, ids.alias("ids"))


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    return demand


def _rank_within_length(pieces: DataFrame, demand: np.ndarray) -> DataFrame:
    """Add a zero-based `rank` among the pieces of each length.

    To avoid skew, the n pieces of a length are salted into about sqrt(n) buckets (`lane`). One
    window numbers the rows within a bucket and another computes the bucket offsets, so no window
    partition exceeds about sqrt(n) rows.
    """
    # A single string literal that Spark splits once is much faster to build than a literal array.
    bucket_counts_csv = lit(
        ",".join(str(math.isqrt(count) + 1) for count in demand.tolist())
    )
    n_buckets = split(bucket_counts_csv, ",").cast("array<long>")[
        col("length").cast("int")
    ]
    salted = pieces.withColumn("lane", pmod("draw", n_buckets))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_sizes = salted.groupBy("length", "lane").count()
    offsets = bucket_sizes.select(
        "length", "lane", (running_total - col("count")).alias("ahead")
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    return salted.join(offsets, ["length", "lane"]).withColumn(
        "rank", col("ahead") + row_number - 1
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of ranks to sequences and offsets."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, n_sequences in sorted(plan.items()):
        base_offset = 0
        for length, count in pattern:
            first_rank = next_rank[length]
            next_rank[length] += count * n_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    count,
                    first_sequence,
                    base_offset,
                )
            )
            base_offset += length * count
        first_sequence += n_sequences
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
