"""Align a corpus across two tokenizers, as needed for model distillation.

1. Documents are deduplicated by full text, so each distinct text is tokenized and aligned once.
2. Texts are batched into size-bounded blocks. Each block stores its distinct ID pairs once, with
   counts weighted by the copies of each text. Each text stores only indices into that list and
   their frequencies.
3. Spark aggregates the lists into a corpus-wide pair table and joins it back to each block
   without broadcasting it. The per-text metrics are then joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline,
    lit,
    sha2,
    try_validate_utf8,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm import messages
from panelcast.llm.arrays import (
    group,
    lengths_to_offsets,
    segment_ids,
    run_start_mask,
    run_lengths,
    segment_sums,
    to_list_array,
)
from panelcast.llm.frames import salted_join, store, iter_text_blocks, iter_text_slices
from panelcast.llm.token_links import TokenAligner, AnyTokenizer
from panelcast.operators.joins import join_on

BLOCK_BYTES = 8 << 20
_SLICE_BYTES = 256 << 10
_PAIR_COLUMNS = ["a_id", "b_id"]
_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_METRIC_COLUMNS = [*_SIZE_COLUMNS, "n_best", "count_sum"]

# Each block has one row per text, plus one row that holds only the block's `pairs`.
_PAIR_COUNT_TYPE = pa.struct(
    {"a_id": pa.int32(), "b_id": pa.int32(), "count": pa.int64()}
)
_BLOCK_ROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "digest": pa.binary(),
        **dict.fromkeys(_SIZE_COLUMNS, pa.int64()),
        "groups": pa.string(),
        "tally": pa.binary(),
        "pairs": pa.list_(_PAIR_COUNT_TYPE),
    }
)


class CorpusAlignment(NamedTuple):
    """Per-document alignment metrics and corpus-wide token pair counts.

    `documents`: key, n_a, n_b, n_groups, n_links, n_best, count_sum and groups.

    `pairs`: a_id, b_id, the `count` of their links in the corpus, and `is_best`, which flags the
    highest count per B ID, including ties. This table maps one vocabulary to the other.
    """

    documents: DataFrame
    pairs: DataFrame


def align_corpus(
    documents: DataFrame,
    a: AnyTokenizer,
    b: AnyTokenizer,
    *,
    key: str = "doc_id",
    text: str = "text",
    keep: Callable[[Column], Column] = lambda groups: groups,
    block_bytes: int = BLOCK_BYTES,
) -> CorpusAlignment:
    """Align the tokens that `a` and `b` produce for each text, prefixed with a space.

    Tokens are split into `groups` at shared token boundaries, serialized as `a1,a2|b1;a3|b2,b3`.
    That string is several times longer than the text, so `keep` can reduce it to a shorter string
    before it is stored. A link is an A token and a B token whose bytes overlap. `n_best` counts a
    document's links whose pair has `is_best` set, and `count_sum` sums its links' pair counts.

    Texts of any length are aligned without truncation. A text that is null, empty, invalid UTF-8,
    or does not round-trip through both tokenizers gets zero metrics and empty groups. Every input
    row yields one output row and contributes to the pair counts, including duplicates and rows
    with a null key. Other columns are ignored. Empty input produces empty output.
    """
    valid_text = coalesce(try_validate_utf8(col(text).cast("string")), lit(""))
    texts_df = documents.select(col(key).alias("doc_id"), valid_text.alias("text"))
    digest = unhex(sha2("text", 256)).alias("digest")
    distinct_texts_df = texts_df.groupBy("text").agg(count("*").alias("copies"), digest)
    align_partition = partial(_align_blocks, a=a, b=b, block_bytes=block_bytes)
    aligned_df = distinct_texts_df.mapInArrow(
        align_partition, from_arrow_schema(_BLOCK_ROW_SCHEMA)
    )
    # Block assignment depends on row order, so materialize it to keep it stable across reads.
    blocks_df = store(
        aligned_df.withColumn("groups", keep(col("groups"))), "alignments"
    )

    block_pairs_df = blocks_df.select("block", inline("pairs"))
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    pair_counts_df = block_pairs_df.groupBy(_PAIR_COLUMNS).agg(
        F.sum("count").alias("count")
    )
    pairs_df = store(pair_counts_df.withColumn("is_best", is_best), "token-pairs")

    text_rows_df = blocks_df.where(col("digest").isNotNull()).drop("pairs")
    pair_stats_df = join_on(
        block_pairs_df.select(col("block").alias("asker"), *_PAIR_COLUMNS),
        pairs_df,
        _PAIR_COLUMNS,
    )
    score_schema = (
        f"digest binary, {' long, '.join(_METRIC_COLUMNS)} long, groups string"
    )
    cogrouped = text_rows_df.groupBy("block").cogroup(pair_stats_df.groupBy("asker"))
    doc_digests_df = store(texts_df.select("doc_id", digest), "text-digests")
    scored_df = salted_join(
        doc_digests_df, cogrouped.applyInArrow(_score_texts, score_schema), "digest"
    )
    return CorpusAlignment(
        scored_df.select(col("doc_id").alias(key), *_METRIC_COLUMNS, "groups"), pairs_df
    )


def _align_blocks(
    batches: Iterator[pa.RecordBatch],
    a: AnyTokenizer,
    b: AnyTokenizer,
    block_bytes: int,
) -> Iterator[pa.RecordBatch]:
    aligner = TokenAligner(a, b)
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, block in enumerate(
        iter_text_blocks(batches, block_bytes), first_block_id
    ):
        for columns in _align_block(aligner, block):
            n_rows = len(next(iter(columns.values())))
            null_columns = {
                field.name: pa.nulls(n_rows, field.type) for field in _BLOCK_ROW_SCHEMA
            }
            output_columns = {
                **null_columns,
                **columns,
                "block": np.full(n_rows, block_id),
            }
            yield from pa.table(output_columns, _BLOCK_ROW_SCHEMA).to_batches()


def _align_block(aligner: TokenAligner, block: pa.Table) -> tuple[dict, dict]:
    """Return the columns for a block's text rows and for its row of sorted distinct pairs."""
    texts = block["text"].combine_chunks()
    slice_results = [
        _align_slice(aligner, texts[text_slice])
        for text_slice in iter_text_slices(texts, _SLICE_BYTES)
    ]
    tables, *pair_arrays = zip(*slice_results)
    pair_codes, frequencies, n_distinct = map(np.concatenate, pair_arrays)

    first_indices, pair_indices = group(pair_codes)
    counts = np.zeros(len(first_indices), np.int64)
    np.add.at(
        counts,
        pair_indices,
        frequencies * np.repeat(block["copies"].to_numpy(), n_distinct),
    )
    token_ids = [
        ids.astype(np.int32)
        for ids in np.divmod(pair_codes[first_indices], aligner.n_ids)
    ]
    pairs = pa.StructArray.from_arrays(
        [*token_ids, counts], fields=list(_PAIR_COUNT_TYPE)
    )

    # Pair indices increase within a text, so delta encoding gives small values that pack well.
    deltas = np.where(
        run_start_mask(segment_ids(n_distinct)),
        pair_indices,
        np.diff(pair_indices, prepend=0),
    )
    summary = pa.concat_tables(tables)
    columns = dict(zip(summary.column_names, summary.columns))
    columns |= {
        "digest": block["digest"],
        "tally": messages.pack([deltas, frequencies], n_distinct),
    }
    return columns, {"pairs": to_list_array(pairs, [len(pairs)])}


def _align_slice(
    aligner: TokenAligner, texts: pa.Array
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Align a slice of texts.

    Returns each text's sizes and groups, its sorted distinct pair codes, the frequency of each
    pair, and its number of distinct pairs.
    """
    alignment = aligner.align(texts)
    sizes = (
        alignment.a.lengths,
        alignment.b.lengths,
        alignment.n_groups,
        alignment.n_links,
    )
    summary = pa.table(
        [*sizes, alignment.written(aligner.id_labels)], [*_SIZE_COLUMNS, "groups"]
    )
    a_ids, b_ids = alignment.links()
    keys = np.sort(
        (segment_ids(alignment.n_links) * aligner.n_ids + a_ids) * aligner.n_ids + b_ids
    )
    is_run_start = run_start_mask(keys)
    text_indices, pair_codes = np.divmod(keys[is_run_start], aligner.n_ids**2)
    return (
        summary,
        pair_codes,
        run_lengths(is_run_start),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _score_texts(texts: pa.Table, pairs: pa.Table) -> pa.Table:
    """Compute `n_best` and `count_sum` for a block's texts from corpus-wide pair statistics."""
    pairs = pairs.sort_by([(name, "ascending") for name in _PAIR_COLUMNS])
    (deltas, frequencies), n_distinct = messages.unpack(texts["tally"], 2)
    prefix_sums = lengths_to_offsets(deltas)
    pair_indices = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(n_distinct)[:-1]], n_distinct
    )
    sums = {
        name: segment_sums(
            pairs[source_col].to_numpy()[pair_indices] * frequencies, n_distinct
        )
        for name, source_col in (("n_best", "is_best"), ("count_sum", "count"))
    }
    passthrough_columns = {name: texts[name] for name in ("digest", *_SIZE_COLUMNS)}
    return pa.table({**passthrough_columns, **sums, "groups": texts["groups"]})
