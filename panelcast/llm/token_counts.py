"""Token counts per section or field of a document.

Encoding sections separately produces different tokens than a model will see. Instead, the full
text is encoded once, each token is mapped to its character span, and the spans are interval-joined
to the sections. Tokens that cross a section boundary are allocated by a configurable rule.
A document's tokens and sections are processed in the same task, so the join needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    segment_sums,
    to_list_array,
)
from panelcast.llm.frames import text_or_empty, iter_text_slices, with_struct_fields
from panelcast.llm.tokenizer import ByteTokenizer

# first, last: the first or last section the token overlaps. largest: the section with the largest
# character overlap, with ties going to the first. proportional: split in proportion to overlap.
BOUNDARY_RULES = ("first", "last", "largest", "proportional")

_RESULT_SCHEMA = (
    "section int, name string, start long, end long, n_tokens double, n_crossing long,"
    " document_tokens long"
)


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into a model-ready `text` column and add their spans as `sections`."""
    start, spans = lit(0).cast("long"), []
    for field in fields:
        end = start + length(text_or_empty(field))
        spans.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    joined_text = concat_ws(separator, *map(text_or_empty, fields))
    return with_struct_fields(
        df, struct(joined_text.alias("text"), array(*spans).alias("sections"))
    )


def count_tokens(
    documents: DataFrame,
    tokenizer: ByteTokenizer,
    sections: str | None = None,
    *,
    rule: str = "largest",
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (key, section, name, start, end, n_tokens, n_crossing, document_tokens) per section.

    `sections` names an array column of (name, start, end), with zero-based, end-exclusive character
    offsets. By default each non-empty line is a section, including its trailing line breaks.
    Sections are clipped to the text, and overlapping characters go to the section that starts
    first. `n_crossing` counts tokens that cross the section's boundary, regardless of allocation.

    Tokens outside all sections are counted in a row with a null `section`, so a document's
    `n_tokens` always sum to `document_tokens`. A document without sections, such as a null or empty
    text, has only that row. A null bound defaults to the start or end of the text. Long texts are
    not truncated. Duplicate rows and null keys are processed as usual, other columns are ignored,
    and empty input gives empty output.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"rule must be one of {BOUNDARY_RULES}, not {rule!r}")
    schema = StructType(
        [documents.select(key).schema[0], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def count_section_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                texts = batch["text"][row_slice]
                spans = (
                    batch["sections"][row_slice]
                    if sections
                    else _compute_line_spans(texts)
                )
                text_indices, columns = _attribute_tokens(texts, spans, tokenizer, rule)
                keys = batch["key"][row_slice].take(text_indices)
                yield pa.RecordBatch.from_arrays([keys, *columns], schema=arrow_schema)

    input_columns = [col(key).alias("key"), text_or_empty(text).alias("text")]
    if sections:
        input_columns.append(_normalize_sections(sections).alias("sections"))
    return documents.select(input_columns).mapInArrow(count_section_tokens, schema)


def _normalize_sections(column_name: str) -> Column:
    def normalize_span(span: Column) -> Column:
        return struct(
            span["name"].cast("string").alias("name"),
            coalesce(span["start"].cast("long"), lit(0)).alias("start"),
            coalesce(span["end"].cast("long"), lit(2**62)).alias("end"),
        )

    return coalesce(transform(array_compact(column_name), normalize_span), array())


def _compute_line_spans(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    line_lengths = pc.utf8_length(lines.flatten()).to_numpy()
    offsets = lengths_to_offsets(line_lengths + 1)
    starts = (
        offsets[:-1]
        - np.repeat(offsets[lengths_to_offsets(line_counts)[:-1]], line_counts)
    )[line_lengths > 0]
    text_indices = segment_ids(line_counts)[line_lengths > 0]
    is_last = np.roll(run_start_mask(text_indices), -1)
    ends = np.where(
        is_last, pc.utf8_length(texts).to_numpy()[text_indices], np.roll(starts, -1)
    )
    names = pa.repeat("line", len(starts))
    spans = pa.StructArray.from_arrays([names, starts, ends], ["name", "start", "end"])
    return to_list_array(spans, np.bincount(text_indices, minlength=len(texts)))


def compute_token_spans(
    texts: pa.Array, token_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert token byte lengths to (start, end) character offsets in the concatenated texts.

    A token that covers only part of a multi-byte character spans that whole character.
    """
    data, _ = from_binary_array(texts)
    cumulative_chars = np.cumsum(data & 0xC0 != 0x80, dtype=np.int32)
    byte_offsets = lengths_to_offsets(token_bytes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _attribute_tokens(
    texts: pa.Array, sections: pa.Array, tokenizer: ByteTokenizer, rule: str
) -> tuple[np.ndarray, list[pa.Array]]:
    """Allocate tokens to sections. Return each output row's text index and the output columns."""
    token_ids, token_counts = tokenizer.encode(texts.to_pylist())
    token_starts, token_ends = compute_token_spans(
        texts, tokenizer.token_bytes[token_ids]
    )

    section_counts = sections.value_lengths().to_numpy()
    spans = sections.flatten()
    text_indices = segment_ids(section_counts)
    text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    text_starts = text_offsets[text_indices]
    text_lengths = np.diff(text_offsets)[text_indices]
    starts, ends = _clip_overlaps(
        *(
            text_starts + np.clip(spans.field(bound).to_numpy(), 0, text_lengths)
            for bound in ("start", "end")
        )
    )

    # Interval join: both sides are sorted, so each section matches a contiguous range of tokens.
    non_empty = np.flatnonzero(ends > starts)
    non_empty = non_empty[np.argsort(starts[non_empty])]
    first_tokens = np.searchsorted(token_ends, starts[non_empty], "right")
    match_counts = np.searchsorted(token_starts, ends[non_empty], "left") - first_tokens
    token_indices = concat_ranges(first_tokens, match_counts)
    section_indices = np.repeat(non_empty, match_counts)
    left = token_starts[token_indices]
    right = token_ends[token_indices]
    overlaps = np.minimum(right, ends[section_indices]) - np.maximum(
        left, starts[section_indices]
    )

    is_crossing = overlaps < right - left
    shares = np.ones(len(token_indices))
    shares[is_crossing] = _compute_boundary_shares(
        token_indices[is_crossing], overlaps[is_crossing], rule
    )
    n_unmatched = segment_sums(
        np.bincount(token_indices, minlength=len(token_ids)) == 0,
        token_counts,
        np.int64,
    )
    unmatched_texts = np.flatnonzero((n_unmatched > 0) | (section_counts == 0))

    def pad_with_nulls(values: object) -> pa.Array:
        values = pa.array(values)
        return pa.concat_arrays([values, pa.nulls(len(unmatched_texts), values.type)])

    text_indices = np.concatenate([text_indices, unmatched_texts])
    section_columns = (
        concat_ranges(0, section_counts),
        spans.field("name"),
        starts - text_starts,
        ends - text_starts,
    )
    return text_indices, [
        *map(pad_with_nulls, section_columns),
        pa.array(
            np.concatenate(
                [
                    np.bincount(section_indices, shares, len(spans)),
                    n_unmatched[unmatched_texts],
                ]
            )
        ),
        pa.array(
            np.bincount(section_indices[is_crossing], minlength=len(text_indices))
        ),
        pa.array(token_counts[text_indices]),
    ]


def _clip_overlaps(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(starts, kind="stable")
    starts = starts.copy()
    starts[order[1:]] = np.maximum(
        starts[order[1:]], np.maximum.accumulate(ends[order])[:-1]
    )
    return starts, np.maximum(starts, ends)


def _compute_boundary_shares(
    token_indices: np.ndarray, overlaps: np.ndarray, rule: str
) -> np.ndarray:
    """Return each section's share of a token. A token's sections must be in text order."""
    group_ids = np.cumsum(run_start_mask(token_indices)) - 1
    if rule == "proportional":
        return overlaps / np.bincount(group_ids, overlaps)[group_ids]
    positions = np.arange(len(token_indices))
    sort_key = {"first": positions, "last": -positions, "largest": -overlaps}[rule]
    order = np.lexsort((sort_key, group_ids))
    return np.isin(positions, order[run_start_mask(group_ids)])
