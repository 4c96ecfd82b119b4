"""Serialization of integer records into one binary value per destination before a shuffle.

Shuffling one Spark row costs about as much as shuffling a hundred packed integers. Integers are
varint-encoded, so the small IDs of frequent words take only one or two bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from panelcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    run_start_mask,
    run_lengths,
    stable_argsort,
    segment_sums,
    to_binary_array,
)

MESSAGE_SCHEMA = "recipient long, sender long, records binary"


def pack(columns: Sequence[np.ndarray], lengths: Sequence[int]) -> pa.Array:
    """Varint-encode records of non-negative integers, with `lengths[i]` records in value `i`."""
    values = np.stack(columns, axis=1, dtype=np.int64).ravel()
    byte_widths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_widths += values >= 1 << bits
    offsets = lengths_to_offsets(byte_widths)
    data = np.empty(offsets[-1], np.uint8)
    offsets = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[offsets] = values.astype(np.uint8) | (has_more.view(np.uint8) << 7)
        pending = np.flatnonzero(has_more)
        values = values[pending] >> 7
        offsets = offsets[pending] + 1
    return to_binary_array(
        data,
        segment_sums(
            byte_widths, len(columns) * np.asarray(lengths, np.int64), np.int64
        ),
    )


def unpack(
    packed: pa.Array | pa.ChunkedArray, n_columns: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode packed records and return their columns and the record count of each binary value."""
    data, sizes = from_binary_array(packed)
    is_last_byte = data < 128
    offsets = np.append(0, np.flatnonzero(is_last_byte) + 1)[:-1]
    values = (data[offsets] & 127).astype(np.int64)
    shift = 0
    pending = np.flatnonzero(~is_last_byte[offsets])
    offsets = offsets[pending]
    while len(pending):
        offsets, shift = offsets + 1, shift + 7
        values[pending] |= (data[offsets] & 127).astype(np.int64) << shift
        remaining = np.flatnonzero(~is_last_byte[offsets])
        pending = pending[remaining]
        offsets = offsets[remaining]
    return (
        list(values.reshape(-1, n_columns).T),
        segment_sums(is_last_byte, sizes, np.int64) // n_columns,
    )


def build_requests(
    sender: int, recipients: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Build one message per recipient, preserving the order of its records."""
    order = stable_argsort(recipients)
    is_run_start = run_start_mask(recipients[order])
    records = pack([column[order] for column in columns], run_lengths(is_run_start))
    senders = np.full(len(records), sender, np.int64)
    return pa.table(
        {
            "recipient": recipients[order[is_run_start]],
            "sender": senders,
            "records": records,
        }
    )


def build_replies(
    inbox: pa.Table, lengths: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.Table:
    """Build replies with one record per request record, using the `lengths` from `unpack`."""
    addresses = {"recipient": inbox["sender"], "sender": inbox["recipient"]}
    return pa.table({**addresses, "records": pack(columns, lengths)})


def align_replies(
    inbox: pa.Table, recipients: np.ndarray, n_columns: int
) -> list[np.ndarray]:
    """Decode replies and reorder them to match the records passed to `build_requests`."""
    columns, _ = unpack(inbox.sort_by("sender")["records"], n_columns)
    inverse_order = np.empty(len(recipients), np.int64)
    inverse_order[stable_argsort(recipients)] = np.arange(len(recipients))
    return [column[inverse_order] for column in columns]
