"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(
    values: np.ndarray, lengths: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Sum each segment. Empty segments sum to 0."""
    sums = np.zeros((len(lengths), *values.shape[1:]), dtype or values.dtype)
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of non-negative integers.

    If key and position fit in one int64, sorting the packed values is several times faster.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = (keys.astype(np.int64) << position_bits) | np.arange(len(keys))
    packed.sort()
    return packed & ((1 << position_bits) - 1)


def group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and each element's dense rank."""
    order = stable_argsort(keys)
    is_run_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], ranks


def group_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `group`, for pairs. `major` should be a rank, so that a pair fits into 63 bits."""
    return group(major.astype(np.int64) * (int(minor.max(initial=0)) + 1) + minor)


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like `group`, for rows of any number of columns in lexicographic order."""
    first_indices, ranks = group(columns[0])
    for column in columns[1:]:
        first_indices, ranks = group_pairs(ranks, column)
    return first_indices, ranks


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each row. The hash depends on column order."""
    hashes = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` consecutive values."""
    n_windows = max(len(values) - width + 1, 0)
    return hash_rows(*(values[shift : shift + n_windows] for shift in range(width)))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose sizes sum to at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment, holding its raw bytes."""
    offsets = pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).reshape(-1).view(np.uint8))
    binary = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, data]
    )
    return binary.cast(pa.binary())


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and segment lengths of a binary or string column without nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
