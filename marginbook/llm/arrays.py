"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio.
MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``budget``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each row into one binary value, which Spark can transfer without per-element processing."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null binary or string values into a flat array of ``dtype`` and its row offsets."""
    if not len(blobs):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    blobs = (
        blobs.combine_chunks() if isinstance(blobs, pa.ChunkedArray) else blobs
    ).cast(pa.binary())
    _, offsets_buffer, data_buffer = blobs.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int32, len(blobs) + 1, 4 * blobs.offset
    ).astype(np.int64)
    values = np.frombuffer(data_buffer or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize


def contains(
    sorted_values: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> np.ndarray:
    """For each closed range, check by binary search whether a sorted, non-empty array has a value in it."""
    candidates = sorted_values.take(
        np.searchsorted(sorted_values, lower_bounds), mode="clip"
    )
    return (lower_bounds <= candidates) & (candidates <= upper_bounds)


def group_records_by_row(
    row_indices: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Group records into one list of structs per row. Records must be sorted by ``row_indices``."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        np.searchsorted(row_indices, np.arange(row_count + 1)), records
    )
