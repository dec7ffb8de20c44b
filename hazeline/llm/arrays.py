"""Hashing and ragged-array helpers for the NumPy steps inside tasks.

A ragged array is a flat values array plus ``offsets``: row ``i`` is ``values[offsets[i] : offsets[i + 1]]``.
"""

import ctypes
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Temporary arrays need tens of bytes per byte of text, so Arrow batches are processed in chunks.
CHUNK_BYTES = 2 << 20
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_sorted_indices(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each row of a ragged array."""
    values = values.copy()
    offset_list = offsets.tolist()
    for start, end in zip(offset_list, offset_list[1:]):
        values[start:end].sort()
    is_first = changes(values)
    is_first[offsets[offsets < len(values)]] = True
    indices = np.flatnonzero(is_first)
    return values[indices], np.searchsorted(indices, offsets)


def read_uint64_at(
    data: np.ndarray, positions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read ``min(length, 8)`` bytes at each position as a little-endian integer."""
    uint64_view = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    block_counts = (ends - starts + 7) >> 3
    offsets = lengths_to_offsets(block_counts)
    positions = 8 * np.arange(offsets[-1]) + np.repeat(
        starts - 8 * offsets[:-1], block_counts
    )
    remaining = np.repeat(ends, block_counts) - positions
    block_hashes = mix64(
        read_uint64_at(data, positions, remaining)
        + remaining.view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.diff(np.cumsum(block_hashes)[offsets[1:] - 1], prepend=np.uint64(0))


def from_binary(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy ragged-array view of a string or binary column that has no nulls."""
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    is_large = pa.types.is_large_string(column.type) or pa.types.is_large_binary(
        column.type
    )
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, column.offset + len(column) + 1
    )[column.offset :]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary column."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def chunk_slices(column: pa.Array, size: int = CHUNK_BYTES) -> list[slice]:
    """Return row slices that split a string or binary column into chunks of about ``size`` bytes."""
    starts = np.flatnonzero(changes(from_binary(column)[1][:-1] // size)).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(column)])]


def pieces(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a task's batches with :func:`chunk_slices`, releasing unused memory before and after the iteration."""
    release_memory()
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_slices(batch[column], size))
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    # NumPy and the tokenizer allocate on the C heap, where glibc retains freed memory until it is trimmed.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.pythonapi, "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))
