"""Ragged data as flat numpy arrays. For n rows, `bounds` holds n + 1 offsets: row i is bounds[i]:bounds[i+1]."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to the bounds of contiguous rows starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and its position within that row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_bounds(lengths)[row_indices],
    )


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type | None = None
) -> np.ndarray:
    """Return the sum of each row's elements, or 0 for an empty row."""
    non_empty = np.diff(bounds) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype or values.dtype)
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any column differs from its previous value."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of the values for each."""
    sort_indices = np.argsort(keys, kind="stable")
    keys = keys[sort_indices]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(values.take(sort_indices, axis=0), starts)


def unpack(
    strings: pa.Array, dtype: np.dtype | type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy `dtype` view of a string or binary array's bytes, and the row bounds."""
    _, offsets, data = strings.buffers()
    has_large_offsets = strings.type in (pa.large_string(), pa.large_binary())
    bounds = np.frombuffer(
        offsets,
        np.int64 if has_large_offsets else np.int32,
        strings.offset + len(strings) + 1,
    )[strings.offset :]
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    bounds = np.subtract(bounds, bounds[0], dtype=np.int64)
    return values, bounds if values.itemsize == 1 else bounds // values.itemsize


def pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each row's values. The inverse of `unpack`."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, offsets, pa.py_buffer(values.ravel())],
    )


def joined(strings: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate each row's strings into a single binary value."""
    data, string_bounds = unpack(strings)
    return pack(data, string_bounds[bounds])


def block_slices(length: int, block_size: int) -> Iterator[slice]:
    """Split `length` elements into consecutive slices of at most `block_size`."""
    return (
        slice(start, min(start + block_size, length))
        for start in range(0, length, block_size)
    )


def byte_slices(strings: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split an array into slices, ending each with the string that brings it to at least `target_bytes`."""
    _, bounds = unpack(strings)
    start = 0
    while start < len(strings):
        end = min(
            int(np.searchsorted(bounds, bounds[start] + target_bytes)), len(strings)
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
