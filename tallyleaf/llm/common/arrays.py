"""Vectorized NumPy and Arrow helpers for segmenting, grouping and hashing within a task."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of unsigned integers, wrapping on overflow. Empty segments sum to 0."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def composite_sort_key(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Encode non-negative integer columns as one key that preserves row order and ties."""
    key = np.zeros(len(columns[0]), np.int64)
    key_range = 1
    for values in columns:
        radix = int(values.max(initial=0)) + 1
        if key_range * radix >= 1 << 63:
            unique_keys, key = np.unique(key, return_inverse=True)
            key_range = len(unique_keys)
        key = key * radix + values
        key_range = key_range * radix
    return key


def sorted_rows(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sort rows of non-negative integers, bit-packing each into a single int64 when they fit."""
    widths = [int(values.max(initial=0)).bit_length() for values in columns]
    if sum(widths) > 63:
        order = np.argsort(composite_sort_key(columns))
        return [values[order] for values in columns]
    shifts = sum(widths) - np.cumsum(widths)
    keys = np.sort(
        sum(values << shift for values, shift in zip(columns, shifts, strict=True))
    )
    return [
        keys >> shift & (1 << width) - 1
        for shift, width in zip(shifts, widths, strict=True)
    ]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_into_lists(keys: np.ndarray, columns: Sequence[np.ndarray]) -> list[pa.Array]:
    """Group by key, returning the distinct keys and one Arrow list array per input column."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts, _ = find_runs(keys[order])
    offsets = np.append(starts, len(keys))
    return [
        pa.array(keys[order[starts]]),
        *(list_array(col[order], offsets) for col in columns),
    ]


def flatten_list_columns(table: pa.Table, col_names: Sequence[str]) -> list[np.ndarray]:
    """Flatten each of the given list columns into a NumPy array, in row order."""
    return [table[name].combine_chunks().flatten().to_numpy() for name in col_names]


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
