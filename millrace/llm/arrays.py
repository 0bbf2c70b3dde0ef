"""NumPy helpers for hashing and for ragged arrays, which are stored as a flat array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with SplitMix64. The mapping is collision-free."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(_GOLDEN_GAMMA)
    mixed ^= mixed >> 30
    mixed *= np.uint64(_FIRST_FACTOR)
    mixed ^= mixed >> 27
    mixed *= np.uint64(_SECOND_FACTOR)
    mixed ^= mixed >> 31
    return mixed


def hash_multipliers(seed: int, count: int) -> np.ndarray:
    """Generate multipliers for multiply-shift hashing that are deterministic across machines."""
    return mix(mix(np.array([seed])) + np.arange(count, dtype=np.uint64)) | 1


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a combined hash for each sliding window of ``width`` hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= np.uint64(_GOLDEN_GAMMA)
        combined += hashes[shift : shift + num_windows]
    return mix(combined)


def pack_byte_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Pack the ``width`` bytes at each position into a little-endian integer, zero-padding past the end."""
    return np.ndarray(len(data), f"<u{width}", np.pad(data, (0, width)), strides=(1,))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, returning 0 for empty rows. For boolean input, count the true values."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return sums


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one half-open span."""
    _, starts, ends = merge_spans(np.zeros(len(starts), np.int64), starts, ends)
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans within each row, and sort them by row and start."""
    order = np.lexsort((starts, rows))
    rows, starts = rows[order], starts[order]
    # Shift each row into its own higher range so that a single cumulative maximum works across all rows.
    row_shift = rows.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    max_ends = np.maximum.accumulate(ends[order] + row_shift)
    is_new_span = np.ones(len(rows), bool)
    is_new_span[1:] = (starts + row_shift)[1:] > max_ends[:-1]
    return (
        rows[is_new_span],
        starts[is_new_span],
        (max_ends - row_shift)[np.roll(is_new_span, -1)],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and each one that differs from its predecessor in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value."""
    order = np.argsort(values)
    equals_previous = ~is_run_start(values[order])
    duplicated = np.empty(len(values), bool)
    duplicated[order] = equals_previous | np.roll(equals_previous, -1)
    return duplicated


def find_matching_indices(
    query_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into both arrays for every pair of equal keys."""
    starts = np.searchsorted(sorted_keys, query_keys)
    counts = np.searchsorted(sorted_keys, query_keys, "right") - starts
    return np.repeat(np.arange(len(query_keys)), counts), concat_ranges(starts, counts)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``max_weight``. Oversized elements get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def group_records_by_row(
    rows: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group records into an Arrow array of ``row_count`` lists of structs. Records must be sorted by ``rows``."""
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), records
    )
