"""NumPy helpers for hashes, runs and ranges, shared by the operators' tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def window_hashes(hashes: np.ndarray, width: int, hash_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` items by combining hashes that each cover ``hash_width`` items."""
    while hash_width < width:
        step = min(hash_width, width - hash_width)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        hash_width += step
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with these lengths, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each item, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def steps(positions: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive positions with equal column values."""
    return runs(positions - np.arange(len(positions)), *columns)


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted union of half-open ranges. Ranges that only touch at one of ``boundaries`` are not merged."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    first_indices = np.flatnonzero(
        (starts > np.append(-1, max_ends)[:-1])
        | (np.isin(starts, boundaries) & changes(starts))
    )
    return starts[first_indices], np.maximum.reduceat(max_ends, first_indices)


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true within the ranges, which must be sorted and non-overlapping."""
    bounds = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 1, np.diff(bounds))


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes total about ``target_size``, exceeding it by at most one item."""
    for start, count in zip(*runs(lengths_to_offsets(sizes)[:-1] // target_size)):
        yield slice(int(start), int(start + count))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_struct_list_array(
    lengths: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Combine the fields into structs and split them into lists of the given lengths."""
    return to_list_array(
        pa.StructArray.from_arrays(list(fields.values()), list(fields)), lengths
    )


def flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return lists.combine_chunks().flatten().to_numpy(zero_copy_only=False)
