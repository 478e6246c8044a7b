"""Two-stage suffix array construction and longest common prefix (LCP) arrays.

Only S-type suffixes (those smaller than their successor) are sorted by comparison. Every other (L-type) suffix
is a byte followed by a smaller suffix, so its position is induced in a single ascending scan of the buckets
(Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays", 1999).
"""

from __future__ import annotations

from collections import deque

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from palimpsest.llm.arrays import concat_ranges, runs, steps

# The first byte of the terminator always starts an S-type suffix.
TERMINATOR = b"\x00\xff"

_PAIRS_PER_BATCH = 1 << 13


def sort_suffixes(text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``positions``, given in ascending order, by the first ``depth`` bytes of their suffixes.

    The text must contain a ``TERMINATOR`` after the last position. Additional terminators shorten the scan.
    """
    starts, lengths = runs(text)
    is_s_type = np.repeat(
        np.append(text[starts[:-1]] < text[starts[1:]], False), lengths
    )

    # An L-type suffix is induced from its successor, so extend each range to the next S-type suffix.
    starts, lengths = steps(positions)
    s_positions = np.flatnonzero(is_s_type)
    last_positions = s_positions[
        np.searchsorted(s_positions, positions[starts + lengths - 1])
    ]
    is_requested, is_required = np.zeros((2, len(text)), bool)
    is_requested[positions] = True
    is_required[
        concat_ranges(positions[starts], last_positions + 1 - positions[starts])
    ] = True

    seeds = np.flatnonzero(is_required & is_s_type)
    seeds = seeds[
        np.argsort(
            _prefixes(text, depth)[seeds].view(f"S{depth}").ravel(), kind="stable"
        )
    ]
    suffix_array = _induced_sort(text, seeds, is_required & ~is_s_type)
    return suffix_array[is_requested[suffix_array]]


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at ``depth`` bytes."""
    prefixes = _prefixes(text, depth)
    lcp = np.zeros(len(suffix_array), np.int32)
    for start in range(1, len(suffix_array), _PAIRS_PER_BATCH):
        batch = prefixes[suffix_array[start - 1 : start + _PAIRS_PER_BATCH]]
        differs = batch[1:] != batch[:-1]
        first_mismatch = differs.argmax(axis=1)
        lcp[start : start + len(differs)] = np.where(
            (first_mismatch > 0) | differs[:, 0], first_mismatch, depth
        )
    return lcp


def _prefixes(text: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.append(text, np.zeros(depth, np.uint8)), depth)


def _induced_sort(
    text: np.ndarray, seeds: np.ndarray, induce_mask: np.ndarray
) -> np.ndarray:
    """Induce the suffix order from the sorted seeds. In each bucket, induced suffixes come first, in FIFO order."""
    bucket_queues: list[deque[np.ndarray]] = [deque() for _ in range(256)]
    sorted_chunks = [seeds[:0]]

    def append_and_induce(suffixes: np.ndarray) -> None:
        sorted_chunks.append(suffixes)
        predecessors = suffixes[induce_mask[suffixes - 1]] - 1
        predecessors = predecessors[np.argsort(text[predecessors], kind="stable")]
        for start, count in zip(*runs(text[predecessors])):
            bucket_queues[text[predecessors[start]]].append(
                predecessors[start : start + count]
            )

    bounds = np.searchsorted(text[seeds], np.arange(257))
    for byte, queue in enumerate(bucket_queues):
        while queue:
            append_and_induce(
                np.concatenate([queue.popleft() for _ in range(len(queue))])
            )
        if bounds[byte] < bounds[byte + 1]:
            append_and_induce(seeds[bounds[byte] : bounds[byte + 1]])
    return np.concatenate(sorted_chunks)
