"""Minimizers: a small set of hashes per text that represents all of its sliding windows.

A window's anchor (minimizer) is its lowest-hashing k-gram, where k is a quarter to a half of the window width
(Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004). Equal windows
have equal anchors, so a window whose anchor occurs once can't be a duplicate. Adjacent windows usually
share an anchor, so anchors are cheap to count.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from palimpsest.llm.arrays import (
    range_mask,
    lengths_to_offsets,
    concat_ranges,
    runs,
    mix64,
    steps,
    window_hashes,
)

_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)

# Periodic text repeats the same anchor indefinitely, so split its runs at roughly this interval.
_PERIODIC_RUN = 256


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor, in text order."""

    anchors: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periodic: np.ndarray

    def windows(self, selected: np.ndarray) -> np.ndarray:
        """Return the start positions of all windows in the selected runs."""
        return concat_ranges(self.starts[selected], self.lengths[selected])


def anchor_width(width: int) -> int:
    """Return the anchor width for the given window width."""
    return 1 << max(0, width.bit_length() - 2)


def window_mask(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions at which a window fits within its text."""
    return range_mask(
        offsets[-1], offsets[:-1], np.maximum(offsets[1:] - width + 1, offsets[:-1])
    )


def find_anchor_runs(
    get_hashes: Callable[[slice], np.ndarray],
    offsets: np.ndarray,
    width: int,
    hash_width: int = 1,
) -> AnchorRuns:
    """Group the windows of the texts at ``offsets`` into runs that share an anchor.

    ``get_hashes`` returns one hash per position in a slice, covering the ``hash_width`` items that start
    there. A run is ``periodic`` if its anchor occurs in it more than once; only periodic runs can contain
    duplicate windows.
    """
    is_valid = window_mask(offsets, width)
    results = [
        AnchorRuns(
            np.empty(0, np.uint64),
            np.empty(0, int),
            np.empty(0, int),
            np.empty(0, bool),
        )
    ]
    for base in range(0, len(is_valid), _WINDOW_BATCH_SIZE):
        windows = np.flatnonzero(is_valid[base : base + _WINDOW_BATCH_SIZE])
        if len(windows):
            hashes = window_hashes(
                get_hashes(slice(base, base + windows[-1] + width)),
                anchor_width(width),
                hash_width,
            )
            positions = _sliding_argmin(hashes, width - anchor_width(width) + 1)[
                windows
            ]
            starts, lengths = steps(windows, positions)
            # Minimum hashes are biased low, so remix them to restore a uniform distribution.
            results.append(
                _merge_periodic_runs(
                    mix64(hashes[positions[starts]]), base + windows[starts], lengths
                )
            )
    return AnchorRuns(*map(np.concatenate, zip(*results)))


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` values, taking the first on ties."""
    minima = (values & ~_POSITION_MASK) | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & _POSITION_MASK).view(np.int64)


def _merge_periodic_runs(
    anchors: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> AnchorRuns:
    first_indices, counts = runs(
        anchors, starts - lengths_to_offsets(lengths)[:-1], starts // _PERIODIC_RUN
    )
    return AnchorRuns(
        anchors[first_indices],
        starts[first_indices],
        np.add.reduceat(lengths, first_indices),
        counts > 1,
    )
