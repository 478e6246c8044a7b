"""Corpus-wide counts of each block's hashes, at a shuffle cost of about five bytes per hash.

Each block pre-aggregates its hashes, which avoids hot keys. The upper 32 bits of a hash select a bucket
and only the lower 32 bits are shuffled. Each bucket returns its totals in request order, so neither
hashes nor positions are shuffled back. Occasional hash collisions can make a total too high but never
too low, and all blocks receive the same total for a given hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from palimpsest.llm.arrays import lengths_to_offsets, runs
from palimpsest.llm.blocks import Block, BlockPartitioner
from palimpsest.llm.frames import Columns
from palimpsest.llm.text import Texts

_HALF_HASH_BITS = np.uint64(32)
_MAX_COUNT = np.iinfo(np.uint32).max


def count_hashes(
    partitioner: BlockPartitioner, hash_fn: Callable[[Block], np.ndarray]
) -> DataFrame:
    """Count 64-bit hashes across all blocks. Returns per-block responses to be decoded with ``totals``."""
    n_buckets = np.uint64(partitioner.count)

    def build_requests(block: Block) -> Columns:
        hashes, counts = np.unique(hash_fn(block), return_counts=True)
        buckets = ((hashes >> _HALF_HASH_BITS) * n_buckets >> _HALF_HASH_BITS).astype(
            np.int32
        )
        starts, lengths = runs(buckets)
        return {
            "bucket": buckets[starts],
            "block": np.full(len(starts), block.number),
            "hashes": _pack(hashes, lengths),
            "counts": _pack(counts, lengths),
        }

    requests = partitioner.map(
        build_requests, "bucket int, block int, hashes binary, counts binary"
    )
    return requests.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, "bucket int, block int, totals binary"
    )


def totals(hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return each hash's corpus-wide count. ``hashes`` must match those the block supplied to ``count_hashes``."""
    inverse_indices = np.unique(hashes, return_inverse=True)[1]
    return _unpack(responses.sort_by("bucket")["totals"])[inverse_indices].astype(
        np.int64
    )


def _sum_bucket_counts(questions: pa.Table) -> pa.Table:
    inverse_indices = np.unique(_unpack(questions["hashes"]), return_inverse=True)[1]
    sums = np.minimum(
        np.bincount(inverse_indices, _unpack(questions["counts"])), _MAX_COUNT
    )
    packed_totals = _pack(
        sums[inverse_indices], Texts.of(questions["hashes"]).lengths // 4
    )
    return questions.select(["bucket", "block"]).append_column("totals", packed_totals)


def _pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return (
        Texts(values.astype("<u4").view(np.uint8), 4 * lengths_to_offsets(lengths))
        .column()
        .cast(pa.binary())
    )


def _unpack(column: pa.ChunkedArray) -> np.ndarray:
    return Texts.of(column).data.view("<u4")
