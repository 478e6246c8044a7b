"""Deduplicate long byte substrings using suffix arrays, keeping the first occurrence.

There is no corpus-wide suffix array. Windows are partitioned into shards by anchor, which co-locates equal
windows, and each shard sorts the suffixes of the text pieces it receives. Each block is deduplicated
locally first, so even a very frequent substring is shuffled only about once per block.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from palimpsest.llm.anchors import AnchorRuns, find_anchor_runs, anchor_width
from palimpsest.llm.arrays import (
    flatten_lists,
    merge_ranges,
    segment_ids,
    batch_slices,
    concat_ranges,
    mix64,
    steps,
    to_struct_list_array,
)
from palimpsest.llm.blocks import BLOCK_BYTES, Block, BlockPartitioner
from palimpsest.llm.frames import Columns, arrow_schema, pack_by_destination
from palimpsest.llm.suffix_array import TERMINATOR, compute_lcp_array, sort_suffixes
from palimpsest.llm.tally import count_hashes, totals
from palimpsest.llm.text import LOW_BYTE_MASKS, Texts

# Sorting takes about 200 bytes per window, so each shard gets at most a quarter of a block's worth of windows.
_SHARDS_PER_BLOCK = 4

_PIECES_SCHEMA = (
    "shard int, block int, positions array<int>, n_windows array<int>, ids array<long>, starts array<int>, "
    "pieces array<binary>"
)
_REPEATS_SCHEMA = "block int, positions array<int>, n_windows array<int>"
_RESULT_SCHEMA = "n_bytes long, n_removed long, kept_bytes binary, removed_spans array<struct<start: int, end: int>>"


def remove_repeated_bytes(
    docs: DataFrame, width: int = 100, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``width``-byte substring that also starts earlier in the corpus.

    Occurrences are ordered by id, then by start offset. Substrings may overlap, never cross document
    boundaries, and are always matched against the original input. Returns every row of ``docs`` with
    ``n_bytes``, ``n_removed``, the maximal ``removed_spans`` and ``kept_bytes``, which is binary because a
    removal may split a multi-byte character. Existing columns with these names are replaced.

    Null texts are treated as empty, and null ids sort last. Occurrences with the same id and start are not
    deduplicated against each other, so duplicate rows get the same result. Texts are never truncated. Empty
    input produces empty output.
    """
    if width < 1:
        raise ValueError("a window needs at least one byte")
    blocks = BlockPartitioner(docs, block_bytes)
    # An anchor with more runs than this is a hot key that could fill a shard on its own.
    skew_threshold = (
        block_bytes // _SHARDS_PER_BLOCK // (width - anchor_width(width) + 1)
    )
    partition_fn = partial(
        _partition_pieces, width, blocks.count * _SHARDS_PER_BLOCK, skew_threshold
    )
    pieces = blocks.join(
        count_hashes(blocks, lambda block: _runs(block.texts, width).anchors),
        partition_fn,
        _PIECES_SCHEMA,
    )
    schema = arrow_schema(_REPEATS_SCHEMA)
    repeats = pieces.groupBy("shard").applyInArrow(
        lambda shard: pa.table(_find_shard_repeats(width, shard), schema),
        _REPEATS_SCHEMA,
    )
    return blocks.annotate(repeats, partial(_remove_repeats, width), _RESULT_SCHEMA)


def flag_duplicate_windows(
    pieces: pa.Array, ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Flag windows that duplicate an earlier one. Piece ``i`` begins at ``starts[i]`` in document ``ids[i]``."""
    joined = Texts.of(pc.binary_join_element_wise(pieces, TERMINATOR, b""))
    n_windows = joined.lengths - len(TERMINATOR) - width + 1
    positions = concat_ranges(joined.offsets[:-1], n_windows)
    if not len(positions):
        return np.zeros(0, bool)
    suffix_array = sort_suffixes(joined.data, positions, width)
    group_starts = np.flatnonzero(
        compute_lcp_array(joined.data, suffix_array, width) < width
    )

    position_to_window = np.empty(len(joined.data), np.int32)
    position_to_window[positions] = np.arange(len(positions))
    windows = position_to_window[suffix_array]
    order_keys = concat_ranges(
        (np.unique(ids, return_inverse=True)[1] << 32) + starts, n_windows
    )[windows]
    is_duplicate = np.empty(len(windows), bool)
    is_duplicate[windows] = order_keys > np.repeat(
        np.minimum.reduceat(order_keys, group_starts),
        np.diff(group_starts, append=len(order_keys)),
    )
    return is_duplicate


def _runs(texts: Texts, width: int) -> AnchorRuns:
    octets = texts.octets()
    n_bytes = min(8, anchor_width(width))
    return find_anchor_runs(
        lambda batch: mix64(octets[batch] & LOW_BYTE_MASKS[n_bytes]),
        texts.offsets,
        width,
        n_bytes,
    )


def _extract_pieces(
    block: Block, positions: np.ndarray, lengths: np.ndarray
) -> Columns:
    """Extract byte ranges from the block, each with its document id and start offset in that document."""
    data = block.texts.data.data
    text_idx = np.searchsorted(block.texts.offsets, positions, "right") - 1
    pieces = [
        bytes(data[start:end])
        for start, end in zip(positions.tolist(), (positions + lengths).tolist())
    ]
    return {
        "pieces": pa.array(pieces, pa.binary()),
        "ids": block.text_ids[text_idx],
        "starts": positions - block.texts.offsets[text_idx],
    }


def _flag_local_repeats(block: Block, runs: AnchorRuns, width: int) -> np.ndarray:
    """Flag each position whose window is known to duplicate an earlier window in the same block."""
    _, anchor_idx, counts = np.unique(
        runs.anchors, return_inverse=True, return_counts=True
    )
    candidate_runs = np.flatnonzero((counts[anchor_idx] > 1) | runs.periodic)
    candidate_runs = candidate_runs[
        np.argsort(anchor_idx[candidate_runs], kind="stable")
    ]
    is_repeat = np.zeros(len(block.texts.data), bool)
    for batch in batch_slices(
        runs.lengths[candidate_runs], BLOCK_BYTES // _SHARDS_PER_BLOCK
    ):
        batch_runs = candidate_runs[batch]
        pieces = _extract_pieces(
            block, runs.starts[batch_runs], runs.lengths[batch_runs] + width - 1
        )
        is_repeat[runs.windows(batch_runs)] = flag_duplicate_windows(
            **pieces, width=width
        )
    return is_repeat


def _partition_pieces(
    width: int, n_shards: int, crowded: int, block: Block, anchor_counts: pa.Table
) -> Columns:
    """Partition candidate duplicate windows into shards. Known local repeats are shuffled without their text."""
    runs = _runs(block.texts, width)
    counts = totals(runs.anchors, anchor_counts)
    candidate_runs = np.flatnonzero((counts > 1) | runs.periodic)
    windows = runs.windows(candidate_runs)
    run_idx = candidate_runs[segment_ids(runs.lengths[candidate_runs])]
    is_local_repeat = _flag_local_repeats(block, runs, width)[windows]

    # To avoid skew, partition each window of a hot anchor by its own hash instead of by the anchor.
    is_hot = (counts > crowded)[run_idx] & ~is_local_repeat
    first_idx, n_windows = steps(
        windows, np.where(is_local_repeat, -1, run_idx), np.where(is_hot, windows, -1)
    )
    pieces = _extract_pieces(
        block,
        windows[first_idx],
        np.where(is_local_repeat[first_idx], 0, n_windows + width - 1),
    )
    hashes = runs.anchors[run_idx[first_idx]]
    hot_pieces = pieces["pieces"].filter(is_hot[first_idx]).to_pylist()
    hashes[is_hot[first_idx]] = np.fromiter(
        map(xxh3_64_intdigest, hot_pieces), np.uint64
    )
    packed = pack_by_destination(
        "shard",
        hashes % np.uint64(n_shards),
        positions=windows[first_idx],
        n_windows=n_windows,
        **pieces,
    )
    return {**packed, "block": np.full(len(packed["shard"]), block.number)}


def _find_shard_repeats(width: int, shard: pa.Table) -> Columns:
    """Return the shard's repeated windows, grouped by originating block."""
    pieces = shard["pieces"].combine_chunks().flatten()
    positions, n_windows, ids, starts = (
        flatten_lists(shard[name])
        for name in ("positions", "n_windows", "ids", "starts")
    )
    needs_check = pc.binary_length(pieces).to_numpy() > 0
    is_repeat = np.repeat(~needs_check, n_windows)
    is_repeat[~is_repeat] = flag_duplicate_windows(
        pieces.filter(needs_check), ids[needs_check], starts[needs_check], width
    )

    block_ids = np.repeat(
        shard["block"].to_numpy(), pc.list_value_length(shard["pieces"]).to_numpy()
    )
    windows = concat_ranges(positions, n_windows)[is_repeat]
    block_ids = np.repeat(block_ids, n_windows)[is_repeat]
    first_idx, lengths = steps(windows, block_ids)
    return pack_by_destination(
        "block", block_ids[first_idx], positions=windows[first_idx], n_windows=lengths
    )


def _remove_repeats(width: int, block: Block, repeats: pa.Table) -> Columns:
    texts, text_idx = block.texts, block.text_of_row
    starts = flatten_lists(repeats["positions"])
    starts, ends = merge_ranges(
        starts, starts + flatten_lists(repeats["n_windows"]) + width - 1, texts.offsets
    )
    deduped = texts.without(starts, ends)
    spans_per_text = np.diff(np.searchsorted(starts, texts.offsets))
    offsets = np.repeat(texts.offsets[:-1], spans_per_text)

    # An exact duplicate of an earlier text has the same suffixes, so all of its windows are repeats.
    n_bytes = texts.lengths[text_idx]
    is_duplicate = block.later_copies() & (n_bytes >= width)
    full_spans = to_struct_list_array(
        np.ones_like(n_bytes), start=np.zeros_like(n_bytes), end=n_bytes
    )
    spans = to_struct_list_array(
        spans_per_text, start=starts - offsets, end=ends - offsets
    )
    return {
        "n_bytes": n_bytes,
        "n_removed": n_bytes - np.where(is_duplicate, 0, deduped.lengths[text_idx]),
        "kept_bytes": pc.if_else(is_duplicate, b"", deduped.column().take(text_idx)),
        "removed_spans": pc.if_else(is_duplicate, full_spans, spans.take(text_idx)),
    }
