"""Deduplicate passages across documents using a compacted de Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to that of its last k - 1, and a
text is a walk along edges. Joins compact the edges shared by multiple documents into non-branching paths.
A walk that enters such a path follows it to its end, so texts only need to be matched against each path's
first edge. Each path records the location of its first occurrence, and every match is verified against
the words at that location before anything is removed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.llm.anchors import AnchorRuns, find_anchor_runs, window_mask
from palimpsest.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_lists,
    merge_ranges,
    lengths_to_offsets,
    runs,
    to_struct_list_array,
    window_hashes,
)
from palimpsest.llm.blocks import BLOCK_BYTES, Block, BlockPartitioner
from palimpsest.llm.frames import Columns
from palimpsest.llm.tally import count_hashes, totals
from palimpsest.llm.text import Words, to_string_array
from palimpsest.sources.workspace import scratch, stage

_EDGES_SCHEMA = "tail long, head long, first_id long, block int, position int, last_id long, opens boolean, closes boolean"
_CANDIDATES_SCHEMA = "block int, position int, n_words int, digest binary, source_id long, claimant int, starts array<int>"
_SPANS_SCHEMA = "block int, n_words int, source_id long, starts array<int>"
_RESULT_SCHEMA = "n_words long, n_removed long, kept_text string, passages array<struct<start int, end int, source_id long>>"


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs in a document with a smaller id.

    Returns every row of ``docs`` with ``n_words``, ``n_removed``, ``kept_text`` and ``passages`` (possibly
    overlapping word ranges, each with the id of an earlier document containing it). Existing columns with
    these names are replaced. Words are matched exactly, ignoring the whitespace between them, and always
    against the original input. Removed words lose their trailing whitespace; all other text is unchanged.

    Null texts are treated as empty, and null ids sort last. Rows with the same id are not deduplicated
    against each other, so duplicate rows get the same result. Texts are never truncated. Empty input
    produces empty output.
    """
    if width < 2:
        raise ValueError("a window needs at least two words")
    blocks = BlockPartitioner(docs, block_bytes)
    with scratch(docs.sparkSession) as scratch_dir:
        anchor_counts = count_hashes(
            blocks, lambda block: _Walks(block, width).runs().anchors
        )
        block_edges = stage(
            blocks.join(anchor_counts, partial(_extract_edges, width), _EDGES_SCHEMA),
            scratch_dir,
        )
        paths = compact_repeated_paths(
            stage(_deduplicate_edges(block_edges), scratch_dir)
        )
        block_paths = stage(
            block_edges.select("tail", "head", "block").join(
                paths.hint("merge"), ["tail", "head"]
            )
        )
    candidates = blocks.join(
        block_paths, partial(_find_candidate_spans, width), _CANDIDATES_SCHEMA
    )
    return blocks.annotate(
        blocks.join(candidates, _verify_candidate_spans, _SPANS_SCHEMA),
        partial(_remove_spans, width),
        _RESULT_SCHEMA,
    )


def compact_repeated_paths(edges: DataFrame) -> DataFrame:
    """Compact the edges shared by multiple documents into maximal paths with no internal junction.

    A junction is a node where the graph branches or a walk begins or ends. Between two junctions all edges
    have the same occurrences, so their source positions are consecutive, and within a source block the nth
    first edge pairs with the nth last edge. Returns each path's first edge, ``source`` and
    ``n_edges``.
    """
    outgoing = F.struct(
        F.col("tail").alias("node"),
        F.lit(True).alias("leaves"),
        F.col("opens").alias("terminal"),
    )
    incoming = F.struct(
        F.col("head").alias("node"),
        F.lit(False).alias("leaves"),
        F.col("closes").alias("terminal"),
    )
    is_branching = (F.count_if("leaves") != 1) | (F.count_if(~F.col("leaves")) != 1)
    nodes = edges.select(F.inline(F.array(outgoing, incoming))).groupBy("node")
    junctions = (
        nodes.agg((is_branching | F.bool_or("terminal")).alias("junction"))
        .filter("junction")
        .hint("merge")
    )

    repeated_edges = edges.filter(F.col("last_id") > F.col("source.first_id"))
    position_rank = F.row_number().over(
        Window.partitionBy("home").orderBy("source.position")
    )

    def rank_junction_edges(endpoint_col: str) -> DataFrame:
        junction_edges = repeated_edges.join(
            junctions, F.col(endpoint_col) == F.col("node"), "semi"
        )
        return junction_edges.withColumn("home", F.col("source.block")).withColumn(
            "nth", position_rank
        )

    last_edges = rank_junction_edges("head").select(
        "home", "nth", F.col("source.position").alias("last_position")
    )
    n_edges = F.col("last_position") - F.col("source.position") + 1
    paths = rank_junction_edges("tail").join(last_edges.hint("merge"), ["home", "nth"])
    return paths.select("tail", "head", "source", n_edges.alias("n_edges"))


def _deduplicate_edges(block_edges: DataFrame) -> DataFrame:
    """Return one row per edge, with the location of its first occurrence as ``source``."""
    return block_edges.groupBy("tail", "head").agg(
        F.min(F.struct("first_id", "block", "position")).alias("source"),
        F.max("last_id").alias("last_id"),
        F.bool_or("opens").alias("opens"),
        F.bool_or("closes").alias("closes"),
    )


class _Walks:
    """A block's distinct texts as hashed words. The edge at position ``i`` connects nodes ``i`` and ``i + 1``."""

    def __init__(self, block: Block, width: int) -> None:
        self.words = block.texts.words()
        self._hashes = self.words.hashes()
        self._text_ids = block.text_ids
        self._width = width

    def runs(self) -> AnchorRuns:
        return find_anchor_runs(
            lambda batch: self._hashes[batch], self.words.offsets, self._width
        )

    def nodes(self) -> np.ndarray:
        return window_hashes(self._hashes, self._width - 1).view(np.int64)

    def ids(self, positions: np.ndarray) -> np.ndarray:
        return self._text_ids[
            np.searchsorted(self.words.offsets, positions, "right") - 1
        ]


def _extract_edges(width: int, block: Block, anchor_counts: pa.Table) -> Columns:
    """Return the block's distinct edges, skipping those with a unique anchor since they cannot be shared."""
    walks = _Walks(block, width)
    anchor_runs, nodes = walks.runs(), walks.nodes()
    positions = anchor_runs.windows(totals(anchor_runs.anchors, anchor_counts) > 1)
    gaps = np.diff(positions, prepend=-2, append=-2) != 1
    order = np.lexsort((nodes[positions + 1], nodes[positions]))
    positions = positions[order]
    group_starts, counts = runs(nodes[positions], nodes[positions + 1])
    return {
        "tail": nodes[positions[group_starts]],
        "head": nodes[positions[group_starts] + 1],
        "first_id": walks.ids(positions[group_starts]),
        "block": np.full(len(group_starts), block.number),
        "position": positions[group_starts],
        "last_id": walks.ids(positions[group_starts + counts - 1]),
        "opens": np.logical_or.reduceat(gaps[order], group_starts),
        "closes": np.logical_or.reduceat(gaps[order + 1], group_starts),
    }


def _find_candidate_spans(width: int, block: Block, paths: pa.Table) -> Columns:
    """Match paths against the block's texts and return candidate spans, keyed by source block for verification."""
    walks, paths = _Walks(block, width), paths.flatten()
    nodes = walks.nodes()
    first_edges = _edge_keys(paths["tail"].to_numpy(), paths["head"].to_numpy())
    path_idx = pc.fill_null(
        pc.index_in(_edge_keys(nodes[:-1], nodes[1:]), first_edges), -1
    ).to_numpy()
    starts = np.flatnonzero(
        (path_idx >= 0) & window_mask(walks.words.offsets, width)[: len(path_idx)]
    )
    starts = starts[
        walks.ids(starts) > paths["source.first_id"].to_numpy()[path_idx[starts]]
    ]
    source_ids, source_blocks, positions, n_edges = (
        paths[name].to_numpy()[path_idx[starts]]
        for name in ("source.first_id", "source.block", "source.position", "n_edges")
    )

    # Merge paths that are consecutive both in this block and at their source into one span.
    first_paths, _ = runs(
        starts - lengths_to_offsets(n_edges)[:-1], source_blocks, positions - starts
    )
    lengths = np.add.reduceat(n_edges, first_paths) + width - 1
    # Bucket spans by start // width. The first and last span in each bucket cover the others.
    bucket_starts, bucket_sizes = runs(starts[first_paths] // width)
    candidates = defaultdict(list)
    for span_idx in np.union1d(bucket_starts, bucket_starts + bucket_sizes - 1):
        idx = first_paths[span_idx]
        length = lengths[span_idx]
        digest = _digest(walks.words, starts[idx], length)
        candidates[
            source_blocks[idx],
            positions[idx],
            length,
            digest,
            source_ids[idx],
            block.number,
        ].append(starts[idx])
    names = ("block", "position", "n_words", "digest", "source_id", "claimant")
    return {
        **{name: [key[i] for key in candidates] for i, name in enumerate(names)},
        "starts": list(candidates.values()),
    }


def _verify_candidate_spans(block: Block, claims: pa.Table) -> Columns:
    """Return the candidate spans whose digest matches this block's words, keyed by the requesting block."""
    words = block.texts.words()
    candidates = zip(
        *(claims[name].to_pylist() for name in ("position", "n_words", "digest"))
    )
    verified = claims.filter(
        pa.array(
            [_digest(words, start, n) == digest for start, n, digest in candidates],
            pa.bool_(),
        )
    )
    return {
        "block": verified["claimant"],
        **{name: verified[name] for name in ("n_words", "source_id", "starts")},
    }


def _remove_spans(width: int, block: Block, spans: pa.Table) -> Columns:
    words = block.texts.words()
    text_idx = block.text_of_row
    order = np.argsort(flatten_lists(spans["starts"]))
    span_idx = pc.list_parent_indices(spans["starts"].combine_chunks()).to_numpy()[
        order
    ]
    starts = flatten_lists(spans["starts"])[order]
    ends = starts + spans["n_words"].to_numpy()[span_idx]
    source_ids = spans["source_id"].to_numpy()[span_idx]
    spans_per_text = np.diff(np.searchsorted(starts, words.offsets))
    offsets = np.repeat(words.offsets[:-1], spans_per_text)
    passages = to_struct_list_array(
        spans_per_text, start=starts - offsets, end=ends - offsets, source_id=source_ids
    )
    starts, ends = merge_ranges(starts, ends, words.offsets)
    n_removed = np.diff(
        lengths_to_offsets(ends - starts)[np.searchsorted(starts, words.offsets)]
    )

    # An exact duplicate of an earlier text has the same edges, so the whole text is one repeated span.
    n_words = words.counts[text_idx]
    is_duplicate = block.later_copies() & (n_words >= width)
    full_spans = to_struct_list_array(
        np.ones_like(n_words),
        start=0 * n_words,
        end=n_words,
        source_id=block.text_ids[text_idx],
    )
    return {
        "n_words": n_words,
        "n_removed": np.where(is_duplicate, n_words, n_removed[text_idx]),
        "kept_text": pc.if_else(
            is_duplicate,
            "",
            to_string_array(words.texts_without(starts, ends).column()).take(text_idx),
        ),
        "passages": pc.if_else(is_duplicate, full_spans, passages.take(text_idx)),
    }


def _edge_keys(tails: np.ndarray, heads: np.ndarray) -> pa.Array:
    return pa.array(tails.view(np.uint64) * GOLDEN_RATIO_64 + heads.view(np.uint64))


def _digest(words: Words, first: int, count: int) -> bytes:
    last = min(first + count, len(words)) - 1
    text = words.texts.data[words.starts[first] : words.ends[last]].tobytes()
    return hashlib.sha256(b" ".join(text.split())).digest()
