"""An exact Jaccard similarity self-join on word n-grams, using adaptive prefix filtering.

Shingles are sorted by ascending frequency. Two sufficiently similar sets share a shingle in their
prefixes, and share m shingles if both prefixes are extended by m - 1. For each document, m is chosen to
minimise the estimated probing and verification cost (Wang, Li and Feng, "Can we beat the prefix
filtering?", 2012). Candidates are verified on their words, not on hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.arrays import (
    changes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    window_hashes,
)
from palimpsest.llm.blocks import BLOCK_BYTES, Block, BlockPartitioner
from palimpsest.llm.frames import Columns, map_rows, unused_column_name
from palimpsest.llm.tally import count_hashes, totals
from palimpsest.llm.text import Texts
from palimpsest.operators.components import component_roots
from palimpsest.operators.joins import salted_join
from palimpsest.sources.workspace import scratch, stage

_MAX_MATCHES = 8

# Shuffling and counting one match costs about as much as verifying this many shingles.
_MATCH_COST = 8

_POSTINGS_PER_SALT = 10_000

_SETS_SCHEMA = (
    "address long, doc_id long, node long, n_shingles long, "
    "prefix struct<matches: int, rarest: long, skipped: long, tokens: array<long>, frequencies: array<long>>, "
    "text binary"
)


class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    ASCII letters are lowercased and text is split on ASCII whitespace. A text shorter than ``shingle_words``
    forms a single shingle. A text that is null or has no words has an empty set and is never linked.

    Each row is a separate document and ``doc_id`` is only a label: duplicate rows link to each other, and
    null ids sort last. Texts are never truncated. Other columns are ignored, regardless of their names.
    Empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        self._docs, self._width = docs, shingle_words
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._blocks = BlockPartitioner(docs, block_bytes)
        with scratch(docs.sparkSession):
            frequencies = count_hashes(
                self._blocks, lambda block: shingle_sets(block.texts, shingle_words)[0]
            )
            describe = partial(_describe_sets, shingle_words, self._threshold)
            # `address` encodes block and row index. `node` is the address of the block's first row with the same text.
            self._sets = stage(self._blocks.join(frequencies, describe, _SETS_SCHEMA))
        self._probing = self._sets.filter(F.col("prefix").isNotNull())

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, component_size`` per row; components use their smallest doc id."""
        component_id = F.col("first.doc_id").alias("component_id")
        return self._members().select(
            "doc_id", "n_shingles", component_id, "component_size"
        )

    def representatives(self) -> DataFrame:
        """Deduplicate to one row per connected component, keeping the smallest id and all input columns."""
        duplicates = self._members().filter(F.col("address") != F.col("first.address"))
        drop_addresses = duplicates.select(
            F.shiftright("address", 32).cast("int").alias("block"), "address"
        )
        keep_col = unused_column_name(self._docs)

        def flag_rows(block: Block, dropped: pa.Table) -> Columns:
            return {
                keep_col: ~np.isin(_row_addresses(block), dropped["address"].to_numpy())
            }

        return (
            self._blocks.annotate(drop_addresses, flag_rows, f"{keep_col} boolean")
            .filter(F.col(keep_col))
            .drop(keep_col)
        )

    def pairs(self) -> DataFrame:
        """Return ``doc_id, other_id, similarity`` per link. Exact duplicates may be paired only with their first copy.

        A cluster of near-duplicates has quadratically many links, which ``components`` avoids enumerating.
        """
        id_cols = [
            F.least("one_id", "other_id").alias("doc_id"),
            F.greatest("one_id", "other_id").alias("other_id"),
        ]
        canonical = self._sets.filter("address = node").select("node", "doc_id")
        duplicates = self._sets.filter("address != node").select(
            "node", F.col("doc_id").alias("other_id")
        )
        duplicates = duplicates.join(canonical, "node").select(
            "doc_id", "other_id", F.lit(1.0).alias("similarity")
        )
        return self._all_links().select(*id_cols, "similarity").unionByName(duplicates)

    def link_counts(self) -> DataFrame:
        """Return ``doc_id, n_links`` per row, counting the other rows it links to, including exact duplicates.

        Exact duplicates are counted without being paired, but links between distinct texts cost as much as in ``pairs``.
        """
        nodes = stage(self._sets.groupBy("node").agg(F.count("*").alias("copies")))
        symmetric_edges = F.expr(
            "inline(array(struct(one as node, other as owner), struct(other as node, one as owner)))"
        )
        neighbours = salted_join(
            stage(self._all_links().select(symmetric_edges)),
            nodes,
            ["node"],
            spread_by=["owner"],
        )
        partial_counts = nodes.selectExpr(
            "node as owner", "copies - 1 as copies"
        ).unionByName(neighbours.drop("node"))
        counts = partial_counts.groupBy(F.col("owner").alias("node")).agg(
            F.sum("copies").alias("n_links")
        )
        # All rows of a node are in one block, so this join has no hot keys.
        return self._sets.join(counts, "node").select("doc_id", "n_links")

    def _all_links(self) -> DataFrame:
        postings = stage(
            _build_postings(self._probing.withColumn("group", F.col("node")))
        )
        posting_pairs = _pair_with_leader(postings).unionByName(
            _pair_non_leaders(postings, self._threshold, with_insiders=False)
        )
        return self._verify(stage(self._candidates(posting_pairs)))

    def _members(self) -> DataFrame:
        with scratch(self._docs.sparkSession) as temp_dir:
            roots = component_roots(self._connecting_links(temp_dir), "one", "other")
            members = self._sets.select("address", "doc_id", "node", "n_shingles").join(
                roots, "node", "left"
            )
            members = stage(members.withColumn("root", F.coalesce("root", "node")))
        representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "address")).alias(
            "first"
        )
        components = members.groupBy("root").agg(
            representative, F.count("*").alias("component_size")
        )
        return salted_join(members, components, ["root"], spread_by=["address"])

    def _connecting_links(self, temp_dir: str) -> DataFrame:
        """Return a subset of the links that preserves the connected components.

        The first pass compares each document only with its posting list leaders and assigns it to a matching leader's
        group. The second pass completes the join, skipping pairs within a group because they are already connected.
        """
        postings = _build_postings(self._probing.withColumn("group", F.col("node")))
        leader_links = stage(
            self._verify(
                stage(self._candidates(_pair_with_leader(postings)), temp_dir)
            ),
            temp_dir,
        )
        best_leader = F.max(F.struct("rarest", "one"))["one"].alias("group")
        groups = leader_links.groupBy(F.col("other").alias("node")).agg(best_leader)
        grouped = self._probing.join(groups, "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
        posting_pairs = _pair_non_leaders(
            stage(_build_postings(grouped), temp_dir),
            self._threshold,
            with_insiders=True,
        )
        return leader_links.unionByName(
            self._verify(stage(self._candidates(posting_pairs), temp_dir))
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the pairs whose prefix overlap reaches the smaller of their two required match counts."""
        left, right = F.col("one"), F.col("other")
        required = F.least(left["matches"], right["matches"])
        filtered = posting_pairs.filter(
            _passes_positional_filter(left, right["size"], required, self._threshold)
            & _passes_positional_filter(right, left["size"], required, self._threshold)
        )
        pair_keys = [
            left["node"].alias("one"),
            right["node"].alias("other"),
            left["rarest"].alias("rarest"),
        ]
        match_counts = filtered.groupBy(*pair_keys, required.alias("required")).count()
        return match_counts.filter("count >= required").select("one", "other", "rarest")

    def _verify(self, candidates: DataFrame) -> DataFrame:
        for side, opposite in (("other", "one"), ("one", "other")):
            texts = self._probing.select("node", "doc_id", "text").toDF(
                side, f"{side}_id", f"{side}_text"
            )
            candidates = salted_join(candidates, texts, [side], spread_by=[opposite])
        schema = "one long, other long, rarest long, one_id long, other_id long, similarity double"
        return map_rows(
            candidates,
            partial(_verify_candidates, self._width, self._threshold),
            schema,
        )


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, and the set size per text."""
    sets, sizes = [], []
    for chunk in texts.slices():
        words = chunk.lowered().words()
        # Zero-pad each text so that one shorter than `width` still yields a shingle.
        offsets = words.offsets + (width - 1) * np.arange(len(chunk) + 1)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        shingles = window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)]
        text_ids = segment_ids(counts)
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        is_first = changes(text_ids, shingles)
        sets.append(shingles[is_first])
        sizes.append(np.bincount(text_ids[is_first], minlength=len(chunk)))
    return np.concatenate(sets), np.concatenate(sizes)


def choose_match_count(frequencies: np.ndarray, threshold: Fraction) -> int:
    """Choose the cheapest required match count m for a set, given its shingles' ascending corpus frequencies.

    A longer prefix probes more postings, but at most one in m of them becomes a candidate to verify.
    """
    size = len(frequencies)
    overlap = math.ceil(2 * size * threshold / (1 + threshold))
    matches = np.arange(1, min(_MAX_MATCHES, math.ceil(size * threshold)) + 1)
    n_postings = np.cumsum(frequencies - 1)[size - overlap + matches - 1]
    return int(matches[np.argmin(n_postings * (_MATCH_COST + size / matches))])


def _row_addresses(block: Block) -> np.ndarray:
    return (block.number << 32) + np.arange(len(block.rows))


def _describe_sets(
    width: int, threshold: Fraction, block: Block, counted: pa.Table
) -> Columns:
    """Compute each row's set size, adding the prefix and text to the first copy of each text that could match."""
    shingles, sizes = shingle_sets(block.texts, width)
    frequencies = totals(shingles, counted)
    offsets = lengths_to_offsets(sizes)
    n_singletons = np.diff(lengths_to_offsets(frequencies == 1)[offsets])
    can_match = (sizes > 0) & (
        (sizes - n_singletons) * threshold.denominator >= sizes * threshold.numerator
    )

    prefixes = [None] * len(block.rows)
    texts = [None] * len(block.rows)
    text_array = block.texts.column()
    for text_id in np.flatnonzero(can_match):
        order = offsets[text_id] + np.argsort(
            frequencies[offsets[text_id] : offsets[text_id + 1]], kind="stable"
        )
        matches = choose_match_count(frequencies[order], threshold)
        # Shingles that occur once in the corpus count towards the prefix length, but can't match and aren't indexed.
        indexed = order[
            n_singletons[text_id] : len(order)
            - math.ceil(len(order) * threshold)
            + matches
        ]
        texts[block.first_rows[text_id]] = text_array[text_id].as_py()
        prefixes[block.first_rows[text_id]] = {
            "matches": matches,
            "rarest": frequencies[order[0]],
            "skipped": n_singletons[text_id],
            "tokens": shingles[indexed].view(np.int64),
            "frequencies": frequencies[indexed],
        }
    addresses = _row_addresses(block)
    row_sizes = sizes[block.text_of_row]
    return {
        "address": addresses,
        "doc_id": block.rows["doc_id"],
        "node": np.where(
            row_sizes > 0, addresses[block.first_rows[block.text_of_row]], addresses
        ),
        "n_shingles": row_sizes,
        "prefix": prefixes,
        "text": texts,
    }


def _build_postings(sets: DataFrame) -> DataFrame:
    """Build one posting per prefix token, with the posting list's ``length``, ``smallest`` set size and ``leader``.

    The leader is the set whose rarest shingle has the highest frequency. Among near-duplicates, this is the original.
    """
    tokens = sets.select("*", F.posexplode("prefix.tokens").alias("index", "token"))
    posting = F.struct(
        "prefix.rarest",
        "node",
        "group",
        "prefix.matches",
        "prefix.skipped",
        F.col("n_shingles").alias("size"),
        (F.col("prefix.skipped") + F.col("index")).alias("position"),
    )
    frequency = F.col("prefix.frequencies")[F.col("index")]
    postings = tokens.select(
        "token", frequency.alias("frequency"), posting.alias("posting")
    )
    token_stats = postings.groupBy("token", "frequency").agg(
        F.max("posting").alias("leader"),
        F.min("posting.size").alias("smallest"),
        F.count("*").alias("length"),
    )
    token_stats = (
        _replicate_across_salts(token_stats, "frequency")
        .drop("frequency")
        .hint("merge")
    )
    return (
        _assign_salt(postings, "frequency")
        .join(token_stats, ["token", "salt"])
        .drop("salt", "frequency")
    )


def _pair_with_leader(postings: DataFrame) -> DataFrame:
    non_leaders = postings.filter(F.col("posting.node") != F.col("leader.node"))
    return non_leaders.select(
        F.col("leader").alias("one"), F.col("posting").alias("other")
    )


def _pair_non_leaders(
    postings: DataFrame, threshold: Fraction, with_insiders: bool
) -> DataFrame:
    """Pair a token's postings outside the leader's group with each other, and with that group if ``with_insiders``."""
    posting = F.col("posting")
    eligible = postings.filter(
        _passes_positional_filter(
            posting, F.col("smallest"), posting["matches"], threshold
        )
    )
    eligible = eligible.withColumn("inside", posting["group"] == F.col("leader.group"))
    outside_group = eligible.filter("not inside")
    left = _replicate_across_salts(outside_group, "length").select(
        "token", "salt", posting.alias("one")
    )
    right = _assign_salt(eligible if with_insiders else outside_group, "length")
    joined = left.join(
        right.select("token", "salt", "inside", posting.alias("other")).hint("merge"),
        ["token", "salt"],
    )
    unique_pairs = joined.filter(
        "one.group != other.group and (inside or one.node < other.node)"
    )
    return unique_pairs.select(
        F.greatest("one", "other").alias("one"), F.least("one", "other").alias("other")
    )


def _passes_positional_filter(
    posting: Column, other_size: Column, matches: Column, threshold: Fraction
) -> Column:
    """Check if the posting can be among the first ``matches`` shingles shared with a similar set of ``other_size``."""
    scale = threshold.numerator + threshold.denominator
    slack = (
        posting["size"] * scale - (posting["size"] + other_size) * threshold.numerator
    )
    return (
        F.greatest(posting["skipped"], posting["position"] + 1 - matches) * scale
        <= slack
    )


def _assign_salt(postings: DataFrame, count_col: str) -> DataFrame:
    return postings.withColumn(
        "salt",
        F.pmod(
            F.xxhash64("posting.node"), F.ceil(F.col(count_col) / _POSTINGS_PER_SALT)
        ),
    )


def _replicate_across_salts(df: DataFrame, count_col: str) -> DataFrame:
    return df.withColumn(
        "salt",
        F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(count_col) / _POSTINGS_PER_SALT) - 1)
        ),
    )


def _verify_candidates(
    width: int, threshold: Fraction, candidates: Iterator[dict]
) -> Iterator[dict]:
    def extract_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[offset:] for offset in range(width)))) or {tuple(words)}

    cached_node, left_shingles = None, set()
    for pair in candidates:
        left_text = pair.pop("one_text")
        right_shingles = extract_shingles(pair.pop("other_text"))
        if pair["one"] != cached_node:
            cached_node = pair["one"]
            left_shingles = extract_shingles(left_text)
        overlap = len(left_shingles & right_shingles)
        similarity = Fraction(
            overlap, len(left_shingles) + len(right_shingles) - overlap
        )
        if similarity >= threshold:
            yield {**pair, "similarity": float(similarity)}
