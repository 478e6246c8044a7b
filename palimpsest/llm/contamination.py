"""Detect benchmark contamination in documents with an Aho-Corasick automaton.

Documents and benchmark items are normalised the same way: ASCII letters are lowercased, and ASCII punctuation
and whitespace between words collapse to one space. Each pattern is a word n-gram from an item, padded with
spaces so only whole words match. A single scan of a text finds all patterns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.arrays import merge_ranges, lengths_to_offsets, to_struct_list_array
from palimpsest.llm.frames import ascii_lower, with_fields
from palimpsest.llm.text import BARE_WORD_PATTERN, NON_PUNCTUATION_TABLE, Texts, Words
from palimpsest.sources.workspace import checkpoint

_HITS_TYPE = "array<struct<start: long, end: long, first_word: long, n_words: long>>"
_RESULT_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hits {_HITS_TYPE}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    fields: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Search each ``text`` for ``width`` consecutive words of a benchmark item, or the whole item if it is shorter.

    ``fields`` are the benchmark's text columns, such as a question and an answer. Returns every row of ``docs``
    with ``n_words``, ``n_hit``, the matched ``item_ids`` sorted as strings, and ``hits``: the maximal runs of
    matched words, with code point offsets into the original text. Existing columns with these names are replaced.

    The total pattern size is computed before broadcasting. Each automaton holds up to about ``automaton_bytes`` of
    patterns and uses about fifty times that much memory per Python worker. Larger benchmarks are sharded across
    several automata, with one pass per shard and identical results.

    Null or empty text in either input has no words. Items with a null id match but are not listed, and items
    that share an id are listed once. Duplicate rows get the same result, and texts are never truncated.
    An empty benchmark matches nothing, and empty ``docs`` produces empty output.
    """
    patterns = checkpoint(_extract_patterns(benchmark, width, fields))
    total_bytes = (
        patterns.agg(
            F.sum(F.octet_length(F.concat_ws("", "pattern", "item_id")))
        ).first()[0]
        or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)
    docs = docs.withColumns(
        {
            "item_ids": F.array().cast("array<string>"),
            "hits": F.array().cast(_HITS_TYPE),
        }
    )
    for shard in range(n_shards):
        shard_patterns = patterns.filter(
            F.pmod(F.xxhash64("pattern", "item_id"), F.lit(n_shards)) == shard
        )
        scan = partial(
            _scan_batch,
            docs.sparkSession.sparkContext.broadcast(_build_automaton(shard_patterns)),
        )
        docs = with_fields(
            checkpoint(docs) if shard else docs,
            scan,
            _RESULT_SCHEMA,
            "text",
            "item_ids",
            "hits",
        )
    return docs


def _extract_patterns(
    benchmark: DataFrame, width: int, fields: Sequence[str]
) -> DataFrame:
    texts = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(BARE_WORD_PATTERN), 0)
    items = texts.select("item_id", words.alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    ngrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, width), " ")
    )
    return (
        items.filter(F.size("words") > 0)
        .select(F.explode(ngrams).alias("pattern"), "item_id")
        .distinct()
    )


def _build_automaton(
    patterns: DataFrame,
) -> tuple[ahocorasick.Automaton, np.ndarray, list[list[str]]]:
    """Return an automaton that emits pattern ids, along with each pattern's word count and item ids."""
    rows = (
        patterns.groupBy(F.col("pattern").cast("binary"))
        .agg(F.collect_list("item_id"))
        .collect()
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, (pattern, _) in enumerate(rows):
        automaton.add_word(f" {pattern.decode('latin-1')} ", pattern_id)
    automaton.make_automaton()
    return (
        automaton,
        np.array([pattern.count(b" ") + 1 for pattern, _ in rows], int),
        [items for _, items in rows],
    )


def _find_matches(
    automaton: ahocorasick.Automaton, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end word index and pattern id of each match."""
    normalised = (
        b" " + b" \n ".join(words.joined().to_numpy(zero_copy_only=False)) + b" "
    )
    matches = automaton.iter(normalised.decode("latin-1")) if len(automaton) else ()
    last_bytes, pattern_ids = (
        np.fromiter(chain.from_iterable(matches), int).reshape(-1, 2).T
    )
    return (
        np.searchsorted(Texts.of(pa.array([normalised])).words().starts, last_bytes),
        pattern_ids,
    )


def _scan_batch(
    shared: Broadcast, column: pa.Array, known_items: pa.Array, known_hits: pa.Array
) -> pa.StructArray:
    results, offset = [], 0
    for texts in Texts.of(column).slices():
        rows = slice(offset, offset + len(texts))
        results.append(_scan(shared, texts, known_items[rows], known_hits[rows]))
        offset = rows.stop
    return pa.concat_arrays(results)


def _scan(
    shared: Broadcast, texts: Texts, known_items: pa.Array, known_hits: pa.Array
) -> pa.StructArray:
    """Scan the texts with one automaton and merge its matches with those from previous passes."""
    automaton, pattern_lengths, pattern_items = shared.value
    words = texts.lowered().words(NON_PUNCTUATION_TABLE)
    ends, pattern_ids = _find_matches(automaton, words)
    items = [set(ids) for ids in known_items.to_pylist()]
    for text_index, pattern_id in set(
        zip((np.searchsorted(words.offsets, ends) - 1).tolist(), pattern_ids.tolist())
    ):
        items[text_index].update(pattern_items[pattern_id])

    prior_hits = known_hits.flatten()
    base_offsets = np.repeat(words.offsets[:-1], pc.list_value_length(known_hits))
    starts = np.append(
        ends - pattern_lengths[pattern_ids],
        base_offsets + prior_hits.field("first_word").to_numpy(),
    )
    lengths = np.append(
        pattern_lengths[pattern_ids], prior_hits.field("n_words").to_numpy()
    )
    starts, ends = merge_ranges(starts, starts + lengths, words.offsets)
    bounds = np.searchsorted(starts, words.offsets)
    text_indices = np.searchsorted(words.offsets, ends) - 1
    hits = to_struct_list_array(
        np.diff(bounds),
        start=texts.characters_before(words.starts[starts], text_indices),
        end=texts.characters_before(words.ends[ends - 1], text_indices),
        first_word=starts - words.offsets[text_indices],
        n_words=ends - starts,
    )
    n_hit = np.diff(lengths_to_offsets(ends - starts)[bounds])
    item_ids = pa.array(map(sorted, items), pa.list_(pa.string()))
    return pa.StructArray.from_arrays(
        [words.counts, n_hit, item_ids, hits], ["n_words", "n_hit", "item_ids", "hits"]
    )
