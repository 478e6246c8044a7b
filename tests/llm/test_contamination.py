"""Tests for benchmark contamination detection against a brute-force reference."""

import re

import pytest

from palimpsest.llm.contamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_overlapping_docs,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(text, items, ngram_size):
    tokens = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_tokens in (
        (item_id, words(item_text)) for item_id, item_text in items if words(item_text)
    ):
        length = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + length])
            for i in range(len(item_tokens) - length + 1)
        }
        for start in (
            i for i in range(len(tokens)) if tuple(tokens[i : i + length]) in ngrams
        ):
            hit_positions.update(range(start, start + length))
            matched_ids.add(item_id)
    return len(tokens), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 4000])
def test_hits_match_brute_force(spark, automaton_bytes):
    corpus = generate_overlapping_docs(5, 200, 12)
    items = corpus[:14] + [
        (2, "One!"),
        (10, "AB ab"),
        (10, "twice"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
        (5, "ünï"),
    ]
    docs = corpus[14:] + EDGE_CASE_DOCS
    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    actual = find_contamination(
        documents(spark, docs), benchmark, 4, automaton_bytes=automaton_bytes
    )
    expected = [(doc_id, *brute_force(text, items, 4)) for doc_id, text in docs]
    assert sorted_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids")
    ) == sorted_rows(expected)


def test_hit_offsets_refer_to_original_text(spark):
    # A synthetic benchmark item, quoted at the end of a long document.
    benchmark = spark.createDataFrame(
        [("q1", "what is é times two", "twice é")], "item_id string, q string, a string"
    )
    text = "😀 filler " * 100_000 + "WHAT -- is é\ntimes (two)? Well: Twice, é."
    docs = with_conflicting_columns(documents(spark, [(1, text)]))
    row = find_contamination(docs, benchmark, fields=["q", "a"]).first()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHAT -- is é\ntimes (two",
        "Twice, é",
    ]
    assert (row.n_words, row.n_hit, row.item_ids, row.block) == (
        200_008,
        7,
        ["q1"],
        "theirs",
    )


def test_handles_empty_inputs(spark):
    empty_items = spark.createDataFrame([], ITEMS_SCHEMA)
    assert find_contamination(documents(spark, [(1, "a b")]), empty_items).select(
        "n_words", "n_hit"
    ).first() == (2, 0)
    assert (
        find_contamination(
            documents(spark, []), spark.createDataFrame([(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
