"""Tests for repeated passage removal against a brute-force reference implementation."""

import math

import pyarrow as pa
import pytest

from palimpsest.llm import passages
from palimpsest.llm.blocks import Block
from palimpsest.llm.passages import compact_repeated_paths, remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_overlapping_docs,
    with_conflicting_columns,
    words,
)


def brute_force(docs, width):
    def enumerate_ngrams(text):
        return enumerate(zip(*(words(text)[offset:] for offset in range(width))))

    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in docs
    ]
    min_rank = {}
    for rank, _, text in ranked:
        for _, ngram in enumerate_ngrams(text):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, doc_id, text in ranked:
        removed = {
            pos + i
            for pos, ngram in enumerate_ngrams(text)
            if min_rank[ngram] < rank
            for i in range(width)
        }
        yield doc_id, len(words(text)), len(removed), [
            word for pos, word in enumerate(words(text)) if pos not in removed
        ]


@pytest.mark.parametrize(
    ("width", "vocabulary", "length"), [(3, 4, 12), (6, 30, 40), (50, 500, 300)]
)
def test_removal_matches_brute_force(spark, width, vocabulary, length):
    docs = generate_overlapping_docs(width, 150, vocabulary, length) + EDGE_CASE_DOCS
    rows = remove_repeated_passages(
        documents(spark, docs), width, block_bytes=100 * length
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, words(row.kept_text)) for row in rows
    ]
    assert sorted_rows(actual) == sorted_rows(list(brute_force(docs, width)))

    for row in rows:
        assert (
            len({pos for span in row.passages for pos in range(span.start, span.end)})
            == row.n_removed
        )
        assert row.n_removed or row.kept_text == (row.text or "")
        for span in row.passages:
            passage = " ".join(words(row.text)[span.start : span.end])
            assert any(
                doc_id == span.source_id and passage in " ".join(words(text))
                for doc_id, text in docs
            )


def test_handles_long_text_many_duplicates_and_conflicting_columns(spark):
    tokens = [f"w{i}" for i in range(200_000)]
    docs = [
        (0, " ".join(tokens)),
        (1, "new\n\n" + " ".join(tokens[5:150_000]) + " \nend  here"),
    ]
    docs += [(doc_id, " ".join(tokens[-60:])) for doc_id in range(2, 3000)]
    result_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, docs)), block_bytes=400_000
    )
    rows = {row.doc_id: row for row in result_df.drop("text").collect()}
    assert (rows[0].n_words, rows[0].n_removed) == (200_000, 0)
    assert (rows[1].kept_text, rows[1].block, rows[1]["a.b c"]) == (
        "new\n\nend  here",
        "theirs",
        {"k": [1]},
    )
    assert {rows[doc_id].n_removed for doc_id in range(2, 3000)} == {60}


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_path_compaction_stops_at_branches(spark):
    # Documents 1 and 2 traverse nodes 1 to 5; document 3 traverses 1, 2, 3, 9.
    edges = [
        (node, node + 1, (1, 0, node), 3 if node < 3 else 2, node == 1, node == 4)
        for node in range(1, 5)
    ]
    edges.append((3, 9, (3, 1, 2), 3, False, True))
    source_ddl = "source struct<first_id: long, block: int, position: int>"
    edges_df = spark.createDataFrame(
        edges,
        f"tail long, head long, {source_ddl}, last_id long, opens boolean, closes boolean",
    )
    assert sorted_rows(
        compact_repeated_paths(edges_df).select("tail", "head", "n_edges")
    ) == [(1, 2, 2), (3, 4, 2)]


def test_rejects_candidate_span_that_does_not_match_source():
    block = Block(pa.table({"block": [0], "doc_id": [1], "text": ["a b\nc d"]}))
    candidate = {
        "n_words": 3,
        "digest": passages._digest(block.texts.words(), 0, 3),
        "source_id": 1,
        "claimant": 7,
    }
    candidates = pa.Table.from_pylist(
        [
            {**candidate, "position": position, "starts": [position]}
            for position in (0, 1)
        ]
    )
    assert passages._verify_candidate_spans(block, candidates)[
        "starts"
    ].to_pylist() == [[0]]
