"""Tests for the Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from palimpsest.llm.jaccard import JaccardJoin, choose_match_count
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_overlapping_docs,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def links(docs, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in docs]
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and Fraction(len(a & b), len(a | b)) >= Fraction(str(threshold)):
            yield i, j, len(a & b) / len(a | b)


def brute_force(docs, width, threshold):
    labels = list(range(len(docs)))
    for i, j, _ in links(docs, width, threshold):
        labels = [labels[i] if label == labels[j] else label for label in labels]
    for (doc_id, text), label in zip(docs, labels):
        member_ids = [
            member_id
            for (member_id, _), member_label in zip(docs, labels)
            if member_label == label
        ]
        yield doc_id, len(shingles(text, width)), min(
            set(member_ids) - {None}, default=None
        ), len(member_ids)


@pytest.mark.parametrize(
    ("width", "threshold", "vocabulary", "length"),
    [(1, 0.6, 60, 20), (4, 0.85, 300, 150)],
)
def test_components_match_brute_force(spark, width, threshold, vocabulary, length):
    docs = generate_overlapping_docs(width, 300, vocabulary, length) + EDGE_CASE_DOCS
    join = JaccardJoin(
        documents(spark, docs), width, threshold, block_bytes=200 * length
    )
    assert sorted_rows(join.components()) == sorted_rows(
        list(brute_force(docs, width, threshold))
    )


def test_pairs_match_brute_force(spark):
    docs = list(
        {
            text: (doc_id, text)
            for doc_id, text in generate_overlapping_docs(3, 300, 25)
        }.values()
    )
    expected = [
        (*sorted([docs[i][0], docs[j][0]]), similarity)
        for i, j, similarity in links(docs, 2, 0.5)
    ]
    assert sorted_rows(
        JaccardJoin(documents(spark, docs), 2, 0.5, 10_000).pairs()
    ) == sorted_rows(expected)


def test_link_counts_include_duplicates_within_and_across_blocks(spark):
    docs = (
        generate_overlapping_docs(5, 150, 25)
        + EDGE_CASE_DOCS
        + [(doc_id, "a mass of exact copies") for doc_id in range(1000, 1200)]
    )
    docs.append((1200, "a mass of exact copies too"))
    counts = Counter(index for i, j, _ in links(docs, 2, 0.5) for index in (i, j))
    expected = [(doc_id, counts[index]) for index, (doc_id, _) in enumerate(docs)]
    assert sorted_rows(
        JaccardJoin(documents(spark, docs), 2, 0.5, 10_000).link_counts()
    ) == sorted_rows(expected)


def test_representatives_keep_one_row_per_component(spark):
    rng = random.Random(1)
    base_tokens = [f"m{i}" for i in range(200)]
    long_text = " ".join(f"w{i}" for i in range(100_000))
    docs = [
        (0, long_text),
        (1, long_text + " more"),
        (2, None),
        (3, None),
        (4, "twice"),
        (4, "twice"),
    ]
    docs += [(doc_id, "a mass of exact copies") for doc_id in range(10, 3000)]
    for doc_id in range(3000, 4000):
        pos = rng.randrange(200)
        docs.append(
            (
                doc_id,
                " ".join([*base_tokens[:pos], f"edit{doc_id}", *base_tokens[pos:]]),
            )
        )
    docs_df = with_conflicting_columns(documents(spark, docs))
    deduplicated_df = JaccardJoin(docs_df, block_bytes=300_000).representatives()
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 2, 3, 4, 10, 3000]
    )


def test_handles_empty_input(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.components().count() == join.link_counts().count() == 0


def test_prefix_is_extended_only_while_cost_decreases():
    threshold = Fraction(4, 5)
    assert choose_match_count(np.full(200, 3), threshold) == 8
    assert choose_match_count(np.array([2] * 25 + [10_000] * 175), threshold) == 3
    assert choose_match_count(np.array([1] * 23 + [5] * 177), threshold) == 1
