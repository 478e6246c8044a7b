"""Tests for the predefined queries on the sample documents against brute-force reference implementations."""

import hashlib

import pytest

from palimpsest.llm import queries
from tests.llm import (
    test_contamination,
    test_jaccard,
    test_passages,
    test_repeated_bytes,
)
from tests.llm.corpora import sorted_rows


@pytest.fixture(scope="module")
def docs(spark, small):
    return (
        queries.read_table(spark, small, "documents").select("doc_id", "text").collect()
    )


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def test_repeated_passages(spark, small, docs):
    expected = [
        (*counts, sha256(" ".join(kept_words)))
        for *counts, kept_words in test_passages.brute_force(docs, 50)
    ]
    assert sorted_rows(queries.repeated_passages(spark, small)) == sorted_rows(expected)


def test_repeated_byte_strings(spark, small, docs):
    reference_rows = test_repeated_bytes.brute_force(docs, 100)
    expected = [
        (*counts, len(spans), sha256(kept_bytes))
        for *counts, kept_bytes, spans in reference_rows
    ]
    assert sorted_rows(queries.repeated_bytes(spark, small)) == sorted_rows(expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_near_duplicates_without_size_based_broadcast(spark, small, docs):
    expected = list(test_jaccard.brute_force(docs, 4, 0.85))
    assert sorted_rows(queries.near_duplicates(spark, small)) == sorted_rows(expected)


def test_benchmark_overlap(spark, small, docs):
    benchmark_items = queries.read_table(spark, small, "benchmark").collect()
    expected = []
    for doc_id, text in docs:
        n_words, n_hit, matches = test_contamination.brute_force(
            text, benchmark_items, 10
        )
        expected.append(
            (doc_id, n_words, n_hit, len(matches), sha256(",".join(matches)), n_hit > 0)
        )
    assert sorted_rows(queries.benchmark_overlap(spark, small)) == sorted_rows(expected)
    assert any(contaminated for *_, contaminated in expected)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_source_mix_meets_targets_without_size_based_broadcast(spark, small):
    usage = queries.source_mix(spark, small).toPandas()
    sources = usage.groupby(["source", "target"])["taken"].sum().reset_index()
    assert (sources.taken - sources.target).abs().max() <= 0.5 and (
        usage.taken <= 2 * usage["size"]
    ).all()
    assert sources.target.sum() == pytest.approx(1.5 * usage["size"].sum())
