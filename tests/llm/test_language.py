"""Tests for language identification, including forward-backward against enumeration and held-out accuracy."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from palimpsest.llm.crf import forward_backward
from palimpsest.llm.language import fit_language_model, identify_languages
from palimpsest.llm.queries import document_languages, read_table
from tests.llm.corpora import documents, sorted_rows, with_conflicting_columns

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "ri", "to", "mi", "a"],
    "sø": ["sø", "ber", "ni", "to", "a"],
    "ж": ["жа", "ни", "ко", "ст"],
}


def generate_text(language, num_words, rng):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, generate_text(lang, 60, rng), lang)
        for i, lang in enumerate(["ka"] * 400 + ["sø"] * 40 + ["ж"] * 20)
    ]
    rows += [(None, None, "xx"), (1, "123 !!", "yy"), (2, "no label", None)]
    return fit_language_model(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        sample_docs=90,
    )


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    sequence_starts = np.array([True, False, False, False, True, False])
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    total = 0.0
    for labels in product(range(3), repeat=6):
        label_pairs = [
            pair
            for pair, is_start in zip(pairwise(labels), sequence_starts[1:])
            if not is_start
        ]
        weight = np.exp(
            scores[labels, range(6)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        total += weight
        marginals[labels, range(6)] += weight
        np.add.at(transition_counts, tuple(zip(*label_pairs)), weight)
    actual = forward_backward(scores, transitions, sequence_starts)
    assert np.allclose(actual[0], marginals / total) and np.allclose(
        actual[1], transition_counts / total
    )


def test_evidence_propagates_through_long_sequence():
    scores = np.zeros((2, 1000))
    scores[0, 500] = np.log(9)
    marginals, _ = forward_backward(scores, 30 * np.eye(2), np.arange(1000) == 0)
    assert np.allclose(marginals[0], 0.9)


def test_detects_language_switches_at_exact_word(spark, model):
    rng = random.Random(1)
    segments = [
        generate_text("sø", 10, rng) + " søber",
        generate_text("ж", 30, rng).upper(),
        "kari " + generate_text("ka", 8, rng),
    ]
    text = ", ".join(segments)
    row = identify_languages(documents(spark, [(1, text)]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == list(zip(["sø", "ж", "ka"], segments))
    assert row.lang_pred == "ж" and row.score == pytest.approx(0.6, abs=0.02)
    assert (
        model.languages == ("ka", "sø", "ж")
        and (model.transitions.argmax(axis=1) == range(3)).all()
    )


def test_handles_edge_case_rows(spark, model):
    docs = [
        (1, None),
        (2, ""),
        (3, "12 — 😀"),
        (None, "karimi"),
        (4, "жани"),
        (4, "жани"),
        (5, "søberni " * 300_000),
    ]
    actual = identify_languages(with_conflicting_columns(documents(spark, docs)), model)
    expected = [
        (doc_id, lang, lang != "und")
        for (doc_id, _), lang in zip(docs, ["und"] * 3 + ["ka", "ж", "ж", "sø"])
    ]
    assert sorted_rows(
        actual.selectExpr("doc_id", "lang_pred", "score > 0.5")
    ) == sorted_rows(expected)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_predicts_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "some words")]).selectExpr("*", "string(null) as lang")
    assert identify_languages(docs, fit_language_model(docs)).first()[3:] == (
        "und",
        0.0,
        [],
    )


def test_held_out_accuracy(spark, medium):
    held_out = (
        document_languages(spark, medium)
        .join(read_table(spark, medium, "documents"), "doc_id")
        .filter("held_out")
    )
    accuracy, count = held_out.selectExpr(
        "avg(int(lang = lang_pred))", "count(*)"
    ).first()
    assert accuracy >= 0.97 and count > 150
