"""Tests for text statistics against a brute-force reference, and robust outlier rejection on synthetic data."""

import random
from collections import Counter

import numpy as np
import pytest

from palimpsest.llm.mcd import chi_square_quantile, fit_mcd
from palimpsest.llm.quality import evaluate_quality, text_statistics
from palimpsest.llm.queries import document_quality, read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    sorted_rows,
    generate_overlapping_docs,
    with_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_match_brute_force(spark):
    docs = (
        generate_overlapping_docs(1, 100, 5)
        + EDGE_CASE_DOCS
        + [(1, "a b"), (2, "a a a"), (3, "a a a a"), (4, "x<y\n \n \nx<y\nx<y \n$")]
    )
    stats_df = text_statistics(
        documents(spark, docs).selectExpr("*", "'en' as lang", "'web' as source")
    )
    counts_df = stats_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert sorted_rows(counts_df) == sorted_rows(
        [(doc_id, *brute_force(text)) for doc_id, text in docs]
    )


def test_mcd_estimate_is_robust_to_outlier_cluster(spark):
    rng = np.random.default_rng(0)
    covariance = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = np.vstack(
        [
            rng.multivariate_normal([3, -2], covariance, 4000),
            rng.normal([6, -6], 0.3, (1000, 2)),
        ]
    )
    rows = [("many", *point) for point in points.tolist()] + [("few", 0.0, 0.0)]
    (estimate,) = fit_mcd(
        spark.createDataFrame(rows, "group string, x double, y double"),
        {"x": 0, "y": 0},
    ).collect()
    assert (estimate.mean_x, estimate.mean_y) == pytest.approx((3, -2), abs=0.1)
    assert -estimate.inverse_x_y / np.sqrt(
        estimate.inverse_x_x * estimate.inverse_y_y
    ) == pytest.approx(0.8, abs=0.04)
    assert chi_square_quantile(0.95, 2) == pytest.approx(5.991, abs=1e-3)


def test_quality_is_evaluated_per_source(spark, capsys):
    rng = random.Random(0)

    def make_text(suffix="", min_words=100):
        n_words = min_words + rng.randrange(100)
        return " ".join(
            "".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) + suffix
            for _ in range(n_words)
        )

    # Synthetic data: prose, a source where symbols are normal, and many duplicates of one low-quality text.
    rows = [(i, make_text(), "en", None) for i in range(150)] + [
        (200 + i, make_text("<|>"), "en", "code") for i in range(60)
    ]
    rows += [(-1, make_text("<|>"), "en", None)] * 300 + [
        (-2, make_text(), "en", "code"),
        (-3, make_text().upper(), "en", "small"),
    ]
    rows += [
        (-4, None, "en", None),
        (-5, "", None, None),
        (-6, "spam " * 99, "en", None),
    ]
    rows += [
        (None, make_text(), "en", "small"),
        (500, make_text("###"), None, None),
        (501, make_text(min_words=100_000), "en", None),
    ]
    quality_df = evaluate_quality(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    )
    results = quality_df.collect()
    assert Counter(row.doc_id for row in results if not row.kept) == {
        -1: 300,
        -2: 1,
        -3: 1,
        -4: 1,
        -5: 1,
        -6: 1,
    }
    assert {row.doc_id for row in results if row.distance is None} == {
        -4,
        -5,
        -6,
        500,
    } and len(results) == len(rows)
    quality_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_handles_empty_input(spark):
    assert evaluate_quality(spark.createDataFrame([], SCHEMA)).collect() == []


def test_quality_filter_agrees_with_labels(spark, medium):
    labelled_df = (
        document_quality(spark, medium)
        .join(read_table(spark, medium, "labels"), "doc_id")
        .filter("n_words >= 50")
    )
    retention_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] >= 0.98 and retention_rates[0] <= 0.1
