"""Flag documents whose text statistics are outliers for their language and source.

Everything here is a Spark expression; no Python runs on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.llm.frames import split_words
from palimpsest.llm.mcd import chi_square_quantile, fit_mcd, squared_distance
from palimpsest.llm.text import WORD_PATTERN
from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import scratch, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Minimum spread per feature: this much variation counts as normal even in a very uniform source.
FLOORS = {
    "length": 0.05,
    "symbols": 0.04,
    "lines": 0.15,
    "repeats": 0.12,
    "capitals": 0.05,
    "marks": 0.05,
}

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)

_GROUPING_LEVELS = (("lang", "source"), ("lang",))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, lang, source`` and counts over each full text; all counts are zero for a null text.

    The counts are: words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that duplicate
    an earlier line, words in trigrams that occur more than once, non-blank lines, uppercase letters, and
    marks (characters that are neither letters nor whitespace).
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    tokenized = docs.select(
        "doc_id", "lang", "source", text.alias("text"), lines.alias("lines")
    )
    tokenized = tokenized.withColumn("words", split_words("text")).withColumn(
        "windows", _sorted_trigrams(F.col("words"))
    )
    counts = (
        F.size("words"),
        F.length(F.concat_ws("", "words")),
        F.regexp_count("text", F.lit("[#*$%&|<>]")),
        F.size("lines") - F.size(F.array_distinct("lines")),
        _count_repeated_words(F.col("windows")),
        F.size("lines"),
        F.regexp_count("text", F.lit(r"\p{Lu}")),
        F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]")),
    )
    stat_cols = (
        count.cast("bigint").alias(name) for count, name in zip(counts, STATISTICS)
    )
    return tokenized.select("doc_id", "lang", "source", *stat_cols)


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_docs: int = 50,
) -> DataFrame:
    """Return each row's ``text_statistics`` with ``base_failed``, its Mahalanobis ``distance`` and ``kept``.

    A document fails the base rules if it has under 50 words or over half of them are in repeated trigrams.
    The rest are rejected if they lie outside the ``confidence`` ellipsoid of the minimum covariance
    determinant (MCD) estimate for their language and source. Feature vectors are deduplicated before
    fitting, so heavily duplicated documents can't dominate the estimate. A source with fewer than
    ``min_docs`` distinct vectors falls back to the language-level estimate; if the language also has too
    few, the distance is null and only the base rules apply.

    A null language or source forms its own group, null ids are passed through, and null or empty texts fail
    the base rules. Duplicate rows get the same result and texts are never truncated. All other columns are
    dropped, regardless of name. Empty input produces empty output.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    features = stage(text_statistics(docs)).withColumns(
        {"base_failed": failed, **_quality_features()}
    )
    source_key, lang_key = (
        F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
        for names in _GROUPING_LEVELS
    )
    with scratch(docs.sparkSession) as scratch_dir:
        points = features.filter("not base_failed").select(
            F.explode(F.array(source_key, lang_key)).alias("group"), *FLOORS
        )
        estimates = Dimension(
            fit_mcd(stage(points.distinct(), scratch_dir), FLOORS, support, min_docs),
            "group",
        )

    fitted_groups = Dimension(
        estimates.rows.select("group", F.lit(True).alias("fitted")), "group"
    )
    features = fitted_groups.join(
        features.withColumn("group", source_key), "left", spread_by=["doc_id"]
    )
    features = features.withColumn(
        "group", F.when(F.col("fitted"), F.col("group")).otherwise(lang_key)
    )
    distance = F.when(
        ~F.col("base_failed"), F.round(F.sqrt(squared_distance(list(FLOORS))), 4)
    )
    scored = estimates.join(features, "left", spread_by=["doc_id"]).withColumn(
        "distance", distance
    )
    is_inlier = F.coalesce("distance", F.lit(0)) <= math.sqrt(
        chi_square_quantile(confidence, len(FLOORS))
    )
    is_kept = (~F.col("base_failed") & is_inlier).alias("kept")
    return scored.select(
        "doc_id", "lang", "source", *STATISTICS, "base_failed", "distance", is_kept
    )


def _quality_features() -> dict[str, Column]:
    """Return approximately normal features: log mean word length, and the arcsine square root of each ratio."""

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.try_divide(numerator, denominator))))

    return {
        "length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": arcsine_sqrt_ratio("n_symbols", "word_chars"),
        "lines": arcsine_sqrt_ratio("n_dup_lines", "n_lines"),
        "repeats": arcsine_sqrt_ratio("n_repeat_words", "n_words"),
        "capitals": arcsine_sqrt_ratio("n_capitals", "word_chars"),
        "marks": arcsine_sqrt_ratio("n_marks", "word_chars"),
    }


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.greatest(F.size(words) - 2, F.lit(1))
    shifted = [
        F.slice(words, offset + 1, count).alias(name)
        for offset, name in enumerate("abc")
    ]
    return F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("at")))


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(i: Column) -> Column:
        current, previous = trigrams[i], trigrams[i - 1]
        return (
            (current["c"] == previous["c"])
            & (current["b"] == previous["b"])
            & (current["a"] == previous["a"])
        )

    def get_pair_positions(i: Column) -> Column:
        return F.array(
            *(trigrams[i - lag]["at"] + offset for lag in (0, 1) for offset in range(3))
        )

    duplicate_idx = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1), equals_previous
    )
    repeated_positions = F.array_distinct(
        F.flatten(F.transform(duplicate_idx, get_pair_positions))
    )
    return F.when(F.size(trigrams) > 1, F.size(repeated_positions)).otherwise(0)
