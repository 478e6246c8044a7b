"""Test column expressions against handwritten cases and plain Python equivalents."""

import json
from datetime import datetime
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from palimpsest.functions import calendar, parsing
from palimpsest.functions.headline import annualized, headline
from tests.builders import day, frame, collect_rows

# Synthetic strings chosen to exercise edge cases.
EDGE_CASE_STRINGS = [
    "",
    "plain",
    None,
    'a"b',
    "back\\slash",
    "\\u001F",
    "\\\x1f",
    "é😀\u2028\x7f/",
    *map(chr, range(32)),
]


def evaluate(spark, texts, expression):
    return dict(
        frame(spark, "text string", [(text,) for text in texts])
        .select("text", expression)
        .collect()
    )


def test_date_parsing_accepts_only_valid_full_iso_dates(spark):
    valid = ["2024-02-29", "9999-12-31", "0001-01-01", "1582-10-10"]
    invalid = [
        None,
        "",
        "2019",
        "2022-1-5",
        "2023-02-29",
        "2020-13-01",
        "0000-01-01",
        "2021-06-01 ",
        "2021-06-1 ",
    ]
    invalid += [
        "2021-06-01\n",
        "2021-06-01T00",
        "+2021-6-01",
        "2021-06-1T",
        "02021-6-01",
        "2021-06-1\x7f",
    ]
    invalid += ["２０２１-06-01"]
    texts = valid + invalid
    assert evaluate(spark, texts, parsing.is_date("text")) == {
        text: text in valid for text in texts
    }
    assert evaluate(spark, texts, parsing.parse_date("text")) == {
        t: day(t) if t in valid else None for t in texts
    }


def test_is_date_matches_reference_on_three_character_mutations(spark):
    mutated_dates = set()
    for positions, characters in product(
        combinations(range(10), 3), product("01-+ T\t\x7f", repeat=3)
    ):
        replacements = dict(zip(positions, characters))
        mutated_dates.add(
            "".join(
                replacements.get(i, original) for i, original in enumerate("2021-11-21")
            )
        )
    expected = (
        F.col("text").rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z")
        & F.col("text").try_cast("date").isNotNull()
    )
    df = frame(spark, "text string", [(text,) for text in mutated_dates])
    assert df.filter(parsing.is_date("text") != expected).isEmpty()


def test_value_parsing_accepts_only_decimals_and_missing_values(spark):
    valid = {
        None: None,
        ".": None,
        "0": 0.0,
        "+1.50": 1.5,
        "-2e-03": -0.002,
        "007": 7.0,
    }
    invalid = [
        "",
        " 7.25",
        "1,204.5",
        "12.5d",
        "1.0f",
        "NaN",
        "Infinity",
        "1_000",
        "..",
        "1.",
        ".5",
        "1e100",
        "7\n",
    ]
    texts = [*valid, *invalid]
    assert evaluate(spark, texts, parsing.is_valid_value("text")) == {
        text: text in valid for text in texts
    }
    assert evaluate(spark, valid, parsing.parse_value("text")) == valid


@pytest.mark.parametrize("frequency", ["W", "M", "Q", "A", None])
def test_next_periods_are_inverse_of_backward_shift(spark, frequency):
    freq_col = F.lit(frequency).cast("string")
    dates = spark.range(19000, 20500).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    in_range = F.col("prior").between(
        F.lit(day("2022-06-01")), F.lit(day("2025-06-01"))
    )
    shifted_df = dates.select(
        calendar.shift_periods(F.col("day"), freq_col, F.lit(-1)).alias("prior"), "day"
    )
    periods = dates.select(
        F.col("day").alias("prior"),
        F.posexplode(calendar.own_and_next_periods(F.col("day"), freq_col)),
    )
    assert collect_rows(
        periods.filter("pos > 0").filter(in_range), "prior", "col"
    ) == collect_rows(shifted_df.filter(in_range))
    assert periods.filter("pos = 0 and col = prior").count() == 1500


def test_timestamps_and_dates_use_utc(spark):
    end = calendar.instant_literal(datetime(2026, 9, 21, 23, 59, 59, 999999))
    start = calendar.instant_literal(datetime(1969, 12, 31, 23, 59, 59, 999999))
    result = spark.range(1).select(
        calendar.to_utc_date(end),
        calendar.to_utc_date(start),
        calendar.days_elapsed(start, end),
    )
    assert tuple(result.first()) == (day("2026-09-21"), day("1969-12-31"), 20718.0)


def test_headline_is_computed_per_measure_and_null_when_undefined(spark):
    cases = [
        ("value", 3.0, None, 3.0),
        ("change", 3.0, 4.0, -1.0),
        ("change", 3.0, None, None),
        ("percent_change", 150.0, 100.0, 50.0),
        ("percent_change", 150.0, 0.0, None),
        ("Value", 3.0, 4.0, None),
        (None, 3.0, 4.0, None),
    ]
    df = frame(
        spark, "measure string, value double, prior double, expected double", cases
    )
    actual = headline(F.col("measure"), F.col("value"), F.col("prior"))
    assert df.filter(~actual.eqNullSafe(F.col("expected"))).isEmpty()


def test_quarterly_growth_compounds_four_times(spark):
    rate = (
        spark.range(1)
        .select(annualized(F.lit(101.0), F.lit(100.0), F.lit("Q")))
        .first()[0]
    )
    assert rate == pytest.approx(4.060401)
