"""Tests for point-in-time queries: interval bounds, parameters and look-ahead bias."""

import pytest
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal, open_end
from palimpsest.models.graph import Models
from palimpsest.pointintime import headlines, lookups, views
from tests.builders import (
    OPEN_END,
    day,
    collect_rows,
    make_tracked_series,
    make_versions,
)
from tests.comparing import assert_same_rows

HISTORY = [
    ("2023-11-01", "2023-12-10", "2024-01-31", 50.0),
    ("2023-11-01", "2024-02-01", OPEN_END, 80.0),
    ("2023-12-01", "2024-01-10", "2024-02-07", 100.0),
    ("2023-12-01", "2024-02-08", OPEN_END, 120.0),
]


@pytest.mark.parametrize(
    ("on", "expected"),
    [
        ("2024-01-09", []),
        ("2024-01-10", [(100.0,)]),
        ("2024-02-07", [(100.0,)]),
        ("2024-02-08", [(120.0,)]),
    ],
)
def test_validity_interval_bounds_are_inclusive(spark, on, expected):
    as_of_df = views.as_of(make_versions(spark, HISTORY), day(on))
    assert (
        collect_rows(as_of_df.filter("observation_date = '2023-12-01'"), "value")
        == expected
    )


def test_views_accept_arbitrary_dates(spark):
    versions = make_versions(spark, HISTORY)
    dates = [day("2024-01-01"), day("2024-02-05")]
    assert collect_rows(
        views.vintage_matrix(versions, dates),
        "value_20240101",
        "value_20240205",
        "value_now",
    ) == [
        (None, 100.0, 120.0),
        (50.0, 80.0, 80.0),
    ]
    assert collect_rows(views.vintage_diff(versions, *dates), "kind", "difference") == [
        ("added", None),
        ("revised", 30.0),
    ]
    as_of_df = headlines.headline_as_of(
        versions, make_tracked_series(spark, "percent_change"), dates[1]
    )
    assert collect_rows(as_of_df, "headline", "headline_now") == [
        (None, None),
        (25.0, 50.0),
    ]


def test_negative_zero_is_not_distinct_from_zero(spark):
    history = [
        ("2023-11-01", "2023-12-10", "2024-01-31", -0.0),
        ("2023-11-01", "2024-02-01", OPEN_END, 0.0),
    ]
    matrix = views.vintage_matrix(make_versions(spark, history), [day("2024-01-01")])
    assert collect_rows(matrix, "distinct_values") == [(1,)]


def test_headline_changes_when_current_or_prior_period_is_revised(spark):
    history = headlines.headline_history(
        make_versions(spark, HISTORY), make_tracked_series(spark, "change")
    )
    assert collect_rows(history, "valid_from", "valid_to", "headline") == [
        ("2024-01-10", "2024-01-31", 50.0),
        ("2024-02-01", "2024-02-07", 20.0),
        ("2024-02-08", OPEN_END, 40.0),
    ]


@pytest.mark.parametrize("answer", [lookups.latest_known, lookups.trailing_features])
def test_lookups_have_no_lookahead_bias(spark, messy, answer):
    models = Models.of(spark, messy)
    cutoff = date_literal(day("2023-06-30"))
    lookups_df = models.inputs["asof_lookups"].filter(F.col("known_on") <= cutoff)
    versions = models.stage_versions()
    valid_to_at_cutoff = F.when(F.col("valid_to") >= cutoff, open_end()).otherwise(
        F.col("valid_to")
    )
    versions_at_cutoff = versions.filter(F.col("valid_from") <= cutoff).withColumn(
        "valid_to", valid_to_at_cutoff
    )
    assert_same_rows(
        answer(lookups_df, versions), answer(lookups_df, versions_at_cutoff)
    )
