"""Test the nowcast on synthetic monthly and quarterly series that share a business cycle."""

from datetime import date, timedelta
from functools import reduce
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal, open_end
from palimpsest.learning.nowcast import nowcast
from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import stage
from tests.builders import OPEN_END, frame, make_versions
from tests.comparing import assert_same_rows

# Frequency, first release lag in days, and factor loading on the business cycle.
SERIES = {
    "M1": ("M", 35, 1.0),
    "M2": ("M", 45, 40.0),
    "OUTPUT": ("Q", 120, 2.0),
    "ALOOF": ("Q", 120, 0.0),
}


@pytest.fixture(scope="module")
def economy(spark):
    rng = Random(7)
    cycle = [rng.gauss(0, 1) for _ in range(80)]
    version_dfs = []
    for series_id, (frequency, lag, loading) in SERIES.items():
        history = []
        for month in range(
            0, 240 if frequency == "M" else 237, 1 if frequency == "M" else 3
        ):
            period = date(2005 + month // 12, month % 12 + 1, 1)
            release_date = period + timedelta(lag)
            revision_date = period + timedelta(lag + 30)
            for valid_from, valid_to in (
                (release_date, revision_date - timedelta(1)),
                (revision_date, OPEN_END),
            ):
                value = (
                    5
                    + loading * cycle[month // 3]
                    + rng.gauss(0, 0.3 * max(loading, 1))
                )
                history.append((str(period), str(valid_from), str(valid_to), value))
        version_dfs.append(make_versions(spark, history, series_id))
    metadata = [
        (series_id, "value", frequency) for series_id, (frequency, *_) in SERIES.items()
    ]
    tracked_series = Dimension(
        frame(spark, "series_id string, measure string, frequency string", metadata),
        "series_id",
    )
    series_lists = frame(
        spark,
        "series_id string, list_name string",
        [(series_id, "economy") for series_id in [*SERIES, "M1"]],
    )
    return stage(reduce(DataFrame.union, version_dfs)), tracked_series, series_lists


@pytest.fixture(scope="module")
def estimates(economy):
    return stage(nowcast(*economy))


def test_nowcast_beats_benchmark_for_cyclical_series_and_is_comparable_otherwise(
    estimates,
):
    rmse_ratio = F.sqrt(
        F.expr(
            "sum(pow(nowcast - first_headline, 2)) / sum(pow(benchmark - first_headline, 2))"
        )
    )
    ratio_by_series = dict(estimates.groupBy("series_id").agg(rmse_ratio).collect())
    assert ratio_by_series["OUTPUT"] < 0.55
    assert ratio_by_series["ALOOF"] < 1.05


def test_quarter_is_estimated_once_per_day_and_only_before_first_release(estimates):
    assert (
        estimates.groupBy("series_id", "quarter", "known_on")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
    released_df = estimates.filter("first_headline is not null")
    assert released_df.filter(
        "datediff(known_on, quarter) not between 35 and 119 or figures > 6"
    ).isEmpty()
    unreleased_df = estimates.filter("first_headline is null")
    assert {row.quarter for row in unreleased_df.collect()} == {date(2024, 10, 1)}


def test_nowcast_has_no_lookahead_bias(economy, estimates):
    versions, tracked_series, series_lists = economy
    cutoff = date_literal(date(2018, 5, 20))
    valid_to_at_cutoff = F.when(F.col("valid_to") >= cutoff, open_end()).otherwise(
        F.col("valid_to")
    )
    versions_at_cutoff = versions.filter(F.col("valid_from") <= cutoff).withColumn(
        "valid_to", valid_to_at_cutoff
    )
    assert_same_rows(
        nowcast(versions_at_cutoff, tracked_series, series_lists).drop(
            "first_headline"
        ),
        estimates.filter(F.col("known_on") <= cutoff).drop("first_headline"),
    )
