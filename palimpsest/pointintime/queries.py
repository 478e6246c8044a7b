"""Predefined point-in-time queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palimpsest.models.graph import Models, Source
from palimpsest.pointintime import headlines, lookups, rollups, views, witnesses

# Default as-of dates, used when the caller provides none.
AS_OF_DAYS = (
    date(2024, 6, 28),
    date(2025, 1, 31),
    date(2025, 6, 30),
    date(2026, 1, 30),
)


def as_of_view(
    spark: SparkSession, source: Source, day: date = AS_OF_DAYS[0]
) -> DataFrame:
    """Return all observations in the lake as known on ``day``."""
    return views.as_of(Models.of(spark, source).versions_started_by(day), day)


def vintage_matrix(
    spark: SparkSession, source: Source, days: Iterable[date] = AS_OF_DAYS
) -> DataFrame:
    """Return one row per observation with one value column per as-of date."""
    return views.vintage_matrix(Models.of(spark, source).versions, days)


def vintage_diff(
    spark: SparkSession,
    source: Source,
    first_day: date = AS_OF_DAYS[-2],
    second_day: date = AS_OF_DAYS[-1],
) -> DataFrame:
    """Return the observations whose values differ between two as-of dates."""
    return views.vintage_diff(Models.of(spark, source).versions, first_day, second_day)


def earlier_full_pull(spark: SparkSession, source: Source) -> DataFrame:
    """Return every series rolled back by one release."""
    return views.earlier_full_pull(Models.of(spark, source).stage_versions())


def as_of_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value of each lookup's observation as of the lookup date."""
    models = Models.of(spark, source)
    return lookups.as_of_lookups(models.inputs["asof_lookups"], models.versions)


def latest_known_lookups(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest published observation of each lookup's series as of the lookup date."""
    models = Models.of(spark, source)
    return lookups.latest_known(models.inputs["asof_lookups"], models.versions)


def trailing_features_as_of(
    spark: SparkSession, source: Source, periods: int = lookups.TRAILING_PERIODS
) -> DataFrame:
    """Compute features over the trailing periods of each lookup's series as of the lookup date."""
    models = Models.of(spark, source)
    return lookups.trailing_features(
        models.inputs["asof_lookups"], models.versions, periods
    )


def lookahead_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the look-ahead bias that current values would introduce into each backtest."""
    models = Models.of(spark, source)
    return lookups.lookahead_bias(models.inputs["asof_lookups"], models.versions)


def month_end_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Build a point-in-time panel of each series' latest observation at every month end."""
    return lookups.month_end_panel(Models.of(spark, source).versions)


def headline_as_of(
    spark: SparkSession, source: Source, day: date = AS_OF_DAYS[0]
) -> DataFrame:
    """Return every headline as of ``day`` alongside its current value."""
    versions, tracked_series = Models.of(spark, source).prepare("versions", "tracked")
    return headlines.headline_as_of(versions, tracked_series, day)


def headline_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history of each headline."""
    versions, tracked_series = Models.of(spark, source).prepare("versions", "tracked")
    return headlines.headline_history(versions, tracked_series)


def invalidated_answers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the lookups whose results differ between an older snapshot and the current history."""
    models = Models.of(spark, source)
    estimated_rows = models.inputs["raw_observations"].count()
    return witnesses.invalidated_answers(
        models.inputs["asof_lookups"], models.older, models.versions, estimated_rows
    )


def quarterly_rollup_history(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up weekly and monthly series into versioned quarterly averages."""
    models = Models.of(spark, source)
    return rollups.quarterly_history(
        models.versions, models.catalog, models.version_count
    )
