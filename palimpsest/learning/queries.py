"""Entry points for model training and analysis. Those that take a lake save their model and metrics to it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palimpsest.learning import (
    backtest,
    clusters,
    co_revision,
    nowcast,
    revision_models,
)
from palimpsest.models import gold
from palimpsest.models.graph import Models, Source
from palimpsest.pointintime.queries import AS_OF_DAYS
from palimpsest.sources.lake import Lake
from palimpsest.sources.workspace import stage


def revision_forecast(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Return predicted and actual revisions for held-out first releases."""
    return revision_models.forecast_revisions(
        lake or Lake.scratch(spark), Models.of(spark, source).settled
    )


def sign_flip_risk(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Return the sign-flip probability and actual outcome for each held-out first release."""
    return revision_models.estimate_flip_risk(
        lake or Lake.scratch(spark), Models.of(spark, source).settled
    )


def provisional_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Use the revision forecast to estimate the final value of each headline that is not yet mature."""
    compared, maturity = Models.of(spark, source).prepare("compared", "maturity")
    compared = stage(compared)
    return revision_models.provisional_estimates(
        gold.mature_revisions(compared, maturity),
        gold.young_revisions(compared, maturity),
    )


def realtime_forecast_backtest(
    spark: SparkSession, source: Source, fitted_on: date = AS_OF_DAYS[0]
) -> DataFrame:
    """Backtest the same forecast on real-time and revised data."""
    versions, tracked = Models.of(spark, source).prepare("versions", "tracked")
    return backtest.forecast_backtest(versions, tracked, fitted_on)


def revision_profile_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Group series into four clusters by revision profile."""
    return clusters.cluster_revision_profiles(Models.of(spark, source).summary)


def co_revision_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group series that are linked, directly or transitively, by correlated revisions."""
    models = Models.of(spark, source)
    return co_revision.co_revision_groups(
        models.compared, models.inputs["series_lists"]
    )


def realtime_nowcast(spark: SparkSession, source: Source) -> DataFrame:
    """Nowcast each quarterly series' next unreleased quarter daily from higher-frequency series in its list."""
    models = Models.of(spark, source)
    return nowcast.nowcast(
        models.versions, models.tracked, models.inputs["series_lists"]
    )


def indicator_nowcast(spark: SparkSession, source: Source) -> DataFrame:
    """Run the nowcast on the indicators, where the series in each list share a business cycle."""
    inputs = Models.of(spark, source).inputs
    return nowcast.indicator_nowcast(inputs["indicators"], inputs["indicator_versions"])
