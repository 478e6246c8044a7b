"""Entry points for the built-in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from palimpsest.models.graph import Models, Source, get_inputs
from palimpsest.reports import archive, histories, rebasing, revisions


def bronze_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count the archive's snapshots, rows and vintages per table and series."""
    return archive.bronze_inventory(get_inputs(spark, source))


def approx_lake_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct series, observation and version counts across overlapping snapshots."""
    return archive.approximate_counts(get_inputs(spark, source)["raw_observations"])


def snapshot_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the changes between consecutive full pulls."""
    return archive.snapshot_deltas(Models.of(spark, source).typed)


def metadata_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return changes to each series' title, units, frequency or seasonal adjustment."""
    return archive.metadata_changes(get_inputs(spark, source)["raw_series"])


def silver_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Count versions, observations and release dates per series and overall."""
    return histories.silver_inventory(Models.of(spark, source).versions)


def observation_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per observation with its versions in chronological order."""
    return histories.observation_histories(Models.of(spark, source).versions)


def successive_estimates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first, second, third and current estimates of each observation."""
    return histories.successive_estimates(Models.of(spark, source).versions)


def withdrawn_spells(spark: SparkSession, source: Source) -> DataFrame:
    """Return the intervals during which an observation had no published value."""
    return histories.withdrawn_spells(Models.of(spark, source).versions)


def repair_version_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the version history with interval overlaps, gaps and consecutive duplicates removed."""
    return histories.repair_history(Models.of(spark, source).versions)


def release_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Count the new periods, revisions and withdrawals in each release."""
    return histories.release_contents(Models.of(spark, source).versions)


def publication_lags(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the lag between observation date and first published value."""
    return histories.publication_lags(Models.of(spark, source).versions)


def rebasing_events(spark: SparkSession, source: Source) -> DataFrame:
    """Find releases that rescaled nearly all of a series' history by a common factor."""
    return rebasing.rebasing_events(Models.of(spark, source).versions)


def rebased_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Rescale historical versions to the current base so that levels are comparable across vintages."""
    return rebasing.rebased_versions(Models.of(spark, source).stage_versions())


def revision_vs_rebasing(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each level change with the corresponding growth revision."""
    return rebasing.revision_vs_rebasing(Models.of(spark, source).compared)


def revision_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize, by measure, which series are always, never and most often revised."""
    return revisions.revision_overview(Models.of(spark, source).summary)


def largest_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five largest revisions among each series' mature observations."""
    return revisions.largest_revisions(Models.of(spark, source).mature)


def sign_flips(spark: SparkSession, source: Source) -> DataFrame:
    """Report how often revisions reversed the sign of the first release."""
    return revisions.sign_flips(Models.of(spark, source).revisions)


def revision_by_horizon(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize cumulative revisions after a month, a quarter, a year and three years."""
    versions, tracked = Models.of(spark, source).prepare("versions", "tracked")
    return revisions.revision_by_horizon(versions, tracked)


def approx_revision_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of growth revisions across the lake, by frequency and year."""
    return revisions.revision_quantiles(Models.of(spark, source).compared)


def robust_revision_bias(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an outlier-robust estimate of each series' first-release bias."""
    return revisions.robust_revision_bias(Models.of(spark, source).mature)


def news_or_noise(spark: SparkSession, source: Source) -> DataFrame:
    """Test whether each series' revisions are predictable from its first releases (noise) or not (news)."""
    return revisions.news_or_noise(Models.of(spark, source).mature)
