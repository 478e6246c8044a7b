"""Entry points for running data quality checks and audits, individually or as a suite.

Functions that accept a lake also write a report to it, defaulting to a scratch lake.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from palimpsest.models.graph import Models, Source, get_inputs
from palimpsest.quality import audits, checks, freshness, suite
from palimpsest.sources.lake import Lake
from palimpsest.sources.workspace import checkpoint

FRESHNESS_CHECK_TIMES = (
    datetime(2026, 9, 21, tzinfo=UTC),
    datetime(2026, 10, 1, tzinfo=UTC),
    datetime(2026, 11, 2, tzinfo=UTC),
)


def data_test_suite(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Run the suite and return each check's violation count. The stored report also includes examples."""
    lake = lake or Lake.scratch(spark)
    models = Models.of(spark, source)
    suite.run_suite(lake, models)
    return (
        lake.report(suite.DATA_TESTS_REPORT)
        .read()
        .select("check_name", "violations", "passed")
    )


def check_required_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Find nulls in required input columns."""
    return checks.required_fields(Models.of(spark, source))


def check_duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in snapshots, calendars, metadata and the manually maintained lists."""
    return checks.duplicate_keys(Models.of(spark, source))


def check_reference_data(spark: SparkSession, source: Source) -> DataFrame:
    """Find unsupported frequencies and measures, and series without a measure."""
    return checks.reference_data(Models.of(spark, source))


def check_version_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions that end before they start or predate their period."""
    return checks.version_dates(Models.of(spark, source))


def check_contiguous_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Find overlaps and gaps between an observation's validity intervals."""
    return checks.contiguous_versions(Models.of(spark, source))


def check_one_current_version(spark: SparkSession, source: Source) -> DataFrame:
    """Find observations that do not have exactly one current version."""
    return checks.one_current_version(Models.of(spark, source))


def check_versions_differ(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions whose value is unchanged from the previous version."""
    return checks.versions_differ(Models.of(spark, source))


def check_versions_on_vintages(spark: SparkSession, source: Source) -> DataFrame:
    """Find versions whose start date is not in their series' release calendar."""
    return checks.versions_on_vintages(Models.of(spark, source))


def check_vintages_start_versions(spark: SparkSession, source: Source) -> DataFrame:
    """Find release dates on which no version starts."""
    return checks.vintages_start_versions(Models.of(spark, source))


def check_gold_tables(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Find observations missing or misdated in gold. The report includes silver and gold observation counts."""
    models = Models.of(spark, source)
    models.stage_versions()
    coverage = checkpoint(checks.gold_coverage(models))
    silver, gold = coverage.agg(F.count("*"), F.count("in_gold")).first()
    violations = checks.find_coverage_violations(coverage)
    return _report_violations(
        lake,
        "check_gold_tables",
        violations,
        silver_observations=silver,
        gold_observations=gold,
    )


def check_snapshot_partitions(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Find snapshots in the wrong vintage partition. The report includes the number of partitions checked."""
    partitions = checkpoint(checks.stored_partitions(Models.of(spark, source)))
    mislabeled = checks.find_mislabeled_partitions(partitions)
    return _report_violations(
        lake,
        "check_snapshot_partitions",
        mislabeled,
        partitions_checked=partitions.count(),
    )


def audit_snapshot_digests(spark: SparkSession, source: Source) -> DataFrame:
    """Find snapshots with rows added, removed or modified since they were written."""
    return audits.find_altered_snapshots(get_inputs(spark, source))


def interrupted_writes(spark: SparkSession, source: Source) -> DataFrame:
    """Find series whose metadata, calendar and observations are out of sync."""
    return audits.interrupted_writes(get_inputs(spark, source))


def shadowed_full_pulls(spark: SparkSession, source: Source) -> DataFrame:
    """Find series where a historical as-of snapshot takes precedence over the full pull."""
    return audits.find_shadowed_full_pulls(
        get_inputs(spark, source)["raw_observations"]
    )


def missing_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Find the weeks, months or quarters missing from each series."""
    models = Models.of(spark, source)
    return audits.missing_periods(models.versions, models.catalog)


def identical_series(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate series stored under different IDs."""
    return audits.identical_series(Models.of(spark, source).stage_versions())


def source_freshness(
    spark: SparkSession,
    source: Source,
    checked_at: Iterable[datetime] = FRESHNESS_CHECK_TIMES,
) -> DataFrame:
    """Return the freshness of each raw table at the given timestamps."""
    return freshness.source_freshness(get_inputs(spark, source), checked_at)


def overdue_releases(
    spark: SparkSession, source: Source, as_of: date = FRESHNESS_CHECK_TIMES[0].date()
) -> DataFrame:
    """Find series that are overdue for a release, based on their own release frequency."""
    return freshness.overdue_releases(Models.of(spark, source).calendar, as_of)


def _report_violations(
    lake: Lake | None, check_name: str, violations: DataFrame, **metrics: int
) -> DataFrame:
    result = suite.evaluate(check_name, checkpoint(violations), **metrics)
    suite.record(lake or Lake.scratch(violations.sparkSession), check_name, [result])
    return result.rows
