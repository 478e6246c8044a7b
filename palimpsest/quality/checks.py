"""Data quality checks for the raw, silver and gold tables of a build."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.calendar import FREQUENCIES
from palimpsest.functions.headline import MEASURES
from palimpsest.models.graph import Models
from palimpsest.models.staging import newest_observations
from palimpsest.operators.joins import union_all
from palimpsest.operators.partitions import by_key
from palimpsest.operators.snapshots import flag_latest_snapshot
from palimpsest.operators.versions import version_window, repeats_previous
from palimpsest.quality import rules
from palimpsest.sources.schemas import METADATA, OBSERVATION_KEY, VERSION_KEY

# Maps each published table to its model, key columns and additional non-nullable columns.
PUBLISHED_TABLES = {
    "observation_versions": (
        "versions",
        VERSION_KEY,
        ["version_number", "valid_to", "is_current"],
    ),
    "release_revisions": ("revisions", OBSERVATION_KEY, ["measure", "versions"]),
    "series_revision_summary": (
        "summary",
        ["series_id"],
        ["observations", "share_revised"],
    ),
}


def required_fields(models: Models) -> DataFrame:
    """Return required input columns that contain nulls, with their null counts."""
    date_cols = ["date", "realtime_start", "realtime_end"]
    totals = [
        F.sum("row_count").alias("total_rows"),
        *(F.sum(f"null_{name}").alias(name) for name in date_cols),
    ]
    measures = models.inputs["series_measures"]
    null_counts = {
        "raw_observations": rules.columns_with_nulls(models.partitions.agg(*totals)),
        "raw_vintage_dates": rules.null_counts(models.calendar_rows, "vintage_date"),
        "series_measures": rules.null_counts(
            measures, "series_id", "measure", "revision_units"
        ),
    }
    return union_all(
        counts.select(F.lit(name).alias("table_name"), "*")
        for name, counts in null_counts.items()
    )


def duplicate_keys(models: Models) -> DataFrame:
    """Return duplicate keys; ``key_rest`` concatenates the key columns other than ``series_id``."""
    snapshot_version_key = ["snapshot_sha256", "observation_date", "valid_from"]
    candidates = rules.maybe_duplicated(
        models.typed, "observation_date", "series_id", "snapshot_sha256", "valid_from"
    )
    uniqueness_rules = {
        "snapshot_version": (candidates, snapshot_version_key),
        "newest_version": (
            newest_observations(models.parsed),
            ["observation_date", "valid_from"],
        ),
        "vintage_date": (models.calendar, ["vintage_date"]),
        "metadata": (
            flag_latest_snapshot(models.inputs[METADATA.table], METADATA).filter(
                "in_newest"
            ),
            [],
        ),
        "measure": (models.inputs["series_measures"].dropna(subset="series_id"), []),
        "list_entry": (models.inputs["series_lists"], ["list_name"]),
    }
    return union_all(
        rules.duplicate_keys(df, "series_id", *other_key_cols).select(
            F.lit(name).alias("rule"),
            "series_id",
            F.concat_ws(
                "|", *[F.col(column).cast("string") for column in other_key_cols]
            ).alias("key_rest"),
            "occurrences",
        )
        for name, (df, other_key_cols) in uniqueness_rules.items()
    )


def reference_data(models: Models) -> DataFrame:
    """Return unsupported frequencies and measures, and series missing from the measure list."""
    measures = models.inputs["series_measures"]
    violations_by_rule = {
        "frequency": (
            rules.unaccepted_values(models.catalog, "frequency", FREQUENCIES),
            F.col("frequency"),
        ),
        "measure": (
            rules.unaccepted_values(measures, "measure", MEASURES),
            F.col("measure"),
        ),
        "no_measure": (
            models.catalog.filter("not has_measure"),
            F.lit(None).cast("string"),
        ),
    }
    return union_all(
        df.select(F.lit(name).alias("rule"), "series_id", invalid_value.alias("found"))
        for name, (df, invalid_value) in violations_by_rule.items()
    ).distinct()


def version_dates(models: Models) -> DataFrame:
    """Return versions that end before they start or were published before their period began."""
    constraints = {
        "ends_before_start": F.col("valid_from") <= F.col("valid_to"),
        "before_period": F.col("valid_from") >= F.col("observation_date"),
    }
    return rules.broken_rules(models.versions, constraints).select(
        "rule", *VERSION_KEY, "valid_to"
    )


def contiguous_versions(models: Models) -> DataFrame:
    """Return versions whose next version does not start on the day after ``valid_to``."""
    days_apart = F.datediff("next_valid_from", "valid_to")
    next_valid_from = F.lead("valid_from").over(version_window())
    return (
        models.versions.select(
            *VERSION_KEY, "valid_to", next_valid_from.alias("next_valid_from")
        )
        .filter(days_apart != 1)
        .withColumn("kind", F.when(days_apart < 1, "overlap").otherwise("hole"))
    )


def one_current_version(models: Models) -> DataFrame:
    """Return observations that do not have exactly one current version."""
    counts = models.versions.groupBy(*OBSERVATION_KEY).agg(
        F.count_if("is_current").alias("current_versions")
    )
    return counts.filter(F.col("current_versions") != 1)


def versions_differ(models: Models) -> DataFrame:
    """Return versions whose value is unchanged from the previous version."""
    return models.versions.filter(repeats_previous()).select(
        *VERSION_KEY, "version_number", "value"
    )


def versions_on_vintages(models: Models) -> DataFrame:
    """Return versions whose ``valid_from`` is not a release date of their series."""
    versions = models.stage_versions()
    return models.unmatched_days.join(versions, "semi").select(*VERSION_KEY)


def vintages_start_versions(models: Models) -> DataFrame:
    """Return release dates on which no version of the series starts, one row per calendar entry."""
    unmatched_releases = models.unmatched_days.rows.filter("listings > 0")
    calendar_entries = unmatched_releases.withColumn(
        "listing", F.explode(F.sequence(F.lit(1), "listings"))
    )
    return calendar_entries.select(
        "series_id", F.col("valid_from").alias("vintage_date")
    )


def gold_coverage(models: Models) -> DataFrame:
    """Left join silver observations to gold, adding ``in_gold`` and the release dates where matched."""
    gold_observations = models.revisions.select(
        *OBSERVATION_KEY,
        "first_release_date",
        "latest_release_date",
        F.lit(True).alias("in_gold"),
    )
    return (
        models.versions.select(*OBSERVATION_KEY)
        .distinct()
        .join(gold_observations, OBSERVATION_KEY, "left")
    )


def find_coverage_violations(coverage: DataFrame) -> DataFrame:
    """Return observations that are missing from gold or whose first and latest releases are out of order."""
    first = F.col("first_release_date")
    latest = F.col("latest_release_date")
    constraints = {
        "not_in_gold": F.col("in_gold"),
        "release_order": first.isNull() | (first <= latest),
    }
    return rules.broken_rules(coverage, constraints).select("rule", *OBSERVATION_KEY)


def stored_partitions(models: Models) -> DataFrame:
    """Return each stored (series, vintage) partition with its latest release date and row count."""
    return models.partitions.select(
        "series_id", "vintage_through", "newest_release", "row_count"
    )


def find_mislabeled_partitions(partitions: DataFrame) -> DataFrame:
    """Return partitions whose ``vintage_through`` differs from their latest release date."""
    return partitions.filter(
        ~F.col("newest_release").eqNullSafe(F.col("vintage_through"))
    )


def table_structure(
    models: Models, tables: Iterable[str] = tuple(PUBLISHED_TABLES)
) -> DataFrame:
    """Count not-null and unique-key ``violations`` in the silver and gold tables, one row per test.

    The models cannot produce either kind, so this guards against errors from merges and other writers.
    """
    results = []
    for name in tables:
        model_name, key_cols, required_cols = PUBLISHED_TABLES[name]
        null_flags = {
            f"{column}_filled": F.isnull(column) for column in key_cols + required_cols
        }
        flagged = (
            getattr(models, model_name)
            .withColumns(null_flags)
            .select(*key_cols, *null_flags)
        )
        # Shuffle first: keys are nearly unique, so map-side aggregation would just hold a whole split in memory.
        partitioned = by_key(flagged, models.version_count, *key_cols)
        null_counts = {test: F.count_if(test) for test in null_flags}
        violation_counts = {**null_counts, "key_unique": F.count("*") - 1}
        per_key = partitioned.groupBy(*key_cols).agg(
            *[count.alias(test) for test, count in violation_counts.items()]
        )
        totals = per_key.agg(
            *[
                F.coalesce(F.sum(test), F.lit(0)).alias(test)
                for test in violation_counts
            ]
        )
        table_totals = totals.withColumn("table_name", F.lit(name))
        results.append(
            table_totals.unpivot(
                "table_name", list(violation_counts), "test", "violations"
            )
        )
    return union_all(results)
