"""Reports on observation version histories, built from the silver table.

Versions are aggregated by observation or release date before any per-series window is applied,
so window partition sizes are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end
from palimpsest.functions.intervals import known_on
from palimpsest.operators.joins import union_all
from palimpsest.operators.versions import version_window, repeats_previous
from palimpsest.sources.schemas import OBSERVATION_KEY, VERSION_KEY

_ESTIMATES = ("first", "second", "third")


def silver_inventory(versions: DataFrame) -> DataFrame:
    """Count versions, observations and release dates per series, plus a total row with a null ``series_id``."""
    grouped_counts = versions.groupingSets(
        [OBSERVATION_KEY, ["series_id", "valid_from"]], *VERSION_KEY
    ).agg(F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("gaps"))
    is_period = F.col("observation_date").isNotNull()
    per_series = grouped_counts.groupBy("series_id").agg(
        F.sum(F.when(is_period, F.col("rows"))).alias("versions"),
        F.sum(F.when(is_period, F.col("gaps"))).alias("gap_versions"),
        F.count("observation_date").alias("observations"),
        F.count("valid_from").alias("release_dates"),
        F.max(F.when(is_period, F.col("rows"))).alias("most_versions"),
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("versions", "gap_versions", "observations", "release_dates")
    ]
    return union_all(
        [
            per_series,
            per_series.agg(*sums, F.max("most_versions").alias("most_versions")).fillna(
                0
            ),
        ]
    )


def observation_histories(versions: DataFrame) -> DataFrame:
    """Collect each observation's versions into one row of sorted arrays, with at most one element per day."""
    histories = versions.groupBy(*OBSERVATION_KEY).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "valid_to", "value"))).alias(
            "story"
        )
    )
    return histories.select(
        *OBSERVATION_KEY,
        F.size("story").cast("bigint").alias("versions"),
        F.col("story.valid_from").alias("starts"),
        F.col("story.valid_to").alias("ends"),
        F.col("story.value").alias("published_values"),
        F.array_min("story.value").alias("lowest_value"),
        F.array_max("story.value").alias("highest_value"),
    )


def successive_estimates(versions: DataFrame) -> DataFrame:
    """Return the first three published values and the current value of each observation."""
    value = F.col("value")
    numbered = versions.withColumn(
        "estimate", F.when(value.isNotNull(), F.count(value).over(version_window()))
    )
    estimate_aggs = [
        F.max(F.when(F.col("estimate") == number, F.col(column))).alias(
            f"{name}_{suffix}"
        )
        for number, name in enumerate(_ESTIMATES, start=1)
        for column, suffix in (("valid_from", "date"), ("value", "value"))
    ]
    return (
        numbered.groupBy(*OBSERVATION_KEY)
        .agg(
            F.count(value).alias("estimates"),
            *estimate_aggs,
            known_on(open_end()).alias("value_now"),
        )
        .filter(F.col("estimates") > 0)
    )


def withdrawn_spells(versions: DataFrame) -> DataFrame:
    """Return each run of consecutive null-valued versions, with the values before and after it."""
    window = version_window()
    # Gaps and islands: consecutive nulls share the same running count of non-null values.
    null_versions = versions.withColumns(
        {
            "run": F.count("value").over(window),
            "next_value": F.lead("value").over(window),
        }
    ).filter(F.col("value").isNull())
    null_runs = null_versions.groupBy(*OBSERVATION_KEY, "run").agg(
        F.min("valid_from").alias("gap_from"),
        F.max_by("valid_to", "valid_from").alias("gap_to"),
        F.count("*").alias("gap_versions"),
        F.max("previous_value").alias("value_before"),
        F.max("next_value").alias("value_after"),
    )
    has_value_before = F.col("value_before").isNotNull()
    has_value_after = F.col("value_after").isNotNull()
    kind = (
        F.when(has_value_before & has_value_after, "withdrawn")
        .when(has_value_after, "delayed")
        .when(has_value_before, "retired")
        .otherwise("never_published")
    )
    return null_runs.drop("run").withColumn("kind", kind)


def repair_history(versions: DataFrame) -> DataFrame:
    """Drop consecutive duplicate values and make validity intervals contiguous, with the last open-ended."""
    window = version_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    deduplicated = versions.withColumn(
        "versions", F.count("*").over(unbounded_window)
    ).filter(~repeats_previous())
    repaired_valid_to = F.coalesce(
        F.date_sub(F.lead("valid_from").over(window), 1), open_end()
    )
    next_version_number = F.coalesce(
        F.lead("version_number").over(window), F.col("versions") + 1
    )
    return deduplicated.select(
        *VERSION_KEY,
        repaired_valid_to.alias("valid_to"),
        F.row_number().over(window).cast("bigint").alias("version_number"),
        "value",
        (next_version_number - F.col("version_number") - 1).alias("absorbed"),
        (repaired_valid_to != F.col("valid_to")).alias("end_changed"),
    )


def release_contents(versions: DataFrame) -> DataFrame:
    """Summarize each release of a series: new periods, revisions, withdrawals and the range of periods affected."""
    is_first = F.col("version_number") == 1
    releases = versions.groupBy(
        "series_id", F.col("valid_from").alias("release_date")
    ).agg(
        F.count("*").alias("new_versions"),
        F.count_if(is_first).alias("first_releases"),
        F.count_if(~is_first).alias("revisions"),
        F.count_if(F.col("value").isNull() & F.col("previous_value").isNotNull()).alias(
            "withdrawals"
        ),
        F.min("observation_date").alias("oldest_period"),
        F.max("observation_date").alias("newest_period"),
        F.max(F.abs(F.col("value") - F.col("previous_value"))).alias("largest_step"),
    )
    previous_release = F.lag("release_date").over(
        Window.partitionBy("series_id").orderBy("release_date")
    )
    return releases.withColumn(
        "days_since_previous", F.datediff("release_date", previous_release)
    )


def publication_lags(versions: DataFrame) -> DataFrame:
    """Summarize the days from observation date to first published value, by series and year.

    A series' initial release is excluded because it is a historical backfill and does not reflect real lags.
    """
    observations = versions.groupBy(*OBSERVATION_KEY).agg(
        F.min("valid_from").alias("first_seen"),
        F.min(F.when(F.col("value").isNotNull(), F.col("valid_from"))).alias(
            "first_release"
        ),
    )
    lag_days = F.datediff("first_release", "observation_date")
    return (
        observations.withColumn(
            "backlog_day", F.min("first_seen").over(Window.partitionBy("series_id"))
        )
        .filter(F.col("first_release") > F.col("backlog_day"))
        .groupBy("series_id", F.year("observation_date").alias("period_year"))
        .agg(
            F.count("*").alias("observations"),
            F.min(lag_days).alias("min_lag"),
            F.median(lag_days).alias("median_lag"),
            F.max(lag_days).alias("max_lag"),
        )
    )
