"""Distinguish rebasings, which scale every level by the same factor, from real revisions.

A release has at most one version per period and a series has at most one release per day, so the
median groups and window partitions here are bounded by the number of calendar dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.headline import PERCENT_CHANGE, percent_change
from palimpsest.operators.joins import Dimension
from palimpsest.sources.schemas import OBSERVATION_KEY, VERSION_KEY

# A release is a rebasing if it scales most of a long enough history by a factor outside this range.
MIN_HISTORY = 12
MIN_CHANGED_PERCENT = 80
NORMAL_FACTOR_RANGE = (0.95, 1.05)


def rebasing_events(versions_df: DataFrame) -> DataFrame:
    """Return the releases that rebased a series, with the median scaling factor of each."""
    return _summarize_releases(versions_df).filter("rebased").drop("rebased")


def rebased_versions(versions_df: DataFrame) -> DataFrame:
    """Return the versions of rebased series, rescaled to the current base. Scans ``versions_df`` twice."""
    release_window = Window.partitionBy("series_id").orderBy(F.desc("release_date"))
    later_releases_window = release_window.rowsBetween(Window.unboundedPreceding, -1)
    series_window = release_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rebasing_factor = F.when(F.col("rebased"), F.col("factor"))
    factors_df = _summarize_releases(versions_df).select(
        "series_id",
        F.col("release_date").alias("valid_from"),
        F.count(rebasing_factor).over(later_releases_window).alias("later_rebasings"),
        F.coalesce(
            F.product(rebasing_factor).over(later_releases_window), F.lit(1.0)
        ).alias("factor"),
        F.count(rebasing_factor).over(series_window).alias("rebasings"),
    )
    factors_dim = Dimension(
        factors_df.filter(F.col("rebasings") > 0), "series_id", "valid_from"
    )
    return factors_dim.join(versions_df).select(
        *VERSION_KEY,
        "value",
        "later_rebasings",
        "factor",
        (F.col("value") * F.col("factor")).alias("rebased_value"),
    )


def revision_vs_rebasing(comparison_df: DataFrame) -> DataFrame:
    """Compare each growth rate's revision with the percent change in its underlying levels."""
    is_growth = (F.col("measure") == PERCENT_CHANGE) & F.col("revision").isNotNull()
    return comparison_df.filter(is_growth & (F.col("first_value") != 0)).select(
        *OBSERVATION_KEY,
        "first_value",
        "latest_value",
        percent_change(F.col("latest_value"), F.col("first_value")).alias(
            "level_change_percent"
        ),
        percent_change(F.col("latest_prior"), F.col("first_prior")).alias(
            "prior_change_percent"
        ),
        "revision",
    )


def _summarize_releases(versions_df: DataFrame) -> DataFrame:
    """Return each release's ``history`` and ``changed`` counts, median ``factor`` and ``rebased`` flag."""
    value = F.col("value")
    previous_value = F.col("previous_value")
    ratio = F.when(
        (value > 0) & (previous_value > 0), F.try_divide(value, previous_value)
    )
    releases_df = versions_df.groupBy(
        "series_id", F.col("valid_from").alias("release_date")
    ).agg(
        F.count_if(F.col("version_number") == 1).alias("added"),
        F.count(ratio).alias("changed"),
        F.median(ratio).alias("factor"),
    )
    history = F.sum("added").over(
        Window.partitionBy("series_id").orderBy("release_date")
    ) - F.col("added")
    is_rebased = (
        (F.col("history") >= MIN_HISTORY)
        & (100 * F.col("changed") >= MIN_CHANGED_PERCENT * F.col("history"))
        & ~F.col("factor").between(*NORMAL_FACTOR_RANGE)
    )
    summary_df = releases_df.select(
        "series_id", "release_date", history.alias("history"), "changed", "factor"
    )
    return summary_df.withColumn("rebased", is_rebased)
