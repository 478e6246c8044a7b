"""Reports on the gold tables covering the size, direction and timing of revisions.

Gold has one row per period, so every per-series group is bounded by the number of calendar dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.headline import PERCENT_CHANGE, TOLERANCE, is_revised, share
from palimpsest.models.gold import compare_releases, has_both_headlines
from palimpsest.operators.huber import huber_location
from palimpsest.operators.joins import Dimension

LARGEST_PER_SERIES = 5
MIN_OBSERVATIONS = 12
HORIZON_DAYS = (30, 90, 365, 1095)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def revision_overview(summary_df: DataFrame) -> DataFrame:
    """Aggregate the summary by measure, including the series with the most and the fewest versions."""
    most_versions_key = F.struct(-F.col("mean_versions"), "series_id")
    fewest_versions_key = F.struct("mean_versions", "series_id")
    return summary_df.groupBy("measure").agg(
        F.count("*").alias("series_count"),
        F.sum("observations").alias("mature_observations"),
        F.count_if(F.col("share_revised") == 1).alias("fully_revised_series"),
        F.count_if(F.col("share_revised") == 0).alias("never_revised_series"),
        F.min_by("series_id", most_versions_key).alias("most_versions_series"),
        F.max("mean_versions").alias("most_mean_versions"),
        F.min_by("series_id", fewest_versions_key).alias("fewest_versions_series"),
        F.min("mean_versions").alias("fewest_mean_versions"),
    )


def largest_revisions(
    mature_df: DataFrame, top_n: int = LARGEST_PER_SERIES
) -> DataFrame:
    """Return the ``top_n`` largest absolute revisions per series, breaking ties by earliest period."""
    rank_window = Window.partitionBy("series_id").orderBy(
        F.abs("revision").desc(), "observation_date"
    )
    ranked_df = mature_df.filter(is_revised(F.col("revision"))).select(
        "series_id",
        F.row_number().over(rank_window).alias("place"),
        "observation_date",
        "first_release_date",
        "first_headline",
        "latest_headline",
        "revision",
    )
    return ranked_df.filter(F.col("place") <= top_n)


def sign_flips(revisions_df: DataFrame) -> DataFrame:
    """Count how often the first and latest headlines have opposite signs in each series."""
    first = F.col("first_headline")
    latest = F.col("latest_headline")
    turned_negative = (first > 0) & (latest < 0)
    turned_positive = (first < 0) & (latest > 0)
    return (
        revisions_df.filter(has_both_headlines())
        .groupBy("series_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_if(turned_negative | turned_positive).alias("flips"),
            F.count_if(turned_negative).alias("up_to_down"),
            F.count_if(turned_positive).alias("down_to_up"),
            share(turned_negative | turned_positive).alias("share_flipped"),
            F.max(
                F.when(turned_negative | turned_positive, F.col("observation_date"))
            ).alias("last_flip_date"),
        )
    )


def revision_by_horizon(
    versions_df: DataFrame,
    tracked_series: Dimension,
    horizons: Sequence[int] = HORIZON_DAYS,
) -> DataFrame:
    """Summarize each series' headline revisions at each horizon, in days since the first release.

    A horizon is included only if the series has a release on or after the horizon date.
    """
    horizon_dates = {
        f"after_{horizon}": F.date_add("first_release_date", horizon)
        for horizon in horizons
    }
    horizon_revisions = [
        F.struct(
            F.lit(horizon).alias("horizon_days"),
            (F.col(f"after_{horizon}_headline") - F.col("first_headline")).alias(
                "move"
            ),
        )
        for horizon in horizons
    ]
    revision = F.col("move")
    return (
        compare_releases(versions_df, tracked_series, horizon_dates)
        .withColumn(
            "last_release", F.max("last_changed").over(Window.partitionBy("series_id"))
        )
        .select(
            "series_id",
            "first_release_date",
            "last_release",
            F.inline(F.array(*horizon_revisions)),
        )
        .filter(
            revision.isNotNull()
            & (
                F.date_add("first_release_date", "horizon_days")
                <= F.col("last_release")
            )
        )
        .groupBy("series_id", "horizon_days")
        .agg(
            F.count("*").alias("observations"),
            share(is_revised(revision)).alias("share_revised"),
            F.avg(revision).alias("mean_move"),
            F.avg(F.abs(revision)).alias("mean_abs_move"),
        )
    )


def revision_quantiles(comparison_df: DataFrame) -> DataFrame:
    """Compute approximate quantiles of absolute growth revisions by frequency and year of first release.

    These groups span all series, so they are aggregated with mergeable sketches (0.1% rank error).
    """
    abs_revision = F.abs("revision")
    approx_quantiles = F.percentile_approx(abs_revision, list(QUANTILES.values()), 1000)
    return (
        comparison_df.filter(
            (F.col("measure") == PERCENT_CHANGE) & abs_revision.isNotNull()
        )
        .groupBy("frequency", F.year("first_release_date").alias("release_year"))
        .agg(
            F.count("*").alias("observations"),
            *[
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ],
            F.max(abs_revision).alias("max_abs_revision"),
        )
    )


def news_or_noise(
    mature_df: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Classify each series' revisions as adding information or removing error (Mankiw and Shapiro, 1986).

    If the first estimate is the true value plus ``noise``, it predicts its own revision and should be
    discounted. If it is an efficient forecast, it doesn't, and the revision is ``news`` that correlates with
    the final estimate. A slope is significant if it is more than two standard errors from zero.
    """
    n = F.col("observations")
    is_noise, is_news = (
        F.col(r2_col) * (n + 2) > 4 for r2_col in ("by_first", "by_latest")
    )
    kind = (
        F.when(is_noise & is_news, "both")
        .when(is_noise, "noise")
        .when(is_news, "news")
        .otherwise("neither")
    )
    regressions_df = mature_df.groupBy("series_id").agg(
        F.count("*").alias("observations"),
        F.least(
            *map(F.stddev_pop, ("revision", "first_headline", "latest_headline"))
        ).alias("spread"),
        F.regr_slope("revision", "first_headline").alias("slope_on_first"),
        F.regr_slope("revision", "latest_headline").alias("slope_on_latest"),
        F.regr_r2("revision", "first_headline").alias("by_first"),
        F.regr_r2("revision", "latest_headline").alias("by_latest"),
    )
    testable_df = regressions_df.filter(
        (n >= min_observations) & (F.col("spread") > TOLERANCE)
    )
    return testable_df.select(
        "series_id", n, "slope_on_first", "slope_on_latest", kind.alias("kind")
    )


def robust_revision_bias(
    mature_df: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Estimate each series' revision bias, robust to outliers. Positive means first releases are too low."""
    estimates_df = huber_location(mature_df, "series_id", "revision").filter(
        F.col("count") >= min_observations
    )
    return estimates_df.withColumnsRenamed(
        {
            "count": "observations",
            "median": "median_revision",
            "location": "robust_bias",
        }
    )
