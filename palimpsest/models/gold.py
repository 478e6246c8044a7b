"""Gold tables comparing each observation's first and latest releases, with per-series revision statistics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end
from palimpsest.functions.headline import headline, is_flipped, is_revised, share
from palimpsest.functions.intervals import known_on
from palimpsest.operators.joins import Dimension
from palimpsest.operators.partitions import by_key, by_range
from palimpsest.operators.versions import with_prior_rows
from palimpsest.sources.schemas import OBSERVATION_KEY

# More recent observations have yet to receive most of their revisions, so including them would understate revisions.
MATURE_AFTER_YEARS = 3


def tracked_series(catalog_df: DataFrame) -> Dimension:
    """Return the dimension of series tracked for revisions: those with both metadata and a measure."""
    tracked_df = catalog_df.filter("has_measure").select(
        "series_id", "label", "measure", "revision_units", "frequency"
    )
    return Dimension(tracked_df, "series_id")


def compare_releases(
    versions_df: DataFrame,
    tracked_dim: Dimension,
    as_of_dates: Mapping[str, Column] | None = None,
    range_partition: bool = False,
    size: int | None = None,
) -> DataFrame:
    """Return one row per tracked observation with its first, latest and point-in-time values.

    For ``first``, ``latest`` and each name in ``as_of_dates``, the result has the matching version's
    ``<name>_release_date`` and ``<name>_value``, plus ``<name>_prior`` (the prior period's value as of
    the same date) and ``<name>_headline``. An as-of date expression may reference ``first_release_date``.
    ``last_changed`` is the ``valid_from`` date of the observation's last version.

    Only one shuffle is needed because each version is duplicated under the next period's key. With
    ``range_partition``, that shuffle partitions by range, so a sorted write needs no extra shuffle.
    ``size`` is the estimated number of versions, used to limit the rows per task.
    """
    as_of_dates = {"latest": open_end(), **(as_of_dates or {})}
    is_own_period = F.col("own")
    valid_from = F.col("valid_from")
    first_release_date = F.col("first_release_date")
    df = with_prior_rows(tracked_dim.join(versions_df, spread_by=["observation_date"]))
    df = (by_range if range_partition else by_key)(
        df, size and 2 * size, *OBSERVATION_KEY
    )
    release_date = F.when(is_own_period & F.col("value").isNotNull(), valid_from)
    df = df.withColumn(
        "first_release_date",
        F.min(release_date).over(Window.partitionBy(*OBSERVATION_KEY)),
    )

    # Match the first release on valid_from, even if its interval is invalid; use as-of lookups for the rest.
    as_of_aggs = [
        F.max(
            F.when(is_own_period & (valid_from == first_release_date), F.col("value"))
        ).alias("first_value"),
        known_on(first_release_date, among=~is_own_period).alias("first_prior"),
    ]
    for name, as_of_date in as_of_dates.items():
        as_of_aggs += [
            known_on(as_of_date, "valid_from", among=is_own_period).alias(
                f"{name}_release_date"
            ),
            known_on(as_of_date, among=is_own_period).alias(f"{name}_value"),
            known_on(as_of_date, among=~is_own_period).alias(f"{name}_prior"),
        ]
    headline_cols = {
        f"{name}_headline": headline(
            F.col("measure"), F.col(f"{name}_value"), F.col(f"{name}_prior")
        )
        for name in ("first", *as_of_dates)
    }
    return (
        df.groupBy(*OBSERVATION_KEY, "measure", "frequency", "first_release_date")
        .agg(
            F.count_if(is_own_period).alias("versions"),
            F.max(F.when(is_own_period, valid_from)).alias("last_changed"),
            *as_of_aggs,
        )
        .filter(F.col("versions") > 0)
        .withColumns(headline_cols)
        .withColumn("revision", F.col("latest_headline") - F.col("first_headline"))
    )


def release_revisions(comparison_df: DataFrame) -> DataFrame:
    """Select the published columns from the output of :func:`compare_releases`."""
    return comparison_df.select(
        *OBSERVATION_KEY,
        "measure",
        "versions",
        "first_release_date",
        "first_value",
        "first_headline",
        "latest_release_date",
        "latest_value",
        "latest_headline",
        "revision",
    )


def has_both_headlines() -> Column:
    """Return a predicate that is true when the first and latest headlines are both non-null."""
    return F.col("first_headline").isNotNull() & F.col("latest_headline").isNotNull()


def maturity_dates(calendar_df: DataFrame, years: int) -> Dimension:
    """Return each series' inclusive cutoff for mature first releases: ``years`` before its latest release."""
    cutoff = F.add_months(F.max("vintage_date"), -12 * years)
    return Dimension(
        calendar_df.groupBy("series_id").agg(cutoff.alias("mature_through")),
        "series_id",
    )


def mature_revisions(revisions_df: DataFrame, maturity_dim: Dimension) -> DataFrame:
    """Return revisions with both headlines and a first release on or before the maturity cutoff."""
    joined_df = maturity_dim.join(
        revisions_df.filter(has_both_headlines()), spread_by=["observation_date"]
    )
    return joined_df.filter(
        F.col("first_release_date") <= F.col("mature_through")
    ).drop("mature_through")


def young_revisions(revisions_df: DataFrame, maturity_dim: Dimension) -> DataFrame:
    """Return revisions of observations first released after the maturity cutoff."""
    joined_df = maturity_dim.join(revisions_df, spread_by=["observation_date"])
    return joined_df.filter(F.col("first_release_date") > F.col("mature_through")).drop(
        "mature_through"
    )


def revision_summary(mature_df: DataFrame, tracked_dim: Dimension) -> DataFrame:
    """Aggregate the frequency, magnitude and direction of revisions for each series.

    The exact median buffers one value per period of a series, so the calendar bounds its memory use.
    """
    revision = F.col("revision")
    abs_revision = F.abs("revision")
    largest_revision_key = F.struct(abs_revision, -F.unix_date("observation_date"))
    stats_df = mature_df.groupBy("series_id").agg(
        F.count("*").alias("observations"),
        F.min("first_release_date").alias("earliest_first_release"),
        F.max("first_release_date").alias("latest_first_release"),
        share(is_revised(revision)).alias("share_revised"),
        share(is_flipped(F.col("first_headline"), F.col("latest_headline"))).alias(
            "share_sign_flipped"
        ),
        F.avg(abs_revision).alias("mean_abs_revision"),
        F.median(abs_revision).alias("median_abs_revision"),
        F.avg(revision).alias("mean_revision"),
        F.max_by("observation_date", largest_revision_key).alias(
            "largest_revision_date"
        ),
        F.max_by(revision, largest_revision_key).alias("largest_revision"),
        F.avg("versions").alias("mean_versions"),
    )
    return tracked_dim.rows.drop("frequency").join(stats_df, "series_id")
