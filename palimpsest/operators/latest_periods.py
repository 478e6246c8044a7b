"""Point-in-time lookup of a series' latest periods with a published value.

A naive join pairs every lookup with every observation of its series. But an observation is only among
the latest until enough later ones have been published, so its spans are truncated there. The remaining
spans cover each day about ``num_periods`` times, and are equi-joined to the lookups on date buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end
from palimpsest.operators.joins import Dimension
from palimpsest.sources.schemas import OBSERVATION_KEY

_BUCKET_DAYS = 128


def get_latest_periods(
    lookups_df: DataFrame, spans_df: DataFrame, num_periods: int
) -> DataFrame:
    """Return the spans of the latest ``num_periods`` published periods for each distinct ``series_id, known_on``.

    ``spans_df`` comes from :func:`~palimpsest.operators.versions.published` and is read several
    times. Returns ``series_id, known_on, observation_date, value, valid_from``; a lookup gets fewer
    rows if fewer periods were known.
    """
    # Results are constant after a series' last change, so later dates and open spans can be capped there.
    change_date = F.when(
        F.col("known_to") < open_end(), F.date_add("known_to", 1)
    ).otherwise(F.col("known_from"))
    last_change_dim = Dimension(
        spans_df.groupBy("series_id").agg(F.max(change_date).alias("last_change")),
        "series_id",
    )

    bucketed_lookups_df = (
        last_change_dim.join(
            lookups_df.select("series_id", "known_on").dropna().distinct(),
            spread_by=["known_on"],
        )
        .withColumn("day", F.unix_date(F.least("known_on", "last_change")))
        .select("series_id", "known_on", "day", _day_bucket("day").alias("block"))
    )
    cutoffs_df = last_change_dim.join(
        _get_superseded_dates(spans_df, num_periods), spread_by=["observation_date"]
    )
    candidates_df = bucketed_lookups_df.join(
        _get_candidate_spans(spans_df.join(cutoffs_df, OBSERVATION_KEY), num_periods),
        ["series_id", "block"],
    )
    matched_df = candidates_df.filter(
        F.col("day").between(F.col("first_day"), F.col("last_day"))
    )
    return _keep_latest_n(
        matched_df, ["series_id", "block", "known_on"], num_periods
    ).select("series_id", "known_on", "observation_date", "value", "valid_from")


def _get_superseded_dates(spans_df: DataFrame, num_periods: int) -> DataFrame:
    """For each observation, find a date from which ``num_periods`` later ones stay published, or null if none.

    Window partitions hold one row per period of a series, so their size is bounded by the calendar.
    """
    previous_end = F.lag("known_to").over(
        Window.partitionBy(*OBSERVATION_KEY).orderBy("known_from")
    )
    is_run_start = ~F.date_add(previous_end, 1).eqNullSafe(F.col("known_from"))
    last_runs_df = (
        spans_df.withColumn("run_from", F.when(is_run_start, F.col("known_from")))
        .groupBy(*OBSERVATION_KEY)
        .agg(F.max("run_from").alias("run_from"), F.max("known_to").alias("run_to"))
    )
    series_window = Window.partitionBy("series_id")
    latest_first = F.desc("observation_date")
    rolling_window = (
        Window.partitionBy("series_id", "stays")
        .orderBy(latest_first)
        .rowsBetween(1 - num_periods, 0)
    )
    is_window_full = F.col("stays") & (F.count("*").over(rolling_window) == num_periods)
    later_periods_window = series_window.orderBy(latest_first).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        last_runs_df.withColumn(
            "stays", F.col("run_to") == F.max("run_to").over(series_window)
        )
        .withColumn(
            "full_from", F.when(is_window_full, F.max("run_from").over(rolling_window))
        )
        .select(
            *OBSERVATION_KEY,
            F.min("full_from").over(later_periods_window).alias("outranked_on"),
        )
    )


def _get_candidate_spans(spans_df: DataFrame, num_periods: int) -> DataFrame:
    """Return the spans that may be among the latest periods, split into one row per date bucket."""
    truncated_df = spans_df.select(
        *OBSERVATION_KEY,
        "value",
        "valid_from",
        F.unix_date("known_from").alias("first_day"),
        F.unix_date(
            F.least("known_to", "last_change", F.date_sub("outranked_on", 1))
        ).alias("last_day"),
    ).filter(F.col("first_day") <= F.col("last_day"))
    bucket_start = F.col("block") * _BUCKET_DAYS
    bucketed_df = truncated_df.withColumn(
        "block",
        F.explode(F.sequence(_day_bucket("first_day"), _day_bucket("last_day"))),
    ).withColumns(
        {
            "first_day": F.greatest("first_day", bucket_start),
            "last_day": F.least("last_day", bucket_start + (_BUCKET_DAYS - 1)),
        }
    )
    # Among rows covering the same date range, only the latest periods can qualify. This bounds the bucket size
    # even for a series that withdraws its old periods, where few are permanently superseded.
    return _keep_latest_n(
        bucketed_df, ["series_id", "block", "first_day", "last_day"], num_periods
    )


def _keep_latest_n(df: DataFrame, partition_cols: list[str], n: int) -> DataFrame:
    row_num = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc("observation_date"))
    )
    return df.withColumn("_place", row_num).filter(F.col("_place") <= n).drop("_place")


def _day_bucket(day_col: str) -> Column:
    return F.floor(F.col(day_col) / _BUCKET_DAYS).cast("int")
