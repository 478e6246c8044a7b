"""Nowcast quarterly series from the higher-frequency series on the same list.

A list's weekly and monthly headlines are standardized and averaged into one ``activity`` index per
quarter, updated on every release and revision. A bridge regression maps the index to each quarterly
series' headline. Using the index avoids pairwise joins between series, so the cost stays linear.

Estimates are point-in-time correct: all inputs, including the standardization and regression, were known on that date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end
from palimpsest.functions.headline import TOLERANCE
from palimpsest.operators.as_of import as_of_join
from palimpsest.operators.joins import Dimension
from palimpsest.operators.versions import version_window, keep_max_per_key
from palimpsest.pointintime.headlines import headline_history
from palimpsest.sources.schemas import OBSERVATION_KEY, VERSION_KEY
from palimpsest.sources.workspace import checkpoint, stage

MIN_HISTORY = 8

_MAX_SCORE = 3.0
_INDEX_KEYS = ["list_name", "quarter"]


def nowcast(
    versions: DataFrame, tracked_series: Dimension, series_lists: DataFrame
) -> DataFrame:
    """Estimate each quarterly series' next quarter on every date its activity index was updated.

    ``figures`` counts the weekly and monthly headlines in that date's ``activity``. ``benchmark`` is the
    series' historical mean, the baseline for ``nowcast``. ``first_headline`` is the actual first release,
    or null if it is still pending. A series on multiple lists gets a separate estimate for each list.
    Estimates are flagged ``benchmark_only`` until eight quarters can be paired with the index.
    """
    memberships = Dimension(series_lists.distinct(), "series_id")
    headlines = stage(
        tracked_series.join(
            headline_history(versions, tracked_series), spread_by=["observation_date"]
        )
    )
    first_releases = headlines.groupBy(*OBSERVATION_KEY, "frequency").agg(
        F.min("valid_from").alias("released_on"),
        F.min_by("headline", "valid_from").alias("debut"),
    )
    is_quarterly = F.col("frequency") == "Q"
    is_high_freq = F.col("frequency").isin("W", "M")
    activity_index = Dimension(
        _build_activity_index(
            headlines.filter(is_high_freq),
            first_releases.filter(is_high_freq),
            memberships,
        ),
        *_INDEX_KEYS,
    )
    releases = checkpoint(
        memberships.join(first_releases.filter(is_quarterly)).withColumn(
            "quarter", _quarter()
        )
    )

    scoring_df = activity_index.join(
        _fit_bridge_regressions(releases, activity_index.rows), spread_by=["series_id"]
    )
    return scoring_df.filter(
        F.col("known_on").between(F.col("awaited_from"), F.col("awaited_to"))
        & (F.col("figures") > 0)
    ).select(
        "series_id",
        *_INDEX_KEYS,
        "known_on",
        "figures",
        "activity",
        (
            F.col("benchmark")
            + F.col("slope") * (F.col("activity") - F.col("usual_activity"))
        ).alias("nowcast"),
        "benchmark",
        "benchmark_only",
        "first_headline",
    )


def indicator_nowcast(indicators: DataFrame, histories: DataFrame) -> DataFrame:
    """Run :func:`nowcast` on indicators that have a ``list_id`` and typed version histories."""
    series_df = indicators.withColumnsRenamed(
        {"indicator_id": "series_id", "list_id": "list_name"}
    )
    tracked_series = Dimension(
        keep_max_per_key(series_df, ["series_id"], ["measure", "frequency"]),
        "series_id",
    )
    history_df = histories.withColumnRenamed("indicator_id", "series_id")
    versions = keep_max_per_key(history_df, VERSION_KEY, ["valid_to", "value"])
    versions = versions.withColumn(
        "version_number", F.row_number().over(version_window())
    )
    estimates = nowcast(
        versions, tracked_series, series_df.select("series_id", "list_name").dropna()
    )
    return estimates.withColumnsRenamed(
        {"series_id": "indicator_id", "list_name": "list_id"}
    )


def _quarter() -> Column:
    return F.trunc("observation_date", "quarter")


def _released_to_date_window(*partition_keys: str) -> WindowSpec:
    """Return an expanding window over a series' periods (one row each), up to the current row's release date."""
    return Window.partitionBy(*partition_keys).orderBy("released_on")


def _build_activity_index(
    headlines: DataFrame, first_releases: DataFrame, memberships: Dimension
) -> DataFrame:
    """Compute the activity index per list and quarter for every ``known_on`` date with an update."""
    history_window = _released_to_date_window("series_id")
    running_stats = first_releases.select(
        *OBSERVATION_KEY,
        F.count("*").over(history_window).alias("history"),
        F.avg("debut").over(history_window).alias("usual"),
        F.stddev_pop("debut").over(history_window).alias("spread"),
    ).filter((F.col("history") >= MIN_HISTORY) & (F.col("spread") > TOLERANCE))
    z_score = (F.col("headline") - F.col("usual")) / F.col("spread")
    clipped_score = F.greatest(F.lit(-_MAX_SCORE), F.least(F.lit(_MAX_SCORE), z_score))

    # Add each headline's score on valid_from and retract it on the day after valid_to.
    events = [
        F.struct(event_date.alias("known_on"), F.lit(sign).alias("sign"))
        for event_date, sign in (
            (F.col("valid_from"), 1),
            (F.date_add("valid_to", 1), -1),
        )
    ]
    daily_deltas = (
        memberships.join(
            headlines.join(running_stats, OBSERVATION_KEY),
            spread_by=["observation_date"],
        )
        .select(
            "list_name",
            _quarter().alias("quarter"),
            clipped_score.alias("score"),
            F.inline(F.array(*events)),
        )
        .filter(F.col("known_on") <= open_end())
        .groupBy(*_INDEX_KEYS, "known_on")
        .agg(
            F.sum("sign").alias("figures"),
            F.sum(F.col("sign") * F.col("score")).alias("scores"),
        )
    )
    cumulative_window = Window.partitionBy(*_INDEX_KEYS).orderBy("known_on")
    headline_count = F.sum("figures").over(cumulative_window)
    activity = F.try_divide(F.sum("scores").over(cumulative_window), headline_count)
    return daily_deltas.select(
        *_INDEX_KEYS,
        "known_on",
        headline_count.alias("figures"),
        activity.alias("activity"),
    )


def _fit_bridge_regressions(
    releases: DataFrame, activity_index: DataFrame
) -> DataFrame:
    """Fit a regression for each interval in which a quarter was pending, using the data known at its start."""
    partition_keys = ["series_id", "list_name"]
    history_window = _released_to_date_window(*partition_keys)
    y, x = F.col("debut"), F.col("activity")
    regressions = as_of_join(
        releases, activity_index, _INDEX_KEYS, "released_on", "known_on"
    ).select(
        *partition_keys,
        "observation_date",
        "quarter",
        "released_on",
        "debut",
        F.max("observation_date").over(history_window).alias("newest_period"),
        F.regr_count(y, x).over(history_window).alias("pairs"),
        F.coalesce(
            F.regr_avgy(y, x).over(history_window), F.avg(y).over(history_window)
        ).alias("benchmark"),
        F.coalesce(F.regr_avgx(y, x).over(history_window), F.lit(0.0)).alias(
            "usual_activity"
        ),
        F.regr_slope(y, x).over(history_window).alias("slope"),
        F.regr_r2(y, x).over(history_window).alias("explained"),
    )

    # Shrink the slope by a factor of 1 - 1/F (F-statistic), so an index that does no better than chance is ignored.
    inverse_f_stat = F.try_divide(
        1 - F.col("explained"), F.col("explained") * (F.col("pairs") - 2)
    )
    shrunk_slope = F.coalesce(
        F.col("slope") * F.greatest(F.lit(0.0), 1 - inverse_f_stat), F.lit(0.0)
    )
    next_quarter = F.add_months("quarter", 3)
    insufficient_history = F.col("pairs") < MIN_HISTORY
    return regressions.filter(
        F.col("observation_date") == F.col("newest_period")
    ).select(
        *partition_keys,
        next_quarter.alias("quarter"),
        F.col("released_on").alias("awaited_from"),
        F.coalesce(
            F.date_sub(F.lead("released_on").over(history_window), 1), open_end()
        ).alias("awaited_to"),
        insufficient_history.alias("benchmark_only"),
        "benchmark",
        "usual_activity",
        F.when(insufficient_history, 0.0).otherwise(shrunk_slope).alias("slope"),
        F.when(
            F.lead("quarter").over(history_window) == next_quarter,
            F.lead("debut").over(history_window),
        ).alias("first_headline"),
    )
