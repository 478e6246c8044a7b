"""Batch point-in-time lookups. As-of values never use data published after the lookup date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import month_index, open_end
from palimpsest.functions.headline import is_revised
from palimpsest.operators.as_of import skew_safe_left_join, join_known_version
from palimpsest.operators.latest_periods import get_latest_periods
from palimpsest.operators.versions import (
    get_current_values,
    build_known_spans,
    published,
)
from palimpsest.sources.schemas import OBSERVATION_KEY
from palimpsest.sources.workspace import stage

TRAILING_PERIODS = 12

_LOOKUP_KEY = ["series_id", "known_on"]


def as_of_lookups(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each lookup's value as of ``known_on``, with a ``status`` that explains missing values."""
    has_null_key = (
        F.col("series_id").isNull()
        | F.col("observation_date").isNull()
        | F.col("known_on").isNull()
    )
    status = (
        F.when(has_null_key, "invalid")
        .when(F.col("value").isNotNull(), "known")
        .when(F.col("valid_from").isNotNull(), "gap")
        .when(F.col("has_versions"), "not_known")
        .otherwise("no_observation")
    )
    results = join_known_version(lookups, build_known_spans(versions), "known_on")
    return results.select(
        "lookup_id", status.alias("status"), "value", "valid_from", "version_number"
    )


def lookahead_bias(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Measure how each backtest's inputs would differ if it used current instead of point-in-time values."""
    spans = stage(build_known_spans(versions))
    results = skew_safe_left_join(
        join_known_version(lookups, spans, "known_on"),
        get_current_values(spans),
        OBSERVATION_KEY,
    )
    as_of_value = F.col("value")
    current_value = F.col("value_now")
    return results.groupBy("backtest_id").agg(
        F.count("*").alias("lookups"),
        F.count(current_value - as_of_value).alias("comparable"),
        F.count_if(is_revised(current_value - as_of_value)).alias("revised"),
        F.count_if(
            F.col("known_on").isNotNull()
            & as_of_value.isNull()
            & current_value.isNotNull()
        ).alias("leaked"),
        F.count_if(as_of_value.isNotNull() & current_value.isNull()).alias("vanished"),
        F.avg(
            F.try_divide(100 * F.abs(current_value - as_of_value), F.abs(as_of_value))
        ).alias("mean_abs_percent_gap"),
    )


def latest_known(lookups: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest published observation of each lookup's series as of ``known_on``."""
    latest = get_latest_periods(
        lookups, stage(published(build_known_spans(versions))), 1
    )
    results = skew_safe_left_join(
        lookups.select("lookup_id", *_LOOKUP_KEY), latest, _LOOKUP_KEY
    )
    return results.select(
        "lookup_id",
        F.col("observation_date").alias("latest_period"),
        "value",
        "valid_from",
        F.datediff("known_on", "observation_date").alias("age_days"),
    )


def trailing_features(
    lookups: DataFrame, versions: DataFrame, periods: int = TRAILING_PERIODS
) -> DataFrame:
    """Compute statistics over the trailing periods of each lookup's series as of ``known_on``."""
    features = (
        get_latest_periods(
            lookups, stage(published(build_known_spans(versions))), periods
        )
        .groupBy(*_LOOKUP_KEY)
        .agg(
            F.count("*").alias("periods"),
            F.min("observation_date").alias("oldest_period"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            (
                F.max_by("value", "observation_date")
                - F.min_by("value", "observation_date")
            ).alias("net_change"),
        )
    )
    results = skew_safe_left_join(
        lookups.select("lookup_id", *_LOOKUP_KEY), features, _LOOKUP_KEY
    )
    return results.drop(*_LOOKUP_KEY).fillna({"periods": 0})


def month_end_panel(versions: DataFrame) -> DataFrame:
    """Return each series' latest observation at every month end from its first release to its last."""
    spans = stage(build_known_spans(versions))
    month_ends = _generate_month_ends(spans)
    latest = get_latest_periods(month_ends, published(spans), 1).join(
        get_current_values(spans), OBSERVATION_KEY, "left"
    )
    panel = _count_known_periods(month_ends, published(spans)).join(
        latest, _LOOKUP_KEY, "left"
    )
    return panel.select(
        "series_id",
        F.col("known_on").alias("month_end"),
        F.col("observation_date").alias("latest_period"),
        "value",
        "value_now",
        "known_periods",
    )


def _generate_month_ends(versions: DataFrame) -> DataFrame:
    date_ranges = versions.groupBy("series_id").agg(
        F.min("valid_from").alias("first"), F.max("valid_from").alias("last")
    )
    months = date_ranges.withColumn(
        "month",
        F.explode(F.sequence(F.lit(0), month_index("last") - month_index("first"))),
    )
    return months.select(
        "series_id", F.last_day(F.add_months("first", "month")).alias("known_on")
    )


def _count_known_periods(month_ends: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``known_periods``: each series' running total of spans started minus spans ended, by month."""
    start_event = F.struct(
        F.last_day("known_from").alias("known_on"), F.lit(1).alias("step")
    )
    end_event = F.struct(
        F.last_day(F.date_add("known_to", 1)).alias("known_on"), F.lit(-1).alias("step")
    )
    events = F.when(
        F.col("known_to") < open_end(), F.array(start_event, end_event)
    ).otherwise(F.array(start_event))
    deltas = (
        spans.select("series_id", F.inline(events))
        .groupBy(*_LOOKUP_KEY)
        .agg(F.sum("step").alias("step"))
    )
    running_total = F.sum(F.coalesce("step", F.lit(0))).over(
        Window.partitionBy("series_id").orderBy("known_on")
    )
    return month_ends.join(deltas, _LOOKUP_KEY, "left").select(
        *_LOOKUP_KEY, running_total.alias("known_periods")
    )
