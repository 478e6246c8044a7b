"""Point-in-time headline figures. Each value is compared only with the prior period as known on the same date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal
from palimpsest.functions.headline import PERCENT_CHANGE, VALUE, annualized, headline
from palimpsest.models.gold import compare_releases
from palimpsest.operators.joins import Dimension
from palimpsest.operators.versions import build_known_spans, with_prior_rows
from palimpsest.sources.schemas import OBSERVATION_KEY


def headline_as_of(
    versions: DataFrame, tracked_series: Dimension, day: date
) -> DataFrame:
    """Return the as-of headline, annualized rate and current headline of every observation known on ``day``."""
    value = F.col("then_value")
    prior = F.col("then_prior")
    annual_rate = F.when(
        F.col("measure") == PERCENT_CHANGE, annualized(value, prior, F.col("frequency"))
    )
    comparison = compare_releases(versions, tracked_series, {"then": date_literal(day)})
    return comparison.filter(F.col("then_release_date").isNotNull()).select(
        *OBSERVATION_KEY,
        "measure",
        value.alias("value"),
        prior.alias("prior_value"),
        F.col("then_headline").alias("headline"),
        annual_rate.alias("annualized"),
        F.col("latest_headline").alias("headline_now"),
    )


def headline_history(versions: DataFrame, tracked_series: Dimension) -> DataFrame:
    """Return every version of each observation's headline with its validity interval.

    The headline changes when the observation or its prior period is revised. The spans of both are
    merged into one timeline, where each span start opens an interval that lasts until either span ends.
    """
    spans = tracked_series.join(
        build_known_spans(versions).dropna(subset="known_to"),
        spread_by=["observation_date"],
    )
    with_masked_frequency = spans.withColumn(
        "frequency", F.when(F.col("measure") != VALUE, F.col("frequency"))
    )

    running_window = (
        Window.partitionBy(*OBSERVATION_KEY)
        .orderBy("known_from", "own")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct("value", "known_to")
    forward_filled = with_prior_rows(with_masked_frequency).withColumns(
        {
            "current": F.last(F.when(F.col("own"), span), ignorenulls=True).over(
                running_window
            ),
            "prior": F.last(F.when(~F.col("own"), span), ignorenulls=True).over(
                running_window
            ),
        }
    )
    intervals = forward_filled.select(
        *OBSERVATION_KEY,
        F.col("known_from").alias("valid_from"),
        F.least("current.known_to", "prior.known_to").alias("valid_to"),
        "current.value",
        F.col("prior.value").alias("prior_value"),
        headline(F.col("measure"), F.col("current.value"), F.col("prior.value")).alias(
            "headline"
        ),
    )
    return intervals.filter(
        F.col("headline").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )
