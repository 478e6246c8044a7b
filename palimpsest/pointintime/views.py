"""Point-in-time views of the version history. Each view is a single aggregation over the versions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal, open_end
from palimpsest.functions.intervals import contains_date, known_on
from palimpsest.operators.joins import Dimension
from palimpsest.sources.schemas import OBSERVATION_KEY, VERSION_KEY


def as_of(versions: DataFrame, day: date) -> DataFrame:
    """Return the version of each observation known on ``day``, including those with null values.

    On a materialized silver table, the date filter and any series or period filter are pushed down to Parquet.
    """
    as_of_date = date_literal(day)
    fields = [
        known_on(as_of_date, field).alias(field)
        for field in ("value", "valid_from", "version_number")
    ]
    return (
        versions.filter(contains_date(as_of_date))
        .groupBy(*OBSERVATION_KEY)
        .agg(*fields)
    )


def vintage_matrix(versions: DataFrame, days: Iterable[date]) -> DataFrame:
    """Return each observation with a ``value_yyyymmdd`` column per as-of date, plus ``value_now``."""
    dates_by_column = {f"value_{day:%Y%m%d}": date_literal(day) for day in days} | {
        "value_now": open_end()
    }
    matrix = versions.groupBy(*OBSERVATION_KEY).agg(
        *[known_on(day).alias(name) for name, day in dates_by_column.items()]
    )
    # Array functions treat -0.0 and 0.0 as distinct, so add zero to normalize them.
    non_null_values = F.array_compact(
        F.array(*[F.col(name) + 0.0 for name in dates_by_column])
    )
    return matrix.withColumn(
        "distinct_values", F.size(F.array_distinct(non_null_values))
    )


def vintage_diff(versions: DataFrame, first_day: date, second_day: date) -> DataFrame:
    """Return the observations that were added, withdrawn or revised between two as-of dates."""
    first = date_literal(first_day)
    second = date_literal(second_day)
    comparison = versions.groupBy(*OBSERVATION_KEY).agg(
        known_on(first).alias("value_before"),
        known_on(second).alias("value_after"),
        F.count_if(
            (F.col("valid_from") > first) & (F.col("valid_from") <= second)
        ).alias("versions_between"),
    )
    before = F.col("value_before")
    after = F.col("value_after")
    change_type = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "withdrawn")
        .otherwise("revised")
    )
    return comparison.filter(~before.eqNullSafe(after)).select(
        *OBSERVATION_KEY,
        change_type.alias("kind"),
        before,
        after,
        (after - before).alias("difference"),
        "versions_between",
    )


def earlier_full_pull(versions: DataFrame) -> DataFrame:
    """Rebuild each series' full pull as of the day before its latest release. Reads ``versions`` twice."""
    latest_first = Window.partitionBy("series_id").orderBy(F.desc("valid_from"))
    last_two_releases = (
        versions.select("series_id", "valid_from")
        .distinct()
        .withColumn("place", F.row_number().over(latest_first))
        .filter(F.col("place") <= 2)
    )
    cutoffs = last_two_releases.groupBy("series_id").agg(
        F.date_sub(F.max("valid_from"), 1).alias("pulled_on"),
        F.min("valid_from").alias("vintage_through"),
    )
    pulled_on = F.col("pulled_on")
    valid_to = F.col("valid_to")
    as_of_valid_to = F.when(valid_to < pulled_on, valid_to).otherwise(open_end())
    return (
        Dimension(cutoffs, "series_id")
        .join(versions, spread_by=["observation_date"])
        .filter(F.col("valid_from") <= pulled_on)
        .select(
            *VERSION_KEY,
            as_of_valid_to.alias("valid_to"),
            "value",
            pulled_on,
            "vintage_through",
        )
    )
