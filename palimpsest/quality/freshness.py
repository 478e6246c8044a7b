"""Freshness checks that detect stalled ingestion from the time since the lake was last written."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal, days_elapsed, instant_literal
from palimpsest.operators.joins import union_all
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.schemas import DATASETS

WARN_AFTER_DAYS = 10
ERROR_AFTER_DAYS = 35


def freshness_status(age_days: Column) -> Column:
    """Classify an age as ``pass``, ``warn`` or ``error``. A null age (never written) is an error."""
    return (
        F.when(age_days <= WARN_AFTER_DAYS, "pass")
        .when(age_days <= ERROR_AFTER_DAYS, "warn")
        .otherwise("error")
    )


def source_freshness(inputs: Inputs, checked_at: Iterable[datetime]) -> DataFrame:
    """Return the age and freshness status of each raw table at each ``checked_at`` timestamp."""
    last_writes = union_all(
        inputs[dataset.table].agg(
            F.lit(dataset.table).alias("table_name"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
        for dataset in DATASETS
    )
    check_times = F.explode(F.array(*map(instant_literal, checked_at)))
    return (
        last_writes.select(
            "table_name", check_times.alias("checked_at"), "last_ingested_at"
        )
        .withColumn("age_days", days_elapsed("last_ingested_at", "checked_at"))
        .withColumn("status", freshness_status(F.col("age_days")))
    )


def overdue_releases(calendar: DataFrame, as_of_date: date) -> DataFrame:
    """Return series with no release for more than twice their median release interval at ``as_of_date``.

    The threshold is computed per series because no fixed limit suits both weekly and quarterly data.
    """
    as_of = date_literal(as_of_date)
    previous_release = F.lag("vintage_date").over(
        Window.partitionBy("series_id").orderBy("vintage_date")
    )
    return (
        calendar.filter(F.col("vintage_date") <= as_of)
        .distinct()
        .withColumn("pause", F.datediff("vintage_date", previous_release))
        .groupBy("series_id")
        .agg(
            F.max("vintage_date").alias("last_release"),
            F.median("pause").alias("usual_pause_days"),
        )
        .withColumn("silent_days", F.datediff(as_of, "last_release"))
        .filter(F.col("silent_days") > 2 * F.col("usual_pause_days"))
    )
