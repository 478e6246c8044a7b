"""Compaction job: write a deduplicated copy of the archive, since every pull repeats a series' full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.partitions import by_key
from palimpsest.operators.snapshots import flag_latest_snapshot
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import OBSERVATIONS
from palimpsest.sources.tables import VerificationError

_CONTENT_COLUMNS = ["series_id", "date", "realtime_start", "realtime_end", "value"]


def distinct_rows(observations: DataFrame) -> DataFrame:
    """Deduplicate raw rows, including malformed ones, recording how often and in which snapshots each occurs.

    Both aggregations share one shuffle. It co-locates rows by series and year, which improves compression.
    """
    flagged = flag_latest_snapshot(observations, OBSERVATIONS).withColumn(
        "year", F.substring("date", 1, 4)
    )
    per_snapshot = (
        by_key(flagged, observations.count(), "series_id", "year")
        .groupBy(*_CONTENT_COLUMNS, "year", "vintage_through", "_content_sha256")
        .agg(F.count("*").alias("copies"), F.bool_or("in_newest").alias("in_newest"))
    )
    deduplicated = per_snapshot.groupBy(*_CONTENT_COLUMNS, "year").agg(
        F.sum("copies").alias("occurrences"),
        F.count("*").alias("snapshots"),
        F.min("vintage_through").alias("first_vintage"),
        F.max("vintage_through").alias("last_vintage"),
        F.bool_or("in_newest").alias("in_newest"),
    )
    return deduplicated.drop("year")


def compact(lake: Lake, inputs: Inputs) -> DataFrame:
    """Write the compacted table and reconcile its row counts against the archive, which is left unchanged."""
    observations = lake.extend(inputs)[OBSERVATIONS.table]
    compacted = lake.table("bronze/compact_observations").replace(
        distinct_rows(observations)
    )
    actual_count = compacted.agg(F.sum("occurrences")).first()[0] or 0
    expected_count = observations.count()
    if actual_count != expected_count:
        raise VerificationError(
            f"the compact copy accounts for {actual_count} of {expected_count} rows"
        )
    return compacted
