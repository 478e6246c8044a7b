"""Queries that run a stream over all available files in an input directory and return its output table.

Given the lake from a previous call, a stream resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from palimpsest.models.graph import Models, Source, get_inputs
from palimpsest.operators.versions import build_silver_rows
from palimpsest.quality.queries import FRESHNESS_CHECK_TIMES
from palimpsest.sources.lake import Lake
from palimpsest.sources.workspace import stage
from palimpsest.streaming import feed, pages, snapshots


def stream_ingest_pages(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Stream the landed API responses and return the snapshots added to bronze."""
    lake = lake or Lake.scratch(spark)
    inputs = get_inputs(spark, source)
    pages.start_ingest(lake, inputs.stream("api_pages"), inputs).awaitTermination()
    return pages.get_ingested_snapshots(lake)


def stream_silver_refresh(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Refresh the silver table from a stream of raw snapshots and return it."""
    lake = lake or Lake.scratch(spark)
    inputs = get_inputs(spark, source)
    snapshots.start_silver_refresh(
        lake, inputs.stream("raw_observations")
    ).awaitTermination()
    return lake.versions.read()


def stream_series_freshness(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    checked_at: datetime = FRESHNESS_CHECK_TIMES[0],
) -> DataFrame:
    """Return each series' latest release, last full pull and freshness status."""
    lake = lake or Lake.scratch(spark)
    inputs = get_inputs(spark, source)
    snapshots.start_series_freshness(
        lake, inputs.stream("raw_observations")
    ).awaitTermination()
    return snapshots.series_freshness(lake, checked_at)


def stream_feed_revisions(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Return each observation's first and latest value according to the feed."""
    lake = lake or Lake.scratch(spark)
    inputs = get_inputs(spark, source)
    feed.start_feed_revisions(lake, inputs.stream("release_feed")).awaitTermination()
    return feed.feed_revisions(lake).read()


def stream_release_activity(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Return daily counts of the feed's messages, late arrivals, withdrawals and malformed messages."""
    lake = lake or Lake.scratch(spark)
    inputs = get_inputs(spark, source)
    feed.start_release_activity(lake, inputs.stream("release_feed")).awaitTermination()
    return feed.release_activity(lake).read()


def stream_rewrite_alerts(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Return the feed messages that conflict with the stored history."""
    lake = lake or Lake.scratch(spark)
    inputs = get_inputs(spark, source)
    versions = stage(build_silver_rows(Models(lake.extend(inputs)).newest))
    feed.start_rewrite_alerts(
        lake, inputs.stream("release_feed"), versions
    ).awaitTermination()
    return feed.rewrite_alerts(lake).read()
