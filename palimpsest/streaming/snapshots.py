"""Streaming queries over raw observation snapshots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from palimpsest.functions.calendar import days_elapsed, instant_literal
from palimpsest.operators.snapshots import is_full_pull
from palimpsest.plans.merge import merge_snapshots
from palimpsest.quality.freshness import freshness_status
from palimpsest.sources.lake import Lake
from palimpsest.sources.tables import LakeTable
from palimpsest.streaming.runner import start


def start_silver_refresh(
    lake: Lake, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that keeps silver equal to a full rebuild, even when a snapshot spans micro-batches."""
    return start(
        lake,
        "silver_refresh",
        observations,
        lambda df, batch_key: merge_snapshots(lake, df, batch_key),
        interval,
    )


def start_series_freshness(
    lake: Lake, observations: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks each series' latest release and last full pull, with one state row per series.

    A rebuilt snapshot doesn't count as a pull; otherwise a backfill would make a stale series look fresh.
    """
    latest_per_series = observations.groupBy("series_id").agg(
        F.max("vintage_through").alias("data_version"),
        F.max(F.when(is_full_pull(), F.col("_ingested_at"))).alias("last_full_pull_at"),
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        _last_pulls_table(lake).upsert(batch_df, ["series_id"])

    return start(
        lake,
        "series_freshness",
        latest_per_series,
        process_batch,
        interval,
        output_mode="update",
    )


def series_freshness(lake: Lake, checked_at: datetime) -> DataFrame:
    """Return the table maintained by :func:`start_series_freshness`, with each series' status at ``checked_at``.

    The status is computed at read time because a stale series produces no rows to trigger an update.
    """
    age_days = days_elapsed("last_full_pull_at", instant_literal(checked_at))
    return (
        _last_pulls_table(lake).read().withColumn("status", freshness_status(age_days))
    )


def _last_pulls_table(lake: Lake) -> LakeTable:
    return lake.table(
        "live/last_pulls",
        "series_id string, data_version date, last_full_pull_at timestamp",
    )
