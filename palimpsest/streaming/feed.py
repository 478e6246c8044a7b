"""Streaming queries over the release feed.

A message can be redelivered at any later time, so no watermark could safely expire the deduplication
state. That state is therefore stored in lake tables, at the cost of storage, instead of the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from palimpsest.functions.calendar import to_utc_date
from palimpsest.functions.parsing import is_missing_value, parse_date
from palimpsest.models.feed import (
    is_well_formed,
    last_word,
    quarantine_messages,
    typed_messages,
)
from palimpsest.operators.as_of import join_known_version
from palimpsest.operators.joins import Dimension
from palimpsest.operators.versions import build_known_spans, get_last_releases
from palimpsest.quality.history import VALUE_CHANGED
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import OBSERVATION_KEY, RELEASES_SCHEMA
from palimpsest.sources.tables import LakeTable
from palimpsest.sources.workspace import checkpoint
from palimpsest.streaming.runner import start

NOT_IN_HISTORY = "not in history"

# A message is late if it arrives more than this many days after its release.
GRACE_DAYS = 1


def feed_revisions(lake: Lake) -> LakeTable:
    """Return the table maintained by :func:`start_feed_revisions`."""
    schema = (
        "series_id string, observation_date date, releases bigint, first_release_date date, "
        "first_value double, latest_release_date date, latest_value double, changes bigint"
    )
    return lake.table("live/feed_revisions", schema)


def release_activity(lake: Lake) -> LakeTable:
    """Return the table maintained by :func:`start_release_activity`."""
    schema = "received_day date, messages bigint, series_count bigint, malformed bigint, late bigint, gaps bigint"
    return lake.table("live/release_activity", schema)


def rewrite_alerts(lake: Lake) -> LakeTable:
    """Return the table that :func:`start_rewrite_alerts` appends to."""
    schema = (
        "message_id bigint, series_id string, observation_date date, release_date date, "
        "feed_value double, stored_value double, problem string"
    )
    return lake.table("live/rewrite_alerts", schema)


def start_feed_revisions(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains each observation's first and latest published value.

    A late message or a correction can change any release, so all of an observation's releases are
    stored and its row is recomputed whenever it appears in a micro-batch.
    """
    releases_table = lake.table("live/feed_releases", RELEASES_SCHEMA, OBSERVATION_KEY)

    def process_batch(messages: DataFrame, _: str) -> None:
        affected_keys = Dimension(
            messages.select(*OBSERVATION_KEY).distinct(), *OBSERVATION_KEY
        )
        existing = affected_keys.join(releases_table.read(near=affected_keys))
        merged = releases_table.upsert(
            last_word(messages.unionByName(existing)), affected_keys.rows
        )
        feed_revisions(lake).upsert(_aggregate_releases(merged), affected_keys.rows)

    return start(lake, "feed_revisions", typed_messages(feed), process_batch, interval)


def start_release_activity(
    lake: Lake, feed: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that counts deduplicated messages per day, recomputing only the days in each micro-batch."""
    is_valid = is_well_formed()
    received_day = to_utc_date("received_at")
    classified = feed.select(
        received_day.alias("received_day"),
        "message_id",
        "series_id",
        (~is_valid).alias("malformed"),
        (
            is_valid
            & (F.datediff(received_day, parse_date("realtime_start")) > GRACE_DAYS)
        ).alias("late"),
        (is_valid & is_missing_value("value")).alias("gaps"),
    )
    seen_table = lake.table(
        "live/seen_messages", classified.schema.toNullable().toDDL()
    )

    def process_batch(messages: DataFrame, _: str) -> None:
        affected_days = Dimension(
            messages.select("received_day").distinct(), "received_day"
        )
        seen_table.append(
            messages.distinct().join(
                seen_table.read(near=affected_days), "message_id", "left_anti"
            )
        )
        daily_counts = (
            affected_days.join(
                seen_table.read(near=affected_days), spread_by=["message_id"]
            )
            .groupBy("received_day")
            .agg(
                F.count("*").alias("messages"),
                F.count_distinct("series_id").alias("series_count"),
                *[
                    F.count_if(flag).alias(flag)
                    for flag in ("malformed", "late", "gaps")
                ],
            )
        )
        release_activity(lake).upsert(daily_counts, affected_days.rows)

    return start(lake, "release_activity", classified, process_batch, interval)


def start_rewrite_alerts(
    lake: Lake, feed: DataFrame, versions: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that alerts once per message that conflicts with ``versions`` on a date they cover.

    Every micro-batch looks up its observations in ``versions``, so pass a materialized, sorted table.
    """
    last_releases = Dimension(get_last_releases(versions), "series_id")
    alerts_table = rewrite_alerts(lake)

    def process_batch(messages: DataFrame, _: str) -> None:
        joined = last_releases.join(
            typed_messages(messages), spread_by=["observation_date"]
        )
        historical = Dimension(
            joined.filter(F.col("release_date") <= F.col("last_release")).distinct(),
            "message_id",
        )
        not_alerted = checkpoint(
            historical.rows.join(
                alerts_table.read(near=historical), "message_id", "left_anti"
            )
        )
        alerts_table.append(_find_history_conflicts(not_alerted, versions))
        quarantine_messages(lake, messages, "watched_feed")

    return start(lake, "rewrite_alerts", feed, process_batch, interval)


def _aggregate_releases(releases: DataFrame) -> DataFrame:
    window = Window.partitionBy(*OBSERVATION_KEY).orderBy("release_date")
    value = F.col("value")
    has_changed = (F.row_number().over(window) > 1) & ~F.lag(value).over(
        window
    ).eqNullSafe(value)
    published_date = F.when(value.isNotNull(), F.col("release_date"))
    return (
        releases.withColumn("changed", has_changed)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.count("*").alias("releases"),
            F.min(published_date).alias("first_release_date"),
            F.min_by(value, published_date).alias("first_value"),
            F.max("release_date").alias("latest_release_date"),
            F.max_by(value, "release_date").alias("latest_value"),
            F.count_if("changed").alias("changes"),
        )
    )


def _find_history_conflicts(messages: DataFrame, versions: DataFrame) -> DataFrame:
    affected_keys = Dimension(
        messages.select(*OBSERVATION_KEY).distinct(), *OBSERVATION_KEY
    )
    spans = build_known_spans(affected_keys.join(affected_keys.narrow(versions)))
    joined = join_known_version(
        messages.withColumnRenamed("value", "feed_value"), spans, "release_date"
    )
    joined = joined.withColumnRenamed("value", "stored_value")
    problem = F.when(F.col("valid_from").isNull(), NOT_IN_HISTORY).when(
        ~F.col("feed_value").eqNullSafe(F.col("stored_value")), VALUE_CHANGED
    )
    return joined.withColumn("problem", problem).filter(F.col("problem").isNotNull())
