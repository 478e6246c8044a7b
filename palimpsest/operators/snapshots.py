"""Snapshot selection for raw tables, where each snapshot contains the full history of a series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.calendar import OPEN_END
from palimpsest.operators.joins import Dimension
from palimpsest.sources.schemas import Dataset


def is_full_pull() -> Column:
    """Return whether a raw row comes from a full pull rather than a historical as-of pull."""
    return F.col("_as_of").isNull() | (F.col("_as_of") == OPEN_END.isoformat())


def get_stored_vintages(raw_df: DataFrame) -> DataFrame:
    """Return the latest stored vintage for each series: ``series_id, stored_vintage``."""
    return raw_df.groupBy("series_id").agg(
        F.max("vintage_through").alias("stored_vintage")
    )


def get_latest_snapshot_markers(raw_df: DataFrame) -> DataFrame:
    """Return the marker of each series' latest snapshot: ``series_id, newest_vintage, newest_ingested_at``.

    Vintage takes precedence over ingestion time because old vintages are often backfilled late. Spark sorts
    its input to compute the max of a struct, so the rows are pre-aggregated to one per vintage.
    """
    marker = F.struct(
        F.col("vintage_through").alias("newest_vintage"),
        F.col("_ingested_at").alias("newest_ingested_at"),
    )
    per_vintage = raw_df.groupBy("series_id", "vintage_through").agg(
        F.max("_ingested_at").alias("_ingested_at")
    )
    return (
        per_vintage.groupBy("series_id")
        .agg(F.max(marker).alias("stamp"))
        .select("series_id", "stamp.*")
    )


def flag_latest_snapshot(
    raw_df: DataFrame, dataset: Dataset, markers: Dimension | None = None
) -> DataFrame:
    """Add ``in_newest``, true for every row that matches its series' latest snapshot marker, including ties.

    Ranking within a series would shuffle the whole table and put each series in one task, so the markers
    come from an aggregate over three columns instead. Series missing from ``markers`` are dropped.
    """
    markers = markers or Dimension(get_latest_snapshot_markers(raw_df), "series_id")
    with_markers = markers.join(raw_df, spread_by=["_ingested_at", dataset.fields[0]])
    is_latest = (F.col("vintage_through") == F.col("newest_vintage")) & (
        F.col("_ingested_at") == F.col("newest_ingested_at")
    )
    return with_markers.select(*raw_df.columns, is_latest.alias("in_newest"))
