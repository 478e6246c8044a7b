"""Queries that derive the staging, silver and gold tables from the raw snapshots.

Each function also writes its table's outputs to the given lake, or to a scratch lake by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from palimpsest.models.gold import MATURE_AFTER_YEARS
from palimpsest.models.graph import Models, Source, get_inputs
from palimpsest.sources.lake import Lake


def newest_observations(spark: SparkSession, source: Source) -> DataFrame:
    """Return the typed rows of each series' latest snapshot, before conflict resolution."""
    return Models.of(spark, source).newest.drop(
        "snapshot_as_of", "snapshot_ingested_at"
    )
