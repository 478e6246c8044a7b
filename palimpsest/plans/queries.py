"""Query entry points for the batch jobs. If no lake is given, they write to a scratch lake as a dry run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from palimpsest.models.graph import Models, Source, get_inputs
from palimpsest.plans.backfill import backfill
from palimpsest.plans.compaction import compact
from palimpsest.pointintime.queries import AS_OF_DAYS
from palimpsest.sources.lake import Lake


def as_of_backfill(
    spark: SparkSession,
    source: Source,
    lake: Lake | None = None,
    days: Sequence[date] = AS_OF_DAYS,
) -> DataFrame:
    """Backfill the snapshots missing from the archive for every series and as-of date."""
    return backfill(lake or Lake.scratch(spark), get_inputs(spark, source), days)


def bronze_compaction(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Write a deduplicated copy of the archive's raw rows."""
    return compact(lake or Lake.scratch(spark), get_inputs(spark, source))
