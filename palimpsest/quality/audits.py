"""Archive audits: detect storage and ingestion problems that row-level checks cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import FREQUENCIES, periods_since, shift_periods
from palimpsest.ingest.snapshots import digest_lines
from palimpsest.operators.digest import content_digests
from palimpsest.operators.joins import Dimension, union_all
from palimpsest.operators.snapshots import is_full_pull
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.schemas import (
    METADATA,
    OBSERVATION_KEY,
    OBSERVATIONS,
    SNAPSHOT_KEY,
    VINTAGE_DATES,
)
from palimpsest.sources.workspace import checkpoint


def find_altered_snapshots(inputs: Inputs) -> DataFrame:
    """Return observation and calendar snapshots whose recomputed digest differs from the stored digest."""
    lines = [
        digest_lines(inputs[dataset.table], dataset, *SNAPSHOT_KEY)
        for dataset in (OBSERVATIONS, VINTAGE_DATES)
    ]
    digests = content_digests(
        union_all(lines), ["_content_sha256", "series_id", "vintage_through", "dataset"]
    )
    return digests.filter(F.col("digest") != F.col("_content_sha256")).select(
        "dataset",
        "series_id",
        "vintage_through",
        F.col("_content_sha256").alias("stored_digest"),
        F.col("digest").alias("computed_digest"),
        "row_count",
    )


def interrupted_writes(inputs: Inputs) -> DataFrame:
    """Return series whose latest vintage differs across metadata, calendar and observations.

    If observations lag, the next ingest repairs the series. Otherwise it appears up to date, and a
    forced pull is needed to restore the missing metadata or calendar.
    """
    datasets_by_column = {
        "metadata_vintage": METADATA,
        "calendar_vintage": VINTAGE_DATES,
        "observations_vintage": OBSERVATIONS,
    }
    vintages = union_all(
        inputs[dataset.table].select("series_id", F.col("vintage_through").alias(name))
        for name, dataset in datasets_by_column.items()
    )
    latest_vintages = vintages.groupBy("series_id").agg(
        *[F.max(name).alias(name) for name in datasets_by_column]
    )
    metadata, calendar, observations = map(F.col, datasets_by_column)
    in_sync = observations.eqNullSafe(metadata) & observations.eqNullSafe(calendar)
    state = F.when(
        observations == F.greatest(*datasets_by_column), "companion_missing"
    ).otherwise("unfinished")
    return latest_vintages.filter(~in_sync).withColumn("state", state)


def find_shadowed_full_pulls(observations: DataFrame) -> DataFrame:
    """Return series whose latest snapshot is a historical as-of snapshot, leaving no current version."""
    pulls = observations.select(
        "series_id", "vintage_through", "_ingested_at", "_as_of"
    ).distinct()
    sort_key = F.struct(
        "vintage_through",
        F.col("_ingested_at").alias("ingested_at"),
        F.when(~is_full_pull(), F.col("_as_of")).alias("as_of"),
    )
    latest_pulls = pulls.groupBy("series_id").agg(
        F.max(sort_key).alias("newest"),
        F.max(F.when(is_full_pull(), F.col("vintage_through"))).alias("full_vintage"),
    )
    return latest_pulls.select("series_id", "newest.*", "full_vintage").filter(
        F.col("as_of").isNotNull()
    )


def missing_periods(versions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the periods missing between consecutive observation dates of each series.

    Each window partition holds a series' distinct periods, so its size is bounded by the calendar.
    """
    supported_series = catalog.filter(F.col("frequency").isin(*FREQUENCIES)).select(
        "series_id", "frequency"
    )
    periods = Dimension(supported_series, "series_id").join(
        versions.select(*OBSERVATION_KEY).distinct()
    )
    series_window = Window.partitionBy("series_id").orderBy("observation_date")
    intervals = periods.select(
        "series_id",
        "frequency",
        F.first("observation_date").over(series_window).alias("origin"),
        F.col("observation_date").alias("previous_present"),
        F.lead("observation_date").over(series_window).alias("next_present"),
    )
    origin = F.col("origin")
    frequency = F.col("frequency")
    start = F.col("previous_present")
    end = F.col("next_present")
    period_offsets = F.sequence(
        periods_since(origin, start, frequency), periods_since(origin, end, frequency)
    )
    expected_date = shift_periods(origin, frequency, F.col("period"))
    return (
        intervals.withColumn("period", F.explode(period_offsets))
        .filter((start < expected_date) & (expected_date < end))
        .select("series_id", expected_date.alias("missing_date"), frequency, start, end)
    )


def identical_series(versions: DataFrame) -> DataFrame:
    """Return series whose full version history duplicates another series. Scans ``versions`` twice.

    A cheap order-independent checksum selects candidates, and the content digest confirms them.
    """
    # Adding zero normalizes -0.0 to 0.0 so that both serialize to the same string.
    content = F.struct(
        "observation_date",
        "valid_from",
        "valid_to",
        (F.col("value") + 0.0).alias("value"),
    )
    checksums = versions.groupBy("series_id").agg(
        F.bit_xor(F.xxhash64(content)).alias("checksum")
    )
    candidates = Dimension(
        _find_duplicate_groups(checksums, "checksum").select("series_id"), "series_id"
    )
    lines = candidates.join(versions, spread_by=["observation_date"]).withColumn(
        "line", content.cast("string")
    )
    duplicates = _find_duplicate_groups(content_digests(lines, ["series_id"]), "digest")
    return duplicates.select(
        "series_id", "group_id", "group_size", F.col("row_count").alias("versions")
    )


def _find_duplicate_groups(series: DataFrame, column: str) -> DataFrame:
    """Return series that share a ``column`` value with another, adding ``group_id`` and ``group_size``."""
    series = checkpoint(series)
    groups = series.groupBy(column).agg(
        F.min("series_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return Dimension(groups.filter(F.col("group_size") > 1), column).join(
        series, spread_by=["series_id"]
    )
