"""Backfill job: rebuild every series as of past dates and store any missing snapshots."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal, instant_literal
from palimpsest.ingest import snapshots
from palimpsest.models.graph import Models
from palimpsest.models.staging import well_formed
from palimpsest.operators.digest import content_digests
from palimpsest.operators.joins import Dimension, union_all
from palimpsest.operators.partitions import by_key
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import OBSERVATIONS, VINTAGE_DATES, Dataset
from palimpsest.sources.workspace import checkpoint, stage

_ORIGIN = "backfill"
_PULL_KEY = ["series_id", "as_of"]


def rebuild_as_of(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Rebuild well-formed raw rows as a pull on each ``as_of`` date would have returned them.

    Later versions are excluded, and versions current at the time end on the as-of date. Well-formed dates
    sort lexicographically, so the rows keep their raw string format.
    """
    as_of_text = F.col("as_of_text")
    return (
        history.select("*", _explode_as_of_dates(days))
        .filter(F.col("realtime_start") <= as_of_text)
        .withColumn("realtime_end", F.least("realtime_end", as_of_text))
        .drop("as_of_text")
    )


def derive_release_calendar(observations: DataFrame, *key_cols: str) -> DataFrame:
    """Return the distinct start dates of raw observations per key, as ``vintage_date``."""
    return observations.select(
        *key_cols, F.col("realtime_start").alias("vintage_date")
    ).distinct()


def backfill(lake: Lake, inputs: Inputs, days: Sequence[date]) -> DataFrame:
    """Store a snapshot per series and as-of date, and return its status: ``new``, ``unchanged`` or ``failed``.

    A date before a series' first release fails because empty snapshots are never stored. A snapshot dated
    after the last release shares the full pull's vintage and supersedes it, as a real as-of pull would;
    the audit of shadowed full pulls reports these series.
    """
    bronze = lake.extend(inputs)
    # Exclude this lake's earlier backfill output; otherwise every rerun would produce new snapshots.
    lake_rows = lake.bronze(OBSERVATIONS).read()
    input_rows = inputs.or_empty(OBSERVATIONS.table)
    source_rows = input_rows.union(
        lake_rows.filter(~F.col("_source").startswith(f"{_ORIGIN}/")).select(
            *input_rows.columns
        )
    )
    models = Models(bronze.replacing(raw_observations=source_rows))
    latest_rows = well_formed(models.observations.filter("in_newest"))
    history = stage(latest_rows.select("series_id", *OBSERVATIONS.fields))

    calendars = derive_release_calendar(history, "series_id").repartition("series_id")
    calendars = stage(calendars.sortWithinPartitions("series_id", "vintage_date"))

    # Repartition the digest input first, so the shuffle happens before rows are exploded per as-of date.
    partitioned_dfs = _rebuild_snapshots(
        by_key(
            history, len(days) * history.count(), "series_id", F.substring("date", 1, 4)
        ),
        by_key(calendars, len(days) * calendars.count(), "series_id"),
        days,
    )
    candidates = store_snapshots(
        lake,
        bronze,
        _rebuild_snapshots(history, calendars, days),
        _ORIGIN,
        partitioned_dfs,
    )
    candidates = candidates.filter(F.col("dataset") == OBSERVATIONS.name)

    requested = models.stamps.rows.select("series_id", _explode_as_of_dates(days))
    status = (
        F.when(F.col("is_new"), "new")
        .when(~F.col("is_new"), "unchanged")
        .otherwise("failed")
    )
    return requested.join(candidates, _PULL_KEY, "left").select(
        *_PULL_KEY,
        status.alias("status"),
        "vintage_through",
        F.coalesce("row_count", F.lit(0)).alias("row_count"),
        "digest",
    )


def store_snapshots(
    lake: Lake,
    bronze: Inputs,
    raw_dfs: Mapping[Dataset, DataFrame],
    origin: str,
    partitioned_dfs: Mapping[Dataset, DataFrame] | None = None,
) -> DataFrame:
    """Store raw rows as one snapshot per dataset, ``series_id`` and ``as_of``, skipping those already in ``bronze``.

    Calendars and metadata are stored only alongside new observations. Returns every candidate snapshot
    with an ``is_new`` flag. ``partitioned_dfs`` optionally supplies the same rows, pre-partitioned as
    :func:`~palimpsest.operators.digest.content_digests` requires.
    """
    lines = union_all(
        snapshots.digest_lines(
            (partitioned_dfs or raw_dfs)[dataset], dataset, *_PULL_KEY
        )
        for dataset in raw_dfs
    )
    latest_release = F.max(F.col("vintage_date").cast("date")).alias("vintage_through")
    digests = content_digests(
        lines, [*_PULL_KEY, "dataset"], dealt=bool(partitioned_dfs)
    ).join(raw_dfs[VINTAGE_DATES].groupBy(*_PULL_KEY).agg(latest_release), _PULL_KEY)
    existing = snapshots.stored_snapshots(
        {dataset: bronze[dataset.table] for dataset in raw_dfs}
    )
    candidates = snapshots.flag_new(digests, existing, "as_of")

    new = candidates.filter("is_new")
    to_write = checkpoint(
        new.join(
            new.filter(F.col("dataset") == OBSERVATIONS.name), _PULL_KEY, "left_semi"
        )
    )
    row_counts = dict(to_write.groupBy("dataset").sum("row_count").collect())
    run_metadata = {
        "run_id": F.lit(f"{origin}-{uuid.uuid4().hex[:12]}"),
        "requested_at": instant_literal(datetime.now(UTC)),
    }

    def build_new_rows(dataset: Dataset) -> DataFrame:
        snapshot_metadata = to_write.filter(F.col("dataset") == dataset.name).select(
            *_PULL_KEY, "vintage_through", "digest"
        )
        enriched = Dimension(snapshot_metadata, *_PULL_KEY).join(
            raw_dfs[dataset], spread_by=dataset.fields[:1]
        )
        return snapshots.with_lineage(
            enriched.withColumns(run_metadata), dataset, origin
        )

    if row_counts:
        lake.add_snapshots(
            {dataset: build_new_rows(dataset) for dataset in raw_dfs}, row_counts
        )
    return candidates


def _rebuild_snapshots(
    history: DataFrame, calendars: DataFrame, days: Sequence[date]
) -> dict[Dataset, DataFrame]:
    """Rebuild each series' release calendar and observations as of each date."""
    vintage_dates = calendars.select("*", _explode_as_of_dates(days)).filter(
        F.col("vintage_date") <= F.col("as_of_text")
    )
    return {VINTAGE_DATES: vintage_dates, OBSERVATIONS: rebuild_as_of(history, days)}


def _explode_as_of_dates(days: Sequence[date]) -> Column:
    """Generate a row with ``as_of`` and ``as_of_text`` for each distinct date."""
    date_structs = [
        F.struct(
            date_literal(day).alias("as_of"), F.lit(day.isoformat()).alias("as_of_text")
        )
        for day in sorted(set(days))
    ]
    return F.inline(F.array(*date_structs))
