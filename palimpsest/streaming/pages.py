"""Streaming ingestion of landed API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from palimpsest.ingest.pages import counting_pages, parse_pages
from palimpsest.ingest.snapshots import IDENTITY, newest_stored, stored_snapshots
from palimpsest.ingest.verdicts import pull_verdicts
from palimpsest.operators.joins import Dimension, union_all
from palimpsest.plans.ingest import store_accepted
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import DATASETS, SNAPSHOT_KEY, create_empty_df
from palimpsest.sources.workspace import checkpoint, stage
from palimpsest.streaming.runner import start

_CANDIDATE_SNAPSHOTS_SCHEMA = "pull_id bigint, dataset string, series_id string, vintage_through date, digest string"


def start_ingest(
    lake: Lake, pages: DataFrame, inputs: Inputs, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that stores each pull's snapshots as soon as its pages are complete and valid.

    Parsed pages are buffered in a table instead of the state store because one pull can be very large.
    Each micro-batch validates only the pulls it has pages for. Whether a pull is current depends only on
    the snapshots in the input directory, so the result doesn't depend on which pulls share a batch.

    A late-arriving page can still invalidate a completed pull. The stream therefore tracks each pull's
    candidate snapshots and soft-deletes any snapshot that no accepted pull references anymore.
    """
    parsed_pages_table = lake.table("landing/parsed_pages")
    candidates_table = lake.table("landing/offers", _CANDIDATE_SNAPSHOTS_SCHEMA)
    input_tables = {dataset: inputs.or_empty(dataset.table) for dataset in DATASETS}
    input_snapshots = stage(stored_snapshots(input_tables).sort("series_id"))
    latest_vintages = newest_stored(input_snapshots)

    def process_batch(batch_df: DataFrame, batch_key: str) -> None:
        new_pages = parsed_pages_table.append(parse_pages(batch_df), once=batch_key)
        affected_pulls = Dimension(new_pages.select("pull_id").distinct(), "pull_id")
        parsed = affected_pulls.join(
            parsed_pages_table.read(near=affected_pulls), spread_by=["page_id"]
        )
        pulls = affected_pulls.join(affected_pulls.narrow(inputs["pulls"]))
        verdicts = checkpoint(
            pull_verdicts(pulls, counting_pages(parsed), latest_vintages)
        )

        accepted = (
            verdicts.select(
                "series_id", F.col("newest_vintage").alias("vintage_through")
            )
            .dropna()
            .distinct()
        )
        with_month = accepted.withColumn(
            "vintage_month", F.trunc("vintage_through", "month")
        )
        pruning_keys = Dimension(with_month, "vintage_month", "series_id")
        stored = union_all(
            [
                pruning_keys.narrow(input_snapshots),
                get_ingested_snapshots(lake, pruning_keys),
            ]
        )
        candidates = (
            store_accepted(lake, verdicts, parsed, stored)
            if pruning_keys.count
            else create_empty_df(lake.spark, _CANDIDATE_SNAPSHOTS_SCHEMA)
        )

        previous_candidates = affected_pulls.join(
            candidates_table.read(near=affected_pulls)
        )
        retracted = Dimension(
            previous_candidates.join(candidates, ["pull_id", *IDENTITY], "left_anti"),
            "series_id",
        )
        if retracted.count:
            active = union_all(
                [
                    affected_pulls.join(
                        candidates_table.read(near=retracted), "left_anti"
                    ),
                    candidates,
                ]
            )
            _soft_delete_snapshots(
                lake, checkpoint(retracted.rows.join(active, IDENTITY, "left_anti"))
            )
        if pruning_keys.count or retracted.count:
            candidates_table.upsert(candidates, affected_pulls.rows)

    return start(lake, "ingest", pages, process_batch, interval)


def get_ingested_snapshots(
    lake: Lake, pruning_keys: Dimension | None = None
) -> DataFrame:
    """Return one row per snapshot ingested into the lake, skipping those that can't match ``pruning_keys``."""
    return stored_snapshots(
        {dataset: lake.bronze(dataset).read(pruning_keys) for dataset in DATASETS}
    )


def _soft_delete_snapshots(lake: Lake, snapshots: DataFrame) -> None:
    """Soft-delete snapshots, observations first. Their data files are retained."""
    for dataset in reversed(DATASETS):
        table = lake.bronze(dataset)
        keys = (
            snapshots.filter(F.col("dataset") == dataset.name)
            .select(*IDENTITY[1:])
            .toDF(*SNAPSHOT_KEY)
        )
        table.upsert(create_empty_df(lake.spark, table.schema), keys)
