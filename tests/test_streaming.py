"""Streaming queries produce the same output regardless of micro-batch boundaries and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from palimpsest.definitions import assemble_sql, load_definition
from palimpsest.sources.inputs import Inputs
from palimpsest.streaming import feed, pages, queries
from tests.builders import (
    OPEN_END,
    add_file,
    item,
    make_landed_pull,
    page,
    collect_rows,
    merge_tables,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.metering import metered

MALFORMED_MESSAGES = assemble_sql(
    "-- uses: feed_messages\nSELECT * FROM feed_messages WHERE NOT well_formed"
)

# Stream name -> (input table, last table written by each micro-batch).
STREAMS = {
    "stream_ingest_pages": ("api_pages", "bronze/observations"),
    "stream_silver_refresh": ("raw_observations", "silver/snapshot_stamps"),
    "stream_series_freshness": ("raw_observations", "live/last_pulls"),
    "stream_feed_revisions": ("release_feed", "live/feed_revisions"),
    "stream_release_activity": ("release_feed", "live/release_activity"),
    "stream_rewrite_alerts": ("release_feed", "quarantine/watched_feed"),
}


def test_pull_is_not_ingested_until_all_pages_arrive(spark, lake, tmp_path):
    pull_tables = make_landed_pull(
        1,
        "A",
        [item(f"2024-0{month}-01", "2024-06-01", OPEN_END, "1") for month in (1, 2, 3)],
    )
    late_page = pull_tables["api_pages"].pop(3)
    input_dir = write_tables(tmp_path / "odd [name]", **pull_tables)
    assert queries.stream_ingest_pages(spark, input_dir, lake).isEmpty()
    write_tables(input_dir, api_pages=[late_page])
    queries.stream_ingest_pages(spark, input_dir, lake)
    snapshots = collect_rows(pages.get_ingested_snapshots(lake), "dataset", "row_count")
    assert snapshots == [("observations", 3), ("series", 1), ("vintage_dates", 1)]


def test_snapshot_is_retracted_when_late_pages_invalidate_all_source_pulls(
    spark, lake, tmp_path
):
    items = [item("2024-01-01", "2024-06-01", OPEN_END, "1")]
    input_dir = write_tables(
        tmp_path / "inputs",
        **merge_tables(
            make_landed_pull(1, "A", items), make_landed_pull(2, "A", items)
        ),
    )
    assert queries.stream_ingest_pages(spark, input_dir, lake).count() == 3
    for pull_id, expected_count in ((1, 3), (2, 0)):
        write_tables(
            input_dir,
            api_pages=[
                page(
                    pull_id, 900, "observations", {"count": 2, "observations": items}, 1
                )
            ],
        )
        assert (
            queries.stream_ingest_pages(spark, input_dir, lake).count()
            == expected_count
        )


def test_rows_read_per_batch_do_not_scale_with_history_size(spark, lake, tmp_path):
    def ingest_and_count_rows_read(start_id, count):
        payload = {"date": "2024-01-01", "realtime_start": "2024-02-01", "value": "1"}
        messages = [
            {"message_id": n, "series_id": f"S{n:06}", **payload}
            for n in range(start_id, start_id + count)
        ]
        write_tables(tmp_path, release_feed=messages)
        with metered(spark) as metrics:
            feed.start_feed_revisions(
                lake, Inputs(spark, tmp_path).stream("release_feed")
            ).awaitTermination()
        return metrics.rows_read

    ingest_and_count_rows_read(0, 1000)
    baseline_rows_read = ingest_and_count_rows_read(0, 5)
    ingest_and_count_rows_read(1000, 10_000)
    assert ingest_and_count_rows_read(5, 5) <= 1.2 * baseline_rows_read


def test_running_stream_processes_new_files(spark, lake, messy, tmp_path):
    feed_table = pq.read_table(Path(messy, "release_feed.parquet"))
    add_file(tmp_path / "release_feed.parquet", feed_table[:100])
    stream_df = Inputs(spark, tmp_path).stream("release_feed", files_per_batch=1)
    query = feed.start_release_activity(lake, stream_df, interval="100 milliseconds")
    try:
        query.processAllAvailable()
        assert (
            0
            < sum(row.messages for row in feed.release_activity(lake).read().collect())
            <= 100
        )
        # Write outside the source directory, then hard-link the file in so the stream never reads a partial file.
        pq.write_table(feed_table, tmp_path / "everything.parquet")
        (tmp_path / "release_feed.parquet/part-1.parquet").hardlink_to(
            tmp_path / "everything.parquet"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        feed.release_activity(lake).read(),
        run_sql(load_definition("stream_release_activity"), messy),
    )
