"""Tests for ingest and backfill: written output, rejected input and idempotent reruns."""

import pytest

from palimpsest.ingest import queries
from palimpsest.plans.backfill import backfill
from palimpsest.quality.audits import find_altered_snapshots
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.schemas import DATASETS, OBSERVATIONS
from tests.builders import (
    OPEN_END,
    day,
    make_full_pull,
    item,
    collect_rows,
    make_snapshot,
    merge_tables,
    write_tables,
)

JANUARY = [item("2023-12-01", "2024-01-10", OPEN_END, "100.0")]
FEBRUARY = [
    item("2023-12-01", "2024-01-10", "2024-02-07", "100.0"),
    item("2023-12-01", "2024-02-08", OPEN_END, "."),
    item("2024-01-01", "2024-02-08", OPEN_END, "102.50"),
]
OUTCOME_COLUMNS = (
    "pull_id",
    "status",
    "vintage_through",
    "row_count",
    "vintages",
    "objects_written",
)


def make_inputs(spark, input_dir, *table_sets):
    return Inputs(spark, write_tables(input_dir, **merge_tables(*table_sets)))


def count_stored_rows(lake):
    return [lake.bronze(dataset).read().count() for dataset in DATASETS]


def test_backfill_is_idempotent_after_interruption(spark, lake, tmp_path, stop_once_at):
    inputs = make_inputs(spark, tmp_path, make_full_pull("A", FEBRUARY))
    as_of_dates = [
        day("2024-01-05"),
        day("2024-01-20"),
        day("2024-01-31"),
        day("2024-03-01"),
        day("2024-04-01"),
    ]
    stop_once_at("bronze/observations")
    with pytest.raises(InterruptedError):
        backfill(lake, inputs, as_of_dates)
    assert count_stored_rows(lake) == [0, 1, 0]

    assert collect_rows(
        backfill(lake, inputs, as_of_dates),
        "as_of",
        "status",
        "vintage_through",
        "row_count",
    ) == [
        ("2024-01-05", "failed", None, 0),
        ("2024-01-20", "new", "2024-01-10", 1),
        ("2024-01-31", "new", "2024-01-10", 1),
        ("2024-03-01", "new", "2024-02-08", 3),
        ("2024-04-01", "new", "2024-02-08", 3),
    ]
    january_snapshots = lake.snapshots(OBSERVATIONS, "A", day("2024-01-10"))
    assert collect_rows(january_snapshots, "realtime_end", "_as_of") == [
        ("2024-01-20",) * 2,
        ("2024-01-31",) * 2,
    ]
    assert (
        collect_rows(backfill(lake, inputs, as_of_dates), "status")
        == [("failed",)] + [("unchanged",)] * 4
    )
    assert count_stored_rows(lake) == [0, 1, 8]
    assert find_altered_snapshots(lake.extend(inputs)).isEmpty()


def test_backfill_rebuilds_input_rows_from_another_backfill(spark, lake, tmp_path):
    exported_rows = [
        {**row, "_source": "backfill/observations"}
        for row in make_snapshot("A", "2024-02-08", FEBRUARY)
    ]
    inputs = make_inputs(spark, tmp_path, {"raw_observations": exported_rows})
    for status in ("new", "unchanged"):
        assert collect_rows(
            backfill(lake, inputs, [day("2024-06-28")]), "series_id", "status"
        ) == [("A", status)]
