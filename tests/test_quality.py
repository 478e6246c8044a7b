"""Verify that each data quality check passes on valid data and fails on the defect it targets."""

import json
from datetime import date

import pytest
from palimpsest.quality import checks, queries
from tests.builders import (
    OPEN_END,
    frame,
    make_full_pull,
    instant,
    item,
    measure,
    collect_rows,
    make_snapshot,
    merge_tables,
    write_tables,
)

FIRST = item("2023-12-01", "2024-01-10", "2024-02-07", "100.0")
SECOND = item("2023-12-01", "2024-02-08", OPEN_END, "101.5")


def make_lake_tables(first=FIRST, second=SECOND, *extra_tables):
    return merge_tables(
        make_full_pull("A", [first, second]), measure("A"), *extra_tables
    )


def make_extra_snapshot_row(table_name, **overrides):
    return {table_name: [{**make_lake_tables()[table_name][0], **overrides}]}


def test_reports_include_check_metrics(spark, lake, tmp_path):
    wrong_partition = {"raw_observations": make_snapshot("B", "2024-03-01", [SECOND])}
    input_dir = write_tables(
        tmp_path, **make_lake_tables(FIRST, SECOND, wrong_partition)
    )
    queries.check_gold_tables(spark, input_dir, lake)
    queries.check_snapshot_partitions(spark, input_dir, lake)
    coverage_report = lake.report("check_gold_tables").read().first()
    partition_report = lake.report("check_snapshot_partitions").read().first()
    assert coverage_report.figures == {"silver_observations": 2, "gold_observations": 1}
    assert (partition_report.figures, partition_report.violations) == (
        {"partitions_checked": 2},
        1,
    )


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_observations=make_snapshot("A", "2024-01-01", [FIRST])
    )
    check_times = [
        "2023-12-31",
        "2024-01-11",
        "2024-01-11T00:00:00.000001",
        "2024-02-05",
        "2024-02-05T00:00:00.000001",
    ]
    freshness_df = queries.source_freshness(
        spark, input_dir, list(map(instant, check_times))
    )
    statuses = [
        status
        for *_, status in collect_rows(freshness_df, "table_name", "age_days", "status")
    ]
    assert statuses == ["pass", "pass", "warn", "warn", "error"] + ["error"] * 10
