"""Test the silver and gold models on histories small enough to verify by hand."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from palimpsest.models import gold
from palimpsest.models.graph import Models
from palimpsest.sources.tables import VerificationError
from tests.builders import (
    OPEN_END,
    frame,
    make_full_pull,
    item,
    measure,
    collect_rows,
    make_snapshot,
    merge_tables,
    make_tracked_series,
    make_versions,
    write_tables,
)


def make_models(spark, input_dir, **tables):
    return Models.of(spark, write_tables(input_dir, **tables))


def test_missing_value_creates_version_and_supersedes_previous_value(spark, tmp_path):
    items = [
        item("2023-12-01", "2024-03-08", OPEN_END, "101.5"),
        item("2023-12-01", "2024-01-10", "2024-02-07", "100.0"),
        item("2023-12-01", "2024-02-08", "2024-03-07", "."),
    ]
    versions = make_models(spark, tmp_path, **make_full_pull("A", items * 2)).versions
    assert collect_rows(
        versions, "version_number", "value", "previous_value", "is_current"
    ) == [
        (1, 100.0, None, False),
        (2, None, 100.0, False),
        (3, 101.5, None, True),
    ]


def test_selects_latest_snapshot_by_vintage_then_ingest_time_and_keeps_ties(
    spark, tmp_path
):
    def make_pull(period, vintage, ingested_at):
        return make_snapshot(
            "A", vintage, [item(period, "2024-01-10", OPEN_END, "1")], ingested_at
        )

    backfilled = make_pull("2020-01-01", "2024-01-10", "2024-09-01")
    superseded = make_pull("2020-02-01", "2024-02-08", "2024-02-09")
    tied = make_pull("2020-03-01", "2024-02-08", "2024-02-10") + make_pull(
        "2020-04-01", "2024-02-08", "2024-02-10"
    )
    versions = make_models(
        spark, tmp_path, raw_observations=backfilled + superseded + tied
    ).versions
    assert collect_rows(versions, "observation_date") == [
        ("2020-03-01",),
        ("2020-04-01",),
    ]


def test_first_headline_uses_prior_period_as_of_release_date(spark):
    history = [
        ("2024-01-01", "2024-02-02", "2024-03-07", 100.0),
        ("2024-01-01", "2024-03-08", OPEN_END, 120.0),
        ("2024-02-01", "2024-03-01", OPEN_END, 150.0),
    ]
    revisions = gold.compare_releases(
        make_versions(spark, history), make_tracked_series(spark, "percent_change")
    )
    assert collect_rows(
        revisions,
        "observation_date",
        "versions",
        "first_headline",
        "latest_headline",
        "revision",
    ) == [
        ("2024-01-01", 2, None, None, None),
        ("2024-02-01", 1, 50.0, 25.0, -25.0),
    ]


def test_first_release_skips_leading_null_and_latest_release_keeps_trailing_null(spark):
    history = [
        ("2024-01-01", "2024-02-01", "2024-02-29", None),
        ("2024-01-01", "2024-03-01", "2024-03-31", 7.0),
        ("2024-01-01", "2024-04-01", OPEN_END, None),
    ]
    revisions = gold.compare_releases(
        make_versions(spark, history), make_tracked_series(spark, "value", None)
    )
    columns = (
        "versions",
        "first_release_date",
        "first_headline",
        "latest_release_date",
        "latest_headline",
    )
    assert collect_rows(revisions, *columns) == [
        (3, "2024-03-01", 7.0, "2024-04-01", None)
    ]


def test_gold_excludes_series_missing_metadata_or_measure(spark, tmp_path):
    items = [item("2024-01-01", "2024-02-01", OPEN_END, "1")]
    without_metadata = {
        "raw_observations": make_full_pull("C", items)["raw_observations"]
    }
    tables = merge_tables(
        make_full_pull("A", items),
        measure("A"),
        make_full_pull("B", items),
        without_metadata,
        measure("C"),
    )
    assert collect_rows(
        make_models(spark, tmp_path, **tables).revisions, "series_id"
    ) == [("A",)]


@pytest.mark.parametrize(
    ("years", "expected"),
    [
        (3, (4, 0.75, 0.25, 2.0, 2.5, -0.5, "2020-02-01", -3.0)),
        (4, (1, 0.0, 0.0, 0.0, 0.0, 0.0, "2020-01-01", 0.0)),
    ],
)
def test_summary_includes_only_mature_revisions(spark, years, expected):
    # Period, first release date, first value, latest value. The last release is on a leap day.
    observations = [
        ("2020-01-01", "2020-02-29", 1.0, 1.0),
        ("2020-02-01", "2020-03-01", 1.0, -2.0),
        ("2020-03-01", "2020-04-01", 1.0, 4.0),
        ("2021-01-01", "2021-02-28", 2.0, 0.0),
        ("2021-02-01", "2021-03-01", 1.0, 99.0),
    ]
    history = [
        (period, release_date, "2024-02-28", first)
        for period, release_date, first, _ in observations
    ]
    history += [
        (period, "2024-02-29", OPEN_END, latest)
        for period, _, _, latest in observations
    ]
    tracked_series = make_tracked_series(spark, "value")
    maturity_df = gold.maturity_dates(
        frame(spark, "series_id string, vintage_date date", [("A", "2024-02-29")]),
        years,
    )
    mature_df = gold.mature_revisions(
        gold.compare_releases(make_versions(spark, history), tracked_series),
        maturity_df,
    )
    columns = [
        "observations",
        "share_revised",
        "share_sign_flipped",
        "mean_abs_revision",
        "median_abs_revision",
    ]
    columns += ["mean_revision", "largest_revision_date", "largest_revision"]
    assert collect_rows(gold.revision_summary(mature_df, tracked_series), *columns) == [
        expected
    ]
