"""End-to-end tests of the CLI commands, run as a scheduler or new user would run them."""

import pytest

from palimpsest.cli import main
from palimpsest.sources.inputs import Inputs
from palimpsest.streaming.queries import stream_silver_refresh
from tests.builders import (
    OPEN_END,
    make_full_pull,
    item,
    make_landed_pull,
    measure,
    collect_rows,
    merge_tables,
    write_tables,
)
from tests.comparing import assert_same_rows

ITEMS = [item("2023-12-01", "2024-01-10", OPEN_END, "100.0")]


@pytest.fixture
def run(spark, lake):
    return lambda *args: main(["--lake", lake.root, *map(str, args)], spark)


def test_builds_lake_from_scratch_and_passes_data_tests(spark, lake, run, tmp_path):
    assert run("freshness") == 1
    assert run("sample", "--series-count", 6) == 0
    assert run("backfill", "2024-06-28") == 0
    assert run("build") == 0
    assert run("test") == 0
    assert run("freshness") == 0
    assert run("freshness", "--at", "2999-01-01") == 1
    assert lake.summary.read().filter("share_revised > 0").count() == 6

    assert run("as-of", "2020-03-01", "SAMPLE1", "--output", tmp_path / "view") == 0
    statement = """
        select series_id, observation_date, value, valid_from, version_number from observation_versions
        where series_id = 'SAMPLE1' and date '2020-03-01' between valid_from and valid_to
    """
    assert run("sql", statement, "--output", tmp_path / "sql") == 0
    as_of_df = spark.read.parquet(str(tmp_path / "view"))
    assert as_of_df.count() == 61
    assert_same_rows(spark.read.parquet(str(tmp_path / "sql")), as_of_df)
    assert (
        run("query", "as_of_view", "day=2020-03-01", "--output", tmp_path / "query")
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "query")).filter("series_id = 'SAMPLE1'"),
        as_of_df,
    )

    versions_df = lake.versions.read()
    assert run("export", tmp_path / "export") == 0
    assert_same_rows(
        stream_silver_refresh(spark, str(tmp_path / "export")), versions_df
    )
    assert run("merge-snapshots", tmp_path / "export/raw_observations.parquet") == 0
    assert_same_rows(lake.versions.read(), versions_df)

    assert run("compact") == 0
    assert run("train") == 0
    assert (
        lake.report("revision_forecast").exists()
        and lake.report("sign_flip_risk").exists()
    )


def test_invalid_input_dir_fails_without_writing_empty_tables(lake, run, tmp_path):
    with pytest.raises(SystemExit):
        run("--inputs", tmp_path / "misspelt", "build")
    with pytest.raises(FileNotFoundError):
        run("--inputs", tmp_path, "build")
    assert not lake.versions.exists()


def test_command_fails_on_failed_pull_but_not_on_rejected_pull(lake, run, tmp_path):
    pulls = [
        make_landed_pull(1, "A", ITEMS),
        make_landed_pull(2, "OWNED", ITEMS, metadata={"notes": "copyright"}),
    ]
    input_dir = write_tables(
        tmp_path,
        **merge_tables(*pulls, make_landed_pull(3, "UNKNOWN", []), measure("A"))
    )
    assert run("--inputs", input_dir, "ingest", "OWNED") == 0
    assert run("--inputs", input_dir, "morning") == 1
    assert collect_rows(lake.revisions.read(), "series_id") == [("A",)]


def test_command_fails_until_data_test_failure_is_fixed(run, tmp_path):
    input_dir = write_tables(tmp_path, **make_full_pull("A", ITEMS))
    assert run("--inputs", input_dir, "build") == 1
    (tmp_path / "measures.csv").write_text(
        "series_id,label,measure,revision_units\r\nA,Series A,value,points\r\n"
    )
    assert run("load-measures", tmp_path / "measures.csv") == 0
    assert run("--inputs", input_dir, "test") == 1
    assert run("--inputs", input_dir, "refresh", "A") == 0
    assert run("--inputs", input_dir, "test") == 0


def test_feed_alerts_and_merge_run_against_streamed_silver_table(
    spark, lake, run, messy
):
    assert run("--inputs", messy, "stream", "silver") == 0
    assert run("--inputs", messy, "stream", "rewrite-alerts") == 0
    streamed_count = lake.versions.read().count()
    assert run("--inputs", messy, "merge-feed") == 0
    assert (
        streamed_count
        < lake.versions.read().count()
        < streamed_count + Inputs(spark, messy)["release_feed"].count()
    )
    assert not lake.table("live/rewrite_alerts").read().isEmpty()
