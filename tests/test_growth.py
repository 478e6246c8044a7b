"""Scalability tests that bound shuffle volume and rows per task for large archives."""

from collections import Counter
from unittest.mock import Mock

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME
from pyspark.sql import functions as F

from palimpsest.cli import discover_queries
from palimpsest.definitions import load_definition
from palimpsest.models.graph import Models
from palimpsest.operators.joins import Dimension
from palimpsest.operators.partitions import ROWS_PER_TASK_CONF
from palimpsest.pointintime.queries import AS_OF_DAYS
from palimpsest.quality.checks import table_structure
from palimpsest.quality.suite import run_suite
from tests.builders import (
    OPEN_END,
    day,
    make_full_pull,
    item,
    measure,
    merge_tables,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from tests.metering import metered

SERIES, PERIODS, ESTIMATES, PULLS = 6, 24, 10, 4
VERSION_COUNT = SERIES * PERIODS * ESTIMATES
ARCHIVED_ROW_COUNT = PULLS * VERSION_COUNT


def month(offset, day_of_month):
    return f"{2018 + offset // 12}-{offset % 12 + 1:02}-{day_of_month:02}"


def make_monthly_series(last_release, first_estimate):
    """Build the version history of a monthly series as of the given release."""
    return [
        item(
            month(period, 1),
            month(release, 15),
            (
                OPEN_END
                if release in (last_release, period + ESTIMATES)
                else month(release + 1, 14)
            ),
            first_estimate if release == 1 else f"{period + 1}.{release:02}",
        )
        for period in range(PERIODS)
        for release in range(period + 1, min(period + ESTIMATES, last_release) + 1)
    ]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write synthetic series with one pull per recent release. The latest pull rewrites the earliest estimate."""
    series_ids = [f"S{i}" for i in range(SERIES)]
    pulls = [
        make_monthly_series(PERIODS + ESTIMATES - 1 - age, "1" if age else "2")
        for age in range(PULLS)
    ]
    lookup_keys = [
        {
            "series_id": series_id,
            "observation_date": day(month(period, 1)),
            "known_on": day(month(period + 1, 20)),
        }
        for series_id in series_ids
        for period in range(PERIODS)
    ]
    lookups = [
        {"lookup_id": i, "backtest_id": 1, **lookup_key}
        for i, lookup_key in enumerate(lookup_keys)
    ]
    tables = merge_tables(
        *(
            make_full_pull(series_id, items)
            for series_id in series_ids
            for items in pulls
        ),
        *map(measure, series_ids),
    )
    return write_tables(
        tmp_path_factory.mktemp("archive"), asof_lookups=lookups, **tables
    )


@pytest.fixture
def small_tasks(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, str(VERSION_COUNT // 10))
    return session


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        partition
        for (partition, _) in df.select(F.spark_partition_id(), F.struct("*")).collect()
    )
    return max(row_counts.values()) / row_counts.total()


def rows_shuffled(spark, query_name, input_dir):
    """Run a query, verify it against its SQL definition and return the number of rows shuffled."""
    with metered(spark) as metrics:
        result = discover_queries()[query_name](spark, input_dir).toArrow()
    assert result.num_rows > 0
    assert_same_rows(result, run_sql(load_definition(query_name), input_dir))
    return metrics.rows_shuffled


def test_invalidated_answers_shuffles_older_snapshots_once(spark, archive):
    assert rows_shuffled(spark, "invalidated_answers", archive) < 2 * ARCHIVED_ROW_COUNT


def test_data_tests_read_gold_tables_without_recomputing(spark, lake, archive, capsys):
    results = run_suite(lake, Models.of(spark, archive))
    for result in (*results.structure.values(), results.checks["check_gold_tables"]):
        result.rows.explain()
        assert result.passed and "Window" not in capsys.readouterr().out


def test_backfill_shuffles_rebuilt_rows_only_on_write(spark, archive):
    assert (
        rows_shuffled(spark, "as_of_backfill", archive)
        < 2 * len(AS_OF_DAYS) * VERSION_COUNT
    )


def test_quarterly_rollup_has_bounded_partition_size(small_tasks, archive):
    history = discover_queries()["quarterly_rollup_history"](small_tasks, archive)
    assert max_partition_share(history) < 0.25
    assert_same_rows(
        history, run_sql(load_definition("quarterly_rollup_history"), archive)
    )


def test_compaction_shuffles_archive_once(spark, archive):
    assert rows_shuffled(spark, "bronze_compaction", archive) < 1.1 * ARCHIVED_ROW_COUNT


def test_key_filter_avoids_per_key_jvm_calls(spark, monkeypatch):
    dimension = Dimension(
        spark.range(2000).selectExpr("concat('S', id) as series_id"), "series_id"
    )
    client = spark.sparkContext._gateway._gateway_client
    monkeypatch.setattr(
        client, "send_command", send_spy := Mock(wraps=client.send_command)
    )
    dimension.narrow(dimension.rows)
    gc_calls = [
        call
        for call in send_spy.call_args_list
        if call.args[0].startswith(MEMORY_COMMAND_NAME)
    ]
    assert send_spy.call_count - len(gc_calls) < dimension.count


def test_key_filter_matches_special_characters_exactly(spark):
    keys = [
        "",
        " a",
        "007",
        "it's",
        'a"b',
        "a\\n",
        "a\nb",
        "${env:HOME}",
        "é😀",
        "a--b",
    ]
    df = spark.createDataFrame(
        [(key,) for key in (*keys, "a", "7", "its", "a\n", None)], "series_id string"
    )
    dimension = Dimension(df.filter(F.col("series_id").isin(keys)), "series_id")
    assert sorted(key for (key,) in dimension.narrow(df).collect()) == sorted(keys)


def test_large_key_set_falls_back_to_range_filter(spark):
    dimension = Dimension(spark.range(10, 100_010, 2), "id")
    filtered_df = dimension.narrow(spark.range(200_000))
    assert filtered_df.agg(F.min("id"), F.max("id"), F.count("*")).first() == (
        10,
        100_008,
        99_999,
    )
