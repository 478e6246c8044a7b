"""Scalability tests that inspect query plans and partitions for pruning, shuffle count and skew."""

import re

import pytest
from pyspark.sql import functions as F

from palimpsest.models.graph import Models
from palimpsest.operators import joins
from palimpsest.operators.as_of import as_of_join
from palimpsest.operators.joins import BROADCAST_CONF_KEY, SALT_CONF_KEY, Dimension
from palimpsest.pointintime.queries import as_of_view
from tests.builders import day
from tests.metering import metered


@pytest.fixture
def plan(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def extract_shuffle_keys(plan_text):
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan_text)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_silver_deduplicates_map_side_and_never_shuffles_by_series_alone(
    spark, small, plan
):
    plan_text = plan(Models.of(spark, small).versions)
    assert extract_shuffle_keys(plan_text) == [
        "series_id, observation_date, valid_from",
        "series_id, observation_date",
    ]
    assert "partial_max" in plan_text and "Python" not in plan_text


def test_as_of_filter_is_pushed_below_first_shuffle(spark, small, plan):
    plan_details = plan(as_of_view(spark, small)).split("\n\n", 1)[1]
    assert re.search(
        r"valid_from#\d+ <= 2024-06-28", plan_details
    ).start() < plan_details.index("hashpartitioning")


@pytest.mark.parametrize("count", [100, 101, 3000])
def test_sparse_key_pruning_is_exact_across_key_counts(spark, count):
    dimension = Dimension(spark.range(0, 10 * count, 10), "id")
    assert dimension.narrow(spark.range(10 * count)).count() == count


def test_pruning_keeps_keys_beyond_in_list_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "_LISTED_VALUES", 3)
    filtered_df = Dimension(spark.range(0, 50, 10), "id").narrow(spark.range(100))
    assert sorted(row.id for row in filtered_df.collect()) == [0, 10, *range(20, 41)]


def test_hot_key_is_salted_when_dimension_is_too_large_to_broadcast(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(BROADCAST_CONF_KEY, "1000")
    session.conf.set(SALT_CONF_KEY, "200")
    facts = session.range(8000).withColumn(
        "key", F.when(F.col("id") < 7900, 0).otherwise(F.col("id"))
    )
    joined_df = Dimension(facts.select("key").distinct(), "key").join(
        facts, spread_by=["id"]
    )
    assert "SortMergeJoin" in plan(joined_df)
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 8000 / 3


def test_salted_join_replicates_only_hot_key_rows(spark):
    session = spark.newSession()
    session.conf.set(SALT_CONF_KEY, "200")
    facts = session.range(3000).withColumn("key", F.greatest("id", F.lit(999)))
    joined_df = joins.salted_join(
        facts, session.range(3000).toDF("key"), ["key"], spread_by=["id"]
    )
    with metered(session) as metrics:
        assert len(joined_df.collect()) == 3000
    assert metrics.rows_shuffled == 3000 + 3000 + 4


def test_as_of_join_splits_skewed_key_across_tasks(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    lookups = session.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 100 = 0, id, 0) as key", "1 as asked"
    )
    events = lookups.selectExpr("key", "0 as happened").distinct()
    joined_df = as_of_join(lookups, events, ["key"], "asked", "happened")
    assert len(joined_df.collect()) == 40_000
    assert "skew=true" in plan(joined_df)
