"""Group series with correlated revisions, which suggest a shared source or methodology."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from palimpsest.operators.components import component_roots
from palimpsest.operators.correlation import correlation_links
from palimpsest.operators.joins import Dimension
from palimpsest.sources.workspace import stage

MIN_SHARED_PERIODS = 24
MIN_CORRELATION = 0.6


def co_revision_groups(
    release_comparison: DataFrame, series_lists: DataFrame
) -> DataFrame:
    """Return every tracked series with its group and its number of direct ``links``.

    Two series are linked if they share a list and a frequency, and their revisions are correlated.
    Groups are the connected components of the resulting graph and can span multiple lists.
    """
    point = F.when(
        F.col("revision").isNotNull(),
        F.struct(F.unix_date("observation_date").alias("day"), "revision"),
    )
    # Each array has at most one element per period, so its size is bounded by the series' date range.
    revision_vectors = stage(
        release_comparison.groupBy(F.col("series_id").alias("member"), "frequency")
        .agg(F.collect_list(point).alias("points"))
        .select(
            "member",
            "frequency",
            F.col("points.day").alias("days"),
            F.col("points.revision").alias("values"),
        )
    )
    list_entries = (
        series_lists.distinct()
        .withColumnRenamed("series_id", "member")
        .join(revision_vectors.dropna(subset="frequency"), "member")
    )
    memberships = list_entries.select(
        "member", F.to_json(F.array("list_name", "frequency")).alias("group")
    )

    edges = correlation_links(
        revision_vectors, memberships, MIN_SHARED_PERIODS, MIN_CORRELATION
    )
    link_counts = edges.groupBy(F.col("member").alias("series_id")).agg(
        F.sum("links").alias("links")
    )
    roots = component_roots(edges, "member", "connected_to").toDF(
        "series_id", "group_id"
    )
    group_sizes = Dimension(
        roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size")),
        "group_id",
    )
    series_groups = (
        revision_vectors.select(F.col("member").alias("series_id"))
        .join(roots, "series_id", "left")
        .join(link_counts, "series_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "series_id"))
    )
    with_sizes = group_sizes.join(
        series_groups, "left", spread_by=["series_id"]
    ).fillna({"group_size": 1, "links": 0})
    return with_sizes.select("series_id", "group_id", "group_size", "links")
