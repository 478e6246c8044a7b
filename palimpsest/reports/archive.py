"""Reports on the contents of the raw archive and the changes between pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end
from palimpsest.operators.joins import union_all
from palimpsest.operators.snapshots import is_full_pull
from palimpsest.operators.versions import keep_max_per_key
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.schemas import DATASETS, SNAPSHOT_KEY, VERSION_KEY

WATCHED_FIELDS = ("title", "frequency_short", "units", "seasonal_adjustment_short")


def bronze_inventory(inputs: Inputs) -> DataFrame:
    """Count rows, snapshots, vintages and runs per raw table and series."""
    writes = union_all(
        inputs[dataset.table]
        .groupBy(F.lit(dataset.table).alias("table_name"), *SNAPSHOT_KEY, "_run_id")
        .agg(
            F.count("*").alias("row_count"),
            F.bool_or(~is_full_pull()).alias("rebuilt"),
            F.max("_ingested_at").alias("ingested_at"),
        )
        for dataset in DATASETS
    )
    snapshot_id = F.struct("vintage_through", "_content_sha256")
    return writes.groupBy("table_name", "series_id").agg(
        F.sum("row_count").alias("row_count"),
        F.count_distinct(snapshot_id).alias("snapshots"),
        F.count_distinct(F.when(F.col("rebuilt"), snapshot_id)).alias(
            "as_of_snapshots"
        ),
        F.count_distinct("vintage_through").alias("vintages"),
        F.min("vintage_through").alias("oldest_vintage"),
        F.max("vintage_through").alias("newest_vintage"),
        F.count_distinct("_run_id").alias("runs"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def partition_inventory(raw_df: DataFrame) -> DataFrame:
    """Count rows and snapshots per series and vintage. ``legacy_rows`` predate the ``_as_of`` column."""
    snapshots = raw_df.groupBy(*SNAPSHOT_KEY, "_as_of").count()
    return snapshots.groupBy("series_id", "vintage_through").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("_content_sha256").alias("snapshots"),
        F.sum(F.when(F.col("_as_of").isNull(), F.col("count")).otherwise(0)).alias(
            "legacy_rows"
        ),
        F.min(F.coalesce("_as_of", open_end().cast("string"))).alias("earliest_as_of"),
    )


def snapshot_deltas(typed_df: DataFrame) -> DataFrame:
    """Count the versions added, removed and changed in each full pull relative to the previous one.

    Each version is compared with its previous occurrence, which avoids joining pulls. Added and
    removed counts are derived from the sizes of consecutive pulls and their overlap.
    """
    pull_id = F.struct(
        F.col("snapshot_vintage_through").alias("vintage_through"),
        F.col("snapshot_ingested_at").alias("ingested_at"),
    )
    pull_order = ["snapshot_vintage_through", "snapshot_ingested_at"]
    full_pulls = typed_df.filter(F.col("snapshot_as_of") == open_end())
    occurrence_window = Window.partitionBy(*VERSION_KEY).orderBy(*pull_order)
    version_diffs = keep_max_per_key(
        full_pulls, VERSION_KEY + pull_order, ["valid_to", "value"]
    ).select(
        "series_id",
        pull_id.alias("pull"),
        F.lag(pull_id).over(occurrence_window).alias("last_seen_in"),
        (F.lag("valid_to").over(occurrence_window) != F.col("valid_to")).alias(
            "end_differs"
        ),
        (~F.lag("value").over(occurrence_window).eqNullSafe(F.col("value"))).alias(
            "value_differs"
        ),
    )
    overlaps = version_diffs.groupBy("series_id", "pull", "last_seen_in").agg(
        F.count("*").alias("versions"),
        F.count_if("end_differs").alias("ends"),
        F.count_if("value_differs").alias("values"),
    )

    series_window = Window.partitionBy("series_id").orderBy("pull")
    consecutive_pulls = (
        overlaps.groupBy("series_id", "pull")
        .agg(
            F.sum("versions").alias("size"),
            F.max(F.struct("last_seen_in", "versions", "ends", "values")).alias(
                "nearest"
            ),
        )
        .withColumns(
            {
                "previous": F.lag("pull").over(series_window),
                "previous_size": F.lag("size").over(series_window),
            }
        )
        .filter(F.col("previous").isNotNull())
    )
    overlaps_previous = F.col("nearest.last_seen_in") == F.col("previous")
    common_count, end_changes, value_changes = (
        F.when(overlaps_previous, F.col("nearest")[field]).otherwise(0)
        for field in ("versions", "ends", "values")
    )
    return consecutive_pulls.select(
        "series_id",
        "pull.*",
        F.col("previous.vintage_through").alias("previous_vintage"),
        (F.col("size") - common_count).alias("added"),
        (F.col("previous_size") - common_count).alias("removed"),
        end_changes.alias("end_changed"),
        value_changes.alias("value_changed"),
    )


def metadata_changes(metadata: DataFrame) -> DataFrame:
    """Return one row per change to a series' title, frequency, units or seasonal adjustment.

    As-of snapshots are excluded because they store ingestion-time metadata under an old vintage. Each
    window partition holds one row per snapshot and grows only with a release or a metadata change.
    """
    series_window = Window.partitionBy("series_id").orderBy(
        "vintage_through", "_ingested_at", "_content_sha256"
    )
    changes = [
        F.struct(
            F.lit(name).alias("field"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in WATCHED_FIELDS
    ]
    return (
        metadata.filter(is_full_pull())
        .withColumn("before", F.lag(F.struct(*WATCHED_FIELDS)).over(series_window))
        .filter(F.col("before").isNotNull())
        .select(*SNAPSHOT_KEY, F.inline(F.array(*changes)))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .withColumnRenamed("_content_sha256", "snapshot_sha256")
    )


def approximate_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct series, observations and versions per vintage month and overall (``all``), to about 1%.

    A single scan builds monthly HyperLogLog sketches, which are merged to compute the total.
    """
    keys_by_metric = {
        "approx_series": ["series_id"],
        "approx_observations": ["series_id", "date"],
        "approx_versions": ["series_id", "date", "realtime_start"],
    }
    # xxhash64 skips nulls, so hash null flags along with the values to distinguish null positions.
    sketches = [
        F.hll_sketch_agg(F.xxhash64(*key_cols, *map(F.isnull, key_cols)), 15).alias(
            name
        )
        for name, key_cols in keys_by_metric.items()
    ]
    monthly = observations.groupBy(
        F.trunc("vintage_through", "month").alias("month")
    ).agg(F.count("*").alias("row_count"), *sketches)
    total = monthly.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in keys_by_metric],
    )
    return union_all([monthly, total]).select(
        F.coalesce(
            F.substring(F.col("month").cast("string"), 1, 7), F.lit("all")
        ).alias("vintage_month"),
        "row_count",
        *[F.hll_sketch_estimate(name).alias(name) for name in keys_by_metric],
    )
