"""As-of joins: match each lookup row to the latest event on or before its date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.sources.schemas import OBSERVATION_KEY
from palimpsest.sources.workspace import checkpoint


def as_of_join(
    lookups_df: DataFrame,
    events_df: DataFrame,
    join_keys: Sequence[str],
    as_of_col: str,
    event_date_col: str,
) -> DataFrame:
    """Left-join each lookup row to the latest event for its key on or before its as-of date.

    Events must be unique per key and date; a null event date sorts first. A range join would compare
    every lookup with every event for the key. Instead, both are unioned into one sorted timeline and
    events are forward-filled. Lookups are deduplicated, so a timeline has at most two rows per date,
    even for a hot key. ``key_found`` indicates whether the key has events on any date.
    """
    payload_cols = [name for name in events_df.columns if name not in join_keys]
    distinct_lookups_df = (
        lookups_df.select(*join_keys, as_of_col)
        .dropna()
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    timeline_df = events_df.select(
        *join_keys,
        F.col(event_date_col).alias(as_of_col),
        F.lit(False).alias("_asked"),
        F.struct(*payload_cols).alias("_event"),
    ).unionByName(distinct_lookups_df, allowMissingColumns=True)
    ordered_window = Window.partitionBy(*join_keys).orderBy(as_of_col, "_asked")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    matches_df = (
        timeline_df.withColumns(
            {
                "_last": F.last("_event", ignorenulls=True).over(running_window),
                "key_found": F.count("_event").over(full_window) > 0,
            }
        )
        .filter("_asked")
        .select(*join_keys, as_of_col, "_last.*", "key_found")
    )
    return skew_safe_left_join(lookups_df, matches_df, [*join_keys, as_of_col])


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a DataFrame that may have many duplicate or null join keys to one with unique keys.

    Rows with a null in their join key bypass the join. Spark splits a hot key across tasks, provided
    that neither side retains the partitioning of an earlier step.
    """
    has_null_key = F.array_contains(F.array(*map(F.isnull, join_keys)), True)
    joined_df = left_df.filter(~has_null_key).join(
        checkpoint(right_df), list(join_keys), "left"
    )
    return joined_df.unionByName(left_df.filter(has_null_key), allowMissingColumns=True)


def join_known_version(
    lookups_df: DataFrame, spans_df: DataFrame, as_of_col: str
) -> DataFrame:
    """Join each observation lookup to the version known on the date in ``as_of_col``.

    ``spans_df`` comes from :func:`~palimpsest.operators.versions.build_known_spans`. Adds ``value``,
    ``valid_from`` and ``version_number`` (null if no version was known), and ``has_versions``, which
    indicates whether the observation has any version at all.
    """
    matched_df = as_of_join(
        lookups_df, spans_df, OBSERVATION_KEY, as_of_col, "known_from"
    )
    is_within_span = F.col(as_of_col) <= F.col("known_to")
    return matched_df.select(
        *lookups_df.columns,
        *[
            F.when(is_within_span, F.col(name)).alias(name)
            for name in ("value", "valid_from", "version_number")
        ],
        F.col("key_found").eqNullSafe(True).alias("has_versions"),
    )
