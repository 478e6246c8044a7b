"""Detection of past lookup results that are no longer reproducible because the source restated its history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.operators.as_of import as_of_join
from palimpsest.operators.joins import Dimension, union_all
from palimpsest.operators.partitions import by_key
from palimpsest.operators.versions import published, histories_to_spans
from palimpsest.sources.schemas import OBSERVATION_KEY
from palimpsest.sources.workspace import checkpoint

_SNAPSHOT_KEY = ["series_id", "snapshot_vintage_through", "snapshot_sha256"]
_TIMELINE_KEY = [*_SNAPSHOT_KEY, "year", "observation_date"]
_VERSION_COLUMNS = ["valid_from", "valid_to", "value"]
_LOOKUP_KEY = [*OBSERVATION_KEY, "known_on"]
_SIDES = ("then", "now")


def invalidated_answers(
    lookups: DataFrame,
    older_rows: DataFrame,
    versions: DataFrame,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Return the lookups for which an older snapshot covering the lookup date disagrees with ``versions``.

    Each snapshot's timeline of an observation is compared with the current one in a single shuffle of the archive.
    Only the mismatched intervals, which are rare, are joined to the distinct lookup keys. ``estimated_rows`` is
    the approximate combined row count of ``older_rows`` and ``versions``.
    """
    snapshots = Dimension(
        older_rows.groupBy(*_SNAPSHOT_KEY).agg(
            F.min("speaks_through").alias("vouches_through")
        ),
        "series_id",
    )
    lookup_keys = lookups.select(*_LOOKUP_KEY).dropna()
    timelines = _build_timelines(
        _match_lookups_to_snapshots(lookup_keys, snapshots),
        older_rows,
        versions,
        estimated_rows,
    )
    mismatched_intervals = Dimension(
        _find_mismatched_intervals(timelines), *OBSERVATION_KEY
    )
    affected = mismatched_intervals.join(lookup_keys.distinct()).filter(
        "known_on between first_day and last_day"
    )
    latest = F.max(
        F.struct(
            "snapshot_vintage_through", "snapshot_sha256", "value_then", "value_now"
        )
    )
    per_lookup = affected.groupBy(*_LOOKUP_KEY).agg(
        latest.alias("newest"), F.count("*").alias("snapshots_differing")
    )

    # Negate the dates so the as-of join runs backward in time and finds how many snapshots cover each date.
    end_counts = snapshots.rows.groupBy(
        "series_id", (-F.unix_date("vouches_through")).alias("end")
    ).count()
    coverage = end_counts.withColumn(
        "snapshots_asked",
        F.sum("count").over(Window.partitionBy("series_id").orderBy("end")),
    )
    mismatches = per_lookup.select(
        *_LOOKUP_KEY,
        "newest.*",
        "snapshots_differing",
        (-F.unix_date("known_on")).alias("day"),
    )
    results = Dimension(
        as_of_join(checkpoint(mismatches), coverage, ["series_id"], "day", "end"),
        *_LOOKUP_KEY,
    )
    return results.join(lookups, spread_by=["lookup_id"]).select(
        "lookup_id",
        "backtest_id",
        "series_id",
        "value_then",
        "value_now",
        "snapshot_sha256",
        "snapshots_asked",
        "snapshots_differing",
    )


def _match_lookups_to_snapshots(
    lookup_keys: DataFrame, snapshots: Dimension
) -> DataFrame:
    """Pair each snapshot with its requested observations and the last date to compare, ``through``."""
    lookup_ranges = lookup_keys.groupBy(*OBSERVATION_KEY).agg(
        F.min("known_on").alias("first_asked"), F.max("known_on").alias("last_asked")
    )
    matches = snapshots.join(lookup_ranges, spread_by=["observation_date"]).filter(
        "first_asked <= vouches_through"
    )
    return matches.select(
        *_SNAPSHOT_KEY,
        "observation_date",
        F.least("last_asked", "vouches_through").alias("through"),
    )


def _build_timelines(
    matches: DataFrame,
    older_rows: DataFrame,
    versions: DataFrame,
    estimated_rows: int | None,
) -> DataFrame:
    """Build ``history_then`` and ``history_now`` for each snapshot-observation pair, truncated at ``through``.

    Rows are partitioned by series and year, so the repeated snapshot digests compress very well. All later
    steps operate within an observation and need no further shuffle.
    """
    current_rows = versions.select(
        *OBSERVATION_KEY, *_VERSION_COLUMNS, F.lit(True).alias("today")
    )
    combined = union_all(
        [
            older_rows.select(*_SNAPSHOT_KEY, "observation_date", *_VERSION_COLUMNS),
            current_rows,
            matches,
        ]
    )
    partitioned = by_key(
        combined.withColumn("year", F.year("observation_date")),
        estimated_rows,
        "series_id",
        "year",
    )
    version_array = F.sort_array(
        F.collect_set(F.when(F.isnull("through"), F.struct(*_VERSION_COLUMNS)))
    )
    timelines = partitioned.groupBy(*_TIMELINE_KEY, "today").agg(
        version_array.alias("told_then"), F.max("through").alias("through")
    )

    current_first = Window.partitionBy(*OBSERVATION_KEY, "year").orderBy(
        F.desc("today")
    )
    current_array = F.first(F.expr("if(today, told_then, array())")).over(
        current_first.rowsBetween(Window.unboundedPreceding, 0)
    )
    paired = timelines.withColumn("told_now", current_array).filter(
        "through is not null"
    )
    histories = [
        _build_history(f"told_{side}").alias(f"history_{side}") for side in _SIDES
    ]
    return paired.select(*_TIMELINE_KEY, "through", *histories)


def _build_history(array_col: str) -> Column:
    """Deduplicate a sorted version array, keeping the last entry per ``valid_from``, and truncate at ``through``."""
    predicate = f"each.valid_from <= through and not each.valid_from <=> get({array_col}, i + 1).valid_from"
    fields = "each.valid_from as valid_from, least(each.valid_to, through) as valid_to, each.value as value"
    return F.expr(
        f"transform(filter({array_col}, (each, i) -> {predicate}), each -> struct({fields}, 0 as version_number))"
    )


def _find_mismatched_intervals(timelines: DataFrame) -> DataFrame:
    """Return the intervals, ``first_day`` to ``last_day``, in which ``value_then`` differs from ``value_now``."""
    key_cols = [*_TIMELINE_KEY, "through"]
    sides = [
        F.struct(F.lit(side).alias("side"), F.col(f"history_{side}").alias("history"))
        for side in _SIDES
    ]
    histories = timelines.filter("history_then != history_now").select(
        *key_cols, F.inline(F.array(*sides))
    )
    spans = published(histories_to_spans(histories, [*key_cols, "side"]))

    # When an end event and a start event share a date, the start event sorts higher and takes precedence.
    start_event = "struct(known_from as day, struct(true as known, value) as step)"
    end_event = "struct(date_add(known_to, 1) as day, struct(false as known, double(null) as value) as step)"
    events = spans.selectExpr(
        *key_cols, "side", f"inline(array({start_event}, {end_event}))"
    ).filter("day <= through")
    daily_events = events.groupBy(*key_cols, "day").agg(
        *(
            F.max(F.when(F.col("side") == side, F.col("step"))).alias(f"step_{side}")
            for side in _SIDES
        )
    )
    running_window = Window.partitionBy(*key_cols).orderBy("day")
    last_day = F.coalesce(F.date_sub(F.lead("day").over(running_window), 1), "through")
    values = [
        F.last(f"step_{side}", True)
        .over(running_window)["value"]
        .alias(f"value_{side}")
        for side in _SIDES
    ]
    intervals = daily_events.select(
        *_TIMELINE_KEY,
        F.col("day").alias("first_day"),
        last_day.alias("last_day"),
        *values,
    )
    return intervals.filter(~F.col("value_then").eqNullSafe(F.col("value_now"))).drop(
        "year"
    )
