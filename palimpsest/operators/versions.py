"""Operators for building version histories and resolving which version was known on each date.

An observation has at most one version per day, so window partitions are bounded by the date range
regardless of how many rows the series has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end, own_and_next_periods
from palimpsest.operators.partitions import by_range
from palimpsest.sources.schemas import OBSERVATION_KEY, VERSION_KEY

# These expressions operate on ``history``, the sorted array of an observation's versions.
_HAS_INVALID_INTERVALS_SQL = """array_contains(transform(history, (each, i) ->
    each.valid_to < each.valid_from or each.valid_to >= get(history, i + 1).valid_from), true)"""
_VERSION_SPANS_SQL = """transform(history, each ->
    struct(each as version, each.valid_from as known_from, each.valid_to as known_to))"""
_INVERTED_SPANS_SQL = """transform(filter(history, each -> each.valid_to < each.valid_from), each ->
    struct(each as version, date(null) as known_from, date(null) as known_to))"""

# Intermediate expressions, in dependency order, for ``turns``: the dates on which the known version changes.
_CHANGE_POINT_EXPRS = {
    "sound": "filter(history, each -> each.valid_from <= each.valid_to)",
    # Binary search step sizes: powers of two in descending order.
    "steps": "transform(sequence(int(log2(size(sound) + 1)), 0), k -> shiftleft(1, k))",
    # Sparse table: for each step size and index, the max ``valid_to`` of the ``step`` versions up to that index.
    "reaches": """aggregate(reverse(slice(steps, 2, 32)), array(sound.valid_to), (found, step) ->
        concat(array(transform(found[0], (day, i) -> greatest(day, get(found[0], i - step)))), found))""",
    "days": "sort_array(array_union(sound.valid_from, transform(sound, each -> date_add(each.valid_to, 1))))",
    # Search forward for the last version that has started, then backward past any expired versions.
    "places": """transform(days, day -> aggregate(
        sequence(0, size(steps) - 1),
        aggregate(steps, -1, (at, step) -> if(get(sound, at + step).valid_from <= day, at + step, at)),
        (at, k) -> if(get(reaches[k], at) < day, greatest(at - steps[k], -1), at)))""",
    "turns": """filter(transform(days, (day, i) -> struct(day as day, places[i] as place)),
        (turn, i) -> not turn.place <=> get(places, i - 1))""",
}
_CHANGE_POINT_SPANS_SQL = """transform(turns, (turn, i) -> struct(
    get(sound, turn.place) as version, turn.day as known_from, date_sub(get(turns, i + 1).day, 1) as known_to))"""


def version_window() -> WindowSpec:
    """Return a window over each observation's versions, oldest first."""
    return Window.partitionBy(*OBSERVATION_KEY).orderBy("valid_from")


def keep_max_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the greatest row per key by ``order_cols``, with nulls sorting lowest. Other columns are dropped.

    Uses an aggregate instead of a ranking window so that duplicates are combined before the shuffle.
    """
    return (
        df.groupBy(*key_cols)
        .agg(F.max(F.struct(*order_cols)).alias("greatest"))
        .select(*key_cols, "greatest.*")
    )


def deduplicate_versions(typed_df: DataFrame) -> DataFrame:
    """Deduplicate by observation and ``valid_from``, keeping the row with the latest ``valid_to``."""
    return keep_max_per_key(
        typed_df,
        VERSION_KEY,
        ["valid_to", "value", "snapshot_sha256", "snapshot_vintage_through"],
    )


def number_versions(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Number already deduplicated versions and select the silver table's columns plus ``extra_cols``."""
    window = version_window()
    return df.select(
        *OBSERVATION_KEY,
        F.row_number().over(window).cast("bigint").alias("version_number"),
        "value",
        F.lag("value").over(window).alias("previous_value"),
        "valid_from",
        "valid_to",
        (F.col("valid_to") == open_end()).alias("is_current"),
        "snapshot_vintage_through",
        "snapshot_sha256",
        *extra_cols,
    )


def build_silver_rows(
    typed_df: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Build silver rows from typed latest-snapshot rows, deduplicating, numbering and sorting in one shuffle."""
    return number_versions(
        deduplicate_versions(by_range(typed_df, estimated_rows, *OBSERVATION_KEY))
    )


def repeats_previous() -> Column:
    """Return whether a version has the same value as the previous one, using null-safe equality."""
    return (F.col("version_number") > 1) & F.col("value").eqNullSafe(
        F.col("previous_value")
    )


def get_last_releases(versions: DataFrame) -> DataFrame:
    """Return the start date of each series' latest version: ``series_id, last_release``."""
    return versions.groupBy("series_id").agg(F.max("valid_from").alias("last_release"))


def with_prior_rows(df: DataFrame) -> DataFrame:
    """Emit each row under its own observation date (``own`` true) and the next period's (``own`` false).

    Grouping by observation then yields its own rows and the prior period's, so adjacent periods can be
    compared without self-joins. Requires a ``frequency`` column. The next period may not exist, so
    callers must drop groups that have no ``own`` row.
    """
    periods = own_and_next_periods(F.col("observation_date"), F.col("frequency"))
    exploded = df.select("*", F.posexplode(periods).alias("_place", "_period"))
    rekeyed = exploded.withColumns(
        {"observation_date": F.col("_period"), "own": F.col("_place") == 0}
    )
    return rekeyed.drop("_place", "_period")


def build_known_spans(
    versions: DataFrame, key_cols: Sequence[str] = OBSERVATION_KEY
) -> DataFrame:
    """Split each observation's versions into non-overlapping date spans, ``known_from`` to ``known_to``.

    In a valid history the spans equal the versions' validity intervals. Where intervals overlap, the later
    version takes precedence and the earlier one resumes if the later one ends first, so a version may have
    several spans. A version that ends before it starts was never known and yields one row with a null span.

    With such invalid intervals, the known version can change only on a start date or the day after an end date.
    Two binary searches resolve each of those dates, so n versions take O(n log n) regardless of overlap.
    """
    history = F.sort_array(
        F.collect_list(F.struct("valid_from", "valid_to", "version_number", "value"))
    )
    return histories_to_spans(
        versions.groupBy(*key_cols).agg(history.alias("history")), key_cols
    )


def histories_to_spans(histories: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Expand each row's ``history`` array (versions, oldest first) into spans. See :func:`build_known_spans`."""
    search_sql = _CHANGE_POINT_SPANS_SQL
    for name, expr in reversed(_CHANGE_POINT_EXPRS.items()):
        # Bind each expression to a lambda argument so it is evaluated once, and only when needed.
        search_sql = f"transform(array({expr}), {name} -> {search_sql})[0]"
    spans = F.expr(
        f"if({_HAS_INVALID_INTERVALS_SQL}, concat({search_sql}, {_INVERTED_SPANS_SQL}), {_VERSION_SPANS_SQL})"
    )
    exploded = histories.select(*key_cols, F.inline(spans))
    fields = [
        "version.version_number",
        "version.value",
        "version.valid_from",
        "known_from",
        "known_to",
    ]
    return exploded.filter("version is not null").select(*key_cols, *fields)


def published(spans: DataFrame) -> DataFrame:
    """Filter the output of :func:`build_known_spans` to spans in which the observation had a value."""
    return spans.filter(F.col("value").isNotNull() & F.col("known_to").isNotNull())


def get_current_values(spans: DataFrame) -> DataFrame:
    """Return ``value_now`` for each observation with an open-ended span from :func:`build_known_spans`."""
    return spans.filter(F.col("known_to") == open_end()).select(
        *OBSERVATION_KEY, F.col("value").alias("value_now")
    )
