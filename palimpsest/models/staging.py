"""Typed views of the raw snapshots. Malformed rows are rejected, never treated as missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.calendar import open_end
from palimpsest.functions.parsing import (
    first_invalid_column,
    is_date,
    is_valid_value,
    parse_date,
    evaluate_once,
    parse_value,
)
from palimpsest.operators.snapshots import is_full_pull
from palimpsest.operators.versions import keep_max_per_key

_OBSERVATION_DATES = {
    "date": "observation_date",
    "realtime_start": "valid_from",
    "realtime_end": "valid_to",
}
_METADATA_DATES = ["observation_start", "observation_end"]
_MEASURE_FIELDS = ["measure", "label", "revision_units"]


def _observation_checks() -> dict[str, Column]:
    return {
        "date": is_date("date"),
        "realtime_start": is_date("realtime_start"),
        "realtime_end": is_date("realtime_end"),
        "value": is_valid_value("value"),
        "_as_of": is_full_pull() | is_date("_as_of"),
    }


def well_formed(observations_df: DataFrame) -> DataFrame:
    """Return the valid raw observation rows, still as strings, with three parsed date columns added."""
    checks = _observation_checks()
    date_exprs = {
        typed_col: parse_date(raw_col)
        for raw_col, typed_col in _OBSERVATION_DATES.items()
    }
    parsed_df = observations_df.select(
        "*", evaluate_once(**date_exprs, _rest_valid=checks["value"] & checks["_as_of"])
    )
    return (
        parsed_df.filter("_rest_valid")
        .dropna(subset=list(date_exprs))
        .drop("_rest_valid")
    )


def parse_observations(observations_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the dates and values of every raw observation row where possible, keeping ``passthrough_cols``.

    Malformed rows have their first invalid column in ``bad_column`` and their original strings in ``raw``.
    """
    checks = _observation_checks()
    date_exprs = {
        typed_col: parse_date(raw_col)
        for raw_col, typed_col in _OBSERVATION_DATES.items()
    }
    checks |= {
        raw_col: F.col(typed_col).isNotNull()
        for raw_col, typed_col in _OBSERVATION_DATES.items()
    }
    checked_df = observations_df.select("*", evaluate_once(**date_exprs)).select(
        "*", evaluate_once(bad_column=first_invalid_column(checks))
    )
    return checked_df.select(
        "series_id",
        F.col("vintage_through").alias("snapshot_vintage_through"),
        F.when(is_full_pull(), open_end())
        .otherwise(F.col("_as_of").try_cast("date"))
        .alias("snapshot_as_of"),
        F.col("_content_sha256").alias("snapshot_sha256"),
        F.col("_ingested_at").alias("snapshot_ingested_at"),
        "observation_date",
        parse_value("value").alias("value"),
        "valid_from",
        "valid_to",
        "bad_column",
        F.when(
            F.col("bad_column").isNotNull(), F.struct(*_OBSERVATION_DATES, "value")
        ).alias("raw"),
        *passthrough_cols,
    )


def typed_snapshots(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed rows with their snapshot metadata."""
    return parsed_df.filter("bad_column is null").drop("bad_column", "raw", "in_newest")


def newest_observations(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows of each series' latest snapshot. Requires the ``in_newest`` column."""
    return typed_snapshots(parsed_df.filter("in_newest"))


def older_observations(parsed_df: DataFrame) -> DataFrame:
    """Return the typed rows of older snapshots, with ``speaks_through``: the last date each snapshot covers.

    For a rebuilt snapshot this is its as-of date. A full pull shows versions as open-ended, but only
    covers dates up to the latest release it contains.
    """
    as_of = F.col("snapshot_as_of")
    coverage_end = F.when(
        as_of == open_end(), F.col("snapshot_vintage_through")
    ).otherwise(as_of)
    return typed_snapshots(parsed_df.filter("not in_newest")).withColumn(
        "speaks_through", coverage_end
    )


def malformed_observations(observations_df: DataFrame) -> DataFrame:
    """Return the raw observation rows that fail validation, with the first invalid column in ``bad_column``."""
    checked_df = observations_df.select(
        "*", evaluate_once(bad_column=first_invalid_column(_observation_checks()))
    )
    return checked_df.filter(F.col("bad_column").isNotNull())


def rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rows for the build report; ``in_newest`` flags those missing from silver."""
    malformed_df = parsed_df.filter("bad_column is not null").withColumnRenamed(
        "snapshot_vintage_through", "vintage_through"
    )
    return malformed_df.select(
        "series_id",
        "vintage_through",
        "snapshot_sha256",
        "raw.*",
        "bad_column",
        "in_newest",
    )


def partition_stats(parsed_df: DataFrame) -> DataFrame:
    """Compute the latest release date and the total, valid and null-date row counts per series and vintage."""
    # Only malformed rows can have null dates, and only they retain their raw strings.
    null_count_exprs = [
        f"count_if(bad_column is not null and raw.{name} is null) as null_{name}"
        for name in _OBSERVATION_DATES
    ]
    return parsed_df.groupBy(
        "series_id", F.col("snapshot_vintage_through").alias("vintage_through")
    ).agg(
        F.max("valid_from").alias("newest_release"),
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("bad_column")).alias("typed_rows"),
        *map(F.expr, null_count_exprs),
    )


def release_calendar(vintage_dates_df: DataFrame) -> DataFrame:
    """Parse the release dates from raw calendar rows, dropping malformed ones."""
    return vintage_dates_df.filter(is_date("vintage_date")).select(
        "series_id", F.col("vintage_date").try_cast("date").alias("vintage_date")
    )


def unmatched_days(calendar_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return ``series_id, valid_from, listings`` for dates only in the calendar or only in the versions (0 listings)."""
    release_dates_df = calendar_df.selectExpr(
        "series_id", "vintage_date as valid_from", "true as listed"
    )
    version_dates_df = versions_df.selectExpr(
        "series_id", "valid_from", "false as listed"
    )
    grouped = (
        release_dates_df.union(version_dates_df)
        .dropna()
        .groupBy("series_id", "valid_from")
    )
    counts_df = grouped.agg(
        F.count_if("listed").alias("listings"), F.count("*").alias("rows")
    )
    return counts_df.filter("listings in (0, rows)").drop("rows")


def malformed_release_days(vintage_dates_df: DataFrame) -> DataFrame:
    """Return the raw calendar rows that :func:`release_calendar` drops."""
    return vintage_dates_df.filter(~is_date("vintage_date"))


def latest_metadata(metadata_df: DataFrame) -> DataFrame:
    """Return the catalog fields from each series' latest metadata row."""
    order_cols = ["vintage_through", "_ingested_at", "_content_sha256"]
    catalog_cols = [
        "title",
        "frequency_short",
        "units",
        "seasonal_adjustment_short",
        *_METADATA_DATES,
    ]
    return keep_max_per_key(metadata_df, ["series_id"], order_cols + catalog_cols)


def series_catalog(metadata_df: DataFrame, measures_df: DataFrame) -> DataFrame:
    """Build one typed row per series from its latest metadata, left-joined to the deduplicated measures."""
    dedup_window = Window.partitionBy("series_id").orderBy(
        *map(F.asc_nulls_last, _MEASURE_FIELDS)
    )
    deduped_measures_df = measures_df.withColumn(
        "entry", F.row_number().over(dedup_window)
    ).filter("entry = 1")
    joined_df = latest_metadata(metadata_df).join(
        deduped_measures_df, "series_id", "left"
    )
    return joined_df.select(
        "series_id",
        "title",
        F.col("frequency_short").alias("frequency"),
        "units",
        F.col("seasonal_adjustment_short").alias("seasonal_adjustment"),
        *[parse_date(name).alias(name) for name in _METADATA_DATES],
        F.col("entry").isNotNull().alias("has_measure"),
        "label",
        "measure",
        "revision_units",
    )


def malformed_metadata_dates(metadata_df: DataFrame) -> DataFrame:
    """Return the metadata date strings that fail to parse and are therefore null in the catalog."""
    dates_df = latest_metadata(metadata_df).unpivot(
        "series_id", _METADATA_DATES, "field", "found"
    )
    return dates_df.filter(F.col("found").isNotNull() & ~is_date("found"))
