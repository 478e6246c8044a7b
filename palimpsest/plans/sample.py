"""Synthetic series with valid revision histories, for testing a lake or sizing a cluster without a data source."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.calendar import (
    FREQUENCIES,
    date_literal,
    open_end,
    periods_since,
    shift_periods,
)
from palimpsest.functions.headline import MEASURES
from palimpsest.functions.parsing import MISSING_VALUE_MARKER
from palimpsest.operators.versions import version_window
from palimpsest.plans.backfill import derive_release_calendar, store_snapshots
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import (
    METADATA,
    OBSERVATION_KEY,
    OBSERVATIONS,
    VINTAGE_DATES,
)
from palimpsest.sources.workspace import stage

FIRST_PERIOD = date(2015, 1, 1)
LAST_RELEASE = date(2026, 9, 15)

# Days from the end of a period to its first release and to each possible revision.
_RELEASE_LAGS = (5, 33, 370)


def write_sample(lake: Lake, inputs: Inputs, series_count: int) -> DataFrame:
    """Write a full pull and a measure for each of ``series_count`` series, and return the candidate snapshots."""
    series = _generate_series(lake.spark, series_count)
    observations = stage(_generate_versions(series)).withColumn("as_of", open_end())
    metadata_fields = {
        "id": F.col("series_id"),
        "title": F.col("label"),
        "frequency_short": F.col("frequency"),
    }
    metadata = series.select(
        "series_id",
        open_end().alias("as_of"),
        F.map_from_arrays(
            F.lit(list(metadata_fields)), F.array(*metadata_fields.values())
        ).alias("metadata"),
        *[value.alias(name) for name, value in metadata_fields.items()],
    )
    bronze = lake.extend(inputs)
    other_measures = bronze.or_empty("series_measures").join(
        series, "series_id", "left_anti"
    )
    lake.measures.replace(other_measures.unionByName(series.drop("frequency")))
    raw_dfs = {
        METADATA: metadata,
        VINTAGE_DATES: derive_release_calendar(observations, "series_id", "as_of"),
        OBSERVATIONS: observations,
    }
    return store_snapshots(lake, bronze, raw_dfs, "sample")


def _generate_series(spark: SparkSession, series_count: int) -> DataFrame:
    type_index = (F.col("id") % len(FREQUENCIES)).cast("int")
    return spark.range(series_count).select(
        F.format_string("SAMPLE%d", "id").alias("series_id"),
        F.format_string("Sample series %d", "id").alias("label"),
        F.lit(list(MEASURES))[type_index].alias("measure"),
        F.lit("points").alias("revision_units"),
        F.lit(list(FREQUENCIES))[type_index].alias("frequency"),
    )


def _generate_versions(series: DataFrame) -> DataFrame:
    """Generate raw observations: every period is released, about half are revised, and a few are withdrawn."""
    start = date_literal(FIRST_PERIOD)
    end = date_literal(LAST_RELEASE)
    frequency = F.col("frequency")
    period = F.col("period")
    estimate = F.col("estimate")
    releases = (
        series.withColumn(
            "period",
            F.explode(F.sequence(F.lit(0), periods_since(start, end, frequency))),
        )
        .withColumn("observation_date", shift_periods(start, frequency, period))
        .select("*", F.posexplode(F.lit(list(_RELEASE_LAGS))).alias("estimate", "lag"))
        .withColumn(
            "valid_from", F.date_add(shift_periods(start, frequency, period + 1), "lag")
        )
        .filter(
            (F.col("valid_from") <= end)
            & ((estimate == 0) | (_draw("revised", estimate) < 0.5))
        )
    )
    revision = (0.1 + _draw("size")) * F.when(_draw("upwards") < 0.6, 1).otherwise(-1)
    level = 100 + 0.2 * period + _draw("noise") + estimate * revision
    is_withdrawn = (estimate == 1) & (_draw("withdrawn") < 0.05)
    valid_to = F.coalesce(
        F.date_sub(F.lead("valid_from").over(version_window()), 1), open_end()
    )
    return releases.select(
        "series_id",
        F.col("observation_date").cast("string").alias("date"),
        F.col("valid_from").cast("string").alias("realtime_start"),
        valid_to.cast("string").alias("realtime_end"),
        F.when(is_withdrawn, MISSING_VALUE_MARKER)
        .otherwise(level.cast("decimal(12,2)").cast("string"))
        .alias("value"),
    )


def _draw(salt: str, *extra_cols: Column) -> Column:
    """Return a pseudo-random number in [0, 1) per observation that is deterministic across runs and retries."""
    return (
        F.pmod(F.xxhash64(F.lit(salt), *OBSERVATION_KEY, *extra_cols), F.lit(1000))
        / 1000
    )
