"""Explicit schemas and keys. Schema inference is avoided because it would read the series ID ``007`` as 7."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

OBSERVATION_KEY = ["series_id", "observation_date"]
VERSION_KEY = [*OBSERVATION_KEY, "valid_from"]
SNAPSHOT_KEY = ["series_id", "vintage_through", "_content_sha256"]

LINEAGE_SCHEMA = "_run_id string, _ingested_at timestamp, _content_sha256 string, _source string, _as_of string"


@dataclass(frozen=True)
class Dataset:
    """A type of raw snapshot, defined by its source endpoint, table name and string fields."""

    name: str
    table: str
    fields: tuple[str, ...]

    @property
    def schema(self) -> str:
        """The DDL schema of the dataset's raw table."""
        fields_ddl = ", ".join(f"{field} string" for field in self.fields)
        return f"series_id string, vintage_through date, {fields_ddl}, {LINEAGE_SCHEMA}"


OBSERVATIONS = Dataset(
    "observations",
    "raw_observations",
    ("date", "realtime_end", "realtime_start", "value"),
)
VINTAGE_DATES = Dataset("vintage_dates", "raw_vintage_dates", ("vintage_date",))
METADATA = Dataset(
    "series",
    "raw_series",
    (
        "id",
        "title",
        "frequency",
        "frequency_short",
        "units",
        "units_short",
        "seasonal_adjustment",
        "seasonal_adjustment_short",
        "observation_start",
        "observation_end",
        "realtime_start",
        "realtime_end",
        "last_updated",
        "popularity",
        "notes",
    ),
)

# In commit order. Observations come last because storing them marks a series as up to date.
DATASETS = (METADATA, VINTAGE_DATES, OBSERVATIONS)

INPUT_SCHEMAS = {
    **{dataset.table: dataset.schema for dataset in DATASETS},
    "series_measures": "series_id string, label string, measure string, revision_units string",
    "series_lists": "series_id string, list_name string",
    "pulls": (
        "pull_id bigint, run_id string, series_id string, as_of date, forced boolean, requested_at timestamp"
    ),
    "api_pages": (
        "page_id bigint, pull_id bigint, endpoint string, page_offset bigint, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "build_marks": "series_id string, built_at timestamp, data_version string",
    "release_feed": (
        "message_id bigint, series_id string, date string, realtime_start string, value string, "
        "received_at timestamp"
    ),
    "asof_lookups": (
        "lookup_id bigint, backtest_id bigint, series_id string, observation_date date, known_on date"
    ),
    "indicators": "indicator_id bigint, list_id bigint, title string, frequency string, measure string",
    "indicator_versions": "indicator_id bigint, observation_date date, valid_from date, valid_to date, value double",
}

VERSIONS_SCHEMA = (
    "series_id string, observation_date date, version_number bigint, value double, previous_value double, "
    "valid_from date, valid_to date, is_current boolean, snapshot_vintage_through date, "
    "snapshot_sha256 string"
)
# Extra silver columns after the feed is merged: a version's source message, or its snapshot's original valid_to.
MERGED_VERSIONS_SCHEMA = f"{VERSIONS_SCHEMA}, message_id bigint, snapshot_valid_to date"
RELEASES_SCHEMA = "series_id string, observation_date date, release_date date, message_id bigint, value double"
REVISIONS_SCHEMA = (
    "series_id string, observation_date date, measure string, versions bigint, first_release_date date, "
    "first_value double, first_headline double, latest_release_date date, latest_value double, "
    "latest_headline double, revision double"
)
SUMMARY_SCHEMA = (
    "series_id string, label string, measure string, revision_units string, observations bigint, "
    "earliest_first_release date, latest_first_release date, share_revised double, "
    "share_sign_flipped double, mean_abs_revision double, median_abs_revision double, mean_revision double, "
    "largest_revision_date date, largest_revision double, mean_versions double"
)
SNAPSHOT_MARKERS_SCHEMA = (
    "series_id string, newest_vintage date, newest_ingested_at timestamp"
)
PROVENANCE_SCHEMA = (
    f"{SNAPSHOT_MARKERS_SCHEMA}, calendar_vintage date, calendar_ingested_at timestamp, frequency string, "
    "has_measure boolean, label string, measure string, revision_units string"
)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_cols = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(0).select(*null_cols).limit(0)
