"""Load the manually maintained CSV file that defines the measure used for each series' revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import INPUT_SCHEMAS

# Spreadsheet-style CSV: quotes are escaped by doubling, and backslashes and whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_measures(spark: SparkSession, path: str) -> DataFrame:
    """Read the measures CSV as strings, with empty cells as null. A bad header or malformed row is an error."""
    reader = spark.read.schema(INPUT_SCHEMAS["series_measures"]).options(**CSV_DIALECT)
    raw_df = reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return raw_df.select(
        *[F.nullif(name, F.lit("")).alias(name) for name in raw_df.columns]
    )


def load_measures(lake: Lake, path: str) -> DataFrame:
    """Overwrite the lake's measures table from the CSV file, for use by subsequent builds."""
    return lake.measures.replace(read_measures(lake.spark, path))
