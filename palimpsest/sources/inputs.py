"""Read input tables from a directory with one ``<table>.parquet`` file or subdirectory per table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from palimpsest.sources import files
from palimpsest.sources.schemas import INPUT_SCHEMAS, create_empty_df

# Prevents a stream from processing a large backlog in a single micro-batch.
FILES_PER_BATCH = 1000


class Inputs:
    """Reads input tables by name, with their declared schemas. The directory is never written to.

    DataFrames passed as keyword arguments override the tables of the same name.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._escaped = re.sub(r"([\\{}\[\]*?])", r"\\\1", self.folder)
        self._given = overrides

    def __getitem__(self, table: str) -> DataFrame:
        if table in self._given:
            return self._given[table]
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self._escaped}/{table}.parquet"
        )

    def __contains__(self, table: str) -> bool:
        return table in self._given or files.exists(self.spark, self._path(table))

    def or_empty(self, table: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it doesn't exist."""
        return (
            self[table]
            if table in self
            else create_empty_df(self.spark, INPUT_SCHEMAS[table])
        )

    def replacing(self, **overrides: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(self.spark, self.folder, **{**self._given, **overrides})

    def stream(self, table: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the table's existing and newly added files from the input directory."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        if files.is_directory(self.spark, self._path(table)):
            reader = reader.option("basePath", self._path(table))
        # A file stream treats a plain path as a directory, whereas a glob can also match a single file.
        return reader.parquet(f"{self._escaped}/{{{table}}}.parquet")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"
