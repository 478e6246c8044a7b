"""Lake layout: the tables that the jobs maintain under one root directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal
from palimpsest.sources import schemas
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.schemas import (
    DATASETS,
    METADATA,
    OBSERVATION_KEY,
    SNAPSHOT_KEY,
    VERSION_KEY,
    Dataset,
)
from palimpsest.sources.tables import LakeTable, append_in_order
from palimpsest.sources.workspace import new_scratch_path


class Lake:
    """Provides access to bronze snapshots, silver and gold tables, logs and reports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.versions = self.table(
            "silver/observation_versions", schemas.VERSIONS_SCHEMA, VERSION_KEY
        )
        self.merged_versions = self.table(
            "silver/observation_versions", schemas.MERGED_VERSIONS_SCHEMA, VERSION_KEY
        )
        self.feed_events = self.table(
            "silver/feed_events", schemas.RELEASES_SCHEMA, OBSERVATION_KEY
        )
        self.stamps = self.table(
            "silver/snapshot_stamps", schemas.SNAPSHOT_MARKERS_SCHEMA
        )
        self.revisions = self.table(
            "gold/release_revisions", schemas.REVISIONS_SCHEMA, OBSERVATION_KEY
        )
        self.summary = self.table(
            "gold/series_revision_summary", schemas.SUMMARY_SCHEMA
        )
        self.measures = self.table(
            "config/series_measures", schemas.INPUT_SCHEMAS["series_measures"]
        )
        self.build_marks = self.table(
            "logs/build_marks", schemas.INPUT_SCHEMAS["build_marks"]
        )
        self.provenance = self.table("logs/provenance", schemas.PROVENANCE_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Return an empty lake in the shared scratch directory, for runs whose tables are temporary."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(
        self, name: str, schema: str | None = None, order_by: Sequence[str] = ()
    ) -> LakeTable:
        """Return the table at a path relative to the root."""
        return LakeTable(self.spark, f"{self.root}/{name}", schema, order_by)

    def compact(self, *extra_paths: str) -> None:
        """Compact the tables that incremental jobs write to, and those at ``extra_paths``."""
        tables = [
            self.merged_versions,
            self.feed_events,
            self.stamps,
            self.revisions,
            self.summary,
            self.build_marks,
        ]
        tables += [self.provenance, *map(self.bronze, DATASETS)]
        for table in {
            table.path: table for table in (*map(self.table, extra_paths), *tables)
        }.values():
            table.compact()

    def quarantine(self, name: str) -> LakeTable:
        """Return the quarantine table for an input's malformed rows."""
        return self.table(f"quarantine/{name}")

    def report(self, name: str) -> LakeTable:
        """Return the output table for a report."""
        return self.table(f"reports/{name}")

    def bronze(self, dataset: Dataset) -> LakeTable:
        """Return the bronze table of ingested snapshots for a dataset.

        The table is partitioned by vintage month and sorted by series, so :meth:`snapshots`
        can rely on partition pruning and Parquet statistics. Partitioning by snapshot would create millions
        of small files. Metadata fields without a dedicated column are stored in ``other_fields``.
        """
        other_fields = (
            ", other_fields map<string,string>" if dataset is METADATA else ""
        )
        return LakeTable(
            self.spark,
            f"{self.root}/bronze/{dataset.name}",
            f"{dataset.schema}{other_fields}, vintage_month date",
            # The last two sort keys spread large snapshots and heavily duplicated rows across write tasks.
            order_by=[
                "vintage_month",
                *SNAPSHOT_KEY,
                dataset.fields[0],
                F.spark_partition_id(),
            ],
            partition_by=["vintage_month"],
        )

    def snapshots(self, dataset: Dataset, series_id: str, vintage: date) -> DataFrame:
        """Return the ingested rows for one series and vintage."""
        return (
            self.bronze(dataset)
            .read()
            .filter(
                (F.col("vintage_month") == date_literal(vintage.replace(day=1)))
                & (F.col("series_id") == series_id)
                & (F.col("vintage_through") == date_literal(vintage))
            )
        )

    def add_snapshots(
        self,
        snapshots: Mapping[Dataset, DataFrame],
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Append raw rows to bronze, committing observations only after their metadata and calendar.

        If the job stops between commits, the series still appears stale and is ingested again.
        ``counts`` maps dataset names to row counts, where known.
        """
        month = F.trunc("vintage_through", "month")
        ordered_datasets = sorted(snapshots, key=DATASETS.index)
        bronze_dfs = {
            ds: snapshots[ds].withColumn("vintage_month", month)
            for ds in ordered_datasets
        }
        append_in_order(
            [
                (self.bronze(ds), df, (counts or {}).get(ds.name))
                for ds, df in bronze_dfs.items()
            ]
        )

    def extend(self, inputs: Inputs) -> Inputs:
        """Return the inputs extended with this lake's snapshots, build marks and measures.

        The raw tables, build marks and series lists are optional inputs, so a lake can start empty.
        """
        lake_tables = {dataset.table: self.bronze(dataset) for dataset in DATASETS}
        lake_tables["build_marks"] = self.build_marks
        overrides = {
            name: inputs.or_empty(name) for name in (*lake_tables, "series_lists")
        }
        for name, table in lake_tables.items():
            if table.exists():
                overrides[name] = overrides[name].union(
                    table.read().select(*overrides[name].columns)
                )
        if self.measures.exists():
            overrides["series_measures"] = self.measures.read()
        return inputs.replacing(**overrides)
