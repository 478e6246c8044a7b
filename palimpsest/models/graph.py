"""The dependency graph of the staging, silver and gold models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import copy
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.concurrency import once, run_concurrently, locked_cached_property
from palimpsest.functions.calendar import date_literal
from palimpsest.models import gold, staging
from palimpsest.operators.joins import Dimension
from palimpsest.operators.snapshots import (
    flag_latest_snapshot,
    get_latest_snapshot_markers,
)
from palimpsest.operators.versions import (
    number_versions,
    deduplicate_versions,
    build_silver_rows,
)
from palimpsest.sources.files import temporary_folder
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.schemas import OBSERVATIONS, VINTAGE_DATES
from palimpsest.sources.workspace import checkpoint, get_shared_dir, stage


class Models:
    """The staging, silver and gold models for one set of inputs, each built lazily and memoized.

    Assign a materialized table to a model, as in ``models.revisions = table``, and downstream models
    built afterwards read from that table.
    """

    def __init__(
        self, inputs: Inputs, mature_after_years: int = gold.MATURE_AFTER_YEARS
    ) -> None:
        self.inputs = inputs
        self.mature_after_years = mature_after_years
        self.versions_are_written = False
        self._staged_parse: Callable[[], DataFrame] | None = None

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Models:
        """Create models from an input directory, or copy existing ones so the caller can modify them."""
        return (
            copy(source) if isinstance(source, Models) else cls(Inputs(spark, source))
        )

    @classmethod
    def published(cls, lake: Lake, inputs: Inputs) -> Models:
        """Create models that read a lake's silver and gold tables and derive the rest from bronze."""
        return cls(lake.extend(inputs)).reading(lake)

    def reading(self, lake: Lake) -> Models:
        """Use the lake's silver and gold tables, where they exist, for subsequent reads."""
        if lake.versions.exists():
            self.use_versions(lake.versions.read())
        if lake.revisions.exists():
            self.revisions = lake.revisions.read()
        if lake.summary.exists():
            self.summary = lake.summary.read()
        return self

    def tables_through_silver(self) -> dict[str, DataFrame]:
        """Return the staging and silver models, keyed by table name."""
        return {
            "typed_snapshots": self.typed,
            "newest_vintage_dates": self.calendar,
            "series_catalog": self.catalog,
            "observation_versions": self.versions,
        }

    def tables(self) -> dict[str, DataFrame]:
        """Return the staging, silver and gold models, keyed by table name."""
        gold_tables = {
            "release_revisions": self.revisions,
            "series_revision_summary": self.summary,
        }
        return self.tables_through_silver() | gold_tables

    def register_views(self) -> None:
        """Register the :meth:`tables` as temporary views for ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def prepare(self, *names: str) -> list:
        """Build independent models concurrently, since most trigger a small Spark job first."""
        return run_concurrently(
            self.inputs.spark, [partial(getattr, self, name) for name in names]
        )

    @contextmanager
    def parsing_once(self) -> Iterator[Models]:
        """Yield a copy that materializes the parsed inputs in scratch space, for code that reads them repeatedly."""
        spark = self.inputs.spark
        staged_models = copy(self)
        with temporary_folder(spark, get_shared_dir(spark)) as temp_dir:
            staged_models._staged_parse = once(
                lambda: stage(staged_models._parsing, temp_dir)
            )
            yield staged_models

    def ordered_versions(self) -> DataFrame:
        """Return silver sorted for writing. Sorting takes several passes, so the latest rows are staged to parse once."""
        latest_df = self.newest if self._staged_parse else stage(self.newest)
        return build_silver_rows(latest_df, latest_df.count())

    def stage_versions(self) -> DataFrame:
        """Return materialized versions for repeated reads, writing them to scratch space if needed."""
        if not self.versions_are_written:
            self.use_versions(
                stage(
                    self.versions
                    if "versions" in vars(self)
                    else self.ordered_versions()
                )
            )
        return self.versions

    def stage_gold(self) -> None:
        """Materialize the gold models in scratch space, skipping any already assigned or accessed."""
        if "revisions" not in vars(self):
            self.revisions = stage(self.revisions)
        if "summary" not in vars(self):
            self.summary = checkpoint(self.summary)

    def use_versions(self, versions_df: DataFrame) -> None:
        """Use a materialized silver table as the source for models built from now on."""
        self.versions = versions_df
        self.versions_are_written = True

    def versions_started_by(self, cutoff_date: date) -> DataFrame:
        """Return silver up to a date. Later versions don't affect numbering, so they are filtered before the shuffle."""
        has_started = F.col("valid_from") <= date_literal(cutoff_date)
        if self.versions_are_written:
            return self.versions.filter(has_started)
        return number_versions(deduplicate_versions(self.newest.filter(has_started)))

    @locked_cached_property
    def stamps(self) -> Dimension:
        """Markers identifying each series' latest observation snapshot."""
        return Dimension(
            get_latest_snapshot_markers(self.inputs[OBSERVATIONS.table]), "series_id"
        )

    @locked_cached_property
    def observations(self) -> DataFrame:
        """All raw observation rows, with an ``in_newest`` flag."""
        return flag_latest_snapshot(
            self.inputs[OBSERVATIONS.table], OBSERVATIONS, self.stamps
        )

    @locked_cached_property
    def parsed(self) -> DataFrame:
        """All parsed observation rows, with ``bad_column`` set on malformed ones."""
        return self._staged_parse() if self._staged_parse else self._parsing

    @locked_cached_property
    def partitions(self) -> DataFrame:
        """Partition statistics for each stored series and vintage."""
        return self._kept(staging.partition_stats(self._parsed_without_stamps()))

    @locked_cached_property
    def typed(self) -> DataFrame:
        """The typed rows of all snapshots."""
        return staging.typed_snapshots(self._parsed_without_stamps())

    @locked_cached_property
    def rejected(self) -> DataFrame:
        """The malformed rows of all snapshots."""
        return staging.rejected_rows(self.parsed)

    @locked_cached_property
    def newest(self) -> DataFrame:
        """The typed rows of each series' latest snapshot."""
        return staging.newest_observations(self.parsed)

    @locked_cached_property
    def older(self) -> DataFrame:
        """The typed rows of all snapshots except each series' latest."""
        return staging.older_observations(self.parsed)

    @locked_cached_property
    def calendar_stamps(self) -> Dimension:
        """Markers identifying each series' latest release calendar."""
        return Dimension(
            get_latest_snapshot_markers(self.inputs[VINTAGE_DATES.table]), "series_id"
        )

    @locked_cached_property
    def calendar_rows(self) -> DataFrame:
        """The raw rows of each series' latest release calendar."""
        flagged_df = flag_latest_snapshot(
            self.inputs[VINTAGE_DATES.table], VINTAGE_DATES, self.calendar_stamps
        )
        return flagged_df.filter("in_newest").drop("in_newest")

    @locked_cached_property
    def calendar(self) -> DataFrame:
        """The dates on which each series released or revised values."""
        return self._kept(staging.release_calendar(self.calendar_rows))

    @locked_cached_property
    def catalog(self) -> DataFrame:
        """The series catalog, with one row per series."""
        return self._kept(
            staging.series_catalog(
                self.inputs["raw_series"], self.inputs["series_measures"]
            )
        )

    @locked_cached_property
    def tracked(self) -> Dimension:
        """Measure and frequency of the series whose revisions are tracked."""
        return gold.tracked_series(self.catalog)

    @locked_cached_property
    def maturity(self) -> Dimension:
        """The cutoff date up to which each series' first releases count as mature."""
        return gold.maturity_dates(self.calendar, self.mature_after_years)

    @locked_cached_property
    def versions(self) -> DataFrame:
        """Silver: every version of every observation."""
        return number_versions(deduplicate_versions(self.newest))

    @locked_cached_property
    def version_count(self) -> int:
        """The approximate version count, estimated without building the versions. Used to size shuffles."""
        return (
            self.versions
            if self.versions_are_written
            else self.observations.filter("in_newest")
        ).count()

    @locked_cached_property
    def unmatched_days(self) -> Dimension:
        """The dates on which a series has either a release or new versions, but not both."""
        return Dimension(
            staging.unmatched_days(self.calendar, self.versions),
            "series_id",
            "valid_from",
        )

    @locked_cached_property
    def compared(self) -> DataFrame:
        """Each observation's first and latest values, with those of its prior period."""
        versions_df, tracked_dim, version_count = self.prepare(
            "versions", "tracked", "version_count"
        )
        return gold.compare_releases(versions_df, tracked_dim, size=version_count)

    @locked_cached_property
    def revisions(self) -> DataFrame:
        """Gold: each observation's first-release and latest headline values."""
        return gold.release_revisions(self.compared)

    @locked_cached_property
    def mature(self) -> DataFrame:
        """The revisions of observations first released by their series' maturity cutoff."""
        return gold.mature_revisions(*self.prepare("revisions", "maturity"))

    @locked_cached_property
    def settled(self) -> DataFrame:
        """The same observations as :attr:`mature`, with all the columns of :attr:`compared`."""
        return gold.mature_revisions(*self.prepare("compared", "maturity"))

    @locked_cached_property
    def summary(self) -> DataFrame:
        """Gold: revision statistics per series."""
        return gold.revision_summary(self.mature, self.tracked)

    @locked_cached_property
    def _parsing(self) -> DataFrame:
        return staging.parse_observations(self.observations, "in_newest")

    def _kept(self, df: DataFrame) -> DataFrame:
        return checkpoint(df) if self._staged_parse else df

    def _parsed_without_stamps(self) -> DataFrame:
        return (
            self.parsed
            if self._staged_parse
            else staging.parse_observations(self.inputs[OBSERVATIONS.table])
        )


# The source for a predefined query: a directory of input tables, or models such as a lake's published ones.
Source = str | Models


def get_inputs(spark: SparkSession, source: Source) -> Inputs:
    """Return the input tables of a source."""
    return Models.of(spark, source).inputs
