"""Command-line interface. Commands exit with 1 when a scheduler should alert, and with 0 otherwise."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.learning import revision_models
from palimpsest.models.gold import MATURE_AFTER_YEARS
from palimpsest.models.graph import Models
from palimpsest.plans.backfill import backfill
from palimpsest.plans.build import build, check_published
from palimpsest.plans.compaction import compact
from palimpsest.plans.ingest import ingest
from palimpsest.plans.merge import merge_feed, merge_snapshots
from palimpsest.plans.morning import bring_up_to_date, morning
from palimpsest.plans.refresh import refresh
from palimpsest.plans.sample import write_sample
from palimpsest.pointintime import views
from palimpsest.quality.freshness import source_freshness
from palimpsest.session import build_session
from palimpsest.sources import files
from palimpsest.sources.folders import export_folders, read_folders
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.lake import Lake
from palimpsest.sources.measures import load_measures
from palimpsest.sources.schemas import DATASETS, OBSERVATIONS
from palimpsest.streaming import feed, pages, snapshots

_QUERY_PACKAGES = (
    "models",
    "ingest",
    "quality",
    "pointintime",
    "reports",
    "learning",
    "plans",
    "streaming",
)
_STREAMS = (
    "ingest",
    "silver",
    "freshness",
    "feed-revisions",
    "release-activity",
    "rewrite-alerts",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("palimpsest").setLevel(logging.INFO)
    spark = spark or build_session()
    if options.inputs and not files.is_directory(spark, options.inputs):
        parser.error(f"there is no folder {options.inputs}")
    inputs = Inputs(spark, options.inputs or f"{options.lake}/inputs")
    failed = options.run(Lake(spark, options.lake), inputs, options)
    return 1 if failed else 0


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in query functions by name. Each takes a session and a source."""
    modules = [
        import_module(f"palimpsest.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _sample(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Populate bronze with synthetic sample series."""
    _show_counts(write_sample(lake, inputs, options.series_count), "dataset", "is_new")


def _load_measures(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Load the measure list from a CSV file."""
    _show_counts(load_measures(lake, options.path), "measure")


def _ingest(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Ingest landed API responses as snapshots. Fails if any pull failed."""
    return _any_failed(ingest(lake, inputs, options.series), "reason")


def _backfill(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Backfill every series as of the given dates. Fails if a series had no release by then."""
    return _any_failed(backfill(lake, inputs, options.days), "as_of")


def _build(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Build and test silver and gold. Fails if any test fails."""
    result = build(lake, inputs, options.mature_after_years)
    _show(result.sizes)
    return not result.tests.passed


def _refresh(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Rebuild and test the given series, or those with new releases or measure changes. Fails if any test fails."""
    if options.series:
        _show(refresh(lake, inputs, options.series, options.mature_after_years))
    test_results = bring_up_to_date(lake, inputs, options.mature_after_years)
    return (
        not test_results.passed
        if test_results
        else bool(options.series) and _test(lake, inputs, options)
    )


def _morning(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Ingest, then incrementally rebuild and test. Fails if any pull or test fails."""
    result = morning(lake, inputs, options.series, options.mature_after_years)
    print(
        *(f"{name}={count}" for name, count in result.pulls.items()),
        f"rebuilt={bool(result.tests)}",
    )
    return result.failed


def _merge_snapshots(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Merge a directory of raw observation snapshots into silver."""
    _show_counts(
        merge_snapshots(lake, read_folders(lake.spark, options.path, OBSERVATIONS)),
        "action",
    )


def _merge_feed(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Merge the release feed into silver."""
    _show_counts(merge_feed(lake, inputs["release_feed"]), "is_new")


def _compact(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Write a deduplicated copy of the raw archive."""
    _show_counts(compact(lake, inputs), "in_newest")


def _optimize(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Compact bronze, silver, gold and the given tables to speed up reads."""
    lake.compact(*options.tables)


def _export(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Export all raw snapshots to a new directory as plain partitioned Parquet."""
    bronze = lake.extend(inputs)
    for dataset in DATASETS:
        export_folders(
            [bronze[dataset.table]], f"{options.path}/{dataset.table}.parquet", dataset
        )


def _test(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Run data quality tests on the published tables. Fails if any test fails."""
    return not check_published(lake, lake.extend(inputs)).passed


def _freshness(lake: Lake, inputs: Inputs, options: Namespace) -> bool:
    """Report the time since bronze was last written. Fails if the data is stale."""
    freshness = source_freshness(lake.extend(inputs), [options.at or datetime.now(UTC)])
    report = lake.report("source_freshness").append(freshness)
    _show(report)
    return not report.filter(F.col("status") == "error").isEmpty()


def _train(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Train, evaluate and save the revision and sign-flip models."""
    releases = Models.published(lake, inputs).settled
    revision_models.forecast_revisions(lake, releases, options.test_from)
    revision_models.estimate_flip_risk(lake, releases, options.test_from)


def _stream(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Run a streaming query over the available data, or indefinitely if a trigger interval is given."""
    trigger_interval = options.interval
    match options.name:
        case "ingest":
            query = pages.start_ingest(
                lake, inputs.stream("api_pages"), inputs, trigger_interval
            )
        case "silver":
            query = snapshots.start_silver_refresh(
                lake, inputs.stream("raw_observations"), trigger_interval
            )
        case "freshness":
            query = snapshots.start_series_freshness(
                lake, inputs.stream("raw_observations"), trigger_interval
            )
        case "feed-revisions":
            query = feed.start_feed_revisions(
                lake, inputs.stream("release_feed"), trigger_interval
            )
        case "release-activity":
            query = feed.start_release_activity(
                lake, inputs.stream("release_feed"), trigger_interval
            )
        case _:
            versions = Models.published(lake, inputs).stage_versions()
            query = feed.start_rewrite_alerts(
                lake, inputs.stream("release_feed"), versions, trigger_interval
            )
    query.awaitTermination()


def _as_of(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Show the values known as of a date, optionally filtered to the given series."""
    as_of_df = views.as_of(Models.published(lake, inputs).versions, options.day)
    _write_or_show(
        (
            as_of_df.filter(F.col("series_id").isin(options.series))
            if options.series
            else as_of_df
        ),
        options,
    )


def _sql(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Run Spark SQL over the staged, silver and gold tables."""
    Models.published(lake, inputs).register_views()
    _write_or_show(lake.spark.sql(options.statement), options)


def _query(lake: Lake, inputs: Inputs, options: Namespace) -> None:
    """Run a built-in query over the input and lake tables without modifying the lake."""
    query = discover_queries()[options.name]
    _write_or_show(
        query(lake.spark, Models.published(lake, inputs), **dict(options.parameters)),
        options,
    )


def _parameter(assignment: str) -> tuple[str, int | date]:
    name, value = assignment.split("=")
    return name, int(value) if value.isdigit() else date.fromisoformat(value)


def _show(df: DataFrame) -> None:
    df.show(50, truncate=False)


def _show_counts(df: DataFrame, *columns: str) -> None:
    _show(df.groupBy(*columns).count().orderBy(*columns))


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        _show(df)


def _any_failed(statuses: DataFrame, detail_column: str) -> bool:
    _show_counts(statuses, "status", detail_column)
    return not statuses.filter(F.col("status") == "failed").isEmpty()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="palimpsest", description=__doc__)
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--inputs", help="folder of input tables (default: 'inputs' in the lake)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, arguments: Iterable[tuple[str, dict]] = ()
    ) -> None:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for flag, kwargs in arguments:
            command.add_argument(flag, **kwargs)

    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    path = ("path", {})
    series = ("series", {"nargs": "*", "help": "series ids"})
    maturity = ("--mature-after-years", {"type": int, "default": MATURE_AFTER_YEARS})
    output = (
        "--output",
        {"help": "write all rows to this new folder instead of showing the first ones"},
    )

    add_command("sample", _sample, [("--series-count", {"type": int, "default": 30})])
    add_command("load-measures", _load_measures, [path])
    add_command("ingest", _ingest, [series])
    add_command("backfill", _backfill, [("days", {**date_kwargs, "nargs": "+"})])
    add_command("build", _build, [maturity])
    add_command("refresh", _refresh, [series, maturity])
    add_command("morning", _morning, [series, maturity])
    add_command("merge-snapshots", _merge_snapshots, [path])
    add_command("merge-feed", _merge_feed)
    add_command("compact", _compact)
    add_command(
        "optimize",
        _optimize,
        [("tables", {"nargs": "*", "help": "such as live/feed_releases"})],
    )
    add_command("export", _export, [path])
    add_command("test", _test)
    add_command(
        "freshness",
        _freshness,
        [("--at", {"type": datetime.fromisoformat, "help": "default: now"})],
    )
    add_command(
        "train",
        _train,
        [("--test-from", {**date_kwargs, "default": revision_models.TEST_FROM})],
    )
    add_command(
        "stream",
        _stream,
        [
            ("name", {"choices": _STREAMS}),
            ("--interval", {"help": "such as '1 minute'"}),
        ],
    )
    add_command("as-of", _as_of, [("day", date_kwargs), series, output])
    add_command("sql", _sql, [("statement", {}), output])
    parameters = (
        "parameters",
        {
            "nargs": "*",
            "type": _parameter,
            "help": "such as day=2020-03-01 or periods=6",
        },
    )
    add_command(
        "query",
        _query,
        [
            ("name", {"choices": sorted(discover_queries()), "metavar": "name"}),
            parameters,
            output,
        ],
    )
    return parser
