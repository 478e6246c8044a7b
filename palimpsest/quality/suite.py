"""Run data quality checks and record their results."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from palimpsest.concurrency import JobGroupExecutor, run_concurrently
from palimpsest.models.graph import Models
from palimpsest.quality import checks, history
from palimpsest.sources.lake import Lake
from palimpsest.sources.workspace import checkpoint

log = logging.getLogger(__name__)

MAX_EXAMPLES = 3

Check = Callable[[Models], DataFrame]

# Checks are grouped by the most downstream layer they read.
INPUT_CHECKS: dict[str, Check] = {
    "check_duplicate_keys": checks.duplicate_keys,
    "check_required_fields": checks.required_fields,
    "check_reference_data": checks.reference_data,
    "check_snapshot_partitions": lambda models: checks.find_mislabeled_partitions(
        checks.stored_partitions(models)
    ),
}
SILVER_CHECKS: dict[str, Check] = {
    "history_rewrites": lambda models: checkpoint(
        history.history_rewrites(models.older, models.versions)
    ),
    "rejected_rows": lambda models: models.rejected,
    "check_version_dates": checks.version_dates,
    "check_contiguous_versions": checks.contiguous_versions,
    "check_one_current_version": checks.one_current_version,
    "check_versions_differ": checks.versions_differ,
    "check_versions_on_vintages": checks.versions_on_vintages,
    "check_vintages_start_versions": checks.vintages_start_versions,
}
GOLD_CHECKS: dict[str, Check] = {
    "check_gold_tables": lambda models: checks.find_coverage_violations(
        checks.gold_coverage(models)
    ),
}

# Not-null and unique-key checks are keyed by table name and written to a separate report.
STRUCTURE_CHECKS: dict[str, Check] = {
    table: lambda models, table=table: checks.table_structure(models, [table]).filter(
        "violations > 0"
    )
    for table in checks.PUBLISHED_TABLES
}

STRUCTURE_REPORT = "table_structure"
DATA_TESTS_REPORT = "data_tests"

_CHECK_RESULTS_SCHEMA = """array<struct<
    check_name: string, violations: bigint, passed: boolean, examples: array<string>, figures: map<string, bigint>
>>"""


@dataclass(frozen=True)
class CheckResult:
    """Result of one check: violating ``rows``, their count, JSON examples and custom metrics (``figures``)."""

    check_name: str
    rows: DataFrame
    violations: int
    examples: list[str]
    figures: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether the check found no violations."""
        return self.violations == 0


@dataclass(frozen=True)
class SuiteResults:
    """Data quality results keyed by check name, and not-null and unique-key results keyed by table."""

    checks: dict[str, CheckResult]
    structure: dict[str, CheckResult]

    @property
    def passed(self) -> bool:
        """Whether every check passed."""
        return all(
            result.passed
            for result in (*self.checks.values(), *self.structure.values())
        )


def evaluate(check_name: str, violations: DataFrame, **metrics: int) -> CheckResult:
    """Count a check's violations and collect examples in a single pass, then log the result."""
    row_counter = Observation()
    json_df = violations.observe(row_counter, F.count("*").alias("rows")).selectExpr(
        "to_json(struct(*)) as example"
    )
    examples = [row.example for row in json_df.orderBy("example").take(MAX_EXAMPLES)]
    result = CheckResult(
        check_name, violations, row_counter.get["rows"], examples, metrics
    )
    if result.passed:
        log.info("%s passed %s", check_name, metrics or "")
    else:
        log.warning(
            "%s failed with %d violations %s",
            check_name,
            result.violations,
            metrics or "",
        )
    return result


def record(lake: Lake, report_name: str, outcomes: Iterable[CheckResult]) -> DataFrame:
    """Overwrite the named lake report with the check results and return it."""
    fields = ("check_name", "violations", "passed", "examples", "figures")
    payload = json.dumps(
        [{field: getattr(outcome, field) for field in fields} for outcome in outcomes]
    )
    report = lake.spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(payload), _CHECK_RESULTS_SCHEMA))
    )
    return lake.report(report_name).replace(report)


def steps(
    models: Models, group: Mapping[str, Check], *check_names: str
) -> list[Callable[[], CheckResult]]:
    """Return a callable per named check (default: the whole group), safe to run in any order or concurrently."""

    def run_check(check_name: str) -> CheckResult:
        return evaluate(check_name, group[check_name](models))

    return [partial(run_check, check_name) for check_name in check_names or group]


def record_results(lake: Lake, outcomes: Iterable[CheckResult]) -> SuiteResults:
    """Write the data test and table structure reports for a full suite run."""
    by_name = {outcome.check_name: outcome for outcome in outcomes}
    structure = {table: by_name.pop(table) for table in STRUCTURE_CHECKS}
    reports = {DATA_TESTS_REPORT: by_name, STRUCTURE_REPORT: structure}
    run_concurrently(
        lake.spark,
        [
            partial(record, lake, name, results.values())
            for name, results in reports.items()
        ],
    )
    return SuiteResults(by_name, structure)


def run_suite(lake: Lake, models: Models) -> SuiteResults:
    """Run all checks without stopping on violations, then write the reports."""
    with models.parsing_once() as staged:
        run_concurrently(
            lake.spark,
            [
                staged.stage_versions,
                partial(staged.prepare, "parsed", "maturity", "tracked"),
            ],
        )
        with JobGroupExecutor(lake.spark) as executor:
            futures = executor.start(steps(staged, INPUT_CHECKS | SILVER_CHECKS))
            staged.stage_gold()
            futures = (
                executor.start(steps(staged, STRUCTURE_CHECKS | GOLD_CHECKS)) + futures
            )
        return record_results(lake, [future.result() for future in futures])
