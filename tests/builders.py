"""Builders for small test inputs. All series, values and responses in the tests are synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from palimpsest.operators.joins import Dimension
from palimpsest.operators.versions import number_versions
from palimpsest.sources.schemas import INPUT_SCHEMAS

OPEN_END = "9999-12-31"

day = date.fromisoformat

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    columns = [column.split() for column in schema.split(",")]
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples, with dates given as ISO strings."""
    columns = [column.split() for column in schema.split(",")]
    typed_rows = [
        {
            name: day(value) if dtype == "date" and value else value
            for (name, dtype), value in zip(columns, row)
        }
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, typed_rows))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the columns as sorted tuples, with nulls first and dates as ISO strings."""
    sorted_df = df.select(*(columns or df.columns)).orderBy(*(columns or df.columns))
    return [
        tuple(value.isoformat() if type(value) is date else value for value in row)
        for row in sorted_df.collect()
    ]


def write_tables(input_dir: Path, **tables: Iterable[dict]) -> str:
    """Write every input table to ``input_dir``, empty unless provided. Writing a table again appends a file."""
    for name, schema in INPUT_SCHEMAS.items():
        path = Path(input_dir, f"{name}.parquet")
        if name in tables or not path.exists():
            add_file(path, make_arrow_table(schema, tables.get(name, [])))
    return str(input_dir)


def add_file(table_dir: Path, table: pa.Table) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def reference_digest(records: Iterable[dict]) -> str:
    """Compute the expected content digest using Python's standard JSON encoder."""
    encode = json.JSONEncoder(
        ensure_ascii=False, sort_keys=True, separators=(",", ":")
    ).encode
    return hashlib.sha256(
        b"\n".join(sorted(encode(record).encode() for record in records))
    ).hexdigest()


def item(
    period: str | None, start: str | None, end: str | None, value: str | None
) -> dict:
    return {
        "date": period,
        "realtime_start": start,
        "realtime_end": end,
        "value": value,
    }


def make_snapshot(
    series_id: str,
    vintage: str,
    records: Sequence[dict],
    ingested: str | None = None,
    as_of: str | None = OPEN_END,
) -> list[dict]:
    """Build the raw rows for one snapshot of any dataset. The ingestion time defaults to the vintage date."""
    lineage = {
        "series_id": series_id,
        "vintage_through": day(vintage),
        "_run_id": f"run-{ingested or vintage}",
        "_ingested_at": instant(ingested or vintage),
        "_content_sha256": reference_digest(records),
        "_source": "test",
        "_as_of": as_of,
    }
    return [{**record, **lineage} for record in records]


def make_full_pull(
    series_id: str,
    records: Sequence[dict],
    frequency: str = "M",
    ingested: str | None = None,
) -> dict:
    """Build the three raw tables produced by one valid full pull of the records."""
    dates = sorted({record["realtime_start"] for record in records})
    return {
        "raw_observations": make_snapshot(series_id, dates[-1], records, ingested),
        "raw_vintage_dates": make_snapshot(
            series_id, dates[-1], [{"vintage_date": d} for d in dates], ingested
        ),
        "raw_series": make_snapshot(
            series_id,
            dates[-1],
            [{"id": series_id, "frequency_short": frequency}],
            ingested,
        ),
    }


def measure(series_id: str, kind: str = "value") -> dict:
    row = {
        "series_id": series_id,
        "label": series_id,
        "measure": kind,
        "revision_units": "points",
    }
    return {"series_measures": [row]}


def page(
    pull_id: int,
    page_number: int,
    endpoint: str,
    body: dict | str | None,
    offset: int = 0,
) -> dict:
    return {
        "page_id": pull_id * 1000 + page_number,
        "pull_id": pull_id,
        "endpoint": endpoint,
        "page_offset": offset,
        "fetched_at": instant("2026-09-21"),
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_landed_pull(
    pull_id: int,
    series_id: str,
    records: Sequence[dict],
    vintages: Sequence[str] | None = None,
    metadata: dict | None = None,
    as_of: str | None = None,
    forced: bool = False,
    page_size: int = 2,
) -> dict:
    """Build the ``pulls`` and ``api_pages`` tables for one pull whose requests all succeeded."""
    vintages = (
        sorted({record["realtime_start"] for record in records})
        if vintages is None
        else vintages
    )
    responses = [
        ("latest", 0, {"count": len(vintages), "vintage_dates": vintages[-1:]}),
        (
            "series",
            0,
            {
                "seriess": [
                    {"id": series_id, "frequency_short": "M", **(metadata or {})}
                ]
            },
        ),
    ]
    for endpoint, items in (("observations", records), ("vintage_dates", vintages)):
        for offset in range(0, max(len(items), 1), page_size):
            responses.append(
                (
                    endpoint,
                    offset,
                    {"count": len(items), endpoint: items[offset : offset + page_size]},
                )
            )
    pull = {
        "pull_id": pull_id,
        "run_id": f"run-{pull_id // 10}",
        "series_id": series_id,
        "as_of": as_of and day(as_of),
        "forced": forced,
        "requested_at": instant(f"2026-09-21T13:{pull_id % 60:02}"),
    }
    pages = [
        page(pull_id, 10 * n, endpoint, body, offset)
        for n, (endpoint, offset, body) in enumerate(responses, 1)
    ]
    return {"pulls": [pull], "api_pages": pages}


def merge_tables(*table_sets: dict) -> dict:
    """Merge several sets of tables, concatenating rows by table name."""
    merged: dict[str, list] = {}
    for tables in table_sets:
        for name, rows in tables.items():
            merged.setdefault(name, []).extend(rows)
    return merged


def make_versions(
    spark: SparkSession, rows: Iterable[Sequence], series_id: str = "A"
) -> DataFrame:
    """Build a silver table from ``(observation_date, valid_from, valid_to, value)`` tuples."""
    schema = (
        "series_id string, observation_date date, valid_from date, valid_to date, value double, "
        "snapshot_vintage_through date, snapshot_sha256 string"
    )
    return number_versions(frame(spark, schema, [(series_id, *row) for row in rows]))


def make_tracked_series(
    spark: SparkSession, kind: str, frequency: str | None = "M"
) -> Dimension:
    """Build a dimension containing only series A, tracked by the measure ``kind``."""
    schema = "series_id string, label string, measure string, revision_units string, frequency string"
    return Dimension(
        frame(spark, schema, [("A", "Series A", kind, "points", frequency)]),
        "series_id",
    )
