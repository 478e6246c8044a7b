"""Full builds, incremental builds and merges produce the same tables, even when interrupted or rerun."""

import pytest

from palimpsest.models.graph import Models
from palimpsest.plans import compaction
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.schemas import INPUT_SCHEMAS
from palimpsest.sources.tables import VerificationError
from tests.builders import (
    OPEN_END,
    frame,
    make_full_pull,
    item,
    measure,
    merge_tables,
    write_tables,
)
from tests.comparing import assert_same_rows

BEFORE = [
    item("2019-01-01", "2019-02-01", OPEN_END, "1"),
    item("2023-01-01", "2023-02-01", OPEN_END, "5"),
]
AFTER = [
    item("2019-01-01", "2019-02-01", "2024-01-31", "1"),
    item("2019-01-01", "2024-02-01", OPEN_END, "3"),
]
TWO_SERIES = merge_tables(
    make_full_pull("A", BEFORE), make_full_pull("B", BEFORE), measure("A"), measure("B")
)


@pytest.fixture
def inputs(spark, tmp_path):
    return Inputs(spark, write_tables(tmp_path / "inputs", **TWO_SERIES))


def published_files(lake):
    return {
        path
        for table in (lake.versions, lake.revisions, lake.summary)
        for path in table.read().inputFiles()
    }


def assert_matches_full_build(lake, inputs):
    full_build = Models(lake.extend(inputs))
    for name in ("versions", "revisions", "summary"):
        assert_same_rows(getattr(lake, name).read(), getattr(full_build, name))


def test_compaction_fails_verification_when_rows_are_missing(lake, inputs, monkeypatch):
    distinct_rows = compaction.distinct_rows
    monkeypatch.setattr(
        compaction,
        "distinct_rows",
        lambda raw_df: distinct_rows(raw_df).filter("series_id = 'A'"),
    )
    with pytest.raises(VerificationError, match="2 of 4"):
        compaction.compact(lake, inputs)
