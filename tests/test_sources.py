"""Tests for lake tables, external partition directories, the measures CSV and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from palimpsest.definitions import load_definition
from palimpsest.reports.archive import partition_inventory
from palimpsest.sources import folders, tables, workspace
from palimpsest.sources import files
from palimpsest.sources.inputs import Inputs
from palimpsest.sources.measures import load_measures
from palimpsest.sources.schemas import OBSERVATIONS
from tests.builders import add_file, frame, collect_rows
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "series_id string, part int, value double"


@pytest.fixture
def table(lake):
    return lake.table("things", SCHEMA, order_by=["series_id", "part"])


def test_table_starts_empty_and_replace_supersedes_earlier_writes(spark, table):
    assert not table.exists() and collect_rows(table.read()) == []
    table.append(frame(spark, SCHEMA, [("a", 1, 1.0)]))
    table.append(frame(spark, SCHEMA, [("a", 1, 1.0)]))
    before_df = table.read()
    table.replace(frame(spark, SCHEMA, [("b", 2, None)]))
    assert collect_rows(table.read()) == [("b", 2, None)]
    assert collect_rows(before_df) == [("a", 1, 1.0)] * 2
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "write=1",
        "write=2",
    ]


def test_interrupted_write_is_not_visible_to_readers(spark, table, stop_once_at):
    table.replace(frame(spark, SCHEMA, [("a", 1, 1.0)]))
    stop_once_at("things")
    with pytest.raises(InterruptedError):
        table.replace(frame(spark, SCHEMA, [("lost", 1, 1.0)]))
    assert collect_rows(table.read()) == [("a", 1, 1.0)]
    table.append(frame(spark, SCHEMA, [("b", 1, 1.0)]))
    assert collect_rows(table.read(), "series_id") == [("a",), ("b",)]


def test_replayed_append_is_idempotent(spark, table):
    for batch_id in ("first", "first", "second"):
        assert (
            table.append(
                frame(spark, SCHEMA, [(batch_id, 1, 1.0)]), once=batch_id
            ).count()
            == 1
        )
    assert collect_rows(table.read(), "series_id") == [("first",), ("second",)]


def test_upserts_on_different_keys_apply_in_order_and_only_compaction_rewrites_table(
    spark, table
):
    table.replace(
        frame(
            spark,
            SCHEMA,
            [(series_id, part, 0.0) for series_id in "abc" for part in (1, 2)],
        )
    )
    table.upsert(
        frame(spark, SCHEMA, [("a", 1, 1.0), ("c", 1, 1.0)]), ["series_id", "part"]
    )
    table.upsert(
        frame(spark, SCHEMA, [("a", 3, 2.0)]),
        frame(spark, "series_id string", [("a",), ("b",)]),
    )
    table.upsert(frame(spark, SCHEMA, [("a", 4, 3.0)]), ["series_id", "part"])
    assert collect_rows(table.read()) == [
        ("a", 3, 2.0),
        ("a", 4, 3.0),
        ("c", 1, 1.0),
        ("c", 2, 0.0),
    ]
    assert not table.unused_folders()
    rows_before = collect_rows(table.read())
    table.compact()
    assert (
        collect_rows(table.read()) == rows_before
        and len({Path(path).parent for path in table.read().inputFiles()}) == 1
    )


def test_repeated_upserts_do_not_rewrite_other_series(spark, lake):
    table = lake.table("things", SCHEMA)
    original_files = table.replace(
        frame(spark, SCHEMA, [("other", 1, 1.0)])
    ).inputFiles()
    for part in range(40):
        table.upsert(
            spark.sql(f"select 'a' as series_id, {part} as part, 0D as value"),
            ["series_id"],
        )
    assert collect_rows(table.read(), "series_id", "part") == [("a", 39), ("other", 1)]
    assert set(original_files) <= set(table.read().inputFiles())


def test_external_partitions_are_read_by_column_name_with_string_ids(spark, tmp_path):
    add_file(
        tmp_path / "series_id=007/vintage_through=2024-01-10",
        pa.table({"value": ["1"], "date": ["2023-12-01"]}),
    )
    evolved_table = pa.table(
        {
            "_as_of": ["9999-12-31"],
            "surplus": [1],
            "date": ["2023-12-01"],
            "value": ["2"],
        }
    )
    add_file(tmp_path / "series_id=007/vintage_through=2024-02-08", evolved_table)
    df = folders.read_folders(spark, str(tmp_path), OBSERVATIONS)
    assert collect_rows(df, "series_id", "vintage_through", "value", "_as_of") == [
        ("007", "2024-01-10", "1", None),
        ("007", "2024-02-08", "2", "9999-12-31"),
    ]


def test_export_round_trips_and_rejects_existing_path(spark, messy, tmp_path):
    raw_df = Inputs(spark, messy)[OBSERVATIONS.table]
    path = str(tmp_path / "export")
    parts = [
        raw_df.filter("_as_of is not null"),
        raw_df.filter("_as_of is null").drop("_as_of"),
    ]
    exported_df = folders.export_folders(parts, path, OBSERVATIONS)
    assert_same_rows(exported_df.select(*raw_df.columns), raw_df)
    assert_same_rows(
        partition_inventory(exported_df),
        run_sql(load_definition("partition_inventory"), messy),
    )
    with pytest.raises(FileExistsError):
        folders.export_folders(parts, path, OBSERVATIONS)


def test_export_with_missing_rows_fails_verification(
    spark, messy, tmp_path, monkeypatch
):
    raw_df = Inputs(spark, messy)[OBSERVATIONS.table].filter("series_id = 'TIED'")
    monkeypatch.setattr(
        folders, "read_folders", lambda *_: raw_df.filter("value != '.'")
    )
    with pytest.raises(tables.VerificationError):
        folders.export_folders([raw_df], str(tmp_path / "export"), OBSERVATIONS)


def test_load_measures_preserves_strings_and_writes_to_lake(
    spark, lake, empty, tmp_path
):
    path = tmp_path / "measures.csv"
    lines = [
        "series_id,label,measure,revision_units",
        '007," a, ""b""\nc\\",value, é ',
        ',"",change,',
        "1e3,null,x,y",
    ]
    path.write_text("\n".join(lines), encoding="utf-8")
    expected = [
        (None, None, "change", None),
        ("007", ' a, "b"\nc\\', "value", " é "),
        ("1e3", "null", "x", "y"),
    ]
    assert collect_rows(load_measures(lake, str(path))) == expected
    assert (
        collect_rows(lake.extend(Inputs(spark, empty))["series_measures"]) == expected
    )


def test_load_measures_rejects_swapped_columns(lake, tmp_path):
    path = tmp_path / "measures.csv"
    path.write_text("series_id,measure,label,revision_units\nA,value,Label,points\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        load_measures(lake, str(path))
    assert not lake.measures.exists()


def test_scratch_space_uses_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in workspace.stage(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "k8s://somewhere", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_list_directory_returns_names_verbatim(spark, tmp_path):
    assert (
        files.list_directory(spark, str(tmp_path))
        == files.list_directory(spark, str(tmp_path / "absent"))
        == []
    )
    names = ["1.upsert.a+b", "two words, 100%", "write=3"]
    for name in names:
        (tmp_path / name).touch()
    assert files.list_directory(spark, str(tmp_path)) == names
