"""Shared fixtures for the Spark session, sample tables and synthetic datasets."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from palimpsest.operators.joins import BROADCAST_CONF_KEY
from palimpsest.session import build_session
from palimpsest.sources import files
from palimpsest.sources.lake import Lake
from tests.builders import write_tables
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC so that any code depending on the session time zone fails.
        "spark.sql.session.timeZone": "Pacific/Kiritimati",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small() -> str:
    """Return the path to the smallest sample dataset."""
    return sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium() -> str:
    """Return the path to a sample dataset with enough series to evaluate sketches and fitted models."""
    return sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a synthetic dataset with many data quality issues."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession) -> Iterator[None]:
    spark.conf.set(BROADCAST_CONF_KEY, "-1")
    yield
    spark.conf.unset(BROADCAST_CONF_KEY)


@pytest.fixture
def stop_once_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that makes a table's next write fail after writing its files but before committing."""

    def inject_failure(table: str) -> None:
        original_create_empty = files.create_empty

        def fail_on_commit(spark: SparkSession, path: str) -> None:
            if f"/{table}/done/" in path:
                monkeypatch.setattr(files, "create_empty", original_create_empty)
                raise InterruptedError(f"stopped at {table}")
            original_create_empty(spark, path)

        monkeypatch.setattr(files, "create_empty", fail_on_commit)

    return inject_failure
