"""Scratch storage that survives executor loss.

Intermediate results that a job reuses are written to the shared directory set by
``spark.checkpoint.dir``, so losing an executor retries a few tasks instead of failing the job.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from palimpsest.sources.files import temporary_folder

_CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shared_dir_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's shared directory. If unset, only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(_CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"set {_CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
                )
            shared_dir = tempfile.mkdtemp(prefix="palimpsest-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best for narrow results that are read in full."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` to Parquet and read it back. Best for large results whose readers each need a subset."""
    path = f"{parent_dir or get_shared_dir(df.sparkSession)}/stage-{uuid.uuid4().hex}"
    df.write.options(**row_group_options(df)).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """Yield a staging directory that is deleted on exit, and clean up shuffle files after each query in the block.

    A multi-step job therefore needs only enough disk space for its largest step, not for all steps combined.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_folder(spark, get_shared_dir(spark)) as scratch_dir:
            yield scratch_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def row_group_options(df: DataFrame) -> dict[str, int]:
    """Return Parquet options that keep row groups small when a row may contain a large array.

    A reader decodes thousands of rows per batch, but never more than one row group.
    """
    if not any(isinstance(field.dataType, ArrayType) for field in df.schema):
        return {}
    return {
        "parquet.block.size": 8 * 1024 * 1024,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 16,
    }
