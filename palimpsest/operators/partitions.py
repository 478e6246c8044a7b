"""Repartitioning that keeps task size constant as a table grows.

Spark sizes shuffle partitions by compressed bytes. Version histories compress so well that one task can get
millions of rows, which its sorts and aggregations then hold uncompressed. These helpers size by row count instead.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

# Target rows per task, unless overridden in the Spark config.
ROWS_PER_TASK = 600_000
ROWS_PER_TASK_CONF = "spark.palimpsest.rowsPerTask"

# Below this row count, a separate task isn't worth the overhead, even on an idle core.
_MIN_ROWS_PER_TASK = 25_000


def by_key(rows: DataFrame, size: int | None, *key: str | Column) -> DataFrame:
    """Hash-partition by ``key`` into enough partitions to process about ``size`` rows.

    If ``size`` is unknown or fits in a single task, Spark chooses the partition count.
    """
    num_partitions = _estimate_num_partitions(rows.sparkSession, size or 0)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def by_range(rows: DataFrame, size: int | None, *key: str | Column) -> DataFrame:
    """Range-partition by ``key``, sized as in :func:`by_key`, so that sorting by it needs no further shuffle."""
    num_partitions = _estimate_num_partitions(rows.sparkSession, size or 0)
    return (
        rows.repartitionByRange(num_partitions, *key)
        if num_partitions
        else rows.repartitionByRange(*key)
    )


def _estimate_num_partitions(spark: SparkSession, size: int) -> int | None:
    min_partitions = ceil(
        size / int(spark.conf.get(ROWS_PER_TASK_CONF, str(ROWS_PER_TASK)))
    )
    return (
        max(
            min_partitions,
            min(spark.sparkContext.defaultParallelism, size // _MIN_ROWS_PER_TASK),
        )
        if min_partitions > 1
        else None
    )
