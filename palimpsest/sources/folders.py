"""Read and write raw snapshots in Hive-style ``column=value`` partitions, for exchange with other tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.operators.joins import union_all
from palimpsest.sources import files
from palimpsest.sources.schemas import Dataset
from palimpsest.sources.tables import VerificationError


def read_folders(spark: SparkSession, path: str, dataset: Dataset) -> DataFrame:
    """Read the snapshots under a path, regardless of which tool wrote them.

    Columns are matched by name, and those missing from a file are null. The series and the vintage may
    each be a data column or a partition column.
    """
    return spark.read.schema(dataset.schema).parquet(path)


def export_folders(dfs: Sequence[DataFrame], path: str, dataset: Dataset) -> DataFrame:
    """Write to a new path partitioned by vintage, verify the row counts, and return the data read back.

    Each DataFrame is written with its own schema.
    """
    spark = dfs[0].sparkSession
    if files.exists(spark, path):
        raise FileExistsError(path)
    for df in dfs:
        # Rebalancing coalesces a small vintage into one file and splits a large one across tasks.
        rebalanced_df = df.hint("rebalance", "vintage_through")
        rebalanced_df.write.parquet(
            path, mode="append", partitionBy="vintage_through", compression="zstd"
        )
    exported_df = read_folders(spark, path, dataset)

    expected_dfs = [df.select("vintage_through", F.lit(1).alias("rows")) for df in dfs]
    deltas_df = union_all(
        [*expected_dfs, exported_df.select("vintage_through", F.lit(-1).alias("rows"))]
    )
    mismatch = (
        deltas_df.groupBy("vintage_through")
        .agg(F.sum("rows").alias("lost"))
        .filter("lost != 0")
        .first()
    )
    if mismatch:
        raise VerificationError(
            f"vintage {mismatch.vintage_through} is off by {mismatch.lost} rows"
        )
    return exported_df
