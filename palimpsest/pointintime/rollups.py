"""Quarterly rollups of higher-frequency series that preserve point-in-time history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.operators.joins import Dimension
from palimpsest.operators.partitions import by_key
from palimpsest.operators.versions import build_known_spans, published

_QUARTER_KEY = ["series_id", "quarter"]


def quarterly_history(
    versions: DataFrame, catalog: DataFrame, estimated_rows: int | None = None
) -> DataFrame:
    """Build the version history of quarterly averages for weekly and monthly series.

    A quarterly version lasts until the set of known non-null versions in the quarter changes. The change dates
    are numbered, and each period's value is exploded across the intervals it covers. Every mean is therefore
    computed from scratch, so an erroneous outlier leaves no floating-point error in later means.
    ``estimated_rows``, the approximate number of versions, is used to bound the rows per task.
    """
    high_frequency = Dimension(
        catalog.filter(F.col("frequency").isin("W", "M")).select("series_id"),
        "series_id",
    )
    spans = published(
        build_known_spans(
            high_frequency.join(versions, "left_semi", spread_by=["observation_date"])
        )
    )
    with_quarter = spans.withColumn("quarter", F.trunc("observation_date", "quarter"))
    partitioned = by_key(
        with_quarter, estimated_rows and 2 * estimated_rows, *_QUARTER_KEY
    )
    boundaries = partitioned.withColumn(
        "day", F.explode(F.array("known_from", F.date_add("known_to", 1)))
    )
    ranked = boundaries.withColumn(
        "run", F.dense_rank().over(Window.partitionBy(*_QUARTER_KEY).orderBy("day"))
    )
    rank_ranges = ranked.groupBy(
        *_QUARTER_KEY, "observation_date", "known_from", "known_to", "value"
    ).agg(F.min("run").alias("first"), F.max("run").alias("next"))

    # Each span is also emitted for the two adjacent intervals, only to set their end and start dates.
    exploded = rank_ranges.withColumn(
        "run", F.explode(F.sequence(F.col("first") - 1, "next"))
    )
    is_before = F.col("run") < F.col("first")
    is_after = F.col("run") == F.col("next")
    in_span = ~is_before & ~is_after
    history = exploded.groupBy(*_QUARTER_KEY, "run").agg(
        F.max(
            F.when(in_span, F.col("known_from")).when(
                is_after, F.date_add("known_to", 1)
            )
        ).alias("valid_from"),
        F.min(
            F.when(in_span, F.col("known_to")).when(
                is_before, F.date_sub("known_from", 1)
            )
        ).alias("valid_to"),
        F.count_if(in_span).alias("periods"),
        F.avg(F.when(in_span, F.col("value"))).alias("mean_value"),
        F.max(F.when(in_span, F.col("observation_date"))).alias("last_period"),
    )
    return history.filter(F.col("periods") > 0).drop("run")
