"""The Huber estimate of location, solved exactly in one sorted pass instead of by iteration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.functions.headline import TOLERANCE

# Converts a median absolute deviation to a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826

# Residuals are clipped at this multiple of the scale, giving 95% efficiency relative to the mean on normal data.
CLIP = 1.345


def huber_location(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute each key's ``count``, ``median``, ``scale`` and the ``location`` where clipped residuals sum to zero.

    The sum of clipped residuals is a decreasing piecewise linear function of the location, with breakpoints
    where a value enters or leaves the clipping range. Running sums over the breakpoints find the segment that
    crosses zero. Each group is sorted in one task, so its size should be bounded, like the periods of a series.
    """
    group_window = Window.partitionBy(key_col)
    deviation = F.col(value_col) - F.col("median")
    has_scale = F.col("scale") > TOLERANCE
    # In scaled units the location is within CLIP of the median, so values beyond 2 * CLIP are always clipped.
    # Clamping them prevents precision loss from extreme outliers.
    scaled_deviation = F.greatest(
        F.lit(-2 * CLIP), F.least(F.lit(2 * CLIP), F.try_divide(deviation, "scale"))
    )
    breakpoints_df = (
        df.select(
            key_col,
            value_col,
            F.count("*").over(group_window).alias("count"),
            F.median(value_col).over(group_window).alias("median"),
        )
        .withColumn(
            "scale", MAD_TO_SIGMA * F.median(F.abs(deviation)).over(group_window)
        )
        .withColumn("enters", F.explode(F.array(F.lit(1), F.lit(-1))))
        .withColumn("at", scaled_deviation - F.col("enters") * CLIP)
    )

    ordered_window = group_window.orderBy("at", "enters")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    segments_df = breakpoints_df.withColumns(
        {
            "slope": F.sum("enters").over(running_window) - F.col("enters"),
            "length": F.col("at") - F.lag("at").over(ordered_window),
        }
    ).withColumn(
        "residual",
        F.col("count") * CLIP
        - F.sum(F.col("slope") * F.col("length")).over(running_window),
    )

    has_crossed_zero = (
        (F.col("residual") <= 0) & (F.col("slope") > 0) & (F.col("length") > 0)
    )
    root = F.min_by(
        F.col("at") + F.try_divide("residual", "slope"),
        F.when(has_crossed_zero, F.col("at")),
    )
    location = F.col("median") + F.when(has_scale, F.col("scale") * root).otherwise(0.0)
    return segments_df.groupBy(key_col, "count", "median", "scale").agg(
        location.alias("location")
    )
