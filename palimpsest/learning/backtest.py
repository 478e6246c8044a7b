"""Backtest an AR(1) forecast on real-time and revised data to measure look-ahead bias."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from palimpsest.functions.calendar import date_literal
from palimpsest.functions.headline import TOLERANCE
from palimpsest.models.gold import compare_releases
from palimpsest.operators.joins import Dimension
from palimpsest.operators.versions import with_prior_rows
from palimpsest.sources.schemas import OBSERVATION_KEY
from palimpsest.sources.workspace import checkpoint

MIN_TRAINING_PAIRS = 12


def forecast_backtest(
    versions: DataFrame, tracked_series: Dimension, cutoff_date: date
) -> DataFrame:
    """Regress each series' headline on the prior period's headline and report the out-of-sample RMSE.

    The real-time model is fitted on headlines as of ``cutoff_date`` and predicts from first releases.
    The hindsight model is fitted on the latest values for the same periods and predicts from latest
    values. Both are evaluated on periods first released after the cutoff.
    """
    cutoff = date_literal(cutoff_date)
    pairs = checkpoint(
        _with_prior_headlines(
            compare_releases(versions, tracked_series, {"then": cutoff})
        )
    )

    coefficients = (
        pairs.dropna(subset=["y_then", "x_then", "y_latest", "x_latest"])
        .groupBy("series_id")
        .agg(
            F.count("*").alias("training_pairs"),
            F.least(F.stddev_pop("x_then"), F.stddev_pop("x_latest")).alias("spread"),
            F.regr_slope("y_then", "x_then").alias("slope_then"),
            F.regr_intercept("y_then", "x_then").alias("intercept_then"),
            F.regr_slope("y_latest", "x_latest").alias("slope_now"),
            F.regr_intercept("y_latest", "x_latest").alias("intercept_now"),
        )
        .filter(
            (F.col("training_pairs") >= MIN_TRAINING_PAIRS)
            & (F.col("spread") > TOLERANCE)
        )
    )

    is_complete = (
        F.col("y_first") + F.col("x_first") + F.col("y_latest") + F.col("x_latest")
    ).isNotNull()
    is_test = is_complete & (F.col("first_release_date") > cutoff)

    def compute_rmse(model_suffix: str, predictor: str) -> Column:
        predicted = F.col(f"intercept_{model_suffix}") + F.col(
            f"slope_{model_suffix}"
        ) * F.col(predictor)
        return F.sqrt(F.avg(F.when(is_test, (F.col("y_latest") - predicted) ** 2)))

    return (
        Dimension(coefficients, "series_id")
        .join(pairs, spread_by=["observation_date"])
        .groupBy("series_id")
        .agg(
            F.max("training_pairs").alias("training_pairs"),
            F.count_if(is_test).alias("test_pairs"),
            F.max("slope_then").alias("slope_then"),
            F.max("slope_now").alias("slope_now"),
            compute_rmse("then", "x_first").alias("rmse_real_time"),
            compute_rmse("now", "x_latest").alias("rmse_hindsight"),
        )
    )


def _with_prior_headlines(release_comparison: DataFrame) -> DataFrame:
    """Return each observation's headlines as ``y_<vintage>`` and its prior period's as ``x_<vintage>``."""
    is_current_period = F.col("own")
    headline_columns = [
        F.max(F.when(condition, F.col(f"{vintage}_headline"))).alias(
            f"{prefix}_{vintage}"
        )
        for vintage in ("first", "then", "latest")
        for prefix, condition in (("y", is_current_period), ("x", ~is_current_period))
    ]
    first_release_date = F.max(
        F.when(is_current_period, F.col("first_release_date"))
    ).alias("first_release_date")
    return (
        with_prior_rows(release_comparison)
        .groupBy(*OBSERVATION_KEY)
        .agg(first_release_date, *headline_columns)
    )
