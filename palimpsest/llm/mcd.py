"""Per-group minimum covariance determinant (MCD) estimation using native Spark expressions.

A concentration step (C-step) refits on the fraction of a group closest to its current estimate, which lowers
the determinant (Rousseeuw and Van Driessen, 1999). Here each step is a single pass over the points: they are
aggregated into narrow distance buckets (shells), which are selected in order of increasing distance. As a
result, no task has to hold or sort an entire group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.operators.joins import Dimension

_MAX_ITERATIONS = 25
_CONVERGENCE_TOLERANCE = 0.01

# Buckets are log-spaced; each spans about a 3% increase in squared distance.
_SHELLS_PER_LOG = 32


def fit_mcd(
    points: DataFrame,
    std_floors: Mapping[str, float],
    support: float = 0.75,
    min_points: int = 50,
) -> DataFrame:
    """Fit a robust mean and covariance to the tightest ``support`` fraction of each ``group`` of size >= ``min_points``.

    ``std_floors`` maps each feature column to a standard deviation whose square is added to the covariance
    diagonal, so a near-constant feature doesn't make it singular. C-steps run from two initialisations, the
    means and the medians, and the result with the smaller determinant is kept. To score points, join them to
    the result and use ``squared_distance``.
    """
    features = list(std_floors)
    # Consistency correction: trimming a normal sample shrinks its covariance by this factor.
    shrinkage = (
        chi_square_cdf(chi_square_quantile(support, len(features)), len(features) + 2)
        / support
    )
    estimates = Dimension(
        _invert_covariance(_starts(points, features, min_points), std_floors), "group"
    )
    for _ in range(_MAX_ITERATIONS):
        updated = _concentration_step(
            estimates.join(points, spread_by=features), features, support, shrinkage
        )
        estimates = Dimension(_invert_covariance(updated, std_floors), "group")
        if estimates.rows.filter(
            F.abs(F.col("log_det_before") - F.col("log_det")) > _CONVERGENCE_TOLERANCE
        ).isEmpty():
            break
    rank = F.row_number().over(
        Window.partitionBy("group").orderBy(F.round("log_det", 6), "start")
    )
    return (
        estimates.rows.withColumn("rank", rank)
        .filter("rank = 1")
        .drop("rank", "start", "log_det_before")
    )


def squared_distance(features: Sequence[str]) -> Column:
    """Return the squared Mahalanobis distance between each row's point and its joined estimate."""
    terms = (
        f"{1 if a == b else 2} * ({a} - mean_{a}) * ({b} - mean_{b}) * inverse_{a}_{b}"
        for a, b in _covariance_pairs(features)
    )
    return F.expr(f"abs({' + '.join(terms)})")


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF with ``dof`` degrees of freedom at ``value``."""
    half, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + k) * math.log(half) - half - math.lgamma(shape + k + 1))
        for k in range(500)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert the chi-square CDF with ``dof`` degrees of freedom by bisection."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _covariance_pairs(features: Sequence[str]) -> list[tuple[str, str]]:
    return list(combinations_with_replacement(sorted(features), 2))


def _starts(points: DataFrame, features: Sequence[str], min_points: int) -> DataFrame:
    # Round to limit the number of distinct values the exact percentile has to track.
    agg_exprs = [
        f"percentile(round({name}, 2), array(0.25, 0.5, 0.75)) as quartiles_{name}"
        for name in features
    ]
    agg_exprs += [
        f"array(avg({name}), var_pop({name})) as moments_{name}" for name in features
    ]
    group_stats = points.groupBy("group").agg(
        F.count("*").alias("n"), *map(F.expr, agg_exprs)
    )
    starts = group_stats.filter(F.col("n") >= min_points).withColumn(
        "start", F.explode(F.lit(["means", "medians"]))
    )
    means = [
        f"if(start = 'means', moments_{a}[0], quartiles_{a}[1]) as mean_{a}"
        for a in features
    ]
    variance = "if(start = 'means', moments_{0}[1], pow((quartiles_{0}[2] - quartiles_{0}[0]) / 1.349, 2))"
    scatter = [
        f"{variance.format(a) if a == b else '0D'} as scatter_{a}_{b}"
        for a, b in _covariance_pairs(features)
    ]
    return starts.selectExpr("group", "start", "n", *means, *scatter)


def _concentration_step(
    joined_points: DataFrame, features: Sequence[str], support: float, shrinkage: float
) -> DataFrame:
    """Re-estimate the mean and covariance from the nearest points, giving the outermost bucket a fractional weight."""
    terms = {f"mean_{name}": name for name in features} | {
        f"product_{a}_{b}": f"{a} * {b}" for a, b in _covariance_pairs(features)
    }
    keys = ["group", "start", "n", "log_det"]
    bucket = F.floor(_SHELLS_PER_LOG * F.log(squared_distance(features) + 1e-3)).alias(
        "shell"
    )
    sums = [F.expr(f"sum({term}) as {name}") for name, term in terms.items()]
    buckets = joined_points.groupBy(*keys, bucket).agg(
        F.count("*").alias("points"), *sums
    )

    n_closer = F.sum("points").over(
        Window.partitionBy("group", "start").orderBy("shell")
    ) - F.col("points")
    included_fraction = F.least(
        F.lit(1.0), (support * F.col("n") - n_closer) / F.col("points")
    )
    nearest = buckets.withColumn(
        "weight", included_fraction / (support * F.col("n"))
    ).filter("weight > 0")
    moments = nearest.groupBy(*keys).agg(
        *(F.expr(f"sum(weight * {name}) as {name}") for name in terms)
    )
    scatter = [
        f"(product_{a}_{b} - mean_{a} * mean_{b}) / {shrinkage}D as scatter_{a}_{b}"
        for a, b in _covariance_pairs(features)
    ]
    means = [f"mean_{name}" for name in features]
    return moments.selectExpr(
        "group", "start", "n", "log_det as log_det_before", *means, *scatter
    )


def _invert_covariance(
    estimates: DataFrame, std_floors: Mapping[str, float]
) -> DataFrame:
    """Regularise each covariance and replace it with its inverse and log determinant, using the sweep operator."""
    pairs = _covariance_pairs(list(std_floors))
    other_cols = [name for name in estimates.columns if not name.startswith("scatter_")]

    def cov_col(a: str, b: str) -> str:
        return f"scatter_{min(a, b)}_{max(a, b)}"

    def build_sweep_expr(a: str, b: str, pivot: str) -> str:
        if pivot in (a, b):
            return f"{-1 if a == b else cov_col(a, b)} / {cov_col(pivot, pivot)}"
        return f"{cov_col(a, b)} - {cov_col(a, pivot)} * {cov_col(pivot, b)} / {cov_col(pivot, pivot)}"

    regularised = [
        f"{cov_col(a, b)} + {std_floors[a] ** 2 * (a == b)}D as {cov_col(a, b)}"
        for a, b in pairs
    ]
    estimates = estimates.selectExpr(*other_cols, "0D as log_det", *regularised)
    for pivot in std_floors:
        sweep_exprs = [
            f"{build_sweep_expr(a, b, pivot)} as {cov_col(a, b)}" for a, b in pairs
        ]
        estimates = estimates.selectExpr(
            *other_cols,
            f"log_det + ln({cov_col(pivot, pivot)}) as log_det",
            *sweep_exprs,
        )
    return estimates.selectExpr(
        *other_cols,
        "log_det",
        *(f"-{cov_col(a, b)} as inverse_{a}_{b}" for a, b in pairs),
    )
