"""Expressions for the headline, the metric on which a series' revisions are measured.

Index levels shift whenever the base year changes, so those series are tracked by growth rate, which
is unaffected by rebasing. Rates and counts are tracked by level or by period-over-period change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from palimpsest.functions.calendar import periods_per_year

VALUE = "value"
CHANGE = "change"
PERCENT_CHANGE = "percent_change"
MEASURES = (VALUE, CHANGE, PERCENT_CHANGE)

# Differences up to this size are floating-point noise.
TOLERANCE = 1e-9


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base`` to ``value``, or null if the base is zero."""
    return 100 * (F.try_divide(value, base) - 1)


def headline(measure: Column, value: Column, prior: Column) -> Column:
    """Compute the headline from the current and prior period values. Return null for an unknown measure."""
    return (
        F.when(measure == VALUE, value)
        .when(measure == CHANGE, value - prior)
        .when(measure == PERCENT_CHANGE, percent_change(value, prior))
    )


def annualized(value: Column, prior: Column, frequency: Column) -> Column:
    """Return one period's growth as a compound annual rate, in percent."""
    return 100 * (F.pow(F.try_divide(value, prior), periods_per_year(frequency)) - 1)


def is_revised(difference: Column) -> Column:
    """Return whether the absolute difference exceeds the floating-point tolerance."""
    return F.abs(difference) > TOLERANCE


def is_flipped(first: Column, latest: Column) -> Column:
    """Return whether two values have opposite signs. Zero never counts as a sign flip."""
    return first * latest < 0


def share(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy the condition."""
    return F.avg(condition.cast("double"))
