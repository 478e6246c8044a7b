"""Expressions over validity intervals, the inclusive date ranges from ``valid_from`` to ``valid_to``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def contains_date(day: Column) -> Column:
    """Return whether the row's validity interval contains the date."""
    return day.between(F.col("valid_from"), F.col("valid_to"))


def known_on(
    as_of_date: Column, column_name: str = "value", among: Column | None = None
) -> Column:
    """Aggregate an observation's versions to get a column's value as of a date.

    If intervals overlap, the version with the latest ``valid_from`` is used. The result is null if
    no version covers the date. ``among`` is an optional filter on the rows considered.
    """
    eligible = (
        contains_date(as_of_date)
        if among is None
        else among & contains_date(as_of_date)
    )
    return F.max_by(column_name, F.when(eligible, F.col("valid_from")))
