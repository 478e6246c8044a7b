"""Strict parsers for raw string columns.

Spark's casts are lenient: they accept ``'2019'`` as a date and ``'12.5d'`` as a number. Every cast
here is therefore guarded by a format check. None of them raises, regardless of ANSI mode.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source formats for an unpublished value and for a decimal number.
MISSING_VALUE_MARKER = "."
NUMBER_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,2})?\z"


def _has_iso_date_format(name: str) -> Column:
    """Check for yyyy-MM-dd format and a year of at least 1, assuming the string casts to a date.

    Every raw row has three dates, and checking a few bytes is several times faster than a regex.
    """
    fifth_byte, eighth_byte, last_byte = (
        f"substring(binary(`{name}`), {position}, 1)" for position in (5, 8, 10)
    )
    return F.expr(
        f"octet_length(`{name}`) = 10 AND `{name}` >= '0001' AND {fifth_byte} = binary('-') AND {eighth_byte} = binary('-')"
        f" AND {last_byte} >= binary('0') AND {last_byte} <= binary('9')"
    )


def is_date(name: str) -> Column:
    """Return whether the column is a valid yyyy-MM-dd date. Null input yields false, not null."""
    return _has_iso_date_format(name) & F.col(name).try_cast("date").isNotNull()


def parse_date(name: str) -> Column:
    """Parse the column as a date, returning null if it fails :func:`is_date`."""
    return F.when(_has_iso_date_format(name), F.col(name).try_cast("date"))


def is_missing_value(name: str) -> Column:
    """Return whether the column is null or the missing value marker."""
    return F.col(name).isNull() | (F.col(name) == MISSING_VALUE_MARKER)


def is_valid_value(name: str) -> Column:
    """Return whether the column is a missing value or a decimal number."""
    return is_missing_value(name) | F.col(name).rlike(NUMBER_PATTERN)


def parse_value(name: str) -> Column:
    """Parse a column that passed :func:`is_valid_value` as a double. Missing values become null."""
    return F.when(F.col(name) != MISSING_VALUE_MARKER, F.col(name).try_cast("double"))


def evaluate_once(**columns: Column) -> Column:
    """Return a generator expression for ``select`` that evaluates each named column exactly once per row.

    The optimizer inlines a regular column's expression into every filter on it, and pushes those filters
    below joins. That pushdown hurts here, because parsing costs more than the join that reduces the row count.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )


def all_valid(checks: Mapping[str, Column]) -> Column:
    """Return whether a row passes every column's validation check."""
    return reduce(and_, checks.values())


def first_invalid_column(checks: Mapping[str, Column]) -> Column:
    """Return the name of the first column that fails validation, or null if none does."""
    return F.coalesce(
        *[F.when(~is_valid, F.lit(name)) for name, is_valid in checks.items()]
    )
