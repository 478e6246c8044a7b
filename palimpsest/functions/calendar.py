"""Date, timestamp and reporting period expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open-ended intervals.
OPEN_END = date(9999, 12, 31)

# Number of periods per year for each supported frequency code.
PERIODS_PER_YEAR = {"W": 52, "M": 12, "Q": 4}
FREQUENCIES = tuple(PERIODS_PER_YEAR)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = 86_400_000_000


def date_literal(day: date) -> Column:
    """Return a date literal."""
    return F.lit(day.isoformat()).cast("date")


def open_end() -> Column:
    """Return :data:`OPEN_END` as a date literal."""
    return date_literal(OPEN_END)


def instant_literal(instant: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    tz_aware = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return F.timestamp_micros(F.lit((tz_aware - _EPOCH) // timedelta(microseconds=1)))


def to_utc_date(instant: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))


def days_elapsed(start: Column | str, end: Column | str) -> Column:
    """Return the time between two timestamps in fractional 24-hour days."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _MICROS_PER_DAY


def month_index(day: Column | str) -> Column:
    """Return a sequential month number, for computing differences in calendar months."""
    return F.year(day) * 12 + F.month(day)


def _months_per_period(frequency: Column) -> Column:
    return F.when(frequency == "M", 1).when(frequency == "Q", 3)


def shift_periods(day: Column, frequency: Column, periods: Column) -> Column:
    """Shift a date by whole periods, clamping to month end. Return null for an unsupported frequency."""
    shifted_by_months = F.add_months(day, periods * _months_per_period(frequency))
    return F.when(frequency == "W", F.date_add(day, periods * 7)).otherwise(
        shifted_by_months
    )


def periods_since(origin: Column, day: Column, frequency: Column) -> Column:
    """Return the zero-based index of the week, month or quarter containing ``day``, relative to ``origin``."""
    month_based_periods = (month_index(day) - month_index(origin)) / _months_per_period(
        frequency
    )
    return F.floor(
        F.when(frequency == "W", F.datediff(day, origin) / 7).otherwise(
            month_based_periods
        )
    ).cast("int")


def own_and_next_periods(day: Column, frequency: Column) -> Column:
    """Return an array of ``day`` followed by every date whose prior period is ``day``.

    There is usually one such successor. Because shifting back clamps to month end, 28 February has
    28 to 31 March, while 30 January has none. Dates with an unsupported frequency also have none.
    """
    next_period = F.add_months(day, _months_per_period(frequency))
    extra_days = F.when(
        day == F.last_day(day), F.datediff(F.last_day(next_period), next_period)
    ).otherwise(0)
    month_end_dates = F.slice(
        F.array(day, *[F.date_add(next_period, offset) for offset in range(4)]),
        1,
        extra_days + 2,
    )
    return (
        F.when(frequency == "W", F.array(day, F.date_add(day, 7)))
        .when(
            frequency.isin("M", "Q") & (F.dayofmonth(day) < 28),
            F.array(day, next_period),
        )
        .when(F.dayofmonth(next_period) == F.dayofmonth(day), month_end_dates)
        .otherwise(F.array(day))
    )


def periods_per_year(frequency: Column) -> Column:
    """Return the number of periods per year (52, 12 or 4), or null for an unsupported frequency."""
    return F.coalesce(
        *[F.when(frequency == code, count) for code, count in PERIODS_PER_YEAR.items()]
    )
