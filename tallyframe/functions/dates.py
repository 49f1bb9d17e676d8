"""Date and reporting period helpers. None of them read the system clock or a time zone."""

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    datediff,
    expr,
    lit,
    pmod,
    raise_error,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, StringType

from tallyframe.functions.columns import quoted

# Timestamp format of the invoice export, e.g. 3/7/2010 9:05.
MONTH_FIRST_PATTERN = "M/d/yyyy H:m"


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def contains(self, day: Column) -> Column:
        """Return a range predicate that Spark can push down to a scan, unlike `year(day) == n`."""
        return day.between(self.start, self.end)


def calendar_year(year: int) -> Period:
    """Return the period from 1 January to 31 December."""
    return Period(date(year, 1, 1), date(year, 12, 31))


def year_to_date(as_of: date) -> Period:
    """Return the period from 1 January to `as_of`, inclusive."""
    return Period(date(as_of.year, 1, 1), as_of)


def trailing_weeks(as_of: date, weeks: int) -> Period:
    """Return the period of `7 * weeks` days ending on `as_of`."""
    return Period(as_of - timedelta(days=7 * weeks - 1), as_of)


def comparison_periods(as_of: date, months: int) -> tuple[Period, Period]:
    """Return the previous and current periods for a period-over-period comparison.

    The current period runs from `months` months before `as_of` through `as_of`. The previous period
    starts `2 * months` months before `as_of` and ends the day before the current one starts.
    """
    current_start = add_months(as_of, -months)
    previous = Period(add_months(as_of, -2 * months), current_start - timedelta(days=1))
    return previous, Period(current_start, as_of)


def add_months(day: date, months: int) -> date:
    """Add months to a date, clamping the day to the end of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    month_end = last_of_month(date(year, month + 1, 1))
    return month_end.replace(day=min(day.day, month_end.day))


def last_of_month(day: date) -> date:
    """Return the last day of the month containing `day`."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def is_in_dates(col_name: str, dates: Collection[date]) -> Column:
    """Check whether a date column is in `dates`. Unlike a join, this predicate prunes the scan."""
    if not dates:
        return lit(False)
    literals = ", ".join(f"DATE'{day.isoformat()}'" for day in dates)
    return expr(f"{quoted(col_name)} IN ({literals})")


def week_end(day: Column, reference_week_end: date) -> Column:
    """Return the last day of the week containing `day`, given any week-ending date."""
    return date_add(day, pmod(datediff(lit(reference_week_end), day), lit(7)))


def to_day(
    value: Column,
    data_type: DataType,
    pattern: str = MONTH_FIRST_PATTERN,
    strict: bool = True,
) -> Column:
    """Convert a date, a timestamp or a string formatted as `pattern` to a date.

    An unparseable string fails the job if `strict` is set and returns null otherwise, regardless
    of whether the session runs in ANSI mode.
    """
    if not isinstance(data_type, StringType):
        return value.cast("date")
    parsed_date = try_to_date(value, pattern)
    if not strict:
        return parsed_date
    error_message = concat(lit(f"not a date in the form {pattern}: "), value)
    return coalesce(parsed_date, when(value.isNotNull(), raise_error(error_message)))
