"""Extract UTC calendar fields from epoch milliseconds.

Fields are computed arithmetically from the epoch value, independent of the session time zone.
Client clocks are unreliable, so a value outside the timestamp range yields null instead of
failing the job.
"""

from datetime import date
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    lit,
    lpad,
    month,
    pmod,
    timestamp_millis,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

from playmart.functions.columns import ColumnOrName, as_column, floor_div

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The last day boundary representable as a 64-bit microsecond timestamp.
_MAX_MILLIS = 2**63 // 1000 // DAY * DAY


class WeekdayNumbering(Enum):
    """Day-of-week numbering conventions used by the load jobs."""

    MONDAY_0 = "Monday 0 to Sunday 6"
    SUNDAY_0 = "Sunday 0 to Saturday 6"
    SUNDAY_1 = "Sunday 1 to Saturday 7"

    def of(self, day: Column) -> Column:
        """Return a date's weekday number in this convention."""
        if self is WeekdayNumbering.MONDAY_0:
            return weekday(day)
        return (
            dayofweek(day) - 1 if self is WeekdayNumbering.SUNDAY_0 else dayofweek(day)
        )


def epoch_millis(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds, for predicate pushdown."""
    return (day - date(1970, 1, 1)).days * DAY


def _if_in_range(millis: ColumnOrName, value: Column) -> Column:
    return when(as_column(millis).between(-_MAX_MILLIS, _MAX_MILLIS), value)


def _extract_time_part(millis: ColumnOrName, unit: int, period: int) -> Column:
    return (pmod(millis, lit(period)) / unit).cast("int")


def millis_to_timestamp(millis: ColumnOrName, cut_to: int = 1) -> Column:
    """Convert to a timestamp, truncated to a multiple of `cut_to` milliseconds."""
    millis = as_column(millis)
    truncated = millis if cut_to == 1 else millis - pmod(millis, lit(cut_to))
    return timestamp_millis(_if_in_range(millis, truncated))


def utc_date(millis: ColumnOrName) -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(_if_in_range(millis, floor_div(millis, DAY)).cast("int"))


def utc_hour(millis: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return _extract_time_part(millis, HOUR, DAY)


def utc_weekday(
    millis: ColumnOrName, numbering: WeekdayNumbering = WeekdayNumbering.MONDAY_0
) -> Column:
    """Return the day of the week in the given numbering."""
    return numbering.of(utc_date(millis))


def utc_week_start(millis: ColumnOrName) -> Column:
    """Return the date of the Monday that starts the week."""
    return trunc(utc_date(millis), "week")


def utc_month(millis: ColumnOrName) -> Column:
    """Format the month as 'yyyy-MM'."""
    return date_format(utc_date(millis), "yyyy-MM")


def format_utc(millis: ColumnOrName, with_millis: bool = False) -> Column:
    """Format the time as 'yyyy-MM-dd HH:mm:ss', appending '.SSS' if `with_millis` is set."""
    parts = [utc_date(millis).cast("string")]
    for separator, unit, period in (
        (" ", HOUR, DAY),
        (":", MINUTE, HOUR),
        (":", SECOND, MINUTE),
    ):
        parts += [
            lit(separator),
            lpad(_extract_time_part(millis, unit, period), 2, "0"),
        ]
    if with_millis:
        parts += [lit("."), lpad(_extract_time_part(millis, 1, SECOND), 3, "0")]
    return concat(*parts)


def year_and_month(millis: ColumnOrName) -> dict[str, Column]:
    """Return the year and month partition columns."""
    day = utc_date(millis)
    return {"year": year(day), "month": month(day)}


def calendar_fields(
    millis: ColumnOrName, numbering: WeekdayNumbering = WeekdayNumbering.MONDAY_0
) -> dict[str, Column]:
    """Return the hour, day of month, ISO week, month, calendar year and weekday columns."""
    day = utc_date(millis)
    return {
        "hour": utc_hour(millis),
        "day": dayofmonth(day),
        "week": weekofyear(day),
        "month": month(day),
        "year": year(day),
        "weekday": numbering.of(day),
    }
