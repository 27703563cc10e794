"""Date arithmetic on timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    lit,
    months_between,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def timestamp_literal(value: datetime | date) -> Column:
    """Convert a naive UTC datetime, or a date at midnight, to a literal comparable with stored timestamps."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day(value: date) -> Column:
    return lit(value.isoformat()).cast("date")


def micros_between(start: Column, end: Column) -> Column:
    return ((end - start).cast("decimal(18, 6)") * 1_000_000).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(timestamp_literal(date(1970, 1, 1)), timestamp)


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional number of 86,400-second days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY


def local_day(timestamp: Column, zone: str) -> Column:
    """Return the calendar date in ``zone``. Twice as fast as ``convert_timezone``, which parses zones per row."""
    wall_time = from_utc_timestamp(timestamp_micros(epoch_micros(timestamp)), zone)
    return date_from_unix_date(
        floor(unix_seconds(wall_time) / SECONDS_PER_DAY).cast("int")
    )


def month_start(value: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month, without time zone conversion."""
    return trunc(value.cast("date"), "month")


def local_month(timestamp: Column, zone: str) -> Column:
    return month_start(local_day(timestamp, zone))


def month_label(month: Column | str) -> Column:
    """Format a month as ``yyyy-MM``. Grouping by date is cheaper, so operators format only after aggregating."""
    return date_format(month, "yyyy-MM")


def month_range(first: Column, last: Column) -> Column:
    """Return an array of the months from ``first`` to ``last``, inclusive."""
    offsets = sequence(lit(0), months_between(last, first).cast("int"))
    return transform(offsets, lambda offset: add_months(first, offset))
