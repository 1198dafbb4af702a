"""Timestamp and calendar expressions. All timestamps are ``timestamp_ntz`` values in UTC."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_SECOND = 1000
MILLIS_PER_HOUR = 3600 * MILLIS_PER_SECOND

# Inclusive bounds of years 1 to 9999, in epoch milliseconds.
EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)

_CALENDAR_FIELDS = {
    "hour": F.hour,
    "day": F.dayofmonth,
    "week": F.weekofyear,
    "month": F.month,
    "quarter": F.quarter,
    "year": F.year,
}


class WeekdayNumbering(Enum):
    """Day-of-week numbering conventions, named after the first day of the week and its number."""

    MONDAY_0 = "mon0"
    SUNDAY_0 = "sun0"
    SUNDAY_1 = "sun1"
    MONDAY_1 = "mon1"


def from_epoch_millis(millis: Column, floor_to: int = 1) -> Column:
    """Convert epoch milliseconds to a timestamp, floored to a multiple of ``floor_to`` milliseconds.

    Return null for values outside years 1 to 9999.
    """
    floored_millis = (
        millis - F.pmod(millis, F.lit(floor_to)) if floor_to > 1 else millis
    )
    timestamp = F.timestamp_add(
        "MILLISECOND", floored_millis, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return F.when(is_epoch_millis(millis), timestamp)


def is_epoch_millis(millis: Column) -> Column:
    """Check whether a value is in the range supported by :func:`from_epoch_millis`.

    Unlike a filter on the converted timestamp, this predicate can be pushed down to the scan.
    """
    return millis.between(*EPOCH_MILLIS_RANGE)


def floor_to_second(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds. Spark's ``date_trunc`` would convert it through the session time zone."""
    origin = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.timestamp_add(
        "SECOND", F.timestamp_diff("SECOND", origin, timestamp), origin
    )


def parse_zoned_time(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a zone offset and convert it to UTC. Return null if it is invalid."""
    return from_epoch_millis(F.unix_millis(F.try_to_timestamp(text, F.lit(pattern))))


def calendar_fields(timestamp: Column, *field_names: str) -> list[Column]:
    """Extract the requested fields: hour, day, week (ISO), month, quarter or year (calendar year)."""
    return [_CALENDAR_FIELDS[name](timestamp).alias(name) for name in field_names]


def weekday_number(timestamp: Column, numbering: WeekdayNumbering) -> Column:
    match numbering:
        case WeekdayNumbering.MONDAY_0:
            return F.weekday(timestamp)
        case WeekdayNumbering.MONDAY_1:
            return F.weekday(timestamp) + 1
        case WeekdayNumbering.SUNDAY_0:
            return F.dayofweek(timestamp) - 1
        case WeekdayNumbering.SUNDAY_1:
            return F.dayofweek(timestamp)


def is_weekend(timestamp: Column) -> Column:
    return weekday_number(timestamp, WeekdayNumbering.MONDAY_1) >= 6


def date_key(timestamp: Column) -> Column:
    """Return the integer date key (yyyyMMdd) for a timestamp."""
    return (
        F.year(timestamp) * 10_000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )
