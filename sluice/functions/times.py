"""Timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds; integers keep comparisons exact."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_whole_units(micros: Column, unit: int) -> Column:
    """Floor-divide ``micros`` by ``unit`` using integer arithmetic."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(unit)), F.lit(unit))


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    return F.timestamp_micros(
        to_whole_units(F.unix_micros(timestamp), period_micros) * period_micros
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        to_whole_units(F.unix_micros(timestamp), DAY).cast("int")
    )


def utc_midnight(day: date, days_later: int = 0) -> Column:
    """Return the start of a UTC day. Unlike :func:`utc_day`, this allows predicate pushdown."""
    return F.timestamp_micros(F.lit(((day - date(1970, 1, 1)).days + days_later) * DAY))


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of a timestamp's UTC week."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))


def parse_utc(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp, returning null if invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_utc(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC, appending six fractional digits if nonzero."""
    micros = F.unix_micros(timestamp)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    formatted = F.timestamp_add("SECOND", to_whole_units(micros, SECOND), epoch).cast(
        "string"
    )
    fraction = F.pmod(micros, F.lit(SECOND))
    digits = F.lpad(fraction.cast("string"), 6, "0")
    return F.when(fraction == 0, formatted).otherwise(
        F.concat(formatted, F.lit("."), digits)
    )
