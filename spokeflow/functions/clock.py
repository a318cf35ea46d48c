"""Date and time arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc`` and ``unix_timestamp`` convert such values through the session time zone, which
shifts them around daylight-saving transitions. These functions are independent of the time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Periods are counted from midnight on this Monday, so period indices are never negative.
_TIME_ORIGIN = datetime(1, 1, 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{seconds:d}' SECOND")


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end`` as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains ``timestamp``."""
    return F.floor(
        (_to_column(timestamp) - timestamp_literal(_TIME_ORIGIN)).cast("bigint")
        / period_seconds
    )


def period_start(index: Column | str, period_seconds: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_literal(_TIME_ORIGIN) + _to_column(index) * interval_seconds(
        period_seconds
    )


def date_of(timestamp: Column | str) -> Column:
    return _to_column(timestamp).cast("date")


def monday_of(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def hour_of_day(hour_index: Column | str) -> Column:
    """Return the hour of day (0 to 23) for an hourly ``period_index``."""
    return (_to_column(hour_index) % 24).cast("int")


def is_weekend(hour_index: Column | str) -> Column:
    """Return whether an hourly ``period_index`` falls on a Saturday or Sunday."""
    return _to_column(hour_index) % (7 * 24) >= 5 * 24
