"""Strict conversions from feed text to column types. Invalid input yields null.

A plain cast is too lenient: it trims whitespace and accepts ``yes``, ``NaN`` or a bare date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.clock import MINUTE, interval_seconds
from spokeflow.functions.json_values import NUMBER

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def to_int(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def to_bigint(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    return F.when(text.rlike(rf"\A{NUMBER}\z"), text.try_cast("double"))


def to_boolean(text: Column) -> Column:
    return F.when(text.rlike(r"\A(?i:true|false)\z"), text.try_cast("boolean"))


def to_utc_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset to UTC, in any session time zone."""
    local_time = F.left(text, F.length(text) - 6).try_cast("timestamp_ntz")
    signed_hhmm = F.replace(F.right(text, F.lit(6)), F.lit(":")).try_cast("int")
    offset_minutes = (signed_hhmm / 100).cast("int") * 60 + signed_hhmm % 100
    return (
        F.when(~text.rlike(_TIMESTAMP_PATTERN), None)
        .when(text.endswith("+00:00"), local_time)
        .when(text.endswith("Z"), text.try_cast("timestamp_ntz"))
        .otherwise(local_time - offset_minutes * interval_seconds(MINUTE))
    )


_CONVERTERS = {
    "bigint": to_bigint,
    "double": to_double,
    "boolean": to_boolean,
    "timestamp_ntz": to_utc_time,
}


def convert(text: Column, column_type: str) -> Column:
    """Convert ``text`` to one of the warehouse table's column types."""
    return text if column_type == "string" else _CONVERTERS[column_type](text)
