"""Definitions of the two station feeds and the schema of their target table."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Feed:
    """Rules for validating and flattening the station entries of one feed.

    Attributes:
        name: the feed identifier at the end of its file names.
        nested: the entry's nested object, whose leaf fields are promoted to the top level.
        leaves: a mapping from each flattened field name to its source leaf field.
        dropped: fields excluded from the flattened record.
        timed: whether documents must have an ``updated_at`` timestamp.
        allows_null_entries: whether a null entry is skipped instead of aborting its line.
    """

    name: str
    nested: str
    leaves: Mapping[str, str]
    dropped: tuple[str, ...]
    timed: bool
    allows_null_entries: bool


AVAILABILITY = Feed(
    name="availability",
    nested="availability",
    leaves={
        "availability_bikes": "bikes",
        "availability_locks": "locks",
        "availability_overflow_capacity": "overflow_capacity",
    },
    dropped=("availability",),
    timed=True,
    allows_null_entries=False,
)

METADATA = Feed(
    name="stations",
    nested="center",
    leaves={"station_center_lat": "latitude", "station_center_lon": "longitude"},
    dropped=("center", "bounds"),
    timed=False,
    allows_null_entries=True,
)

FEEDS = (AVAILABILITY, METADATA)

# The columns of the warehouse table. Text output prints the same fields first, in this order.
TABLE_COLUMNS = {
    "id": "bigint",
    "in_service": "boolean",
    "title": "string",
    "subtitle": "string",
    "number_of_locks": "bigint",
    "station_center_lat": "double",
    "station_center_lon": "double",
    "availability_bikes": "bigint",
    "availability_locks": "bigint",
    "availability_overflow_capacity": "boolean",
    "updated_at": "timestamp_ntz",
}

TABLE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in TABLE_COLUMNS.items()
)
