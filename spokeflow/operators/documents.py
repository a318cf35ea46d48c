"""Parse snapshot lines into validated documents, one row per line and without a shuffle.

A line is truncated at its first invalid station entry; earlier entries are kept. Every step passes
the caller's other columns through, so a row can always be traced to its source file.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.feeds import Feed
from spokeflow.functions import json_values
from spokeflow.functions.conversions import to_int

# Errors that indicate a change in the feed's schema rather than missing data.
FATAL_REASONS = ("not_object", "empty_updated_at", "bad_id")

_PARSED_COLUMNS = (
    "well_formed",
    "updated_at",
    "entries",
    "records",
    "reason",
    "fault_pos",
)


def parse_snapshots(lines: DataFrame) -> DataFrame:
    """Parse the first JSON value of each ``line_text``.

    Adds ``well_formed``, which is true if the value is an object, and that object's ``stations``
    and ``updated_at`` as marked JSON values. Its other members are ignored.
    """
    parsed = F.from_json(
        json_values.mark_values(F.col("line_text")),
        "stations string, updated_at string, unparsed string",
        {**json_values.STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "unparsed"},
    )
    document = F.col("document")
    well_formed = document.isNotNull() & document["unparsed"].isNull()
    members = {
        name: F.when(well_formed, document[name]) for name in ("stations", "updated_at")
    }
    return (
        lines.withColumn("document", parsed)
        .withColumns({"well_formed": well_formed, **members})
        .drop("document")
    )


def coerce_to_array(documents: DataFrame, field: str) -> DataFrame:
    """Parse ``field`` as an array, wrapping any other non-null value in a single-element array."""
    value = F.col(field)
    as_array = F.when(json_values.is_array(value), json_values.elements(value))
    return documents.withColumn(field, as_array.when(value.isNotNull(), F.array(value)))


def skip_malformed_lines(documents: DataFrame) -> DataFrame:
    """Drop lines that do not parse as a JSON object."""
    return documents.where("well_formed")


def add_validation_errors(documents: DataFrame, feed: Feed) -> DataFrame:
    """Replace ``stations`` with parsed ``entries`` and their validation errors in ``faults``.

    ``reason`` is the line's first error, or null if the line is valid. ``fault_pos`` is the 0-based
    index of the first invalid entry, or null if the line is valid or has a document-level error.
    """
    reason = (
        F.when(~F.col("well_formed"), "bad_json")
        .when(F.col("stations").isNull(), "no_stations")
        .otherwise(F.get(F.array_compact("faults"), 0))
    )
    return (
        documents.withColumn("entries", F.transform("stations", json_values.members))
        .withColumn("faults", _entry_errors(feed))
        .withColumn("reason", reason)
        .withColumn(
            "fault_pos", (F.array_position("faults", F.col("reason")) - 1).cast("int")
        )
        .drop("stations")
    )


@cache
def _entry_errors(feed: Feed) -> Column:
    return F.zip_with(
        "stations", "entries", lambda raw, entry: _entry_error(raw, entry, feed)
    )


def _entry_error(raw: Column, entry: Column, feed: Feed) -> Column:
    nested = entry[feed.nested]
    error = (
        F.when(raw.isNull(), None if feed.allows_null_entries else "null_station")
        .when(~json_values.is_object(raw), "not_object")
        .when(entry["id"].isNull(), "no_id")
        .when(nested.isNull() & F.map_contains_key(entry, feed.nested), "null_nested")
        .when(~json_values.is_object(nested), "not_object")
    )
    if feed.timed:
        error = error.when(F.col("updated_at").isNull(), "no_updated_at")
        error = error.when(F.size("updated_at") == 0, "empty_updated_at")
    return error.when(to_int(json_values.scalar_text(entry["id"])).isNull(), "bad_id")


def validate_entries(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines and record each entry's validation error, or null if it is valid."""
    documents = coerce_to_array(
        coerce_to_array(parse_snapshots(lines), "stations"), "updated_at"
    )
    return add_validation_errors(documents, feed)


def validate_documents(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's lines and record the first validation error of each."""
    return validate_entries(lines, feed).drop("faults")


def keep_valid_prefix(documents: DataFrame) -> DataFrame:
    """Keep only the entries before the first invalid one in each validated document."""
    valid_count = F.coalesce("fault_pos", F.array_size("entries"))
    return documents.withColumn("entries", F.slice("entries", 1, valid_count))


def is_fatal(reason: Column) -> Column:
    return reason.isin(*FATAL_REASONS)


def get_rejected_snapshots(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return the lines that failed validation, with ``feed, reason, pos, fatal``."""
    reason = F.col("reason")
    error = F.struct(
        reason, F.col("fault_pos").alias("pos"), is_fatal(reason).alias("fatal")
    )
    source_columns = [name for name in documents.columns if name not in _PARSED_COLUMNS]
    # Spark would push a plain filter below the parsing step and re-parse for every field reference.
    return documents.select(
        F.lit(feed.name).alias("feed"),
        *source_columns,
        F.inline(F.when(reason.isNotNull(), F.array(error))),
    )
