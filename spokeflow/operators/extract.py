"""Extract one flat record per station entry from snapshot lines, without a shuffle.

The steps operate on each line's ``records`` array, which is only exploded into rows at the end.
Values are marked JSON until ``stringify_values`` converts them to text. The column expressions are
large and reused for every batch, so they are cached.
"""

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, METADATA, Feed
from spokeflow.functions import json_values
from spokeflow.functions.plain_lines import (
    is_plain,
    is_valid_metadata,
    is_well_typed,
    extract_station_ids,
    plain_readings,
    strip_bounds,
)
from spokeflow.functions.records import get_field_or_default, overlay, build_record
from spokeflow.operators.documents import (
    validate_documents,
    keep_valid_prefix,
    get_rejected_snapshots,
)

_EMPTY_STATIONS_JSON = '{"stations":[]}'


def flatten_nested(documents: DataFrame, feed: Feed) -> DataFrame:
    """Build ``records`` from ``entries``, promoting the feed's nested fields to the top level.

    Missing nested fields default to an empty string; explicit nulls stay null.
    """
    return documents.withColumn("records", _flattened_records(feed))


@cache
def _flattened_records(feed: Feed) -> Column:
    def extract_leaf_fields(nested: Column) -> Column:
        empty = F.lit(json_values.VALUE_MARKER)
        return build_record(
            {
                name: get_field_or_default(nested, leaf, empty)
                for name, leaf in feed.leaves.items()
            }
        )

    nested_objects = F.transform(
        "entries", lambda entry: json_values.members(entry[feed.nested])
    )
    return F.zip_with(
        "entries", F.transform(nested_objects, extract_leaf_fields), overlay
    )


def drop_nested_fields(documents: DataFrame, names: Collection[str]) -> DataFrame:
    """Remove the named fields from the records, keeping all others, including unknown fields."""
    return documents.withColumn("records", _records_without_fields(tuple(names)))


@cache
def _records_without_fields(names: tuple[str, ...]) -> Column:
    return F.transform(
        "records", lambda record: F.map_filter(record, lambda key, _: ~key.isin(*names))
    )


def add_updated_at(documents: DataFrame) -> DataFrame:
    """Copy the document's first ``updated_at`` to each record, overwriting any existing value."""
    return documents.withColumn("records", _records_with_updated_at())


@cache
def _records_with_updated_at() -> Column:
    timestamp_field = build_record({"updated_at": F.get("updated_at", 0)})
    return F.transform("records", lambda record: overlay(record, timestamp_field))


def stringify_values(documents: DataFrame) -> DataFrame:
    """Convert the marked JSON values of the records to plain text."""
    return documents.withColumn("records", _stringified_records())


@cache
def _stringified_records() -> Column:
    def stringify_record(record: Column) -> Column:
        return F.transform_values(
            record, lambda _, value: json_values.format_value(value)
        )

    return F.transform("records", stringify_record)


def build_records(documents: DataFrame, feed: Feed) -> DataFrame:
    """Build the final ``records`` from ``entries``. A null entry produces a null record."""
    documents = drop_nested_fields(flatten_nested(documents, feed), feed.dropped)
    return stringify_values(add_updated_at(documents) if feed.timed else documents)


def read_documents(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return validated documents with ``records`` for the entries before the first error.

    Fast paths let most of the text bypass the general parser, so ``entries`` may be incomplete;
    use ``validate_documents`` to get them in full. Only invalid lines keep their ``line_text``.
    """
    lines = lines.withColumn("full_text", F.col("line_text"))
    if feed is AVAILABILITY:
        lines = lines.withColumn("is_plain", is_plain("full_text"))
        text_to_parse = F.when(F.col("is_plain"), _EMPTY_STATIONS_JSON).otherwise(
            F.col("full_text")
        )
        records = F.when(F.col("is_plain"), plain_readings("full_text")).otherwise(
            F.col("records")
        )
    else:
        text_to_parse = strip_bounds("full_text")
        records = F.col("records")
    validated = validate_documents(lines.withColumn("line_text", text_to_parse), feed)
    invalid_text = F.when(F.col("reason").isNotNull(), F.col("full_text"))
    return (
        build_records(keep_valid_prefix(validated), feed)
        .withColumns({"records": records, "line_text": invalid_text})
        .drop("is_plain", "full_text")
    )


def find_rejects(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's rejected snapshots. Lines that pass the fast-path check are not parsed."""
    if feed is AVAILABILITY:
        return get_rejected_snapshots(
            validate_documents(lines.where(~is_plain("line_text")), feed), feed
        )
    text_columns = {
        "full_text": F.col("line_text"),
        "line_text": strip_bounds("line_text"),
    }
    validated = validate_documents(
        lines.where(~is_valid_metadata("line_text")).withColumns(text_columns), feed
    )
    restored = validated.withColumn("line_text", F.col("full_text")).drop("full_text")
    return get_rejected_snapshots(restored, feed)


def explode_stations(documents: DataFrame, array_column: str = "records") -> DataFrame:
    """Explode ``array_column`` into one ``pos, fields`` row per element, keeping duplicates."""
    # With plain posexplode, Spark infers a filter on the array, which would parse lines twice.
    exploded = documents.select(
        "*", F.posexplode_outer(array_column).alias("pos", "fields")
    )
    return exploded.where(F.col("pos").isNotNull()).drop(array_column)


def skip_null_stations(records: DataFrame) -> DataFrame:
    """Drop the rows for null entries. The remaining rows keep their original ``pos``."""
    return records.where(F.col("fields").isNotNull())


def add_station_key(records: DataFrame) -> DataFrame:
    """Cast the validated ``id`` to an integer ``station_key``, so 7 and "007" share a key."""
    return records.withColumn("station_key", F.col("fields")["id"].try_cast("int"))


def extract_records(documents: DataFrame, array_column: str = "records") -> DataFrame:
    """Return one row per record, with the line's columns and ``pos, fields, station_key``."""
    return add_station_key(
        skip_null_stations(explode_stations(documents, array_column))
    )


def extract_availability(lines: DataFrame) -> DataFrame:
    """Extract one flat, keyed and timestamped reading per valid entry in availability lines."""
    return extract_records(read_documents(lines, AVAILABILITY))


def extract_metadata(lines: DataFrame) -> DataFrame:
    """Extract one flat, keyed record per valid entry in station metadata lines."""
    return extract_records(read_documents(lines, METADATA))


def extract_availability_for_counts(lines: DataFrame) -> DataFrame:
    """Return the rows of ``extract_availability`` for counting, without parsing well-typed lines.

    Readings from those lines are flagged ``is_well_typed`` and contain only the ``id`` field.
    """
    skip_parsing = F.col("is_well_typed")
    lines = lines.withColumn("is_well_typed", is_well_typed("line_text")).withColumns(
        {
            "ids": F.when(skip_parsing, extract_station_ids("line_text")),
            "line_text": F.when(skip_parsing, _EMPTY_STATIONS_JSON).otherwise(
                F.col("line_text")
            ),
        }
    )
    documents = build_records(
        keep_valid_prefix(validate_documents(lines, AVAILABILITY)), AVAILABILITY
    )
    id_only_records = F.transform(
        "ids", lambda station_id: build_record({"id": station_id})
    )
    return extract_records(
        documents.withColumn("records", F.coalesce(id_only_records, "records")).drop(
            "ids"
        )
    )
