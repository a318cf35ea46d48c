"""Intermediate output of each load stage, for debugging where a value was changed or dropped.

Each function runs the production operators over a full stored table and returns the last
operator's output as flat columns. Rows identify their source line, and entries also their position.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, FEEDS, METADATA, TABLE_COLUMNS, Feed
from spokeflow.functions.json_values import json_type, format_value
from spokeflow.operators import documents, enrich, extract, formats, landing
from spokeflow.operators.cogroup import cogroup_by_station
from spokeflow.plans.extracts import (
    field_columns,
    union_feeds,
    read_enriched_readings,
    read_landed_documents,
    read_landed_records,
)
from spokeflow.session import new_scratch_path
from spokeflow.sinks import text
from spokeflow.sinks.warehouse import append_table, scratch_table
from spokeflow.sources.tables import read_feed_lines, read_table

_ENTRY_KEYS = ("line_id", "pos")


def extension_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each fetched file has an allowed extension."""
    accepted, rejected = landing.filter_allowed_files(
        read_table(spark, data_dir, "fetched_payloads")
    )
    all_files = accepted.unionByName(rejected, allowMissingColumns=True)
    return all_files.select(
        "fetch_id", "filename", F.col("reason").isNull().alias("accepted")
    )


def object_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target object name for each file with an allowed extension."""
    accepted, _ = landing.filter_allowed_files(
        read_table(spark, data_dir, "fetched_payloads")
    )
    return landing.add_object_name(accepted).select(
        "fetch_id", "filename", "object_name"
    )


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each line is a JSON object, and its ``stations`` and ``updated_at`` types."""
    parsed = _parse_feeds(spark, data_dir)
    return parsed.select(
        "feed",
        "line_id",
        "well_formed",
        json_type(F.col("stations")).alias("stations_type"),
        json_type(F.col("updated_at")).alias("updated_at_type"),
    )


def well_formed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that parse as a JSON object."""
    parsed = _parse_feeds(spark, data_dir)
    return documents.skip_malformed_lines(parsed).select(
        "feed", "line_id", "folder", "file_name"
    )


def coerced_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations and timestamps in each line after coercing single values to arrays."""
    parsed = _parse_feeds(spark, data_dir)
    coerced = documents.coerce_to_array(
        documents.coerce_to_array(parsed, "stations"), "updated_at"
    )
    return coerced.select(
        "feed",
        "line_id",
        F.array_size("stations").alias("entry_count"),
        F.array_size("updated_at").alias("time_count"),
    )


def valid_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the entries in each line that precede its first validation error."""
    validated = _validate_feeds(spark, data_dir)
    truncated = documents.keep_valid_prefix(
        validated.withColumn("entry_count", F.array_size("entries"))
    )
    return truncated.select(
        "feed", "line_id", "entry_count", F.array_size("entries").alias("kept_count")
    )


def faulty_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines from both feeds, with their full text."""
    availability, metadata = (
        documents.get_rejected_snapshots(
            read_landed_documents(spark, data_dir, feed), feed
        )
        for feed in FEEDS
    )
    rejects = availability.unionByName(metadata)
    return rejects.select("feed", "line_id", "reason", "pos", "fatal", "line_text")


def all_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode ``stations``, including entries after an error, and list each object's fields."""
    validated = _validate_feeds(spark, data_dir)
    return extract.explode_stations(validated, "entries").select(
        "feed", *_ENTRY_KEYS, _field_names()
    )


def non_null_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid metadata entries. Gaps in ``pos`` mark skipped null entries."""
    valid_docs = _read_valid_documents(spark, data_dir, METADATA)
    entries = extract.skip_null_stations(
        extract.explode_stations(valid_docs, "entries")
    )
    return entries.select(*_ENTRY_KEYS, _field_names())


def station_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid entry's raw ``id`` and its join key."""
    valid_docs = documents.keep_valid_prefix(_validate_feeds(spark, data_dir))
    entries = extract.extract_records(valid_docs, "entries")
    raw_id = format_value(F.col("fields")["id"]).alias("id")
    return entries.select("feed", *_ENTRY_KEYS, raw_id, "station_key")


def remaining_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid entry's field names after dropping its feed's nested fields."""

    def read_pruned_records(feed: Feed) -> DataFrame:
        raw_docs = _read_valid_documents(spark, data_dir, feed).withColumn(
            "records", F.col("entries")
        )
        return extract.extract_records(
            extract.drop_nested_fields(raw_docs, feed.dropped)
        )

    return union_feeds(read_pruned_records).select("feed", *_ENTRY_KEYS, _field_names())


def lifted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three fields flattened from each reading's ``availability`` object."""
    return _extract_flattened_fields(spark, data_dir, AVAILABILITY)


def lifted_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two fields flattened from each metadata record's ``center`` object."""
    return _extract_flattened_fields(spark, data_dir, METADATA)


def stamped_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's ``updated_at``, if any, and the document value that overwrites it."""
    raw_docs = _read_valid_documents(spark, data_dir, AVAILABILITY).withColumn(
        "records", F.col("entries")
    )
    entry_timestamps = F.transform("entries", lambda entry: entry["updated_at"])
    timestamped = extract.add_updated_at(raw_docs).withColumn(
        "own_times", entry_timestamps
    )
    return extract.extract_records(timestamped).select(
        *_ENTRY_KEYS,
        format_value(F.get("own_times", "pos")).alias("own_updated_at"),
        format_value(F.col("fields")["updated_at"]).alias("updated_at"),
    )


def station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup both feeds by station and serialize each page's readings and records as JSON."""
    pages = cogroup_by_station(
        *(read_feed_lines(spark, data_dir, feed) for feed in FEEDS)
    )

    def to_sorted_json(column: str) -> Column:
        json_strings = F.sort_array(
            F.transform(column, lambda record: F.to_json(record))
        )
        return F.concat(F.lit("["), F.concat_ws(",", json_strings), F.lit("]"))

    return pages.withColumns(
        {column: to_sorted_json(column) for column in ("readings", "records")}
    )


def matched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each reading matched a metadata record, and that record's title."""
    return read_enriched_readings(spark, data_dir).select(
        *_ENTRY_KEYS,
        "station_key",
        F.col("metadata").isNotNull().alias("matched"),
        *field_columns(("title",), record="metadata"),
    )


def merged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each reading with its metadata, which takes precedence, without filling defaults."""
    merged = enrich.merge_records(read_enriched_readings(spark, data_dir))
    return formats.format_record_text(merged).select(*_ENTRY_KEYS, "value")


def completed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merged record's table fields as strings, empty if missing from both sides."""
    with_defaults = enrich.fill_defaults(
        enrich.merge_records(read_enriched_readings(spark, data_dir))
    )
    return with_defaults.select(
        *_ENTRY_KEYS, *field_columns(tuple(TABLE_COLUMNS)), _field_names()
    )


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text sink's output line for each reading."""
    with_defaults = enrich.fill_defaults(
        enrich.merge_records(read_enriched_readings(spark, data_dir))
    )
    return formats.format_record_text(with_defaults).select(*_ENTRY_KEYS, "value")


def keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keyed text sinks' output line for each record in both feeds."""
    records = union_feeds(lambda feed: read_landed_records(spark, data_dir, feed))
    return formats.format_keyed_text(records).select("feed", *_ENTRY_KEYS, "value")


def table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with station name, capacity and location, in the warehouse schema."""
    return formats.to_table_rows(read_enriched_readings(spark, data_dir))


def written_joined_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the joined readings through the text sink."""
    return _round_trip_records(
        text.write_joined_text, read_enriched_readings(spark, data_dir)
    )


def written_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pre-join readings through the keyed text sink."""
    return _round_trip_records(
        text.write_keyed_text, read_landed_records(spark, data_dir, AVAILABILITY)
    )


def written_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all metadata records through the keyed text sink."""
    return _round_trip_records(
        text.write_keyed_text, read_landed_records(spark, data_dir, METADATA)
    )


def appended_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the typed rows to a new warehouse table and read them back."""
    table = scratch_table(spark)
    append_table(table_rows(spark, data_dir), table)
    return table.read(spark)


def _round_trip_records(
    write: Callable[[DataFrame, str], None], records: DataFrame
) -> DataFrame:
    path = new_scratch_path(records.sparkSession, "text")
    write(records, path)
    return text.read_record_text(records.sparkSession, path)


def _parse_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(
        lambda feed: documents.parse_snapshots(read_feed_lines(spark, data_dir, feed))
    )


def _validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_feeds(
        lambda feed: documents.validate_documents(
            read_feed_lines(spark, data_dir, feed), feed
        )
    )


def _read_valid_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    validated = documents.validate_documents(
        read_feed_lines(spark, data_dir, feed), feed
    )
    return documents.keep_valid_prefix(validated)


def _field_names() -> Column:
    return F.array_join(F.map_keys("fields"), ",").alias("field_names")


def _extract_flattened_fields(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    flattened = extract.flatten_nested(
        _read_valid_documents(spark, data_dir, feed), feed
    )
    leaf_columns = [
        format_value(F.col("fields")[name]).alias(name) for name in feed.leaves
    ]
    return extract.extract_records(flattened).select(*_ENTRY_KEYS, *leaf_columns)
