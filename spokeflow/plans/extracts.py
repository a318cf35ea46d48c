"""Queries over landed lines: parsed records, rejects, and both feeds cogrouped by station."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, FEEDS, METADATA, Feed
from spokeflow.operators.cogroup import cogroup_by_station, describe_cogroups
from spokeflow.operators.enrich import enrich_availability, get_record_sort_columns
from spokeflow.operators.extract import extract_records, find_rejects, read_documents
from spokeflow.session import new_scratch_path
from spokeflow.sinks.reports import REJECTS, Reports
from spokeflow.sinks.text import read_cogroups, write_cogroups
from spokeflow.sources.tables import read_feed_lines

_READING_FIELDS = ("id", *AVAILABILITY.leaves, "updated_at")
_METADATA_FIELDS = (
    "id",
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    *METADATA.leaves,
)


def read_landed_documents(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return read_documents(read_feed_lines(spark, data_dir, feed), feed)


def read_landed_records(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return extract_records(read_landed_documents(spark, data_dir, feed))


def read_enriched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_availability(
        *(read_landed_records(spark, data_dir, feed) for feed in FEEDS)
    )


def union_feeds(query: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union the results of ``query`` for both feeds, with a leading ``feed`` column."""
    availability, metadata = (
        query(f).select(F.lit(f.name).alias("feed"), "*") for f in FEEDS
    )
    return availability.unionByName(metadata)


def field_columns(names: tuple[str, ...], record: str = "fields") -> list[Column]:
    """Return the named record fields as columns. Missing fields are null."""
    return [F.col(record)[name].alias(name) for name in names]


def availability_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten availability entries before a line's first error into keyed, timestamped rows."""
    return _listed(
        read_landed_documents(spark, data_dir, AVAILABILITY),
        AVAILABILITY,
        _READING_FIELDS,
    )


def metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten non-null metadata entries before a line's first error into keyed rows."""
    return _listed(
        read_landed_documents(spark, data_dir, METADATA), METADATA, _METADATA_FIELDS
    )


def first_metadata_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's first record, which the join uses, and its total record count."""
    records = read_landed_records(spark, data_dir, METADATA)
    record = F.struct("file_name", "line_id", "pos", *field_columns(_METADATA_FIELDS))
    stations = records.groupBy("station_key").agg(
        F.min_by(record, F.struct(*get_record_sort_columns(records))).alias("first"),
        F.count("*").alias("record_count"),
    )
    return stations.select("station_key", "first.*", "record_count")


def availability_rejects(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine invalid availability lines under ``path`` and return each line's first error."""
    return _quarantine_rejects(spark, data_dir, AVAILABILITY, path)


def metadata_rejects(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Quarantine invalid metadata lines under ``path`` and return each line's first error."""
    return _quarantine_rejects(spark, data_dir, METADATA, path)


def cogroup_dump(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write both feeds, cogrouped by station, to ``path`` and return a summary of the output."""
    path = path or new_scratch_path(spark, "cogroups")
    write_cogroups(
        cogroup_by_station(*(read_feed_lines(spark, data_dir, feed) for feed in FEEDS)),
        path,
    )
    return describe_cogroups(read_cogroups(spark, path))


def _listed(
    documents: DataFrame, feed: Feed, output_fields: tuple[str, ...]
) -> DataFrame:
    def get_entry_keys(entry: Column) -> Column:
        return F.array_except(F.map_keys(entry), F.lit(list(feed.dropped)))

    # Fast-path lines do not retain their entries, so use the keys before the flattened fields.
    all_keys = F.map_keys("fields")
    first_leaf_pos = F.array_position(all_keys, next(iter(feed.leaves)))
    field_names = F.coalesce(
        F.get("own_names", "pos"), F.slice(all_keys, 1, first_leaf_pos - 1)
    )
    records = extract_records(
        documents.withColumn("own_names", F.transform("entries", get_entry_keys))
    )
    return records.select(
        "line_id",
        "pos",
        "station_key",
        *field_columns(output_fields),
        F.array_join(field_names, ",").alias("field_names"),
    )


def _quarantine_rejects(
    spark: SparkSession, data_dir: str, feed: Feed, path: str | None
) -> DataFrame:
    reports = Reports(spark, path)
    reports.add(REJECTS, find_rejects(read_feed_lines(spark, data_dir, feed), feed))
    rejects = reports.read(REJECTS).where(F.col("feed") == feed.name)
    return rejects.select("line_id", "folder", "file_name", "reason", "pos", "fatal")
