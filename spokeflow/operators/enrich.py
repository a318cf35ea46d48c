"""Enrich availability readings with station metadata."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.feeds import TABLE_COLUMNS
from spokeflow.functions.conversions import convert
from spokeflow.functions.plain_lines import is_valid_metadata, extract_station_ids
from spokeflow.functions.records import get_field_or_default, overlay, build_record
from spokeflow.operators.joins import Lookup, SinglePassLookup
from spokeflow.operators.ranking import first_row_per_key
from spokeflow.session import stored

_LINE_ORDER = ("file_name", "folder", "line_no")


def first_metadata_per_station(
    metadata: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate metadata by station, keeping the first record of the earliest file by name.

    Any ``within`` columns are added to the deduplication key.
    """
    return first_row_per_key(
        metadata, ["station_key", *within], get_record_sort_columns(metadata)
    )


def get_record_sort_columns(metadata: DataFrame) -> list[str]:
    """Return the columns that define the sort order of records."""
    tie_break = ["line_id"] if "line_id" in metadata.columns else []
    return [*_LINE_ORDER, "pos", *tie_break]


def prune_metadata_lines(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Materialize a subset of the metadata lines that preserves all errors and first records.

    Every line is validated. A line is dropped only if it is valid and all its stations appear in
    earlier valid lines with the same ``within`` values. This check is much cheaper than parsing.
    """
    keyed_lines = lines.withColumn(
        "line_key", F.xxhash64("folder", "file_name", "line_text")
    )
    station_ids = F.when(
        is_valid_metadata("line_text"),
        extract_station_ids("line_text").cast("array<int>"),
    )
    # A line with unknown station IDs gets its own window partition, so it is always kept.
    fallback_key = F.when(F.col("station_key").isNull(), F.col("line_key"))
    station_window = Window.partitionBy("station_key", "alone", *within).orderBy(
        *_LINE_ORDER
    )
    first_lines = (
        keyed_lines.withColumn("station_key", F.explode_outer(station_ids))
        .withColumn("alone", fallback_key)
        .withColumn("place", F.rank().over(station_window))
        .where("place = 1")
    )
    line_lookup = SinglePassLookup(
        first_lines.select("line_key").distinct(), ["line_key"]
    )
    return stored(line_lookup.attach_to(keyed_lines, "semi").select(lines.columns))


def build_metadata_lookup(metadata: DataFrame, within: Sequence[str] = ()) -> Lookup:
    """Build a reusable lookup with each station's first record in the ``metadata`` column.

    ``slots`` holds each table field's index in that record, which avoids a map search per reading.
    ``converted`` holds the non-string fields cast to their column types, and ``has_misfits`` is
    true if any of those casts fails.
    """
    join_keys = ["station_key", *within]
    field_names = F.map_keys("fields")
    field_indexes = F.struct(
        *(
            F.array_position(field_names, name).cast("int").alias(name)
            for name in TABLE_COLUMNS
        )
    )
    first_records = first_metadata_per_station(metadata, within).select(
        *join_keys,
        F.col("fields").alias("metadata"),
        field_indexes.alias("slots"),
        _typed_metadata_struct().alias("converted"),
        _has_cast_errors().alias("has_misfits"),
    )
    return SinglePassLookup(first_records, join_keys)


@cache
def _typed_metadata_struct() -> Column:
    dtypes = {name: dtype for name, dtype in TABLE_COLUMNS.items() if dtype != "string"}
    return F.struct(
        *(convert(F.col("fields")[name], dtypes[name]).alias(name) for name in dtypes)
    )


@cache
def _has_cast_errors() -> Column:
    def is_cast_error(name: Column, text: Column) -> Column:
        def fails_cast_to(dtype: str) -> Column:
            columns = [
                column
                for column, column_type in TABLE_COLUMNS.items()
                if column_type == dtype
            ]
            return F.when(name.isin(columns), convert(text, dtype).isNull())

        return (text != "") & F.coalesce(
            *map(fails_cast_to, sorted(set(TABLE_COLUMNS.values())))
        )

    return F.size(F.map_filter("fields", is_cast_error)) > 0


def enrich_availability(readings: DataFrame, metadata: DataFrame) -> DataFrame:
    """Left join each station's first record as ``metadata``, giving exactly one row per reading."""
    return build_metadata_lookup(metadata).attach_to(readings)


def merge_records(joined: DataFrame) -> DataFrame:
    """Merge ``metadata`` into ``fields``. Metadata values take precedence, even when null."""
    merged = overlay(F.col("fields"), F.col("metadata"))
    return joined.withColumn("fields", merged).drop("metadata", "slots", "converted")


def merged_field(name: str, default: str | None = None) -> Column:
    """Return a table field as ``merge_records`` would, without building the merged record."""
    fields = F.col("fields")
    metadata_index = F.col("slots")[name]
    reading_value = (
        fields[name]
        if default is None
        else get_field_or_default(fields, name, F.lit(default))
    )
    return F.when(
        metadata_index > 0, F.element_at(F.map_values("metadata"), metadata_index)
    ).otherwise(reading_value)


def extra_fields(record: Column) -> Column:
    """Return the fields of a record that are not in the table schema."""
    return F.map_filter(record, lambda name, _: ~name.isin(*TABLE_COLUMNS))


def fill_defaults(records: DataFrame) -> DataFrame:
    """Put table fields first in schema order, defaulting missing ones to "". Extra fields follow."""
    fields = F.col("fields")
    table_fields = build_record(
        {name: get_field_or_default(fields, name, F.lit("")) for name in TABLE_COLUMNS}
    )
    return records.withColumn(
        "fields", F.map_concat(table_fields, extra_fields(fields))
    )
