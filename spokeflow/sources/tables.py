"""Readers for the feed tables. Each is a Parquet file or folder at ``data_dir/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spokeflow.feeds import AVAILABILITY, METADATA, Feed

_LINES_SCHEMA = (
    "line_id bigint, folder string, file_name string, line_no int, landed_at timestamp_ntz, "
    "line_text string"
)
_POINT_TYPE = "struct<latitude: double, longitude: double>"

SCHEMAS = {
    "availability_lines": _LINES_SCHEMA,
    "station_lines": _LINES_SCHEMA,
    "snapshot_files": "file_id bigint, folder string, file_name string, file_text string",
    "fetched_payloads": (
        "fetch_id bigint, folder string, filename string, content_type string, "
        "fetched_at timestamp_ntz, payload string"
    ),
    "dock_readings": (
        "reading_id bigint, station_id bigint, "
        "availability struct<bikes: bigint, locks: bigint, overflow_capacity: boolean>, "
        "updated_at timestamp_ntz, folder string, fetched_at timestamp_ntz"
    ),
    "station_records": (
        "record_id bigint, station_id bigint, in_service boolean, title string, subtitle string, "
        f"number_of_locks bigint, center {_POINT_TYPE}, bounds array<{_POINT_TYPE}>, folder string, "
        "fetched_at timestamp_ntz"
    ),
    "truck_depots": f"depot_id bigint, folder string, center {_POINT_TYPE}, truck_capacity bigint",
}

LINE_TABLES = {AVAILABILITY.name: "availability_lines", METADATA.name: "station_lines"}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS`` without transforming it."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream one of the tables in ``SCHEMAS`` from Parquet files as they land in ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def read_json_text_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table of JSON strings with at least one partition per core.

    Snapshots compress about 100x, so a table that Spark would read in a few tasks can still be
    expensive to parse. Tables that already have enough partitions are read without a shuffle.
    """
    df = read_table(spark, data_dir, table_name)
    min_partitions = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= min_partitions:
        return df
    return df.repartition(min_partitions, df.columns[0])


def read_feed_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the raw lines of one feed."""
    return read_json_text_table(spark, data_dir, LINE_TABLES[feed.name])


def flatten_readings(readings_df: DataFrame) -> DataFrame:
    """Flatten ``availability`` into ``bikes``, ``locks`` and ``overflow_capacity`` columns."""
    return readings_df.select("*", "availability.*").drop("availability")


def flatten_records(records_df: DataFrame) -> DataFrame:
    """Flatten ``center`` into ``latitude`` and ``longitude`` columns."""
    return records_df.select("*", "center.*").drop("center")


def dock_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed availability history, with one row per delivered station entry."""
    return flatten_readings(read_table(spark, data_dir, "dock_readings"))


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed metadata history, with one row per station entry and fetch."""
    return flatten_records(read_table(spark, data_dir, "station_records"))
