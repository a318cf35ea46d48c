"""Jobs that enrich the typed history with metadata and compact it for long-term storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import FEEDS, TABLE_COLUMNS
from spokeflow.operators.joins import Lookup
from spokeflow.operators.readings import COUNT_COLUMNS, deduplicate_readings
from spokeflow.operators.stations import (
    ATTRIBUTES,
    get_first_records,
    join_record_as_of,
)
from spokeflow.operators.timeline import Timeline
from spokeflow.session import new_scratch_path, stored, get_sort_task_count
from spokeflow.sinks.warehouse import WarehouseTable, append_table, scratch_table
from spokeflow.sources.tables import dock_readings, station_records


def join_first_record(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Join each reading, including duplicates, to its station's first record as a warehouse row.

    Large results are sorted by station so that each file encodes a station's record only once.
    In arrival order, the station names of a large fleet overflow Parquet's dictionaries.
    """
    lookup = Lookup(
        get_first_records(records).select("station_id", *ATTRIBUTES), ["station_id"]
    )
    column_mapping = {
        leaf: name for feed in FEEDS for name, leaf in feed.leaves.items()
    }
    # If the lookup is too large to broadcast, the join already sorts the readings by station.
    if lookup.is_small and (
        num_partitions := get_sort_task_count(readings.sparkSession, readings.count())
    ):
        sort_columns = ["station_id", "updated_at"]
        repartitioned_df = readings.repartitionByRange(num_partitions, *sort_columns)
        joined = lookup.attach_to(repartitioned_df).sortWithinPartitions(sort_columns)
    else:
        joined = lookup.attach_to(readings)
    return joined.withColumnsRenamed({"station_id": "id", **column_mapping}).select(
        *TABLE_COLUMNS
    )


def join_point_in_time_record(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Join each distinct reading to the latest station record as of its event time."""
    columns = ["in_service", "title", "number_of_locks", "latitude", "longitude"]
    joined = join_record_as_of(readings, records, columns).rows
    record_columns = [
        F.col("record")[name].alias(name) for name in ("record_id", *columns)
    ]
    return joined.select(
        "reading_id", "station_id", "updated_at", "bikes", "locks", *record_columns
    )


def build_station_versions(records: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of station attributes, with versions numbered from 1."""
    versions = (
        Timeline.of(records, ["station_id"], "fetched_at")
        .keep_last(["fetched_at"], order=["record_id"])
        .runs(ATTRIBUTES)
        .with_columns(version_no=F.lit(1))
        .running("version_no", F.sum)
    )
    return versions.rows.select(
        "station_id",
        F.col("version_no").cast("int"),
        F.col("started_at").alias("valid_from"),
        F.col("next_at").alias("valid_to"),
        *ATTRIBUTES,
        F.col("row_count").alias("fetch_count"),
    )


def run_length_encode_readings(readings: DataFrame) -> DataFrame:
    """Return one row per run of equal counts, from which deduplicated readings can be restored."""
    runs = deduplicate_readings(readings).runs(COUNT_COLUMNS).rows
    return runs.select(
        "station_id",
        F.col("started_at").alias("valid_from"),
        F.col("last_at").alias("last_seen"),
        F.col("next_at").alias("valid_to"),
        *COUNT_COLUMNS,
        F.col("row_count").alias("reading_count"),
    )


def enrich_typed_history(
    spark: SparkSession, data_dir: str, table: WarehouseTable | None = None
) -> DataFrame:
    """Backfill the warehouse table from the typed history and return the table's contents."""
    table = table or scratch_table(spark)
    enriched = join_first_record(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )
    append_table(enriched, table)
    return table.read(spark)


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with the station metadata that was valid at its event time."""
    return join_point_in_time_record(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def station_version_history(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the station versions and their validity intervals to ``path`` and read them back."""
    versions = build_station_versions(station_records(spark, data_dir))
    return stored(versions, path or new_scratch_path(spark, "station-versions"))


def change_only_log(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the run-length encoded reading history to ``path`` and read it back."""
    runs = run_length_encode_readings(dock_readings(spark, data_dir))
    return stored(runs, path or new_scratch_path(spark, "change-log"))
