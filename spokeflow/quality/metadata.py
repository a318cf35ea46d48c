"""Data quality checks for station metadata and its consistency with the readings."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import date_of
from spokeflow.functions.geo import is_on_earth, ring_area_m2, ring_contains
from spokeflow.operators.joins import attach
from spokeflow.operators.readings import has_valid_counts
from spokeflow.operators.stations import get_first_records, join_record_as_of
from spokeflow.operators.timeline import Timeline
from spokeflow.sources.tables import dock_readings, station_records

# Maps each staleness flag to the columns it compares.
_STALENESS_COLUMNS = {
    "stale_service": ["in_service"],
    "stale_title": ["title"],
    "stale_locks": ["number_of_locks"],
    "stale_position": ["latitude", "longitude"],
}


def count_stale_readings(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Count readings per station whose as-of metadata differs from the station's first record."""
    first_records = get_first_records(records).select(
        "station_id",
        *(
            F.struct(*columns).alias(name)
            for name, columns in _STALENESS_COLUMNS.items()
        ),
    )
    # Compare each record once, then join only the flags to the much larger readings table.
    flagged = attach(records, first_records, ["station_id"]).withColumns(
        {
            name: F.struct(*columns) != F.col(name)
            for name, columns in _STALENESS_COLUMNS.items()
        }
    )
    flags = {name: F.col("record")[name] for name in _STALENESS_COLUMNS}
    is_stale = reduce(or_, flags.values())

    def aggregate_by_station(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id").agg(
            F.count("*").alias("reading_count"),
            *(F.count_if(flag).alias(name) for name, flag in flags.items()),
            F.count_if(is_stale).alias("stale_any"),
            F.min(F.when(is_stale, F.col("updated_at"))).alias("stale_since"),
        )

    matched = join_record_as_of(readings, flagged, list(flags)).where(
        "record IS NOT NULL"
    )
    return matched.transform(aggregate_by_station).rows


def compare_coverage(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Report whether each station appears in one or both feeds on each fetch date."""
    group_keys = ["station_id", date_of("fetched_at").alias("fetch_date")]
    reading_counts = readings.groupBy(group_keys).agg(
        F.count_distinct("reading_id").alias("reading_count")
    )
    record_counts = records.groupBy(group_keys).agg(F.count("*").alias("record_count"))
    has_any_metadata = F.max("record_count").over(Window.partitionBy("station_id")) > 0
    status = (
        F.when(F.col("reading_count") == 0, "metadata_only")
        .when(F.col("record_count") > 0, "matched")
        .when(has_any_metadata, "metadata_other_day")
        .otherwise("no_metadata")
    )
    daily_counts = reading_counts.join(
        record_counts, ["station_id", "fetch_date"], "full"
    )
    return daily_counts.fillna(0, ["reading_count", "record_count"]).withColumn(
        "status", status
    )


def compare_capacity(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Summarize the shortfall (as-of capacity minus bikes and free locks) per station and day."""
    capacity = F.col("record.number_of_locks")
    shortfall = F.col("shortfall")
    allows_overflow = F.col("overflow_capacity").eqNullSafe(True)

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "station_id", date_of("updated_at").alias("service_date")
        ).agg(
            F.count("*").alias("sample_count"),
            F.count_if(shortfall > 0).alias("short_samples"),
            F.count_if(shortfall < 0).alias("over_samples"),
            F.count_if((shortfall < 0) & ~allows_overflow).alias("unexplained_samples"),
            F.min(shortfall).alias("min_shortfall"),
            F.max(shortfall).alias("max_shortfall"),
            F.avg(shortfall).alias("mean_shortfall"),
        )

    return (
        join_record_as_of(readings, records, ["number_of_locks"], settled=True)
        .where(has_valid_counts() & (capacity > 0))
        .with_columns(shortfall=capacity - F.col("bikes") - F.col("locks"))
        .transform(aggregate_by_day)
        .rows
    )


def find_roster_changes(records: DataFrame) -> DataFrame:
    """Find stations added, removed or re-added between consecutive snapshots in each folder."""
    snapshots = (
        Timeline.of(
            records.select("folder", "fetched_at").distinct(), ["folder"], "fetched_at"
        )
        .with_neighbours()
        .rows.toDF("folder", "fetched_at", "snapshot_before", "snapshot_after")
    )
    station_snapshots = (
        Timeline.of(records, ["station_id", "folder"], "fetched_at")
        .keep_last(["fetched_at"])
        .with_neighbours()
        .rows.transform(attach, snapshots, ["folder", "fetched_at"])
    )
    # A station was added or removed if its previous or next snapshot differs from the folder's.
    previous_fetched_at = F.col("previous_fetched_at")
    addition = F.when(
        ~previous_fetched_at.eqNullSafe(F.col("snapshot_before")),
        F.struct(
            F.col("fetched_at"),
            F.col("snapshot_before").alias("previous_at"),
            F.when(previous_fetched_at.isNull(), "added")
            .otherwise("returned")
            .alias("change_kind"),
        ),
    )
    removal = F.when(
        ~F.col("next_fetched_at").eqNullSafe(F.col("snapshot_after")),
        F.struct(
            F.col("snapshot_after").alias("fetched_at"),
            F.col("fetched_at").alias("previous_at"),
            F.lit("removed").alias("change_kind"),
        ),
    )
    changes = station_snapshots.select(
        "folder", "station_id", F.inline(F.array_compact(F.array(addition, removal)))
    )
    return changes.select(
        "folder", "fetched_at", "station_id", "previous_at", "change_kind"
    )


def validate_bounds(records: DataFrame) -> DataFrame:
    """Validate ``bounds`` as a closed ring; report its area and whether it contains the center."""
    ring = F.col("bounds")
    status = (
        F.when(ring.isNull() | (F.size(ring) == 0), "missing")
        .when(~F.forall(ring, is_on_earth), "bad_point")
        .when(F.size(ring) < 4, "too_short")
        .when(F.element_at(ring, 1) != F.element_at(ring, -1), "open")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    contains_center = ring_contains(ring, F.col("latitude"), F.col("longitude"))
    return records.withColumn("status", status).select(
        "record_id",
        "station_id",
        "status",
        F.when(is_valid, ring_area_m2(ring)).alias("area_m2"),
        F.when(is_valid, contains_center).alias("center_inside"),
    )


def first_metadata_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings that get stale metadata when joined to each station's first record."""
    return count_stale_readings(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily coverage, flagging stations that are missing metadata or readings."""
    return compare_coverage(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def capacity_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare counts with declared capacity to detect broken locks and over-capacity stations."""
    return compare_capacity(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def snapshot_roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations added, removed or re-added between consecutive metadata snapshots."""
    return find_roster_changes(station_records(spark, data_dir))


def station_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the station boundary polygons, which the load drops without checking."""
    return validate_bounds(station_records(spark, data_dir))
