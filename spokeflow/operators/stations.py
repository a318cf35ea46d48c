"""Views of the typed metadata history: a station's first, latest, or point-in-time record."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.geo import is_valid_position
from spokeflow.operators.ranking import last_row_per_key, first_row_per_key
from spokeflow.operators.timeline import Timeline

ATTRIBUTES = (
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    "latitude",
    "longitude",
)
_FETCH_ORDER = ("fetched_at", "record_id")


def get_first_records(records: DataFrame) -> DataFrame:
    return first_row_per_key(records, ["station_id"], _FETCH_ORDER)


def get_latest_records(records: DataFrame) -> DataFrame:
    return last_row_per_key(records, ["station_id"], _FETCH_ORDER)


def get_located_stations(records: DataFrame) -> DataFrame:
    """Return the latest records that have valid coordinates, adding those as ``position``."""
    stations = get_latest_records(records).withColumn(
        "position", F.struct("latitude", "longitude")
    )
    return stations.where(is_valid_position(F.col("position")))


def join_record_as_of(
    readings: DataFrame,
    records: DataFrame,
    columns: Sequence[str],
    time: str = "updated_at",
    settled: bool = False,
    sizes: DataFrame | None = None,
) -> Timeline:
    """As-of join each reading to the latest record fetched at or before ``time``.

    Adds a ``record`` struct of ``fetched_at``, ``record_id`` and ``columns``, null if none matches.
    Readings and records are unioned and sorted per station, and the latest record is forward-filled,
    so the cost is one sort regardless of how many records a station has.

    Args:
        settled: keep the last-fetched reading per station and time. By default readings are
            deduplicated by ``reading_id``.
        sizes: precomputed row counts per station across both inputs; see ``measure_key_skew``.
    """
    versions = records.select(
        "station_id",
        F.col("fetched_at").alias(time),
        F.struct(*_FETCH_ORDER, *columns).alias("record"),
    )
    combined = readings.withColumn("is_reading", F.lit(True)).unionByName(
        versions, allowMissingColumns=True
    )
    dedup_key = "is_reading" if settled else "reading_id"
    tiebreakers = ["fetched_at", "reading_id"] if settled else []
    return (
        Timeline.of(combined, ["station_id"], time, sizes)
        .keep_last([time, dedup_key], order=[dedup_key, *tiebreakers, "record"])
        .running("record", F.max)
        .where("is_reading")
        .transform(lambda df: df.drop("is_reading"))
    )
