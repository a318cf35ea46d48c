"""Cleaned views of the typed availability history, shared by reports and models.

A *deduplicated reading* is the last-fetched row per station and feed time, so duplicates count once
and corrections replace earlier values. A *sample* is a deduplicated reading with valid counts. An
*hourly value* is a station's last sample in a clock hour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import HOUR, period_index, interval_seconds
from spokeflow.operators.timeline import Timeline

COUNT_COLUMNS = ("bikes", "locks", "overflow_capacity")

# A sudden jump in dock count by this factor indicates a faulty counter rather than real growth.
# Only estimates exclude such spikes, and each takes the factor as a parameter.
SPIKE_FACTOR = 3.0


def has_valid_counts() -> Column:
    """Return whether both counts are known. An unresponsive station reports -1."""
    return (F.col("bikes") >= 0) & (F.col("locks") >= 0)


def total_docks(prefix: str = "") -> Column:
    """Return the sum of a sample's bikes and free locks."""
    return F.col(f"{prefix}bikes").cast("double") + F.col(f"{prefix}locks")


def is_spike(hourly_docks: Column, factor: float = SPIKE_FACTOR) -> Column:
    """Return whether an hour's dock count exceeds ``factor`` times the station's baseline.

    This is a window function over rows of ``station_id, hour_no``. The baseline is the geometric
    mean of up to 24 preceding rows, so there is no lookahead and one spike does not mask the next.
    """
    trailing_window = (
        Window.partitionBy("station_id").orderBy("hour_no").rowsBetween(-24, -1)
    )
    baseline = F.exp(F.avg(F.log(hourly_docks)).over(trailing_window))
    return F.coalesce(hourly_docks > factor * baseline, F.lit(False))


def fill_ratio() -> Column:
    """Return the fraction of a sample's docks that hold a bike, or null if it reports no docks."""
    return F.try_divide("bikes", total_docks())


def station_state() -> Column:
    """Classify a reading as ``offline``, ``empty``, ``full`` or ``normal``."""
    has_bikes = F.col("bikes") > 0
    has_locks = F.col("locks") > 0
    return (
        F.when(has_bikes & has_locks, "normal")
        .when(has_bikes & (F.col("locks") == 0), "full")
        .when(has_locks & (F.col("bikes") == 0), "empty")
        .otherwise("offline")
    )


def deduplicate_readings(readings: DataFrame) -> Timeline:
    timestamped = readings.where(F.col("updated_at").isNotNull())
    timeline = Timeline.of(timestamped, ["station_id"], "updated_at")
    return timeline.keep_last(["updated_at"], order=["fetched_at", "reading_id"])


def get_valid_samples(readings: DataFrame) -> Timeline:
    return deduplicate_readings(readings).where(has_valid_counts())


def get_hourly_values(readings: DataFrame) -> Timeline:
    """Return hourly values with their ``hour_no``, at most one row per station and hour."""
    samples = get_valid_samples(readings).with_columns(
        hour_no=period_index("updated_at", HOUR)
    )
    return samples.keep_last(["hour_no"])


def compute_sample_deltas(timeline: Timeline, max_gap: int) -> Timeline:
    """Keep samples within ``max_gap`` seconds of the previous one and add the bike ``change``."""
    is_within_gap = F.col("updated_at") - F.col(
        "previous_updated_at"
    ) <= interval_seconds(max_gap)
    return (
        timeline.with_neighbours("bikes", "locks")
        .where(is_within_gap)
        .with_columns(change=F.col("bikes") - F.col("previous_bikes"))
    )


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute a ``profile`` of mean fill ratio by hour of day for stations with all 24 hours."""

    def aggregate_profiles(df: DataFrame) -> DataFrame:
        hourly_fill = F.array_sort(F.collect_list(F.struct("hour_of_day", "fill")))
        return (
            df.groupBy("station_id", F.hour("updated_at").alias("hour_of_day"))
            .agg(F.avg(fill_ratio()).alias("fill"))
            .where(F.col("fill").isNotNull())
            .groupBy("station_id")
            .agg(hourly_fill["fill"].alias("profile"))
            .where(F.size("profile") == 24)
        )

    return get_valid_samples(readings).transform(aggregate_profiles).rows
