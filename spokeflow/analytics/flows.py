"""Bike movements inferred from changes in station counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    HOUR,
    MINUTE,
    date_of,
    elapsed_seconds,
    hour_of_day,
    is_weekend,
    period_index,
    period_start,
    interval_seconds,
)
from spokeflow.operators.readings import (
    get_hourly_values,
    get_valid_samples,
    compute_sample_deltas,
)
from spokeflow.sources.tables import dock_readings

# A change this large and this fast at one station is attributed to a truck rather than riders.
TRUCK_MIN_BIKES = 8
TRUCK_MAX_SECONDS = 30 * MINUTE


def is_truck_visit() -> Column:
    """Check for a large, sudden change in bikes with an opposite change in free locks."""
    is_sudden = F.col("updated_at") - F.col("previous_updated_at") <= interval_seconds(
        TRUCK_MAX_SECONDS
    )
    has_opposite_lock_change = F.signum(
        F.col("locks") - F.col("previous_locks")
    ) == -F.signum("change")
    return (F.abs("change") >= TRUCK_MIN_BIKES) & is_sudden & has_opposite_lock_change


def compute_daily_flows(readings: DataFrame) -> DataFrame:
    """Sum bikes taken and returned per station and day, between samples at most an hour apart."""

    def aggregate_daily(df: DataFrame) -> DataFrame:
        day_keys = ["station_id", "service_date"]
        hourly_flows = df.groupBy(*day_keys, F.hour("updated_at").alias("hour")).agg(
            F.count("*").alias("steps"),
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
            F.sum(F.greatest("change", F.lit(0))).alias("returned"),
        )
        turnover = F.col("taken") + F.col("returned")
        busiest_sort_key = F.when(turnover > 0, F.struct(-turnover, "hour"))
        return hourly_flows.groupBy(day_keys).agg(
            F.sum("steps").alias("step_count"),
            F.sum("taken").alias("bikes_taken"),
            F.sum("returned").alias("bikes_returned"),
            (F.sum("returned") - F.sum("taken")).alias("net_change"),
            F.min_by("hour", busiest_sort_key).alias("busiest_hour"),
        )

    deltas = compute_sample_deltas(get_valid_samples(readings), HOUR).with_columns(
        service_date=date_of("updated_at")
    )
    return deltas.transform(aggregate_daily).rows


def find_truck_visits(readings: DataFrame) -> DataFrame:
    """Detect truck deliveries and collections.

    ``relieved`` is true for a delivery to an empty station or a collection from a full one.
    """
    is_delivery = F.col("change") > 0
    available_before = F.when(is_delivery, F.col("previous_bikes")).otherwise(
        F.col("previous_locks")
    )
    visits = compute_sample_deltas(
        get_valid_samples(readings), TRUCK_MAX_SECONDS
    ).where(is_truck_visit())
    return visits.rows.select(
        "station_id",
        "updated_at",
        F.col("previous_updated_at").alias("previous_at"),
        F.col("previous_bikes").alias("bikes_before"),
        F.col("bikes").alias("bikes_after"),
        F.when(is_delivery, "delivery").otherwise("collection").alias("direction"),
        (available_before == 0).alias("relieved"),
    )


def compute_docked_fleet(readings: DataFrame) -> DataFrame:
    """Sum docked bikes per folder and hour, using the rolling 24-hour maximum as the fleet size."""
    trailing_24h = Window.partitionBy("folder").orderBy("hour_no").rangeBetween(-23, 0)
    fleet_size = F.max("docked_bikes").over(trailing_24h)
    hourly_groups = get_hourly_values(readings).rows.groupBy("folder", "hour_no")
    return hourly_groups.agg(
        F.count("*").alias("station_count"),
        F.sum("bikes").alias("docked_bikes"),
        F.sum("locks").alias("free_locks"),
    ).select(
        "folder",
        period_start("hour_no", HOUR).alias("hour_start"),
        "station_count",
        "docked_bikes",
        "free_locks",
        fleet_size.alias("fleet_size"),
        (fleet_size - F.col("docked_bikes")).alias("bikes_in_use"),
    )


def estimate_lost_demand(readings: DataFrame) -> DataFrame:
    """Estimate pick-ups lost while empty and returns lost while full, per station and day.

    Demand is assumed to continue at the station's baseline rate: its rate when neither empty nor
    full, for the same hour of day and day type (weekday or weekend). A change in bikes counts as
    rides only as far as an opposite change in free locks matches it. Empty or full time with no
    baseline rate is reported as ``unrated_seconds``.
    """
    had_bikes = F.col("previous_bikes") > 0
    had_locks = F.col("previous_locks") > 0
    lock_change = F.col("locks") - F.col("previous_locks")
    duration = F.col("duration")
    was_normal = had_bikes & had_locks
    measures = {
        "normal_seconds": (was_normal, duration),
        "pickups": (
            was_normal,
            F.greatest(F.least(-F.col("change"), lock_change), F.lit(0)),
        ),
        "returns": (
            was_normal,
            F.greatest(F.least(F.col("change"), -lock_change), F.lit(0)),
        ),
        "empty_seconds": (had_locks & ~had_bikes, duration),
        "full_seconds": (had_bikes & ~had_locks, duration),
    }
    hourly_aggs = [
        F.sum(F.when(*case).otherwise(0)).alias(name) for name, case in measures.items()
    ]
    baseline_window = Window.partitionBy(
        "station_id", hour_of_day("hour_no"), is_weekend("hour_no")
    )
    baseline_seconds = F.sum("normal_seconds").over(baseline_window).cast("double")
    baseline_rates = {
        ride_col: F.try_divide(F.sum(ride_col).over(baseline_window), baseline_seconds)
        for ride_col in ("pickups", "returns")
    }
    unavailable_seconds = F.col("empty_seconds") + F.col("full_seconds")
    daily_metrics = {
        "empty_seconds": F.col("empty_seconds"),
        "full_seconds": F.col("full_seconds"),
        "lost_pickups": F.col("empty_seconds") * F.col("pickups"),
        "lost_returns": F.col("full_seconds") * F.col("returns"),
        "unrated_seconds": F.when(F.col("pickups").isNull(), unavailable_seconds),
    }

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("station_id", period_index("updated_at", HOUR).alias("hour_no"))
            .agg(*hourly_aggs)
            .withColumns(baseline_rates)
            .where(unavailable_seconds > 0)
            .groupBy(
                "station_id",
                date_of(period_start("hour_no", HOUR)).alias("service_date"),
            )
            .agg(
                *(
                    F.zeroifnull(F.sum(col)).cast("double").alias(name)
                    for name, col in daily_metrics.items()
                )
            )
        )

    deltas = compute_sample_deltas(get_valid_samples(readings), HOUR).with_columns(
        duration=elapsed_seconds("previous_updated_at", "updated_at")
    )
    return deltas.transform(aggregate_daily).rows


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rides each station lost per day while empty or full."""
    return estimate_lost_demand(dock_readings(spark, data_dir))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily pick-ups, returns and busiest hour."""
    return compute_daily_flows(dock_readings(spark, data_dir))


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sudden changes in a station's bike count that indicate a service truck visit."""
    return find_truck_visits(dock_readings(spark, data_dir))


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of docked and in-use bikes for each network."""
    return compute_docked_fleet(dock_readings(spark, data_dir))
