"""Station occupancy: weekly profiles, rollups, resampling and outlier detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions import clock
from spokeflow.functions.clock import (
    HOUR,
    MINUTE,
    date_of,
    elapsed_seconds,
    period_start,
    interval_seconds,
)
from spokeflow.operators.readings import get_hourly_values, get_valid_samples
from spokeflow.operators.stations import get_latest_records
from spokeflow.sources.tables import dock_readings, station_records


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute bike counts and availability rates per station, weekday (1 is Monday) and hour."""

    def aggregate_by_weekday_hour(df: DataFrame) -> DataFrame:
        weekday = (F.weekday(date_of("updated_at")) + 1).alias("weekday")
        return df.groupBy(
            "station_id", weekday, F.hour("updated_at").alias("hour_of_day")
        ).agg(
            F.count("*").alias("sample_count"),
            F.avg("bikes").alias("mean_bikes"),
            # Spark's median buffers a count per distinct value, not every sample.
            F.median("bikes").alias("median_bikes"),
            (F.count_if(F.col("bikes") > 0) / F.count("*")).alias("bike_chance"),
            (F.count_if(F.col("locks") > 0) / F.count("*")).alias("lock_chance"),
        )

    return get_valid_samples(readings).transform(aggregate_by_weekday_hour).rows


def build_occupancy_cube(readings: DataFrame, records: DataFrame) -> DataFrame:
    """Aggregate occupancy over every combination of the folder, day and station size dimensions."""

    def aggregate_daily(df: DataFrame) -> DataFrame:
        service_date = date_of("updated_at").alias("service_date")
        return df.groupBy("station_id", "folder", service_date).agg(
            F.count("*").alias("samples"),
            F.count_if(F.col("bikes") == 0).alias("empty"),
            F.count_if(F.col("locks") == 0).alias("full"),
            F.sum(F.col("bikes").cast("double")).alias("bikes"),
            F.sum(F.col("locks").cast("double")).alias("locks"),
        )

    capacity = F.col("number_of_locks")
    size_class = (
        F.when(capacity > 30, "large")
        .when(capacity > 15, "medium")
        .when(capacity > 0, "small")
        .otherwise("unknown")
    )
    return (
        get_valid_samples(readings)
        .transform(aggregate_daily)
        .rows.join(
            get_latest_records(records).select("station_id", capacity),
            "station_id",
            "left",
        )
        .withColumn("size_class", size_class)
        .cube("folder", "service_date", "size_class")
        .agg(
            F.sum("samples").alias("sample_count"),
            F.count_distinct("station_id").alias("station_count"),
            F.sum("empty").alias("empty_samples"),
            F.sum("full").alias("full_samples"),
            F.try_divide(F.sum("bikes"), F.sum("bikes") + F.sum("locks")).alias(
                "fill_rate"
            ),
        )
    )


def resample(
    readings: DataFrame, step: int = 30 * MINUTE, max_gap: int = 2 * HOUR
) -> DataFrame:
    """Forward-fill each station's samples onto a regular grid with ticks ``step`` seconds apart.

    A sample expires once it is ``max_gap`` seconds old. Each sample is exploded into the ticks it
    covers, so long gaps add no cost and no calendar table join is needed.
    """
    sampled_at = F.col("updated_at")
    next_at = F.col("next_updated_at")

    def last_tick_before(timestamp: Column) -> Column:
        return clock.period_index(timestamp - F.expr("INTERVAL 1 MICROSECOND"), step)

    tick_ranges = (
        get_valid_samples(readings)
        .with_neighbours("bikes")
        .with_columns(
            first_tick=last_tick_before(sampled_at) + 1,
            last_tick=last_tick_before(
                F.least(next_at, sampled_at + interval_seconds(max_gap))
            ),
            gap=elapsed_seconds(sampled_at, next_at).cast("double"),
        )
        .where("first_tick <= last_tick")
    )
    gap_fraction = elapsed_seconds(sampled_at, "tick_at").cast("double") / F.col("gap")
    interpolated_delta = F.when(
        F.col("gap") <= max_gap, (F.col("next_bikes") - F.col("bikes")) * gap_fraction
    )
    return (
        tick_ranges.rows.withColumn(
            "tick", F.explode(F.sequence("first_tick", "last_tick"))
        )
        .withColumn("tick_at", period_start("tick", step))
        .select(
            "station_id",
            "tick_at",
            sampled_at.alias("sampled_at"),
            "bikes",
            "locks",
            (F.col("bikes") + interpolated_delta.otherwise(0.0)).alias(
                "interpolated_bikes"
            ),
        )
    )


def find_hourly_outliers(
    readings: DataFrame, threshold: float = 5, min_peers: int = 5
) -> DataFrame:
    """Find hourly values more than ``threshold`` median absolute deviations from the baseline.

    The baseline is the station's median for the same hour of day and day type (weekday or weekend).
    """
    # Each window partition has at most one value per day, however often the station reports.
    baseline_window = Window.partitionBy("station_id", "hour_of_day", "is_weekend")
    deviation = F.col("bikes") - F.col("usual_bikes")

    def filter_outliers(df: DataFrame) -> DataFrame:
        return (
            df.withColumns(
                {
                    "usual_bikes": F.median("bikes").over(baseline_window),
                    "peers": F.count("*").over(baseline_window),
                }
            )
            .withColumn("spread", F.median(F.abs(deviation)).over(baseline_window))
            .withColumn("score", deviation / F.greatest("spread", F.lit(1.0)))
            .where((F.col("peers") >= min_peers) & (F.abs("score") > threshold))
        )

    hourly_values = get_hourly_values(readings).with_columns(
        hour_of_day=clock.hour_of_day("hour_no"), is_weekend=clock.is_weekend("hour_no")
    )
    hour_start = period_start("hour_no", HOUR).alias("hour_start")
    return hourly_values.transform(filter_outliers).rows.select(
        "station_id", hour_start, "bikes", "usual_bikes", "spread", "score"
    )


def weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's typical availability by weekday and hour."""
    return compute_weekly_profile(dock_readings(spark, data_dir))


def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupancy by network, day and station size; a null dimension marks a subtotal."""
    return build_occupancy_cube(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def regular_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a half-hour grid, forward-filling for less than two hours."""
    return resample(dock_readings(spark, data_dir))


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a station had far more or fewer bikes than usual for that time."""
    return find_hourly_outliers(dock_readings(spark, data_dir))
