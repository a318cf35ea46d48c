"""Service-level metrics: when and for how long stations were empty, full or offline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.clock import HOUR, date_of, monday_of, interval_seconds
from spokeflow.operators.ranking import top_per_key
from spokeflow.operators.readings import (
    get_valid_samples,
    deduplicate_readings,
    station_state,
)
from spokeflow.operators.stations import get_latest_records
from spokeflow.sources.tables import dock_readings, station_records

STATES = ("normal", "empty", "full", "offline")


def find_episodes(readings: DataFrame, max_gap: int = HOUR) -> DataFrame:
    """Find runs of consecutive readings in the same abnormal state.

    ``ended_at`` is null if no reading follows the run within ``max_gap`` seconds.
    """
    runs = (
        deduplicate_readings(readings)
        .with_columns(state=station_state())
        .runs(["state"], max_gap)
    )
    has_observed_end = F.col("next_at") - F.col("last_at") <= interval_seconds(max_gap)
    return runs.rows.where("state <> 'normal'").select(
        "station_id",
        "started_at",
        "state",
        "last_at",
        F.when(has_observed_end, F.col("next_at")).alias("ended_at"),
        F.col("row_count").alias("reading_count"),
    )


def compute_state_durations(readings: DataFrame) -> DataFrame:
    """Sum the seconds spent in each state per station and day.

    A reading is valid until the next one, for at most an hour.
    """
    start = F.col("updated_at")
    end = F.col("until")
    midnight = F.col("midnight")

    def build_segment(segment_start: Column, segment_end: Column) -> Column:
        return F.struct(
            date_of(segment_start).alias("service_date"),
            (segment_end - segment_start).alias("length"),
        )

    def sum_seconds(condition: Column) -> Column:
        duration = F.sum(F.when(condition, F.col("length")))
        return F.coalesce(duration.cast("decimal(18,6)").cast("double"), F.lit(0.0))

    def aggregate_daily(df: DataFrame) -> DataFrame:
        segments = F.array(
            build_segment(start, F.least(end, midnight)), build_segment(midnight, end)
        )
        seconds_by_state = {
            state: sum_seconds(F.col("state") == state) for state in STATES
        }
        return (
            df.select("station_id", station_state().alias("state"), F.inline(segments))
            .where(F.col("length") > interval_seconds(0))
            .groupBy("station_id", "service_date")
            .agg(
                *(
                    seconds.alias(f"{state}_seconds")
                    for state, seconds in seconds_by_state.items()
                ),
                (seconds_by_state["normal"] / sum_seconds(F.lit(True))).alias(
                    "service_level"
                ),
            )
        )

    intervals = (
        deduplicate_readings(readings)
        .with_neighbours()
        .with_columns(
            until=F.least("next_updated_at", start + interval_seconds(HOUR)),
            midnight=F.date_add(date_of(start), 1).cast("timestamp_ntz"),
        )
    )
    return intervals.transform(aggregate_daily).rows


def rank_by_emptiness(
    readings: DataFrame, records: DataFrame, top_n: int = 5, min_samples: int = 24
) -> DataFrame:
    """Return the ``top_n`` in-service stations per folder and week by share of empty samples."""
    week_keys = ["folder", "week_start"]

    def aggregate_weekly(df: DataFrame) -> DataFrame:
        is_empty = (F.col("bikes") == 0) & (F.col("locks") > 0)
        return df.groupBy(*week_keys, "station_id").agg(
            F.count("*").alias("sample_count"),
            (F.count_if(is_empty) / F.count("*")).alias("empty_share"),
        )

    samples = get_valid_samples(readings).with_columns(
        week_start=monday_of(date_of("updated_at"))
    )
    station_metadata = get_latest_records(records).select(
        "station_id", "title", "in_service"
    )
    eligible = (
        samples.transform(aggregate_weekly)
        .rows.where(F.col("sample_count") >= min_samples)
        .join(station_metadata, "station_id", "left")
        .where(~F.col("in_service").eqNullSafe(False))
    )
    ranked = top_per_key(
        eligible, week_keys, [F.desc("empty_share"), "station_id"], top_n
    )
    return ranked.select(
        *week_keys, "place", "station_id", "title", "sample_count", "empty_share"
    )


def station_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period in which a station was empty, full or offline."""
    return find_episodes(dock_readings(spark, data_dir))


def daily_service_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share of observed time in which a station had a bike and a free lock."""
    return compute_state_durations(dock_readings(spark, data_dir))


def emptiest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequently empty stations per network and week."""
    return rank_by_emptiness(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )
