"""Data quality checks for availability history: outages, lag, duplicates and stuck counters."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    date_of,
    elapsed_seconds,
    period_index,
    interval_seconds,
)
from spokeflow.operators.joins import attach
from spokeflow.operators.ranking import running_total
from spokeflow.operators.readings import COUNT_COLUMNS, get_valid_samples
from spokeflow.operators.timeline import Timeline
from spokeflow.session import checkpointed
from spokeflow.sources.tables import dock_readings

_STATION_TIME_KEYS = ("station_id", "updated_at")


def find_outages(
    readings: DataFrame, min_gap: int = HOUR, max_age: int = 7 * DAY
) -> DataFrame:
    """Find gaps of over ``min_gap`` seconds in each folder's feed timestamps and classify them.

    Timestamps in the future or over ``max_age`` seconds old at fetch time are ignored. If the
    collector fetched anything during a gap the feed was stale; otherwise the collector was down.
    """
    fetches = checkpointed(
        readings.select("folder", "updated_at", "fetched_at").distinct()
    )
    # An outage cannot fit in a min_gap-wide bucket, so only its first and last timestamps matter.
    buckets = (
        fetches.where(elapsed_seconds("updated_at", "fetched_at").between(0, max_age))
        .groupBy("folder", period_index("updated_at", min_gap))
        .agg(
            F.min("updated_at").alias("first_at"),
            F.max("updated_at").alias("gap_start"),
        )
    )
    next_timestamp = F.lead("first_at").over(
        Window.partitionBy("folder").orderBy("first_at")
    )
    gap_hours = F.sequence(
        period_index("gap_start", HOUR), period_index("gap_end", HOUR)
    )
    fetch_times = fetches.select(
        "folder", period_index("fetched_at", HOUR).alias("hour_no"), "fetched_at"
    ).distinct()
    # Exclude the fetch that delivered the last pre-gap update, which occurs just after gap_start.
    fetched_in_gap = (
        F.col("fetched_at") > F.col("gap_start") + interval_seconds(MINUTE)
    ) & (F.col("fetched_at") < F.col("gap_end"))
    cause = F.when(F.col("fetch_count") == 0, "collector_down").otherwise("feed_stale")
    return (
        buckets.select("folder", "gap_start", next_timestamp.alias("gap_end"))
        .withColumn(
            "gap_seconds", elapsed_seconds("gap_start", "gap_end").cast("double")
        )
        .where(F.col("gap_seconds") > min_gap)
        .withColumn("hour_no", F.explode(gap_hours))
        .join(fetch_times, ["folder", "hour_no"], "left")
        .groupBy("folder", "gap_start", "gap_end", "gap_seconds")
        .agg(F.count_if(fetched_in_gap).alias("fetch_count"))
        .withColumn("cause", cause)
    )


def measure_lags(readings: DataFrame, late_threshold: int = HOUR) -> DataFrame:
    """Summarize the lag of distinct readings per folder and fetch date, with exact percentiles."""
    group_keys = ["folder", "fetch_date"]
    lag = F.col("lag")
    reading_count = F.col("readings")
    histogram = checkpointed(
        readings.select("reading_id", "folder", "updated_at", "fetched_at")
        .distinct()
        .groupBy(
            "folder",
            date_of("fetched_at").alias("fetch_date"),
            elapsed_seconds("updated_at", "fetched_at").alias("lag"),
        )
        .agg(F.count("*").alias("readings"))
    )

    def count_readings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, reading_count).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        reaches_rank = F.col("up_to") * 100 >= F.col("ranked") * percent
        return F.min(F.when(reaches_rank, lag)).cast("double")

    totals = histogram.groupBy(group_keys).agg(
        F.sum(reading_count).alias("reading_count"),
        count_readings_if(lag.isNull()).alias("undated_count"),
        count_readings_if(lag < 0).alias("ahead_count"),
        count_readings_if(lag > late_threshold).alias("late_count"),
        count_readings_if(lag >= 0).alias("ranked"),
    )
    percentiles = (
        running_total(
            histogram.where(lag >= 0), group_keys, ["lag"], reading_count, "up_to"
        )
        .transform(attach, totals.select(*group_keys, "ranked"), group_keys)
        .groupBy(group_keys)
        .agg(
            compute_percentile(50).alias("median_lag"),
            compute_percentile(99).alias("p99_lag"),
            compute_percentile(100).alias("max_lag"),
        )
    )
    return totals.drop("ranked").join(percentiles, group_keys, "left")


def find_duplicates(readings: DataFrame) -> DataFrame:
    """Find duplicate station timestamps and label each ``reload``, ``refetch`` or ``conflict``."""
    timestamped = readings.where(F.col("updated_at").isNotNull())
    timeline = Timeline.of(timestamped, ["station_id"], "updated_at")
    # Filter to the few duplicated keys before counting distinct values.
    duplicates = timeline.transform(
        _find_duplicates_by_window, _find_duplicates_by_count
    )
    return duplicates.transform(_summarize_duplicates).rows


def _find_duplicates_by_window(rows: DataFrame) -> DataFrame:
    timestamp = F.col("updated_at")
    window = Window.partitionBy("station_id").orderBy("updated_at")
    is_duplicate = (F.lag(timestamp).over(window) == timestamp) | (
        F.lead(timestamp).over(window) == timestamp
    )
    return (
        rows.withColumn("is_repeated", is_duplicate)
        .where("is_repeated")
        .drop("is_repeated")
    )


def _find_duplicates_by_count(rows: DataFrame) -> DataFrame:
    duplicate_keys = (
        rows.groupBy(*_STATION_TIME_KEYS).count().where("count > 1").drop("count")
    )
    return attach(rows, duplicate_keys, _STATION_TIME_KEYS, "semi")


def _summarize_duplicates(rows: DataFrame) -> DataFrame:
    deliveries = rows.groupBy(
        *_STATION_TIME_KEYS, *COUNT_COLUMNS, "fetched_at", "reading_id"
    ).agg(F.count("*").alias("copies"))
    variants = deliveries.groupBy(*_STATION_TIME_KEYS, *COUNT_COLUMNS).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("deliveries"),
        F.max(F.struct("fetched_at", "reading_id")).alias("last"),
    )
    kind = (
        F.when(F.count("*") > 1, "conflict")
        .when(F.sum("deliveries") > 1, "refetch")
        .otherwise("reload")
    )
    return variants.groupBy(*_STATION_TIME_KEYS).agg(
        F.sum("copies").alias("row_count"),
        F.sum("deliveries").alias("delivery_count"),
        F.count("*").alias("variant_count"),
        kind.alias("kind"),
        F.max("last")["reading_id"].alias("kept_reading_id"),
    )


def find_stuck_counters(
    readings: DataFrame, min_duration: int = DAY, max_gap: int = 3 * HOUR
) -> DataFrame:
    """Find runs of unchanged, nonzero counts that last at least ``min_duration`` seconds."""
    runs = get_valid_samples(readings).runs(["bikes", "locks"], max_gap).rows
    return (
        runs.where("bikes > 0 AND locks > 0")
        .where(elapsed_seconds("started_at", "last_at") >= min_duration)
        .withColumnRenamed("row_count", "sample_count")
        .select("station_id", "started_at", "last_at", "bikes", "locks", "sample_count")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of over an hour in which a collector was down or its feed was stale."""
    return find_outages(dock_readings(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and the number of readings with null or future timestamps."""
    return measure_lags(dock_readings(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate station timestamps and the reading that deduplication would keep."""
    return find_duplicates(dock_readings(spark, data_dir))


def stuck_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations with unchanged counts for at least a day while neither empty nor full."""
    return find_stuck_counters(dock_readings(spark, data_dir))
