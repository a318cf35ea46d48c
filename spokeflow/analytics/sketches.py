"""Approximate summaries of the full history whose size is independent of the data volume."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.clock import date_of, monday_of
from spokeflow.operators.ranking import top_per_key
from spokeflow.operators.readings import fill_ratio, get_valid_samples
from spokeflow.session import new_scratch_path
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.sources.tables import dock_readings

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build a row count and HyperLogLog sketches of stations and readings per fetch date."""
    reading_key = F.when(
        F.col("updated_at").isNotNull(), F.xxhash64("station_id", "updated_at")
    )
    return readings.groupBy(date_of("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("station_id", _SKETCH_BITS).alias("stations"),
        F.hll_sketch_agg(reading_key, _SKETCH_BITS).alias("readings"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into daily and weekly distinct counts. A day may have several rows."""

    def estimate_cardinality(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col))

    periods = F.create_map(
        F.lit("day"), "fetch_date", F.lit("week"), monday_of("fetch_date")
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            estimate_cardinality("stations").alias("station_estimate"),
            estimate_cardinality("readings").alias("reading_estimate"),
        )
    )


def compute_fill_quantiles(readings: DataFrame) -> DataFrame:
    """Compute the approximate p10, p50 and p90 fill ratio per folder and hour of day."""
    percentiles = (10, 50, 90)
    quantiles = F.percentile_approx(
        "fill", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    samples = (
        get_valid_samples(readings)
        .with_columns(fill=fill_ratio())
        .where("fill IS NOT NULL")
        .rows
    )
    return samples.groupBy("folder", F.hour("updated_at").alias("hour_of_day")).agg(
        F.count("*").alias("sample_count"),
        *(quantiles[i].alias(f"fill_p{p}") for i, p in enumerate(percentiles)),
    )


def find_heavy_hitters(readings: DataFrame, k: int = 50) -> DataFrame:
    """Return the stations that account for at least ``1 / k`` of a day's rows.

    Map-side partial aggregation makes an exact count as cheap as a sketch, so
    ``estimated_rows`` is exact.
    """
    station_counts = readings.groupBy(
        date_of("fetched_at").alias("fetch_date"), "station_id"
    ).agg(F.count("*").alias("estimated_rows"))
    daily_totals = station_counts.groupBy("fetch_date").agg(
        F.sum("estimated_rows").alias("day_rows")
    )
    # At most ``k`` stations can reach the threshold, so only the top ``k`` per day are joined.
    top_k = top_per_key(
        station_counts, ["fetch_date"], [F.desc("estimated_rows"), "station_id"], k
    )
    return (
        top_k.join(daily_totals, "fetch_date")
        .where(F.col("estimated_rows") * k >= F.col("day_rows"))
        .select("fetch_date", "station_id", "day_rows", "estimated_rows")
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write daily sketches to ``path`` and estimate distinct counts for all stored days and weeks.

    New sketches overwrite the existing ones for the same day, so the input must hold complete days.
    """
    schema = "row_count bigint, stations binary, readings binary, fetch_date date"
    table = BatchTable(
        spark, path or new_scratch_path(spark, "daily-sketches"), schema, "fetch_date"
    )
    table.replace_days(build_daily_sketches(dock_readings(spark, data_dir)))
    return estimate_distinct_counts(table.read_days())


def approx_fill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station fill ratio quantiles per network and hour of day."""
    return compute_fill_quantiles(dock_readings(spark, data_dir))


def approx_heavy_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stations that account for 2% or more of a day's feed entries."""
    return find_heavy_hitters(dock_readings(spark, data_dir))
