"""Spatial analysis of stations and their neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.clock import HOUR, hour_of_day, period_start
from spokeflow.functions.geo import grid_cell, map_tile
from spokeflow.functions.names import (
    normalize_title,
    segment_index_keys,
    segment_probe_keys,
)
from spokeflow.operators.joins import attach, block_join
from spokeflow.operators.proximity import (
    add_other_prefix,
    find_nearest_neighbours,
    find_pairs_within_radius,
)
from spokeflow.operators.readings import get_hourly_values
from spokeflow.operators.stations import get_located_stations
from spokeflow.session import checkpointed, get_size_limit, get_task_count
from spokeflow.sources.tables import dock_readings, station_records


def get_hourly_bikes_with_position(
    readings: DataFrame, records: DataFrame
) -> DataFrame:
    """Return ``station_id, hour_no, bikes, position`` for stations with a known location."""
    hourly_bikes = get_hourly_values(readings).rows.select(
        "station_id", "hour_no", "bikes"
    )
    return hourly_bikes.join(
        get_located_stations(records).select("station_id", "position"), "station_id"
    )


def find_renumbered_stations(
    records: DataFrame, radius_m: float = 50, max_edits: int = 2
) -> DataFrame:
    """Find station pairs within ``radius_m`` whose names differ by at most ``max_edits`` edits.

    Stations are deduplicated by position and name before comparison. In dense grid cells, name
    segments serve as blocking keys, so only names that share a segment are compared.
    """
    name = F.col("name")
    normalized = get_located_stations(records).withColumn(
        "name", normalize_title(F.col("title"))
    )
    named_stations = checkpointed(
        normalized.select("station_id", "position", "name")
    ).where(name != "")
    distinct_sites = checkpointed(named_stations.select("position", "name").distinct())

    sites_with_cell = distinct_sites.withColumn(
        "cell", grid_cell(F.col("position"), radius_m)
    )
    is_dense = F.col("count") > get_size_limit(records.sparkSession, "crowdRows")
    dense_cells = sites_with_cell.groupBy("cell").count().where(is_dense)
    wildcard_key = F.array(F.lit(0))
    probe_keys = F.when(is_dense, segment_probe_keys(name, max_edits)).otherwise(
        wildcard_key
    )
    index_keys = F.concat(wildcard_key, segment_index_keys(name, max_edits))
    probe_side, index_side = (
        df.select("position", "name", F.explode(keys).alias("piece"))
        for df, keys in [
            (attach(sites_with_cell, dense_cells, ["cell"]), probe_keys),
            (distinct_sites, index_keys),
        ]
    )
    similar_pairs = (
        find_pairs_within_radius(probe_side, index_side, radius_m, by=["piece"])
        .withColumn("name_edits", F.levenshtein("name", "other_name", max_edits))
        .where("name_edits >= 0")
        .drop("piece")
        .distinct()
    )
    pairs_with_left_id = block_join(
        checkpointed(similar_pairs), named_stations, ["position", "name"]
    )
    return (
        block_join(
            pairs_with_left_id,
            add_other_prefix(named_stations),
            ["other_position", "other_name"],
        )
        .where("station_id < other_station_id")
        .withColumnsRenamed(
            {"station_id": "station_a", "other_station_id": "station_b"}
        )
        .select("station_a", "station_b", "distance_m", "name_edits")
    )


def find_fallback_stations(
    readings: DataFrame, records: DataFrame, radius_m: float = 1000
) -> DataFrame:
    """For each hour a station ended empty, count nearby stations with a bike and pick the nearest.

    Hourly values are packed into one row per position and day, so each pair is joined and its
    distance computed once per day. Pairs are aggregated map-side and are never shuffled.
    """
    hour_position_keys = ["hour_no", "position"]
    day = F.floor(F.col("hour_no") / 24).alias("day")
    hourly_bikes = checkpointed(get_hourly_bikes_with_position(readings, records))
    empty_hours = hourly_bikes.where("bikes = 0").drop("bikes")
    daily_empty_hours = empty_hours.groupBy(day, "position").agg(
        F.sort_array(F.collect_set("hour_no")).alias("hours")
    )
    # Co-located stations share a result, and only the one with the lowest id can be the fallback.
    stock = F.struct(
        F.count("*").alias("stations"),
        F.min("station_id").alias("station_id"),
        F.min_by("bikes", "station_id").alias("bikes"),
    )
    stock_by_hour = [
        F.max(F.when(hour_of_day("hour_no") == hour, F.col("stock")))
        for hour in range(24)
    ]
    daily_stock = checkpointed(
        hourly_bikes.where("bikes > 0")
        .groupBy(hour_position_keys)
        .agg(stock.alias("stock"))
        .groupBy(day, "position")
        .agg(F.array(*stock_by_hour).alias("stocks"))
    )
    fallbacks = (
        find_pairs_within_radius(daily_empty_hours, daily_stock, radius_m, by=["day"])
        .withColumn("hour_no", F.explode("hours"))
        .withColumn("stock", F.col("other_stocks")[hour_of_day("hour_no")])
        .where("stock IS NOT NULL")
        .groupBy(hour_position_keys)
        .agg(
            F.sum("stock.stations").alias("option_count"),
            F.min(F.struct("distance_m", "stock.station_id", "stock.bikes")).alias(
                "nearest"
            ),
        )
    )
    return attach(empty_hours, fallbacks, hour_position_keys).select(
        "station_id",
        period_start("hour_no", HOUR).alias("hour_start"),
        F.coalesce("option_count", F.lit(0)).alias("option_count"),
        F.col("nearest.station_id").alias("fallback_id"),
        "nearest.distance_m",
        F.col("nearest.bikes").alias("fallback_bikes"),
    )


def aggregate_availability_by_tile(
    readings: DataFrame, records: DataFrame, zooms: Sequence[int] = (12, 14, 16)
) -> DataFrame:
    """Aggregate hourly values by map tile and hour of day.

    Stations beyond 85 degrees of latitude, the Web Mercator limit, are excluded.
    """

    def aggregate_by_hour_of_day(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "station_id", hour_of_day("hour_no").alias("hour_of_day")
        ).agg(
            F.count("*").alias("hours"),
            F.sum(F.col("bikes").cast("double")).alias("bikes"),
            F.count_if(F.col("bikes") == 0).alias("empty_hours"),
        )

    stations_in_bounds = (
        get_located_stations(records)
        .where(F.abs("latitude") <= 85)
        .select("station_id", "position")
    )
    tile_x, tile_y = map_tile(F.col("position"), F.col("zoom"))
    return (
        get_hourly_values(readings)
        .transform(aggregate_by_hour_of_day)
        .rows.join(stations_in_bounds, "station_id")
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy("zoom", tile_x.alias("tile_x"), tile_y.alias("tile_y"), "hour_of_day")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("hours").alias("value_count"),
            (F.sum("bikes") / F.sum("hours")).alias("mean_bikes"),
            (F.sum("empty_hours") / F.sum("hours")).alias("empty_share"),
        )
    )


def correlate_neighbours(
    readings: DataFrame, records: DataFrame, radius_m: float = 500, min_hours: int = 24
) -> DataFrame:
    """Compute the Pearson correlation of hourly bike counts for each pair of nearby stations.

    Each station's values are packed into one array per day, so a pair shuffles one row per day
    instead of one per hour.
    """

    def pack_daily_arrays(df: DataFrame) -> DataFrame:
        bikes_by_hour = [
            F.max(F.when(F.col("hour") == hour, F.col("bikes"))) for hour in range(24)
        ]
        return (
            df.withColumn("hour", hour_of_day("hour_no"))
            .groupBy("station_id", F.floor(F.col("hour_no") / 24).alias("day"))
            .agg(F.count("*").alias("hours"), F.array(*bikes_by_hour).alias("bikes"))
        )

    daily_arrays = checkpointed(
        get_hourly_values(readings).transform(pack_daily_arrays).rows
    )
    hour_counts = daily_arrays.groupBy("station_id").agg(F.sum("hours").alias("hours"))
    eligible_stations = checkpointed(
        get_located_stations(records)
        .select("station_id", "position")
        .join(hour_counts.where(F.col("hours") >= min_hours), "station_id", "semi")
    )
    bikes_a = F.col("bikes")
    bikes_b = F.col("other_bikes")
    correlation = F.try_divide(
        F.covar_pop(bikes_a, bikes_b), F.stddev_pop(bikes_a) * F.stddev_pop(bikes_b)
    )
    return (
        find_pairs_within_radius(eligible_stations, eligible_stations, radius_m)
        .where("station_id < other_station_id")
        .repartition(
            get_task_count(records.sparkSession), "station_id", "other_station_id"
        )
        .join(daily_arrays, "station_id")
        .join(add_other_prefix(daily_arrays, by=["day"]), ["other_station_id", "day"])
        .select(
            F.col("station_id").alias("station_a"),
            F.col("other_station_id").alias("station_b"),
            "distance_m",
            F.inline(F.arrays_zip("bikes", "other_bikes")),
        )
        .where(bikes_a.isNotNull() & bikes_b.isNotNull())
        .groupBy("station_a", "station_b", "distance_m")
        .agg(F.count("*").alias("common_hours"), correlation.alias("correlation"))
        .where(F.col("common_hours") >= min_hours)
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours across all networks."""
    stations = get_located_stations(station_records(spark, data_dir)).select(
        "station_id", "position"
    )
    return find_nearest_neighbours(checkpointed(stations), 3)


def duplicate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of ids that likely refer to the same renumbered station."""
    return find_renumbered_stations(station_records(spark, data_dir))


def nearest_bike_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest station with a bike within walking distance of each empty station-hour."""
    return find_fallback_stations(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def availability_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability by map tile and hour of day at three zoom levels."""
    return aggregate_availability_by_tile(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation of hourly bike counts between nearby stations."""
    return correlate_neighbours(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )
