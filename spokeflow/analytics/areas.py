"""Connected-component analysis of walkable station clusters and bike shortage zones."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.analytics.neighbours import get_hourly_bikes_with_position
from spokeflow.functions.clock import HOUR, period_start
from spokeflow.operators.components import connected_components
from spokeflow.operators.joins import attach
from spokeflow.operators.proximity import find_links_within_radius
from spokeflow.operators.stations import get_located_stations
from spokeflow.session import checkpointed
from spokeflow.sources.tables import dock_readings, station_records

WALK_RADIUS_M = 400


def find_service_areas(
    records: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Cluster stations into connected components, linking those within ``radius_m`` of each other.

    Each cluster is identified by its lowest station id.
    """
    stations = checkpointed(
        get_located_stations(records).select(
            F.col("station_id").alias("node"),
            "position",
            F.greatest("number_of_locks", F.lit(0)).alias("locks"),
        )
    )
    edges = find_links_within_radius(stations, radius_m)
    members = _with_component_id(stations, edges)
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
        F.sum("locks").alias("cluster_locks"),
    )
    link_counts = edges.groupBy("node").agg((F.sum("in_range") - 1).alias("link_count"))
    return (
        attach(members.join(link_counts, "node"), clusters, ["component"])
        .withColumnRenamed("node", "station_id")
        .select(
            "station_id", "cluster_id", "cluster_size", "cluster_locks", "link_count"
        )
    )


def find_shortage_zones(
    readings: DataFrame, records: DataFrame, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Group empty station-hours into connected components and summarize each as a zone.

    Two station-hours are adjacent if they are within ``radius_m`` in the same hour, or are
    consecutive hours at the same station.
    """
    empty_hours = checkpointed(
        get_hourly_bikes_with_position(readings, records)
        .where("bikes = 0")
        .withColumn("node", F.monotonically_increasing_id())
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_no")
    is_empty_next_hour = F.lead("hour_no").over(station_window) == F.col("hour_no") + 1
    temporal_edges = empty_hours.select(
        "node",
        F.when(is_empty_next_hour, F.lead("node").over(station_window)).alias(
            "other_node"
        ),
    )
    spatial_edges = find_links_within_radius(
        empty_hours, radius_m, by=["hour_no"]
    ).drop("in_range")
    station_stats = (
        _with_component_id(empty_hours, temporal_edges.unionByName(spatial_edges))
        .groupBy("component", "station_id")
        .agg(
            F.min("hour_no").alias("first"),
            F.max("hour_no").alias("last"),
            F.count("*").alias("cells"),
        )
    )
    zones = station_stats.groupBy("component").agg(
        period_start(F.min("first"), HOUR).alias("first_hour"),
        F.min_by("station_id", F.struct("first", "station_id")).alias("first_station"),
        period_start(F.max("last"), HOUR).alias("last_hour"),
        F.count("*").alias("station_count"),
        F.sum("cells").alias("cell_count"),
    )
    return zones.drop("component")


def _with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def walkable_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas connected by short walks."""
    return find_service_areas(station_records(spark, data_dir))


def empty_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike shortages grouped across neighbouring stations and consecutive hours."""
    return find_shortage_zones(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )
