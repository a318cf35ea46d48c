"""Plan transfers between nearby stations that bring both closer to half full."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.geo import grid_cell, z_order
from spokeflow.operators.joins import attach
from spokeflow.operators.matching import greedy_matching, get_remaining_stocks
from spokeflow.operators.proximity import find_pairs_within_radius
from spokeflow.operators.ranking import running_max, running_total
from spokeflow.operators.readings import get_valid_samples
from spokeflow.operators.stations import get_located_stations
from spokeflow.operators.timeline import Timeline
from spokeflow.session import checkpointed, get_size_limit
from spokeflow.sources.tables import dock_readings, station_records


def find_imbalanced_stations(
    timeline: Timeline, located_stations: DataFrame
) -> DataFrame:
    """Return stations that are not half full in their latest sample, with a signed ``surplus``."""

    def get_latest_surplus(df: DataFrame) -> DataFrame:
        surplus = F.col("bikes") - F.shiftright(F.col("bikes") + F.col("locks"), 1)
        return df.groupBy("station_id").agg(
            F.max_by(surplus, "updated_at").alias("surplus")
        )

    imbalanced = timeline.transform(get_latest_surplus).rows.where("surplus <> 0")
    return checkpointed(
        imbalanced.join(
            located_stations.select("station_id", "folder", "position"), "station_id"
        )
    )


def plan_transfers(
    readings: DataFrame, records: DataFrame, radius_m: float = 2000
) -> DataFrame:
    """Greedily match overfull to underfull stations, by distance in whole metres and then by id.

    When stations are dense, matching runs over increasing radii. The short-range passes use up
    most stations' surplus or deficit, so their many longer-range pairs are never generated.
    """
    transfers, stations = _resolve_colocated_stations(
        find_imbalanced_stations(
            get_valid_samples(readings), get_located_stations(records)
        ),
        radius_m,
    )
    stocks = stations.select(
        "station_id",
        "position",
        (F.col("surplus") > 0).alias("is_donor"),
        F.abs("surplus").alias("stock"),
        z_order(F.col("position")).alias("region"),
    )
    for search_radius_m in _compute_search_radii(stocks, radius_m):
        matches = _match_within_radius(stocks, search_radius_m)
        transfers.append(
            matches.selectExpr(
                "donor_id", "receiver_id", "moved AS bikes_moved", "distance_m"
            )
        )
        if search_radius_m < radius_m:
            stocks = get_remaining_stocks(stocks, matches)
    return reduce(DataFrame.unionByName, transfers)


def _compute_search_radii(stocks: DataFrame, radius_m: float) -> list[float]:
    """Return increasing radii up to ``radius_m``, starting where stations average few neighbours."""
    density_limit = get_size_limit(stocks.sparkSession, "crowdRows")
    radii = [radius_m]
    while radii[0] >= 4:
        cell_counts = stocks.groupBy(grid_cell(F.col("position"), radii[0])).count()
        mean_density = cell_counts.agg(
            F.sum(F.pow("count", 2)) / F.sum("count")
        ).first()[0]
        if (mean_density or 0) <= density_limit:
            break
        # Stay just below a whole metre so that tied pairs are always matched in the same pass.
        radii.insert(0, math.nextafter(radii[0] // 4, 0))
    return radii


def _match_within_radius(stocks: DataFrame, radius_m: float) -> DataFrame:
    donors, receivers = (
        stocks.where(predicate).select("station_id", "position")
        for predicate in ("is_donor", "NOT is_donor")
    )
    pairs = checkpointed(
        find_pairs_within_radius(donors, receivers, radius_m).select(
            F.floor("distance_m").alias("rank"),
            F.col("station_id").alias("donor_id"),
            F.col("other_station_id").alias("receiver_id"),
            "distance_m",
        )
    )
    return greedy_matching(stocks, pairs).join(
        pairs, ["rank", "donor_id", "receiver_id"]
    )


def _resolve_colocated_stations(
    stations: DataFrame, radius_m: float
) -> tuple[list[DataFrame], DataFrame]:
    """Handle skewed positions, shared by very many stations, without generating their pairs.

    Returns the transfers within those positions, if any, and the stations that can still move
    bikes, with their remaining surplus. Co-located stations are always matched in id order, so
    unless another position is within a metre, the n-th surplus bike fills the n-th unit of deficit.
    A station is pruned if the stations ahead of it already cover all opposing supply or demand in
    range, since it can never be matched.
    """
    is_donor = F.col("surplus") > 0
    stock = F.abs("surplus")
    position_totals = checkpointed(
        stations.groupBy("position").agg(
            F.count("*").alias("size"),
            F.sum(F.when(is_donor, stock).otherwise(0)).alias("supply"),
            F.sum(F.when(is_donor, 0).otherwise(stock)).alias("demand"),
        )
    )
    skewed_positions = position_totals.where(
        F.col("size") > get_size_limit(stations.sparkSession, "crowdRows")
    )
    if skewed_positions.isEmpty():
        return [], stations

    is_isolated = F.count_if(F.col("distance_m") < 1) == 1
    transfer_limits = (
        find_pairs_within_radius(skewed_positions, position_totals, radius_m)
        .groupBy("position", "supply", "demand")
        .agg(
            F.when(is_isolated, F.least("supply", "demand"))
            .otherwise(0)
            .alias("internal"),
            F.sum("other_supply").alias("supply_in_range"),
            F.sum("other_demand").alias("demand_in_range"),
        )
    )
    stations = attach(
        stations.withColumn("is_donor", is_donor), transfer_limits, ["position"]
    )
    colocated = checkpointed(
        stations.where("internal IS NOT NULL")
        .transform(
            running_total, ["position", "is_donor"], ["station_id"], stock, "until"
        )
        .withColumn("before", F.col("until") - stock)
    )
    transfers = _match_colocated_stations(colocated)
    matchable_stock = F.when(is_donor, F.col("demand_in_range")).otherwise(
        F.col("supply_in_range")
    )
    remaining_stock = F.least(stock, F.col("until") - F.col("internal"))
    remaining_colocated = colocated.where(
        (remaining_stock > 0) & (F.col("before") < matchable_stock)
    ).select(
        "station_id",
        "position",
        F.when(is_donor, remaining_stock).otherwise(-remaining_stock).alias("surplus"),
    )
    unskewed_stations = stations.where("internal IS NULL").select(
        *remaining_colocated.columns
    )
    return [transfers], checkpointed(unskewed_stations.unionByName(remaining_colocated))


def _match_colocated_stations(colocated: DataFrame) -> DataFrame:
    """Intersect the donors' cumulative surplus ranges with the receivers' deficit ranges."""
    station_range = F.struct("station_id", "until")
    roles = {"donor": True, "receiver": False}
    range_starts = (
        colocated.where("before < internal")
        .groupBy("position", "before")
        .agg(
            *(
                F.max(F.when(F.col("is_donor") == is_donor, station_range)).alias(role)
                for role, is_donor in roles.items()
            )
        )
    )
    return running_max(range_starts, ["position"], ["before"], list(roles)).select(
        F.col("donor.station_id").alias("donor_id"),
        F.col("receiver.station_id").alias("receiver_id"),
        (F.least("donor.until", "receiver.until") - F.col("before")).alias(
            "bikes_moved"
        ),
        F.lit(0.0).alias("distance_m"),
    )


def rebalancing_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose transfers from overfull to underfull stations, matching the closest pairs first."""
    return plan_transfers(
        dock_readings(spark, data_dir), station_records(spark, data_dir)
    )
