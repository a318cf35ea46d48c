"""Route planning for service trucks that rebalance every station to half full."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.analytics.rebalancing import find_imbalanced_stations
from spokeflow.functions.geo import (
    distance_m,
    distance_matrix,
    to_cartesian,
    is_valid_position,
)
from spokeflow.operators.joins import attach
from spokeflow.operators.proximity import rank_by_spatial_curve
from spokeflow.operators.ranking import last_row_per_key, first_row_per_key
from spokeflow.operators.readings import (
    SPIKE_FACTOR,
    total_docks,
    get_hourly_values,
    is_spike,
)
from spokeflow.operators.stations import get_located_stations
from spokeflow.session import stored, get_task_count
from spokeflow.sources.tables import dock_readings, read_table, station_records

_STOP_SCHEMA = (
    "folder string, tour_no bigint, stop_no int, station_id bigint, latitude double, "
    "longitude double, bikes_loaded bigint, truck_load bigint, leg_m double, runs bigint"
)


def plan_tours(
    readings: DataFrame,
    records: DataFrame,
    depots: DataFrame,
    default_capacity: int = 25,
    stations_per_tour: int = 50,
    effort: int = 1600,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Plan truck tours, one row per stop, that leave every located, in-service station half full.

    Every tour starts and ends at its network's single depot, which has a null ``station_id`` and
    absorbs the stations' net surplus or deficit. The depot is the latest row of ``depots`` with a
    valid position, falling back to the position of the most central station. ``default_capacity``
    applies when the depot has no truck capacity. ``bikes_loaded`` is negative for a drop-off.

    Each network is partitioned along a space-filling curve into districts of one tour each, which
    are planned in parallel with ``find_short_tour``. Any imbalance beyond two truckloads is moved
    in full loads directly to or from the depot, as a shuttle tour repeated ``runs`` times. The
    total distance is therefore the sum of ``leg_m * runs``.
    """

    def drop_spikes(hourly: DataFrame) -> DataFrame:
        return hourly.withColumn(
            "is_spike", is_spike(total_docks(), spike_factor)
        ).where("NOT is_spike")

    in_service = get_located_stations(records).where(
        ~F.col("in_service").eqNullSafe(False)
    )
    imbalanced = find_imbalanced_stations(
        get_hourly_values(readings).transform(drop_spikes), in_service
    )
    shuttle_runs = F.greatest(F.expr("(abs(surplus) - 1) DIV capacity") - 1, F.lit(0))
    stations = stored(
        attach(
            rank_by_spatial_curve(imbalanced, "folder"),
            _assign_depots(imbalanced, depots, default_capacity),
            ["folder"],
        )
        .withColumn("runs", shuttle_runs)
        .withColumn("full_load", F.signum("surplus").cast("bigint") * F.col("capacity"))
        .withColumn("districts", F.ceil(F.col("size") / stations_per_tour))
    )
    districts = stations.select(
        "folder",
        F.ceil(F.col("place") * F.col("districts") / F.col("size")).alias("tour_no"),
        "station_id",
        (F.col("surplus") - F.col("runs") * F.col("full_load")).alias("surplus"),
        "capacity",
        *(
            _to_coordinate_array(F.col(name)).alias(name)
            for name in ("position", "depot")
        ),
    )
    return (
        districts.repartition(
            get_task_count(readings.sparkSession), "folder", "tour_no"
        )
        .groupBy("folder", "tour_no")
        .applyInPandas(
            lambda district: _plan_district_tour(district, effort), _STOP_SCHEMA
        )
        .unionByName(_build_shuttle_tours(stations))
    )


def _assign_depots(
    stations: DataFrame, depots: DataFrame, default_capacity: int
) -> DataFrame:
    axes = to_cartesian(F.col("position"))
    centroids = stations.groupBy("folder").agg(
        F.array(*map(F.avg, axes)).alias("middle")
    )
    squared_distance = F.round(
        sum(F.pow(axis - F.col("middle")[i], 2) for i, axis in enumerate(axes))
    )
    with_centroid = attach(stations, centroids, ["folder"])
    central_stations = first_row_per_key(
        with_centroid, ["folder"], [squared_distance, "station_id"]
    )
    latest_depots = last_row_per_key(
        depots.where(is_valid_position(depots.center)), ["folder"], ["depot_id"]
    )
    capacity = F.when(F.col("truck_capacity") > 0, F.col("truck_capacity")).otherwise(
        default_capacity
    )
    return central_stations.join(latest_depots, "folder", "left").select(
        "folder",
        F.coalesce("center", "position").alias("depot"),
        capacity.alias("capacity"),
    )


def _to_coordinate_array(position: Column) -> Column:
    return F.array(position["latitude"], position["longitude"], *to_cartesian(position))


def _build_shuttle_tours(stations: DataFrame) -> DataFrame:
    stop_no = F.col("stop_no")
    load = F.col("full_load")
    outbound_load = F.greatest(-load, F.lit(0))
    return_load = F.greatest(load, F.lit(0))
    stop_position = F.when(stop_no == 2, F.col("position")).otherwise(F.col("depot"))
    leg_m = F.when(stop_no == 1, 0.0).otherwise(
        distance_m(F.col("position"), F.col("depot"))
    )
    stops = stations.where("runs > 0").withColumn(
        "stop_no", F.explode(F.lit([1, 2, 3]))
    )
    return stops.select(
        "folder",
        (F.col("districts") + F.col("place")).alias("tour_no"),
        stop_no,
        F.when(stop_no == 2, F.col("station_id")).alias("station_id"),
        *(stop_position[axis].alias(axis) for axis in ("latitude", "longitude")),
        F.element_at(F.array(outbound_load, load, -return_load), stop_no).alias(
            "bikes_loaded"
        ),
        F.element_at(F.array(outbound_load, return_load, F.lit(0)), stop_no).alias(
            "truck_load"
        ),
        leg_m.alias("leg_m"),
        "runs",
    )


def _plan_district_tour(district: pd.DataFrame, effort: int) -> pd.DataFrame:
    district = district.sort_values("station_id", ignore_index=True)
    first_row = district.iloc[0]
    coordinates = np.stack([*district["position"], first_row["depot"]])
    distances = distance_matrix(coordinates[:, 2:], coordinates[:, 2:])
    surplus = district["surplus"].to_numpy()
    route, bikes_loaded = find_short_tour(
        distances, surplus, first_row["capacity"], effort
    )
    return pd.DataFrame(
        {
            "folder": first_row["folder"],
            "tour_no": first_row["tour_no"],
            "stop_no": np.arange(1, len(route) + 1),
            "station_id": district["station_id"].astype("Int64").reindex(route).array,
            "latitude": coordinates[route, 0],
            "longitude": coordinates[route, 1],
            "bikes_loaded": bikes_loaded,
            "truck_load": bikes_loaded.cumsum(),
            "leg_m": np.append(0.0, distances[route[:-1], route[1:]]),
            "runs": 1,
        }
    )


def find_short_tour(
    distances: np.ndarray, surplus: np.ndarray, capacity: int, effort: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tour's node indices and the bikes loaded at each stop.

    ``distances`` is in metres and its last node is the depot. The result is the shortest tour from
    a multi-start search that visits about ``effort`` stations in total.
    """
    rng, tours = np.random.default_rng(0), []
    for noise_scale in 3 * np.linspace(0, 1, effort // len(surplus) + 1) ** 2:
        tours.append(_build_greedy_tour(distances, surplus, capacity, rng, noise_scale))
        _improve_tour_2opt(distances, *tours[-1], capacity)
    return min(tours, key=lambda tour: distances[tour[0][:-1], tour[0][1:]].sum())


def _build_greedy_tour(
    distances: np.ndarray,
    surplus: np.ndarray,
    capacity: int,
    rng: np.random.Generator,
    noise_scale: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Build a nearest-neighbour tour, returning to the depot when no station can be served.

    A positive ``noise_scale`` randomizes the load taken from the depot and the choice of station.
    """
    remaining, depot = surplus.copy(), len(surplus)
    node, load, stops = depot, 0, []
    while True:
        if node == depot:
            min_load, max_load = np.clip(
                [-remaining.sum(), -remaining[remaining < 0].sum()], 0, capacity
            )
            load_options = (
                [min_load, max_load, rng.integers(min_load, max_load + 1)]
                if noise_scale
                else [min_load]
            )
            amount = rng.choice(load_options) - load
        else:
            amount = min(max(remaining[node], -load), capacity - load)
            remaining[node] -= amount
        load += amount
        stops.append((node, amount))
        if node == depot and not remaining.any():
            return tuple(np.array(stops).T)
        transferable = np.clip(remaining, -load, capacity - load)
        (candidates,) = transferable.nonzero()
        # Penalize stations that can only be partially served, because they need another visit.
        cost = (
            distances[node, candidates]
            * remaining[candidates]
            / transferable[candidates]
        )
        cost *= rng.lognormal(0, noise_scale, len(candidates))
        node = candidates[cost.argmin()] if len(candidates) else depot


def _improve_tour_2opt(
    distances: np.ndarray, route: np.ndarray, bikes_loaded: np.ndarray, capacity: int
) -> None:
    """Apply 2-opt reversals in place while they shorten the tour and keep the load feasible."""
    improved = True
    while improved:
        improved = False
        for i in range(1, len(route) - 2):
            prev_node, start_node = route[i - 1], route[i]
            end_nodes = route[i:-1]
            next_nodes = route[i + 1 :]
            savings = (
                distances[prev_node, start_node] + distances[end_nodes, next_nodes]
            )
            savings -= (
                distances[prev_node, end_nodes] + distances[start_node, next_nodes]
            )
            loads = bikes_loaded.cumsum()[i - 1 : -1]
            # Reversing a segment reflects its loads around the mean of its two endpoint loads.
            endpoint_sums = loads[0] + loads[1:]
            feasible = endpoint_sums >= np.maximum.accumulate(loads)[1:]
            feasible &= endpoint_sums - np.minimum.accumulate(loads)[1:] <= capacity
            best = (savings * feasible).argmax()
            if feasible[best] and savings[best] > 1:
                segment = slice(i, i + best + 1)
                route[segment], bikes_loaded[segment] = (
                    route[segment][::-1],
                    bikes_loaded[segment][::-1],
                )
                improved = True


def rebalancing_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan short service truck tours that rebalance every network."""
    depots = read_table(spark, data_dir, "truck_depots")
    return plan_tours(
        dock_readings(spark, data_dir), station_records(spark, data_dir), depots
    )
