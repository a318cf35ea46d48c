"""Estimate trips between stations from bike counts alone, using a gravity model.

The model is fitted at station level for each network, with no limit on network size or distance.
Each hour's weight matrix is computed in batches of origins, so it does not have to fit in memory.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.analytics.flows import is_truck_visit
from spokeflow.functions.clock import HOUR, period_index, period_start
from spokeflow.functions.geo import distance_matrix, to_cartesian, z_order
from spokeflow.operators.readings import (
    SPIKE_FACTOR,
    total_docks,
    get_valid_samples,
    compute_sample_deltas,
)
from spokeflow.operators.stations import get_located_stations
from spokeflow.session import get_size_limit, stored, get_task_count
from spokeflow.sources.tables import dock_readings, station_records

_FLOW_SCHEMA = (
    "folder string, hour_no bigint, origin_id bigint, destination_id bigint, distance_m double, "
    "rides bigint, fit_residual double"
)

# Lower bound on the distance-decay weight, approached by the longest rides.
_MIN_WEIGHT = 1e-3
# Hours with more origin batches than this recompute their weights in every fitting iteration.
_MAX_CACHED_STRIPS = 4


def hourly_turnover(
    readings: DataFrame, spike_factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Sum the bikes ``taken`` and ``returned`` by riders per station and hour, keeping ``folder``.

    Excludes truck visits and deltas where the dock count changes by a factor over ``spike_factor``.
    """

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "station_id", period_index("updated_at", HOUR).alias("hour_no")
        ).agg(
            F.max("folder").alias("folder"),
            F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("taken"),
            F.sum(F.greatest("change", F.lit(0))).alias("returned"),
        )

    is_stable = F.try_divide(total_docks(), total_docks("previous_")).between(
        1 / spike_factor, spike_factor
    )
    deltas = compute_sample_deltas(
        get_valid_samples(readings).where(total_docks() > 0), HOUR
    ).where(F.col("change") != 0)
    return deltas.where(is_stable & ~is_truck_visit()).transform(aggregate_hourly).rows


def estimate_trips(
    turnover: DataFrame,
    located_stations: DataFrame,
    typical_ride_m: float = 700,
    tolerance: float = 0.001,
) -> DataFrame:
    """Estimate integer ``rides`` per hour and station pair that sum exactly to the bikes taken.

    Rides are modelled as the product of an origin factor, a destination factor and a distance-decay
    weight. The factors are fitted until ``fit_residual``, the share of an hour's rides that do not
    match the observed returns, is within ``tolerance``. The destination is null for rides whose
    origin has no position, and for rides that exceed the other stations' share of the returns.
    """
    pairs_per_batch = get_size_limit(turnover.sparkSession, "blockRows") ** 2
    positions = located_stations.select(
        "station_id", F.col("folder").alias("network"), "position"
    )
    station_hours = stored(
        turnover.join(positions, "station_id", "left").withColumn(
            "folder", F.nvl("network", "folder")
        )
    )
    flows = (
        station_hours.where("position IS NOT NULL")
        .withColumns(dict(zip("xyz", to_cartesian(F.col("position")))))
        .withColumn("curve", z_order(F.col("position")))
        .drop("network", "position")
        .withColumn("day_no", F.floor(F.col("hour_no") / 24))
        .withColumn(
            "lot", F.pmod(F.xxhash64("hour_no", "station_id"), F.lit(2**30)) / 2**30
        )
        .repartition(get_task_count(turnover.sparkSession), "folder", "day_no")
        .groupBy("folder", "day_no")
        .applyInPandas(
            lambda pdf: _estimate_daily_flows(
                pdf, typical_ride_m, tolerance, pairs_per_batch
            ),
            _FLOW_SCHEMA,
        )
    )
    has_destination = F.col("destination_id") != F.col("origin_id")
    unlocated_flows = station_hours.where("position IS NULL AND taken > 0").selectExpr(
        "folder", "hour_no", "station_id AS origin_id", "taken AS rides"
    )
    return flows.unionByName(unlocated_flows, allowMissingColumns=True).select(
        "folder",
        period_start("hour_no", HOUR).alias("hour_start"),
        "origin_id",
        F.when(has_destination, F.col("destination_id")).alias("destination_id"),
        F.when(has_destination, F.col("distance_m")).alias("distance_m"),
        "rides",
        "fit_residual",
    )


def fit_gravity_model(
    get_weights: Callable[[range], np.ndarray],
    batches: Sequence[range],
    taken: np.ndarray,
    returned: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, float]:
    """Return the destination factors and the residual, using iterative proportional fitting.

    ``get_weights`` returns the weight matrix rows for one of the origin ``batches``. To guarantee
    convergence, the counts must be positive and feasible using only pairs with positive weight.
    """
    pickup_shares = taken / taken.sum()
    return_shares = returned / returned.sum()
    dest_factors = return_shares.copy()
    while True:
        fitted_shares = dest_factors * sum(
            pickup_shares[batch.start : batch.stop] / (weights @ dest_factors) @ weights
            for batch, weights in zip(batches, map(get_weights, batches))
        )
        if (residual := np.abs(fitted_shares - return_shares).sum() / 2) <= tolerance:
            return dest_factors, residual
        dest_factors *= return_shares / fitted_shares


def _estimate_daily_flows(
    day_pdf: pd.DataFrame, decay_m: float, tolerance: float, pairs_per_batch: int
) -> pd.DataFrame:
    day_pdf = day_pdf.sort_values(["curve", "station_id"])
    columns = {name: values.to_numpy() for name, values in day_pdf.items()}
    flow_pdfs = []
    for hour_no in np.unique(columns["hour_no"][columns["taken"] > 0]):
        hour_data = {
            name: values[columns["hour_no"] == hour_no]
            for name, values in columns.items()
        }
        for flows in _estimate_hourly_flows(
            hour_data, decay_m, tolerance, pairs_per_batch
        ):
            flow_pdfs.append(pd.DataFrame({"hour_no": hour_no, **flows}))
    return (
        pd.concat(flow_pdfs).assign(folder=columns["folder"][0])
        if flow_pdfs
        else pd.DataFrame()
    )


def _estimate_hourly_flows(
    hour_data: dict[str, np.ndarray],
    decay_m: float,
    tolerance: float,
    pairs_per_batch: int,
) -> Iterator[dict]:
    """Yield integer ride counts in batches of about ``pairs_per_batch`` station pairs.

    Rides that cannot be matched to a destination are assigned to their origin.
    """
    ids = hour_data["station_id"]
    taken = hour_data["taken"]
    returned = hour_data["returned"]
    origins = np.flatnonzero(taken)
    destinations = np.flatnonzero(returned)
    if not len(destinations):
        self_loops = {
            "origin_id": ids[origins],
            "destination_id": ids[origins],
            "distance_m": 0.0,
        }
        yield {**self_loops, "rides": taken[origins], "fit_residual": np.nan}
        return
    points = np.stack([hour_data[axis] for axis in "xyz"], axis=1)
    batch_size = max(1, pairs_per_batch // len(destinations))
    batches = [
        range(len(origins))[n : n + batch_size]
        for n in range(0, len(origins), batch_size)
    ]

    @lru_cache(1)
    def get_distances_m(batch: range) -> np.ndarray:
        return distance_matrix(points[origins[batch]], points[destinations])

    @lru_cache(_MAX_CACHED_STRIPS)
    def get_weights(batch: range) -> np.ndarray:
        is_other_station = origins[batch, None] != destinations
        return (
            np.exp(-get_distances_m(batch) / decay_m) + _MIN_WEIGHT
        ) * is_other_station

    # No fit is needed if one station's pickup and return shares sum to at least 1: all other
    # stations' rides end there, and its own rides cover their returns, with any excess unmatched.
    scaled_pickups = taken * float(returned.sum())
    scaled_returns = returned * float(taken.sum())
    busiest = np.argmax(scaled_pickups + scaled_returns)
    excess = scaled_pickups[busiest] + scaled_returns[busiest] - scaled_returns.sum()
    residual = 0.0
    if excess < 0:
        dest_factors, residual = fit_gravity_model(
            get_weights, batches, taken[origins], returned[destinations], tolerance
        )
    for batch in batches:
        batch_origins = origins[batch]
        if excess < 0:
            flow_weights = get_weights(batch) * dest_factors
        else:
            busiest_weights = np.where(
                destinations == busiest, excess, scaled_returns[destinations]
            )
            flow_weights = np.where(
                batch_origins[:, None] == busiest,
                busiest_weights,
                destinations == busiest,
            )
        rides = _allocate_integer_rides(
            flow_weights,
            taken[batch_origins, None],
            hour_data["lot"][batch_origins, None],
        )
        row, column = np.nonzero(rides)
        yield {
            "origin_id": ids[batch_origins[row]],
            "destination_id": ids[destinations[column]],
            "distance_m": get_distances_m(batch)[row, column],
            "rides": rides[row, column],
            "fit_residual": residual,
        }


def _allocate_integer_rides(
    weights: np.ndarray, taken: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    # Systematic sampling: flooring each origin's cumulative sum after adding a pseudo-random offset
    # preserves the origin's total exactly and each pair's count in expectation.
    cumulative = weights.cumsum(axis=1)
    cumulative = (cumulative / cumulative[:, -1:] * taken + offsets).astype(np.int64)
    return np.diff(np.minimum(cumulative, taken), axis=1, prepend=0)


def inferred_trip_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly origin-destination matrix for the stations of each network."""
    turnover = hourly_turnover(dock_readings(spark, data_dir))
    return estimate_trips(
        turnover, get_located_stations(station_records(spark, data_dir))
    )
