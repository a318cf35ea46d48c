"""Parallel greedy matching of supply to demand, equivalent to a sequential scan of ranked pairs."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.session import stored

_PAIR_COLUMNS = ("rank", "donor_id", "receiver_id")
_SIDES = ("donor", "receiver")


def greedy_matching(stocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Match pairs in rank order, moving the smaller of the two stations' remaining stocks.

    Args:
        stocks: ``station_id``, its positive ``stock`` (supply or demand), and a ``region`` number
            that is similar for stations which share many pairs.
        pairs: ``rank, donor_id, receiver_id``, which is also the sort key.

    Returns ``rank, donor_id, receiver_id, moved`` for the pairs with a non-zero move.

    Stations are range-partitioned by region, each with all its pairs. A task computes bounds on its
    own stations' remaining stock before each pair; for other stations it knows only the starting
    stock. A move is resolved when its lower and upper bounds are equal. Applying a resolved move
    exhausts at least one station. The next iteration processes the pairs that are still open,
    mostly those that cross partition boundaries.
    """
    pairs = pairs.select(*_PAIR_COLUMNS)
    for side in _SIDES:
        cols = (f"{side}_id", f"{side}_stock", f"{side}_region")
        pairs = pairs.join(
            stocks.select("station_id", "stock", "region").toDF(*cols), cols[0]
        )
    resolved_moves, pairs = [], stored(pairs)
    while True:
        resolved_moves.append(stored(_find_resolved_moves(pairs)))
        pairs = stored(_filter_open_pairs(pairs, resolved_moves[-1]))
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, resolved_moves)


def get_remaining_stocks(stocks: DataFrame, moves: DataFrame) -> DataFrame:
    """Subtract the moves from each station's ``stock`` and drop the exhausted stations."""
    moved_totals = (
        moves.select(
            F.explode(F.array("donor_id", "receiver_id")).alias("station_id"), "moved"
        )
        .groupBy("station_id")
        .agg(F.sum("moved").alias("moved"))
    )
    return stored(
        stocks.join(moved_totals, "station_id", "left")
        .withColumn("stock", F.col("stock") - F.coalesce("moved", F.lit(0)))
        .where("stock > 0")
        .drop("moved")
    )


def _filter_open_pairs(pairs: DataFrame, moves: DataFrame) -> DataFrame:
    for side in _SIDES:
        moved_totals = moves.groupBy(f"{side}_id").agg(F.sum("moved").alias("used"))
        pairs = (
            pairs.join(moved_totals, f"{side}_id", "left")
            .withColumn(f"{side}_stock", F.col(f"{side}_stock") - F.zeroifnull("used"))
            .where(f"{side}_stock > 0")
            .drop("used")
        )
    return pairs


def _find_resolved_moves(pairs: DataFrame) -> DataFrame:
    endpoints = [
        F.struct(
            F.col(f"{side}_region").alias("region"), F.col(f"{side}_id").alias("owner")
        )
        for side in _SIDES
    ]
    bounds = (
        pairs.select(
            *_PAIR_COLUMNS,
            "donor_stock",
            "receiver_stock",
            F.inline(F.array(*endpoints)),
        )
        .repartitionByRange("region", "owner")
        .sortWithinPartitions(*_PAIR_COLUMNS)
        .mapInArrow(
            _compute_stock_bounds,
            ", ".join(f"{c} bigint" for c in (*_PAIR_COLUMNS, "least", "most")),
        )
    )
    return (
        bounds.groupBy(*_PAIR_COLUMNS)
        .agg(
            F.count("*").alias("ends"),
            F.min("least").alias("moved"),
            F.min("most").alias("most"),
        )
        .where("ends = 2 AND moved = most")
        .select(*_PAIR_COLUMNS, "moved")
    )


def _compute_stock_bounds(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield bounds on the remaining stock at each endpoint of a pair that may still move stock.

    A station's stock drops by at least the sum of its earlier partners' lower bounds and at most
    the sum of their upper bounds. This rule tightens all bounds at once, until they converge.
    """
    if not (batches := list(batches)):
        return
    table = pa.concat_batches(batches)
    owner, donor, receiver = (
        table[c].to_numpy() for c in ("owner", "donor_id", "receiver_id")
    )
    stocks = np.stack([table[f"{side}_stock"].to_numpy() for side in _SIDES])
    stock, partner_stock = np.where(owner == donor, stocks, stocks[::-1])

    # Endpoints in other partitions get fixed bounds, stored after those of the local endpoints.
    bounds = np.stack(
        [np.zeros(2 * len(owner), np.int64), np.append(stock, partner_stock)]
    )
    partner_idx = len(owner) + np.arange(len(owner))
    local_pairs = np.flatnonzero(
        (donor[1:] == donor[:-1]) & (receiver[1:] == receiver[:-1])
    )
    partner_idx[local_pairs], partner_idx[local_pairs + 1] = (
        local_pairs + 1,
        local_pairs,
    )

    active = np.argsort(owner, kind="stable")
    while True:
        partner_bounds = bounds[::-1, partner_idx[active]]
        prefix_sums = partner_bounds.cumsum(axis=1) - partner_bounds
        prefix_sums -= prefix_sums[:, np.searchsorted(owner[active], owner[active])]
        new_bounds = np.maximum(stock[active] - prefix_sums, 0)
        if (new_bounds == bounds[:, active]).all():
            break
        bounds[:, active] = new_bounds
        active = active[(new_bounds[1] > 0) & (bounds[1, partner_idx[active]] > 0)]
    pairs = table.select(_PAIR_COLUMNS).take(active)
    yield pa.record_batch(
        [*pairs.columns, *bounds[:, active]], [*_PAIR_COLUMNS, "least", "most"]
    )
