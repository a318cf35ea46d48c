"""Spatial proximity searches implemented as equi-joins on grid cells.

Inputs have a ``position``. Columns from the right side of a join are prefixed with ``other_``.
The ``by`` columns, such as the hour, are additional join keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.functions.geo import (
    HALF_EQUATOR_M,
    distance_m,
    grid_cell,
    to_cartesian,
    z_order,
)
from spokeflow.operators.joins import attach, block_join
from spokeflow.operators.ranking import cut_into_stretches, running_total, top_per_key
from spokeflow.session import checkpointed

_CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")

# Added to search distances so that floating-point error cannot exclude a point on the boundary.
_TOLERANCE_M = 1e-3


def add_other_prefix(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return points.withColumnsRenamed(
        {c: f"other_{c}" for c in points.columns if c not in by}
    )


def rank_by_spatial_curve(stations: DataFrame, key: str) -> DataFrame:
    """Add each station's Z-order rank as ``place``, from 1 to the ``size`` of its key's group."""
    sizes = stations.groupBy(key).agg(F.count("*").alias("size"))
    indexed = stations.withColumn("curve", z_order(F.col("position")))
    ranked = running_total(indexed, [key], ["curve", "station_id"], F.lit(1), "place")
    return attach(ranked.drop("curve"), sizes, [key])


def find_pairs_within_radius(
    points: DataFrame,
    targets: DataFrame,
    radius_m: float | Column,
    by: Sequence[str] = (),
    cell_m: float | Column | None = None,
) -> DataFrame:
    """Join each point to every target within ``radius_m`` and add their ``distance_m``.

    Each target is assigned to one cell of a 3D grid, and each point is replicated to the few cells
    that its radius overlaps. Both inputs are read twice.

    Args:
        radius_m: a number, or a column of ``points``.
        cell_m: the cell edge length, by default twice the radius. It may depend on ``by`` only.
    """
    cell_m = 2 * radius_m if cell_m is None else cell_m
    search_m = radius_m + _TOLERANCE_M
    for name, axis in zip(_CELL_COLUMNS, to_cartesian(F.col("position"))):
        cells = F.sequence(
            F.floor((axis - search_m) / cell_m), F.floor((axis + search_m) / cell_m)
        )
        points = points.withColumn(name, F.explode(cells))
        targets = targets.withColumn(name, F.floor(axis / cell_m))
    join_keys = [*by, *_CELL_COLUMNS]
    return (
        block_join(points, add_other_prefix(targets, join_keys), join_keys)
        .drop(*_CELL_COLUMNS)
        .withColumn(
            "distance_m", distance_m(F.col("position"), F.col("other_position"))
        )
        .where(F.col("distance_m") <= radius_m)
    )


def find_nearest_neighbours(sites: DataFrame, k: int) -> DataFrame:
    """Find the exact ``k`` nearest neighbours of each station, with no distance limit.

    Returns ``station_id, place, neighbour_id, distance_m``; ties go to the lower id. A position's
    neighbours along a space-filling curve give an upper bound on its search radius. The search
    uses grid cells of about that size, so dense and sparse areas cost about the same.
    """
    # Among stations at the same position, only the lowest ids can be nearest neighbours.
    candidates = top_per_key(sites, ["position"], ["station_id"], k + 1)
    positions = (
        candidates.groupBy("position")
        .agg(F.collect_list("station_id").alias("station_ids"))
        .withColumn("curve", z_order(F.col("position")))
        .transform(cut_into_stretches, ["curve"])
    )
    curve_window = (
        Window.partitionBy("stretch").orderBy("curve").rowsBetween(-2 * k, 2 * k)
    )
    distances = F.sort_array(
        F.transform("around", lambda p: distance_m(F.col("position"), p))
    )
    probes = checkpointed(
        positions.select(
            "position", F.collect_list("position").over(curve_window).alias("around")
        )
        .withColumn(
            "reach_m", F.coalesce(F.get(distances, k), F.lit(HALF_EQUATOR_M + 1))
        )
        .withColumn("scale", F.ceil(F.log(4.0, F.col("reach_m") + _TOLERANCE_M)))
        .drop("around")
    )
    scales = probes.agg(F.collect_set("scale")).first()[0]
    targets = positions.select(
        "position",
        "station_ids",
        F.explode(F.lit(scales).cast("array<bigint>")).alias("scale"),
    )
    matches = find_pairs_within_radius(
        probes, targets, F.col("reach_m"), ["scale"], F.pow(4, "scale")
    ).select(
        "position", F.explode("other_station_ids").alias("neighbour_id"), "distance_m"
    )
    nearest_first = ["distance_m", "neighbour_id"]
    neighbours = (
        attach(
            sites,
            top_per_key(matches, ["position"], nearest_first, k + 1),
            ["position"],
        )
        .where(F.col("neighbour_id") != F.col("station_id"))
        .transform(top_per_key, ["station_id"], nearest_first, k)
    )
    return neighbours.select("station_id", "place", "neighbour_id", "distance_m")


def find_links_within_radius(
    points: DataFrame, radius_m: float, by: Sequence[str] = ()
) -> DataFrame:
    """Link nodes within ``radius_m``, using a few edges per ``node`` regardless of density.

    Nodes are bucketed into grid cells (``patch``) small enough that all nodes in a cell are in
    range of each other. A row ``node, other_node, in_range`` counts the in-range nodes of the cell
    represented by ``other_node``, including the node itself. These edges give the same connected
    components as all in-range pairs would. Individual distances are computed only for cells that
    the radius partially covers.
    """
    axes = to_cartesian(F.col("position"))
    positions = checkpointed(
        points.groupBy(*by, "position")
        .agg(F.min("node").alias("node"), F.count("*").alias("size"))
        .withColumn("patch", grid_cell(F.col("position"), radius_m / 2))
    )
    diagonal = F.sqrt(sum(F.pow(F.max(axis) - F.min(axis), 2) for axis in axes))
    cells = positions.groupBy(*by, "patch").agg(
        F.min("node").alias("node"),
        F.min_by("position", "node").alias("position"),
        F.sum("size").alias("size"),
        F.when(F.count("*") > 1, diagonal * 1.01 + _TOLERANCE_M)
        .otherwise(0.0)
        .alias("span_m"),
    )
    candidates = checkpointed(
        find_pairs_within_radius(positions.drop("size"), cells, 2 * radius_m, by)
        .where(F.col("distance_m") - F.col("other_span_m") <= radius_m)
        .drop("other_position")
    )
    is_covered = (F.col("patch") == F.col("other_patch")) | (
        F.col("distance_m") + F.col("other_span_m") <= radius_m
    )
    link_keys = [*by, "position", "other_node"]
    fully_covered = candidates.where(is_covered).select(
        *link_keys, F.col("other_size").alias("in_range")
    )
    members = add_other_prefix(positions.drop("node"), by)
    partially_covered = (
        block_join(
            candidates.where(~is_covered).select(*link_keys, "other_patch"),
            members,
            [*by, "other_patch"],
        )
        .where(distance_m(F.col("position"), F.col("other_position")) <= radius_m)
        .groupBy(*link_keys)
        .agg(F.sum("other_size").alias("in_range"))
    )
    links = attach(
        points, fully_covered.unionByName(partially_covered), [*by, "position"]
    )
    return links.select("node", "other_node", "in_range")
