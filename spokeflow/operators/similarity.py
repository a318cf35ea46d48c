"""Approximate nearest-neighbour vector search, with the probe count calibrated on a sample."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.joins import BLOCK_COLUMNS, split_into_blocks
from spokeflow.operators.ranking import top_per_key
from spokeflow.session import checkpointed

_MATCH_SCHEMA = "id bigint, other_id bigint, distance double"
_MATCH_ORDER = ("distance", "other_id")

# Limits memory use per task; does not affect results.
_MAX_DISTANCES_PER_CHUNK = 4_000_000


def find_similar_vectors(vectors: DataFrame, k: int, recall: float = 0.98) -> DataFrame:
    """Return ``id, other_id, distance, place`` for the ``k`` neighbours of each ``id, vector``.

    Uses an inverted file (IVF) index: each vector is assigned to the cell of the nearest of about
    sqrt(n) pivots, and each query probes only its nearest few cells. The probe count is calibrated
    against an exact search on sample queries to reach the target ``recall``. The sample is sized so
    that two standard errors of the recall estimate equal half the allowed miss rate.
    Distances are Euclidean and exact.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must lie between 0 and 1.")
    vectors = checkpointed(vectors.select("id", "vector"))
    # Among duplicate vectors, only the lowest ids can be nearest neighbours.
    targets = checkpointed(top_per_key(vectors, ["vector"], ["id"], k + 1))
    distinct = targets.where("place = 1")
    pivot_count = math.isqrt(distinct.count())
    if not pivot_count:
        return vectors.sparkSession.createDataFrame([], f"{_MATCH_SCHEMA}, place int")
    pivots = np.stack(_sample_vectors(distinct, pivot_count, seed=1)["vector"])
    sample = _sample_vectors(vectors, math.ceil(16 * recall / (1 - recall)), seed=2)
    # No cell is empty, so probing k + 1 cells always yields enough candidates.
    probe_count = max(_estimate_probe_count(recall, sample, targets, pivots, k), k + 1)

    queries, indexed = split_into_blocks(
        vectors.withColumn(
            "cell", F.explode_outer(_nearest_cells(pivots, probe_count))
        ),
        targets.select("id", "vector", _nearest_cells(pivots, 1)[0].alias("cell")),
        ["cell"],
    )
    # Both sides share lineage, so re-alias the columns to avoid ambiguity in the cogroup.
    indexed = indexed.select(*(F.col(name).alias(name) for name in indexed.columns))
    matches = (
        queries.groupBy("cell", *BLOCK_COLUMNS)
        .cogroup(indexed.groupBy("cell", *BLOCK_COLUMNS))
        .applyInPandas(
            lambda left, right: _find_nearest_matches(left, right, k), _MATCH_SCHEMA
        )
    )
    return top_per_key(matches, ["id"], _MATCH_ORDER, k)


def _sample_vectors(vectors: DataFrame, size: int, seed: int) -> pd.DataFrame:
    sampled_rows = (
        vectors.select("id", "vector").orderBy(F.xxhash64("id", F.lit(seed))).head(size)
    )
    return pd.DataFrame(sampled_rows, columns=["id", "vector"])


def _estimate_probe_count(
    recall: float, sample: pd.DataFrame, targets: DataFrame, pivots: np.ndarray, k: int
) -> int:
    def match_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_find_nearest_matches(sample, batch, k) for batch in batches)

    exact_matches = top_per_key(
        targets.mapInPandas(match_sample, _MATCH_SCHEMA), ["id"], _MATCH_ORDER, k
    )
    neighbours = exact_matches.join(
        targets.selectExpr("id AS other_id", "vector"), "other_id"
    ).collect()
    if not neighbours:
        return 1
    query_vectors = np.stack(
        sample.set_index("id")["vector"].loc[[row.id for row in neighbours]].to_list()
    )
    cells = _squared_distances(
        np.array([row.vector for row in neighbours]), pivots
    ).argmin(axis=1)
    pivot_distances = _squared_distances(query_vectors, pivots)
    required_probes = (
        pivot_distances <= pivot_distances[np.arange(len(neighbours)), cells, None]
    ).sum(axis=1)
    return int(np.quantile(required_probes, recall, method="higher"))


def _nearest_cells(pivots: np.ndarray, probe_count: int) -> Column:
    @F.pandas_udf("array<bigint>")
    def nearest_cells(vectors: pd.Series) -> pd.Series:
        cells = []
        chunk_size = _MAX_DISTANCES_PER_CHUNK // len(pivots) + 1
        for start in range(0, len(vectors), chunk_size):
            chunk = np.stack(vectors.iloc[start : start + chunk_size].to_list())
            cells.extend(
                _squared_distances(chunk, pivots)
                .argsort(axis=1)[:, :probe_count]
                .copy()
            )
        return pd.Series(cells)

    return nearest_cells("vector")


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _find_nearest_matches(
    queries: pd.DataFrame, targets: pd.DataFrame, k: int
) -> pd.DataFrame:
    query_vectors, target_vectors = (
        np.stack(side["vector"].to_list()) for side in (queries, targets)
    )
    limit = min(k + 1, len(targets))
    nearest_idx = _squared_distances(query_vectors, target_vectors).argpartition(
        limit - 1, axis=1
    )[:, :limit]
    matches = pd.DataFrame(
        {
            "id": queries["id"].to_numpy().repeat(limit),
            "other_id": targets["id"].to_numpy()[nearest_idx].ravel(),
            "distance": np.linalg.norm(
                query_vectors[:, None] - target_vectors[nearest_idx], axis=2
            ).ravel(),
        }
    )
    return matches[matches["id"] != matches["other_id"]]
