"""Find all pairs of 64-bit fingerprints within a Hamming distance using pivot distance tables.

Each table row holds one fingerprint's distances to a fixed set of pivots. By the triangle
inequality, the difference between two rows in any coordinate is a lower bound on the distance
between their fingerprints. Candidate pairs are pruned by their largest coordinate difference, and
the rest are verified with the exact Hamming distance.

The tables also provide the blocking keys. Consider pivots that differ from one another only within
one block of bits. Two fingerprints that agree on that block have rows that differ by a constant,
so subtracting the first coordinate from the row gives the key of a *cell* (bucket) containing both.
A matching pair differs in at most ``distance`` blocks, so at least two of ``distance + 2`` blocks
are identical, and one cell per pair of blocks finds every match. Oversized cells are split
recursively on their remaining bits.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from spokeflow.operators.components import min_component_labels
from spokeflow.operators.joins import Lookup
from spokeflow.session import stored

PIVOTS = np.array(
    [0, *(xxh64_intdigest(b"pivot", seed) for seed in range(31))], np.uint64
)

# ``free`` is a mask of the bits on which the members of a cell may still differ.
_CELL_MEMBER_SCHEMA = "cell bigint, free bigint, fingerprint bigint"


def compute_pivot_distances(fingerprints: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every fingerprint to every pivot."""
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).view(
        np.int8
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, distance: int, max_cell_rows: int = 512
) -> DataFrame:
    """Return ``node, other_node`` edges between distinct ``fingerprint`` values, with the same
    connected components as the graph of all pairs within ``distance`` bits.

    Cells larger than ``max_cell_rows`` are split recursively rather than truncated, and each task
    reduces its matches to star graphs. A dense cluster of near-duplicates therefore causes neither
    a skewed task nor a quadratic number of edges.
    """
    if not 0 <= distance <= 62:
        raise ValueError("distance must be from 0 to 62.")
    pending_df = fingerprints_df.selectExpr("0L AS cell", "-1L AS free", "fingerprint")
    completed_dfs = []
    while True:
        members_df = pending_df.mapInArrow(
            partial(_split_cells, distance=distance), _CELL_MEMBER_SCHEMA
        )
        cell_sizes_df = (
            members_df.where(F.bit_count("free") >= distance + 2)
            .groupBy("cell")
            .count()
        )
        oversized_cells = Lookup(
            cell_sizes_df.where(F.col("count") > max_cell_rows).select("cell"),
            ["cell"],
            stored,
        )
        if oversized_cells.rows.isEmpty():
            break
        completed_dfs.append(oversized_cells.attach_to(members_df, "anti"))
        pending_df = stored(oversized_cells.attach_to(members_df, "semi"))
    return (
        reduce(DataFrame.unionByName, completed_dfs, members_df)
        .select("cell", "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell", "fingerprint")
        .mapInArrow(
            partial(_link_cells, distance=distance), "node bigint, other_node bigint"
        )
    )


def _split_cells(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells, masks, fingerprints = (column.to_numpy() for column in batch.columns)
        masks = masks.view(np.uint64)
        for free_mask in np.unique(masks).tolist():
            group_cells = cells[masks == free_mask]
            group_fingerprints = fingerprints[masks == free_mask]
            bits = [1 << bit for bit in range(64) if free_mask >> bit & 1]
            blocks = [
                sum(bits[offset :: distance + 2]) for offset in range(distance + 2)
            ]
            for key_mask in map(sum, combinations(blocks, 2)):
                table = compute_pivot_distances(group_fingerprints, PIVOTS & key_mask)
                hash_coeffs = [
                    xxh64_intdigest(f"{free_mask} {key_mask}", seed)
                    for seed in range(len(PIVOTS))
                ]
                hash_coeffs = np.array(hash_coeffs, np.uint64).view(np.int64)
                yield pa.record_batch(
                    {
                        "cell": group_cells
                        + hash_coeffs[0]
                        + (table - table[:, :1]) @ hash_coeffs,
                        "free": np.full(
                            len(group_cells), free_mask - key_mask, np.uint64
                        ).view(np.int64),
                        "fingerprint": group_fingerprints,
                    }
                )


def _link_cells(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    members = np.empty((2, 0), np.int64)
    for batch in batches:
        # Carry over the previous batch's last cell, since it may continue in this batch.
        carryover = members[:, members[0] == members[0, -1:]]
        members = np.hstack(
            [carryover, [column.to_numpy() for column in batch.columns]]
        )
        yield _build_star_edges(*members, distance)


def _build_star_edges(
    cells: np.ndarray, fingerprints: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Link the matches in each cell to their connected component's representative.

    Each cell is sorted by distance to the first pivot, and rows are compared at increasing offsets.
    """
    table = compute_pivot_distances(fingerprints, PIVOTS)
    order = np.lexsort([table[:, 0], cells])
    cells = cells[order]
    fingerprints = fingerprints[order]
    table = table[order]
    left, edges = np.arange(len(cells)), []
    for offset in count(1):
        left = left[left + offset < len(cells)]
        in_range = table[left + offset, 0] - table[left, 0] <= distance
        left = left[(cells[left] == cells[left + offset]) & in_range]
        candidates = left[
            np.abs(table[left] - table[left + offset]).max(axis=1) <= distance
        ]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        matches = candidates[np.bitwise_count(diff_bits) <= distance]
        edges.append([matches, matches + offset])
        if not len(left):
            break
    representatives = fingerprints[min_component_labels(*np.hstack(edges), len(cells))]
    is_leaf = representatives != fingerprints
    return pa.record_batch(
        {"node": fingerprints[is_leaf], "other_node": representatives[is_leaf]}
    )
