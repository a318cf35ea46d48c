"""Exact top-k inner-product search by distributed histogram selection."""

import io
import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.operators.ranking import top_per_key
from spokeflow.session import stored, get_task_count

_BIN_BITS = 8
_BINS = 1 << _BIN_BITS
_QUERY_CHUNK_SIZE = 64
_QUERY_KEYS = ("query_block", "slot")


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""
    vector = vector.cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(vector, lambda x: F.floor(x * scale)))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 4096,
    panel_bytes: int = 16 * 1024 * 1024,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` and an integer array ``vector``. They are partitioned into blocks
    of about ``block_rows`` rows, which are grouped into panels of at most ``panel_bytes`` (or a
    single block, if larger). Each task holds a candidate panel in memory and streams a query panel
    against it, so a vector is shuffled once per panel on the other side. The full score matrix is
    never stored or shuffled. Each pass emits only histogram counts, whose global sums narrow the
    range of every query's k-th score by a factor of 256. Once that score is known, a final pass
    keeps the rows at or above it.

    Ties are broken by the smaller ``vec_id``, and a query never matches its own id. If there are
    fewer than ``k`` candidates, all are returned. Rows with a null id, vector or component are
    dropped, shorter vectors are zero-padded, and rows are not deduplicated. Other columns are
    ignored. Raises ``ValueError`` if the norms are so large that a score might not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    query_blocks = _VectorBlocks(queries, block_rows)
    candidate_blocks = _VectorBlocks(candidates, block_rows)
    # By Cauchy-Schwarz, this bounds the magnitude of every score and its partial sums.
    score_bound = (
        math.ceil(query_blocks.longest * candidate_blocks.longest * 1.000001) + 1
    )
    if score_bound >= 2**62:
        raise ValueError("The vectors are too long for 64-bit scores.")

    build_tiles = partial(_build_tiles, query_blocks, candidate_blocks, panel_bytes)
    floors = None
    for shift in [*range((2 * score_bound).bit_length() - _BIN_BITS, 0, -_BIN_BITS), 0]:
        histograms = build_tiles(floors).mapInArrow(
            partial(_compute_histograms, reach=score_bound, k=k, shift=shift),
            "query_block bigint, slot bigint, floor bigint, count bigint",
        )
        floors = stored(_find_kth_score_bins(histograms, k))

    top_candidates = build_tiles(floors).mapInArrow(
        partial(_select_top_k_candidates, reach=score_bound, k=k),
        "query_block bigint, slot bigint, query_id bigint, vec_id bigint, score bigint",
    )
    ranked = top_per_key(top_candidates, _QUERY_KEYS, [F.desc("score"), "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


class _VectorBlocks:
    """Vectors materialized as one matrix per block. A ``slot`` is a row index within a block."""

    def __init__(self, vectors: DataFrame, block_rows: int) -> None:
        vectors = vectors.selectExpr(
            "bigint(vec_id)", "CAST(vector AS array<bigint>)"
        ).where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        self._count = vectors.count() // block_rows + 1
        # Salt the hash with the partition id to avoid skew from heavily duplicated ids.
        salted_hash = F.xxhash64("vec_id", F.spark_partition_id())
        blocks = stored(
            vectors.withColumn("block", F.pmod(salted_hash, F.lit(self._count)))
            .groupBy("block")
            .applyInArrow(
                _serialize_block,
                "block bigint, ids array<bigint>, matrix binary, longest double",
            )
        )
        block_bytes = F.octet_length("matrix") + 8 * F.size("ids")
        max_norm, max_block_bytes = blocks.agg(
            F.max("longest"), F.max(block_bytes)
        ).first()
        self.longest = max_norm or 0.0
        self._block_bytes = max_block_bytes or 1
        self.rows = blocks.drop("longest")

    def panel_count(self, panel_bytes: int, min_panels: int = 1) -> int:
        """Return the number of panels needed to stay within ``panel_bytes``.

        The result is at least ``min_panels`` if there are that many blocks.
        """
        required_panels = math.ceil(
            self._count / max(1, panel_bytes // self._block_bytes)
        )
        return max(required_panels, min(min_panels, self._count))


def _build_tiles(
    query_blocks: _VectorBlocks,
    candidate_blocks: _VectorBlocks,
    panel_bytes: int,
    floors: DataFrame | None,
) -> DataFrame:
    """Replicate blocks to each ``tile`` (a pair of panels), sorting candidates before queries."""
    spark = query_blocks.rows.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    grid_cols = candidate_blocks.panel_count(
        panel_bytes, math.ceil(parallelism / query_blocks.panel_count(panel_bytes))
    )
    grid_rows = query_blocks.panel_count(
        panel_bytes, math.ceil(parallelism / grid_cols)
    )

    queries = query_blocks.rows.withColumn(
        "floors", F.lit(None).cast("map<bigint, bigint>")
    )
    if floors is not None:
        queries = query_blocks.rows.join(
            floors.toDF("block", "floors"), "block", "left"
        )
    row_start = F.col("block") % grid_rows * grid_cols
    row_tiles = F.sequence(row_start, row_start + grid_cols - 1)
    column_tiles = F.sequence(
        F.col("block") % grid_cols, F.lit(grid_rows * grid_cols - 1), F.lit(grid_cols)
    )
    replicated_dfs = [
        blocks.select(
            "*", F.lit(is_query).alias("is_query"), F.explode(tiles).alias("tile")
        )
        for blocks, is_query, tiles in (
            (queries, True, row_tiles),
            (candidate_blocks.rows, False, column_tiles),
        )
    ]
    num_partitions = min(get_task_count(spark), grid_rows * grid_cols)
    return (
        replicated_dfs[0]
        .unionByName(replicated_dfs[1], allowMissingColumns=True)
        .repartitionById(num_partitions, (F.col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions("tile", "is_query", "block")
    )


def _serialize_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("vec_id")
    vectors = block["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    dtype_bound = min(int(values.min(initial=0)), -1 - int(values.max(initial=0)))
    matrix = np.zeros((len(block), lengths.max()), np.min_scalar_type(dtype_bound))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    np.save(buffer := io.BytesIO(), matrix)
    return pa.table(
        {
            "block": block["block"][:1],
            "ids": [block["vec_id"].to_numpy()],
            "matrix": [buffer.getvalue()],
            "longest": [np.linalg.norm(matrix, axis=1).max()],
        }
    )


def _find_kth_score_bins(histograms: DataFrame, k: int) -> DataFrame:
    """For each query block, map each slot to the lower bound of the bin with its k-th score."""
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*_QUERY_KEYS).orderBy(F.desc("floor"))
    )
    return (
        histograms.groupBy(*_QUERY_KEYS, "floor")
        .agg(F.sum("count").alias("count"))
        .repartition("query_block")
        .withColumn("from_top", cumulative_count)
        .where((F.col("from_top") >= k) & (F.col("from_top") - F.col("count") < k))
        .groupBy("query_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("slot", "floor"))).alias(
                "floors"
            )
        )
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, block: pa.StructScalar) -> "_Vectors":
        ids = block["ids"].values.to_numpy().copy()
        return cls(ids, np.load(io.BytesIO(block["matrix"].as_py())))


class _QueryBlock:
    """A block of queries, with a lower bound on each query's k-th score in ``floors``."""

    def __init__(self, block: pa.StructScalar, reach: int) -> None:
        self._number = block["block"].as_py()
        self.ids, matrix = _Vectors.of(block)
        self.floors = np.full(len(self.ids), -reach)
        for slot, floor in block["floors"].as_py() or ():
            self.floors[slot] = floor
        # Floating-point products are fastest, and exact as long as the sums fit in the mantissa.
        exact_dtype = (
            np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
        )
        self._matrix = matrix.astype(exact_dtype)

    def hits(
        self, candidates: _Vectors, min_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield sorted (slot, candidate id, score) arrays for scores of at least ``min_scores``."""
        common_dims = min(self._matrix.shape[1], candidates.matrix.shape[1])
        candidate_matrix = (
            candidates.matrix[:, :common_dims].astype(self._matrix.dtype).T
        )
        for start in range(0, len(self.ids), _QUERY_CHUNK_SIZE):
            slots = slice(start, start + _QUERY_CHUNK_SIZE)
            scores = self._matrix[slots, :common_dims] @ candidate_matrix
            is_hit = scores >= min_scores[slots, None].astype(scores.dtype)
            is_hit &= self.ids[slots, None] != candidates.ids
            row, column = np.nonzero(is_hit)
            yield np.stack(
                [start + row, candidates.ids[column], scores[is_hit].astype(np.int64)]
            )

    def rows(self, slot: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        block_ids = np.full(len(slot), self._number)
        return pa.record_batch({"query_block": block_ids, "slot": slot, **columns})


def _iter_query_panels(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[tuple[_QueryBlock, list[_Vectors]]]:
    """Yield each query block together with the candidate panel of its tile."""
    blocks = (block for batch in batches for block in batch.to_struct_array())
    for _, tile in groupby(blocks, lambda block: block["tile"].as_py()):
        panel = []
        for block in tile:
            if block["is_query"].as_py():
                yield _QueryBlock(block, reach), panel
            else:
                panel.append(_Vectors.of(block))


def _compute_histograms(
    batches: Iterator[pa.RecordBatch], reach: int, k: int, shift: int
) -> Iterator[pa.RecordBatch]:
    for queries, panel in _iter_query_panels(batches, reach):
        floors = queries.floors
        counts = np.zeros((len(floors), _BINS), np.int64)
        min_bins = np.zeros_like(floors)
        for candidates in panel:
            for slot, _, score in queries.hits(
                candidates, floors + (min_bins << shift)
            ):
                bins = np.minimum((score - floors[slot]) >> shift, _BINS - 1)
                np.add.at(counts.ravel(), slot * _BINS + bins, 1)
            # Prune bins with k higher scores in this panel: they cannot hold the global k-th score.
            counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
            min_bins = (counts_above >= k).sum(axis=1)
        slot, bins = np.nonzero((counts > 0) & (np.arange(_BINS) >= min_bins[:, None]))
        yield queries.rows(
            slot, floor=floors[slot] + (bins << shift), count=counts[slot, bins]
        )


def _select_top_k_candidates(
    batches: Iterator[pa.RecordBatch], reach: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield hits above the k-th score, plus each panel's ``k`` ties with the smallest ids."""
    for queries, panel in _iter_query_panels(batches, reach):
        floors, selected = queries.floors, np.empty((3, 0), np.int64)
        for candidates in panel:
            new_hits = (
                _limit_ties(hits, floors, k)
                for hits in queries.hits(candidates, floors)
            )
            selected = np.hstack([selected, *new_hits])
            selected = _limit_ties(selected[:, np.lexsort(selected[1::-1])], floors, k)
        slot, vec_id, score = selected
        yield queries.rows(slot, query_id=queries.ids[slot], vec_id=vec_id, score=score)


def _limit_ties(hits: np.ndarray, floors: np.ndarray, k: int) -> np.ndarray:
    """Filter sorted hits to those above each query's lower bound and the first ``k`` equal to it."""
    slot, _, score = hits
    keep_mask = score > floors[slot]
    tie_indices = np.flatnonzero(~keep_mask)
    keep_mask[tie_indices] = (
        np.arange(len(tie_indices))
        - np.searchsorted(slot[tie_indices], slot[tie_indices])
        < k
    )
    return hits[:, keep_mask]
