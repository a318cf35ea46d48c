"""Candidate generation: find the reference blocks each document must be parsed against.

Every document is split into overlapping blocks. Parsing each block against all earlier ones would
be quadratic, so this index prunes the blocks that cannot contribute a duplicate window.

A window's *anchor* is its minimizer: the minimum fingerprint of its short phrases (word n-grams).
Identical windows therefore have the same anchor. Consecutive windows with the same anchor form a
*context*, and the index has one entry per context, about one per eighteen words. A context that
also occurs in an earlier document needs only that document's block. Different contexts with the
same anchor may share some windows, so only those contexts are indexed again at window level.

To limit skew, an entry links to a nearby predecessor rather than to the first occurrence, and each
task links its own entries before the shuffle. A common phrase is the anchor of every distinct
context it appears in. A task that sees several such contexts treats the anchor as a hot key: it
emits a few entries under that anchor to flag it as ``crowded``, and salts the rest. As a result,
even a passage found in a third of all documents creates neither a large group nor a hot reference
block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spokeflow.llm.workers import iter_text_slices
from spokeflow.session import stored

_ENTRY_SCHEMA = (
    "anchor bigint, context bigint, doc_id bigint, start bigint, windows bigint, "
    "ref_id bigint, ref_start bigint, crowded boolean"
)
_ENTRY_BATCH_SIZE = 250_000
# Maximum number of distinct contexts per batch that are shuffled under the same anchor.
_CROWDED_ANCHOR_THRESHOLD = 4
# Base of the rolling hash. Any odd number with well-mixed bits works.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class BlockingConfig:
    """Blocking parameters: windows span ``window`` words and blocks start every ``stride`` words."""

    window: int
    stride: int

    @property
    def phrase(self) -> int:
        """Number of words in an anchor phrase."""
        return max(1, self.window // 3)

    @property
    def run(self) -> int:
        """Number of phrases per window, which is also the maximum number of windows per context."""
        return self.window - self.phrase + 1

    def words_of(self, block: int) -> slice:
        """Return a block's word range, which fully covers every context starting in its stride."""
        return slice(
            block * self.stride, (block + 1) * self.stride + self.run + self.window - 2
        )


def find_candidate_block_pairs(texts: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Return candidate ``doc_id, block, ref_id, ref_block`` pairs, possibly with duplicates.

    ``texts`` must have non-null ``doc_id, text`` columns. ``ref_id`` is less than ``doc_id``. Every
    window that also occurs in an earlier document is contained in both blocks of at least one pair.
    """
    contexts = build_context_directory(texts, blocking).where(
        "ref_id IS NOT NULL OR has_rivals"
    )
    candidates = stored(contexts.drop("anchor", "context", "has_rivals"))
    collisions = (
        candidates.where("ref_id IS NULL")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "windows")).alias("contexts"))
    )
    windows = _build_linked_entries(
        texts.join(collisions, "doc_id"),
        partial(_build_window_entries, blocking=blocking),
    )
    return (
        candidates.unionByName(windows.select(candidates.columns))
        .where("ref_id IS NOT NULL")
        .selectExpr(
            "doc_id",
            f"int(start DIV {blocking.stride}) AS block",
            "ref_id",
            f"int(ref_start DIV {blocking.stride}) AS ref_block",
        )
    )


def build_context_directory(texts: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Build an index with one entry per context, partitioned by ``anchor``.

    ``ref_id`` and ``ref_start`` locate an identical context in an earlier document. If there is
    none, ``has_rivals`` is true when some of the windows may also occur in a different context.
    """
    first_doc_id = F.when(F.col("ref_id").isNull(), F.col("doc_id"))
    by_anchor = Window.partitionBy("anchor")
    has_collision = F.min(first_doc_id).over(by_anchor) < F.max(first_doc_id).over(
        by_anchor
    )
    return (
        _build_linked_entries(texts, partial(_build_context_entries, blocking=blocking))
        .withColumn("has_rivals", has_collision | F.max("crowded").over(by_anchor))
        .drop("crowded")
    )


def _build_linked_entries(
    texts: DataFrame, build_entries: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Build index entries and link each to a duplicate in an earlier document, if one exists."""

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            pending.append(build_entries(chunk))
            if sum(entries.shape[1] for entries in pending) >= _ENTRY_BATCH_SIZE:
                yield _link_batch_entries(np.hstack(pending))
                pending = []
        if pending:
            yield _link_batch_entries(np.hstack(pending))

    by_context = Window.partitionBy("anchor", "context").orderBy("doc_id")
    preceding_docs = by_context.rangeBetween(Window.unboundedPreceding, -1)
    ref_columns = {
        "ref_id": F.coalesce("ref_id", F.last("doc_id").over(preceding_docs)),
        "ref_start": F.coalesce("ref_start", F.last("start").over(preceding_docs)),
    }
    # Map-side links depend on row order, so sort to keep the output deterministic on task retries.
    sorted_df = texts.sortWithinPartitions("doc_id", "text")
    return (
        sorted_df.mapInArrow(link_partition, _ENTRY_SCHEMA)
        .repartition("anchor")
        .withColumns(ref_columns)
    )


def _link_batch_entries(entries: np.ndarray) -> pa.RecordBatch:
    anchor, context, doc_id, start, windows = entries[:, np.lexsort(entries[2::-1])]
    doc_first_idx = _run_starts(_change_mask(anchor, context, doc_id))
    is_new_context = _change_mask(anchor, context)
    unlinked = is_new_context[doc_first_idx]
    context_rank = np.cumsum(is_new_context)
    rank_in_anchor = context_rank - context_rank[_run_starts(_change_mask(anchor))] + 1
    anchor = np.where(
        rank_in_anchor > _CROWDED_ANCHOR_THRESHOLD, anchor ^ context, anchor
    )
    return pa.record_batch(
        {
            # Linked entries need no further matching, so key them by their own (doc_id, start).
            "anchor": np.where(unlinked, anchor, doc_id),
            "context": np.where(unlinked, context, start),
            "doc_id": doc_id,
            "start": start,
            "windows": windows,
            "ref_id": pa.array(doc_id[doc_first_idx - 1], mask=unlinked),
            "ref_start": pa.array(start[doc_first_idx - 1], mask=unlinked),
            "crowded": unlinked & (rank_in_anchor >= _CROWDED_ANCHOR_THRESHOLD),
        }
    )


def _build_context_entries(
    texts: pa.RecordBatch, blocking: BlockingConfig
) -> np.ndarray:
    words = _HashedWords(texts)
    row, start = _expand_ranges(np.maximum(words.counts - blocking.window + 1, 0))
    anchor = words.anchors(blocking)[words.firsts[row] + start]
    offset_in_run = np.arange(len(row)) - _run_starts(_change_mask(row, anchor))
    context_starts = np.flatnonzero(offset_in_run % blocking.run == 0)
    windows = np.diff(context_starts, append=len(row))
    row = row[context_starts]
    start = start[context_starts]
    context = words.fingerprints(
        words.firsts[row] + start, windows + blocking.window - 1
    )
    return np.stack(
        [anchor[context_starts], context, words.doc_ids[row], start, windows]
    )


def _build_window_entries(
    texts: pa.RecordBatch, blocking: BlockingConfig
) -> np.ndarray:
    words = _HashedWords(texts)
    contexts = texts["contexts"].flatten()
    context_idx, window_offset = _expand_ranges(contexts.field("windows").to_numpy())
    row = _expand_ranges(texts["contexts"].value_lengths().to_numpy())[0][context_idx]
    start = contexts.field("start").to_numpy()[context_idx] + window_offset
    # Texts that share a doc_id are joined to each other's contexts, which may be out of bounds.
    in_bounds = start + blocking.window <= words.counts[row]
    row, start = row[in_bounds], start[in_bounds]
    offsets = words.firsts[row] + start
    key = words.fingerprints(offsets, blocking.window)
    check_bits = words.fingerprints(offsets, blocking.phrase) & 0xFFFFFF
    return np.stack([key, check_bits, words.doc_ids[row], start, np.ones_like(start)])


class _HashedWords:
    """Rolling-hash prefix sums over a batch's concatenated words, to fingerprint any word range."""

    def __init__(self, texts: pa.RecordBatch) -> None:
        trimmed = pc.ascii_trim_whitespace(texts["text"])
        words = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        self.doc_ids = texts["doc_id"].to_numpy()
        self.counts = words.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.counts) - self.counts

        encoded = words.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)
        num_words = len(encoded)
        powers = np.cumprod(np.full(num_words, _HASH_BASE, np.uint64))
        self._sums = np.insert(
            np.cumsum(hashes[encoded.indices.to_numpy()] * powers), 0, 0
        )
        self._inverse_powers = np.cumprod(
            np.full(num_words, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def fingerprints(
        self, offsets: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        sums = self._sums[offsets + lengths] - self._sums[offsets]
        return (sums * self._inverse_powers[offsets]).view(np.int64)

    def anchors(self, blocking: BlockingConfig) -> np.ndarray:
        """Return the anchor of the window starting at each word offset."""
        minima = self.fingerprints(
            np.arange(len(self._sums) - blocking.phrase), blocking.phrase
        )
        covered = 1
        while step := min(covered, blocking.run - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        return minima


def _expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < lengths[i]``, in order, as two arrays."""
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) - (np.cumsum(lengths) - lengths)[range_idx],
    )


def _change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def _run_starts(changed: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.where(changed, np.arange(len(changed)), 0))
