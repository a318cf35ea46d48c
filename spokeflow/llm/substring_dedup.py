"""Exact substring deduplication across documents using relative Lempel-Ziv parsing."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.llm.block_directory import BlockingConfig, find_candidate_block_pairs
from spokeflow.llm.lempel_ziv import ReferenceBlock
from spokeflow.llm.workers import iter_text_slices, prepare_text_column

_REFERENCE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "blocks": pa.list_(pa.int32()), "words": pa.binary()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "text": pa.string(),
    }
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_words: int = 256
) -> DataFrame:
    """Remove every ``window``-word sequence also found in a document with a smaller ``doc_id``.

    The original text of every document serves as a reference, split into blocks of about
    ``block_words`` words. Each document is greedily factorised against the candidate blocks from
    ``find_candidate_block_pairs``. Factors of at least ``window`` words, and matching windows that
    cross factor boundaries, are duplicates. Fingerprints are used only to generate candidates;
    every match is verified by comparing the words.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans``
    (zero-based word offsets, end exclusive) and ``text``, the remaining words joined by single
    spaces. Words are split on ASCII whitespace and compared without normalisation.

    Null text is treated as empty. Repeats within a document, or across rows with the same id, are
    kept. Rows with a null id are neither deduplicated nor used as references. Other columns are
    ignored.
    """
    if min(window, block_words) < 1:
        raise ValueError("window and block_words must be positive.")
    blocking = BlockingConfig(window, block_words)
    # All three joins to the texts use doc_id as the join key in one plan, so they share a shuffle.
    # A no-op cast would leave an alias in only one of them and prevent that exchange reuse.
    doc_id = F.col("doc_id")
    if documents.select(doc_id).dtypes[0][1] != "bigint":
        doc_id = doc_id.cast("bigint")
    input_df = documents.select(
        doc_id, prepare_text_column(documents.sparkSession).alias("text")
    )
    texts_df = input_df.where("doc_id IS NOT NULL")
    requests_df = (
        find_candidate_block_pairs(texts_df, blocking)
        .groupBy("ref_id")
        .agg(F.collect_set(F.struct("doc_id", "block", "ref_block")).alias("requests"))
        .withColumnRenamed("ref_id", "doc_id")
    )
    references_df = (
        texts_df.join(requests_df, "doc_id")
        .select(F.col("text").cast("binary"), "requests")
        .mapInArrow(
            partial(_extract_requested_blocks, blocking=blocking),
            from_arrow_schema(_REFERENCE_SCHEMA),
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("blocks", "words")).alias("references"))
    )
    return (
        texts_df.join(references_df.hint("merge"), "doc_id", "left")
        .unionByName(input_df.where("doc_id IS NULL"), allowMissingColumns=True)
        .withColumn("text", F.col("text").cast("binary"))
        .mapInArrow(
            partial(_deduplicate_batches, blocking=blocking),
            from_arrow_schema(_RESULT_SCHEMA),
        )
    )


def _extract_requested_blocks(
    batches: Iterator[pa.RecordBatch], blocking: BlockingConfig
) -> Iterator[pa.RecordBatch]:
    """Extract the requested reference blocks from each text, once per requesting document."""
    for sub_batch in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    ):
        references = []
        for row in sub_batch.to_pylist():
            words = row["text"].split()
            grouped_requests = defaultdict(list)
            for request in row["requests"]:
                grouped_requests[request["doc_id"], request["ref_block"]].append(
                    request["block"]
                )
            for (doc_id, ref_block), blocks in grouped_requests.items():
                block_text = b" ".join(words[blocking.words_of(ref_block)])
                references.append(
                    {"doc_id": doc_id, "blocks": blocks, "words": block_text}
                )
        yield pa.RecordBatch.from_pylist(references, _REFERENCE_SCHEMA)


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], blocking: BlockingConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = []
        for row in batch.to_pylist():
            words = row["text"].split()
            spans = _merge_spans(
                _find_duplicate_spans(words, row["references"] or (), blocking)
            )
            kept_words, position = [], 0
            for start, end in [*spans, (len(words), len(words))]:
                kept_words += words[position:start]
                position = end
            values = (
                row["doc_id"],
                len(words),
                len(words) - len(kept_words),
                spans,
                b" ".join(kept_words),
            )
            results.append(dict(zip(_RESULT_SCHEMA.names, values)))
        yield pa.RecordBatch.from_pylist(results, _RESULT_SCHEMA)


def _find_duplicate_spans(
    words: list[bytes], references: Iterable[dict], blocking: BlockingConfig
) -> Iterator[tuple[int, int]]:
    for reference in references:
        reference_block = ReferenceBlock(reference["words"].split())
        for block_slice in map(blocking.words_of, reference["blocks"]):
            for start, end in reference_block.duplicate_spans(
                words[block_slice], blocking.window
            ):
                yield block_slice.start + start, block_slice.start + end


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged
