import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import queries
from spokeflow.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_bins,
    pack_pieces,
)
from spokeflow.llm.workers import resolve_tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.llm.test_tokens import WORDS, library_encoder
from tests.support import assert_same_rows, read_table_rows, to_tuples


def pieces_of(doc_id, text, capacity):
    token_ids = [*library_encoder(WORDS)(text or ""), 1]
    for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
        piece = token_ids[start : start + capacity]
        yield doc_id, piece_index, start, len(piece), struct.pack(
            f"<{len(piece)}I", *piece
        )


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_bin_maximizes_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for bin_items in pack_bins(Counter(lengths), 20):
        longest, *others = sorted(remaining.elements(), reverse=True)
        sums = (
            longest + sum(c)
            for n in range(len(others) + 1)
            for c in combinations(others, n)
        )
        assert sum(bin_items) == max(total for total in sums if total <= 20)
        assert Counter(bin_items) <= remaining
        remaining -= Counter(bin_items)
    assert not remaining


def test_pack_bins_can_outperform_best_fit_decreasing():
    assert list(pack_bins({3: 2, 2: 4}, 7)) == [[3, 2, 2], [3, 2, 2]]


@pytest.mark.parametrize("copied", [[700], [1_500], [850, 1_100, 1_500]])
def test_many_equal_length_pieces_pack_with_little_padding(copied):
    rng = Random(1)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.2, 0.9))) for _ in range(3_000)]
    lengths += copied * (1_500 // len(copied))
    bins = list(pack_bins(Counter(lengths), 4096))
    assert Counter(length for bin_items in bins for length in bin_items) == Counter(
        lengths
    )
    assert max(map(sum, bins)) <= 4096 and len(bins) < 1.002 * sum(lengths) / 4096


def test_sharded_packing_is_near_optimal_and_independent_of_partitioning(
    spark, at_scale
):
    rng = Random(0)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.5, 0.8))) for _ in range(4000)] + [
        77
    ] * 2000
    df = spark.createDataFrame(list(enumerate(lengths)), "shard bigint, length int")
    df = df.selectExpr("*", "'old' AS offset", "'extra' AS slots")
    packed = pack_pieces(df, 512, shard_pieces=1000).toArrow()
    assert_same_rows(packed.select(["shard", "length"]), enumerate(lengths))
    assert (
        validate_and_count_sequences(packed.to_pylist(), 512)
        < 1.02 * sum(lengths) / 512
    )
    assert_same_rows(
        pack_pieces(df.repartition(7), 512, shard_pieces=1000), to_tuples(packed)
    )


def test_heavily_duplicated_row_does_not_skew_shards(spark, at_scale):
    rows = [(doc_id, 1 + doc_id % 200) for doc_id in range(2_900)] + [
        (None, 77)
    ] * 3_000
    df = spark.createDataFrame(rows, "doc_id bigint, length int")
    packed = pack_pieces(
        df.selectExpr("*", "'extra' AS _metadata"), 512, 1_000
    ).toArrow()
    assert_same_rows(packed.select(["doc_id", "length"]), rows)
    assert (
        validate_and_count_sequences(packed.to_pylist(), 512)
        < 1.02 * sum(row[1] for row in rows) / 512
    )
    shard_sizes = Counter(
        sequence_id % 6 for sequence_id in packed["sequence_id"].to_pylist()
    )
    assert max(shard_sizes.values()) < 1_200


def test_edge_case_documents_round_trip_through_sequences(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (50, "a " * 63),
        (51, "a " * 64),
    ]
    df = make_documents_df(spark, rows, "ids", "start", "length")
    packed = pack_pieces(
        split_into_pieces(df, resolve_tokenizer_file(WORDS), 64, 1), 64
    )
    table = packed.toArrow()
    assert_same_rows(
        table.select(range(5)), [p for row in rows for p in pieces_of(*row, 64)]
    )
    sequences = dict(to_tuples(assemble_sequences(packed).select("sequence_id", "ids")))
    assert validate_and_count_sequences(table.to_pylist(), 64) == len(sequences)
    for row in table.to_pylist():
        assert sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])


def test_empty_input_returns_no_rows_and_invalid_lengths_raise(spark):
    assert pack_pieces(spark.createDataFrame([], "length int"), 8).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (None,), (0,), (8,)], "length int"), 8)


def test_report_packs_all_pieces_with_near_minimal_sequence_count(spark, sample_dir):
    report = queries.packed_sequences(spark, sample_dir).toArrow()
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in read_table_rows(sample_dir, "documents")
        for piece in pieces_of(row["doc_id"], row["text"], 4096)
    ]
    assert_same_rows(report.select(range(5)), expected)
    assert (
        validate_and_count_sequences(report.to_pylist(), 4096)
        < sum(p[3] for p in expected) / 4096 + 2
    )
