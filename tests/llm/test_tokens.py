import struct
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokeflow.llm import queries
from spokeflow.llm.encoding import text_encoder
from spokeflow.llm.token_counts import (
    byte_level_counter,
    count_tokens,
    count_bpe_tokens,
    sentencepiece_counter,
)
from spokeflow.llm.workers import (
    LETTERS,
    PUNCTUATION,
    WordCache,
    resolve_tokenizer_file,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, read_table_rows

PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"

fragments = st.sampled_from(
    [*"     \n\n\r\t▁'-1", *PUNCTUATION, "the", "Ing", "aaa", "'s", "\u0301", "Σ"]
)
tricky_texts = st.lists(fragments | st.sampled_from(LETTERS) | st.text(max_size=2)).map(
    "".join
)


@cache
def library_encoder(name):
    if name == PIECES:
        return SentencePieceProcessor(
            model_file=str(resolve_tokenizer_file(name))
        ).encode
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def loaded(loader, name):
    return loader(resolve_tokenizer_file(name).read_bytes())


def test_bpe_merges_apply_by_rank_then_left_to_right():
    assert count_bpe_tokens("", {}) == 0
    assert count_bpe_tokens("abcd", {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 3
    assert (
        count_bpe_tokens("aaab", {("a", "a"): 0, ("a", "b"): 1, ("aa", "ab"): 2}) == 1
    )


@pytest.mark.parametrize("name", [PIECES, WORDS, BYTES])
@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(tricky_texts, max_size=5))
def test_token_counts_match_reference_tokenizer(name, texts):
    counter = loaded(
        sentencepiece_counter if name == PIECES else byte_level_counter, name
    )
    expected = [len(library_encoder(name)(text)) for text in texts]
    assert counter(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(max_examples=150, deadline=None, database=None)
@given(texts=st.lists(tricky_texts, max_size=5))
def test_token_ids_match_reference_tokenizer(name, texts):
    expected = [
        struct.pack(f"<{len(ids)}I", *ids) for ids in map(library_encoder(name), texts)
    ]
    assert (
        loaded(text_encoder, name)(pa.array(texts, pa.string())).to_pylist() == expected
    )


def test_encodes_by_word_only_when_tokenizer_drops_whitespace():
    assert [loaded(text_encoder, name).__name__ for name in (WORDS, BYTES)] == [
        "by_word",
        "whole",
    ]


@pytest.mark.parametrize("name", [PIECES, WORDS])
def test_count_tokens_handles_edge_cases(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    result = count_tokens(
        make_documents_df(spark, rows, "n_tokens"), resolve_tokenizer_file(name)
    )
    assert_same_rows(
        result, [(*row, len(library_encoder(name)(row[1] or ""))) for row in rows]
    )
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_file(name)
        ).collect()
        == []
    )


def test_word_cache_is_bounded_and_retains_earliest_entries():
    word_cache = WordCache(len, limit=10)
    assert [word_cache[str(number)] for number in range(1000)] == [
        len(str(n)) for n in range(1000)
    ]
    assert len(word_cache) <= 10 and "0" in word_cache


def test_report_matches_reference_tokenizer(spark, sample_dir):
    expected = [
        (row["doc_id"], len(row["text"].encode()), count, count > 4096)
        for row in read_table_rows(sample_dir, "documents")
        for count in [len(library_encoder(PIECES)(row["text"]))]
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
