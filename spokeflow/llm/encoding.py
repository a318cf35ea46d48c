"""Encode texts as token ids, packed into a binary column as little-endian uint32 values."""

import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokeflow.llm.workers import (
    LETTERS,
    BatchFunction,
    WordCache,
    load_once_per_worker,
    split_trailing_punctuation,
    prepare_text_column,
)

ID_BYTES = 4

_PROBE_TEXT = f" One two,  3\tfour's\n\nfive .\r\n\x0b\x0c(six)?! {LETTERS}. "


def token_ids(spark: SparkSession, tokenizer_path: Path | str, eos_id: int) -> Column:
    """Encode the ``text`` column with the given tokenizer ``.json`` file and append ``eos_id``.

    A null text is treated as empty. No other special tokens are added, and nothing is truncated.
    """
    encoder = load_once_per_worker(spark, tokenizer_path, text_encoder)

    @F.arrow_udf("binary")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(encoder(texts), _pack_ids([eos_id]), b"")

    return encode_batch(prepare_text_column(spark))


def count_token_ids(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("bigint")


def text_encoder(tokenizer_json: bytes) -> BatchFunction:
    """Build a function that encodes each text in a batch as packed token ids.

    If the tokenizer discards whitespace and case, each distinct word is encoded once and cached,
    and letter-only words are passed directly to the tokenizer's model. This is about ten times
    faster than encoding whole texts, which is the fallback for all other tokenizers.
    """
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenize = tokenizer.model.tokenize
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    symbol_map = {
        ord(letter): "".join(tokenizer.encode(letter, add_special_tokens=False).tokens)
        for letter in LETTERS
    }
    symbol_map = {
        code: symbols.removesuffix(word_suffix) for code, symbols in symbol_map.items()
    }

    def encode(text: str) -> bytes:
        return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)

    def encode_letters(word: str) -> bytes:
        symbols = word if word.isascii() else word.translate(symbol_map)
        return _pack_ids([token.id for token in tokenize(symbols)])

    letters_cache = WordCache(encode_letters)
    remainder_cache = WordCache(encode, limit=50_000)

    def encode_by_text(texts: pa.Array) -> pa.Array:
        return pa.array(map(encode, texts.to_pylist()), pa.binary())

    def encode_by_word(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts)
        encoded = words.flatten().dictionary_encode()
        letters, remainders = split_trailing_punctuation(encoded.dictionary)
        ids = pc.binary_join_element_wise(
            letters_cache.look_up(pc.utf8_lower(letters), pa.binary()),
            remainder_cache.look_up(remainders, pa.binary()),
            b"",
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    probe = pa.array([_PROBE_TEXT])
    return (
        encode_by_word
        if encode_by_word(probe).equals(encode_by_text(probe))
        else encode_by_text
    )


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
