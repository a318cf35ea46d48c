"""Byte-pair encoding (BPE) token counts using a heap and linked list, without generating ids."""

import json
import re
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokeflow.llm.workers import (
    LETTERS,
    PUNCTUATION,
    BatchFunction,
    WordCache,
    load_once_per_worker,
    split_trailing_punctuation,
    prepare_text_column,
)

_SPACE_MARKER = "▁"
_PROBE_TEXT = (
    "Unbelievably,  the naïve 2nd tokenizer's\n\tcounts agree: 𝔘 ≠ 你好 tokenisation "
)


def count_tokens(documents: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, excluding BOS and EOS tokens.

    ``tokenizer_path`` is a SentencePiece ``.model`` with byte fallback, or the ``.json`` of a
    byte-level tokenizer; both must be BPE models. The tokenizer libraries only normalise and split
    the text. Each worker runs the merges once per word and caches the count. There is no shuffle.

    Null or empty text has zero tokens. Rows are counted independently, including duplicates. An
    existing ``n_tokens`` column is replaced.
    """
    loaders = {".model": sentencepiece_counter, ".json": byte_level_counter}
    if Path(tokenizer_path).suffix not in loaders:
        raise ValueError(
            f"Expected a .model or .json vocabulary, not {tokenizer_path}."
        )
    spark = documents.sparkSession
    counter = load_once_per_worker(
        spark, tokenizer_path, loaders[Path(tokenizer_path).suffix]
    )

    @F.arrow_udf("bigint")
    def n_tokens(texts: pa.Array) -> pa.Array:
        return counter(texts)

    return documents.withColumn("n_tokens", n_tokens(prepare_text_column(spark)))


def count_bpe_tokens(symbols: Sequence, ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the symbols left after applying all BPE merges, lowest rank first, then leftmost.

    Symbols are stored in a doubly linked list, and a merged symbol keeps the left index. The heap
    uses lazy deletion: entries whose pair has changed are skipped when popped.
    """
    size = len(symbols)
    pairs = enumerate(pairwise(symbols))
    heap = [(ranks[pair], left, pair) for left, pair in pairs if pair in ranks]
    heapify(heap)
    # A single sentinel terminates both ends of the list, at index ``size`` and index -1.
    symbols = [*symbols, None]
    prev_index = list(range(-1, size))
    next_index = list(range(1, size + 2))
    merge_count = 0
    while heap:
        _, left, (first, second) = heappop(heap)
        right = next_index[left]
        if symbols[left] != first or symbols[right] != second:
            continue
        merge_count += 1
        symbols[left], symbols[right] = (merged := first + second), None
        next_index[left] = successor = next_index[right]
        prev_index[successor] = left
        if (rank := ranks.get(pair := (merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left, pair))
        if (rank := ranks.get(pair := (symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left], pair))
    return size - merge_count


def sentencepiece_counter(model: bytes) -> BatchFunction:
    """Build a batch token counter from a serialised SentencePiece model."""
    tokenizer = SentencePieceProcessor(model_proto=model)
    reserved_checks = (
        tokenizer.is_byte,
        tokenizer.is_control,
        tokenizer.is_unknown,
        tokenizer.is_unused,
    )
    scores = {
        tokenizer.id_to_piece(piece_id): tokenizer.get_score(piece_id)
        for piece_id in range(len(tokenizer))
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    rank_by_score = {
        score: rank
        for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
    }
    ranks = {
        (piece[:split_at], piece[split_at:]): rank_by_score[score]
        for piece, score in scores.items()
        for split_at in range(1, len(piece))
        if piece[:split_at] in scores and piece[split_at:] in scores
    }
    boundary_pattern = re.compile(
        f"[^{_SPACE_MARKER}]{_SPACE_MARKER}|\n|[{LETTERS}][{PUNCTUATION}]"
    )
    if any(boundary_pattern.search(piece) for piece in scores if len(piece) > 1):
        raise ValueError(
            "Pieces that join a word to a space, line or mark are not supported."
        )
    alphabet = {piece for piece in scores if len(piece) == 1}

    def count_segment(segment: str) -> int:
        if alphabet.issuperset(segment):
            return count_bpe_tokens(segment, ranks)
        symbols = [
            part
            for char in segment
            for part in (char if char in alphabet else char.encode())
        ]
        return count_bpe_tokens(symbols, ranks)

    cache = WordCache(count_segment)

    def count_batch(texts: pa.Array) -> pa.Array:
        # Normalised text has no spaces, so use them to delimit boundaries that no piece can span.
        delimited = pa.array(map(tokenizer.normalize, texts.to_pylist()), pa.string())
        for old, new in (
            (_SPACE_MARKER, f" {_SPACE_MARKER}"),
            (f"{_SPACE_MARKER} ", _SPACE_MARKER),
            ("\n", " \n "),
        ):
            delimited = pc.replace_substring(delimited, old, new)
        words = pc.split_pattern(delimited, " ")
        encoded = words.flatten().dictionary_encode()
        parts = split_trailing_punctuation(encoded.dictionary, _SPACE_MARKER)
        counts = pc.add(*(cache.look_up(part, pa.int64()) for part in parts)).take(
            encoded.indices
        )
        return pa.array(np.add.reduceat(counts.to_numpy(), words.offsets[:-1]))

    return _validate_token_counter(count_batch, len(tokenizer.encode(_PROBE_TEXT)))


def byte_level_counter(tokenizer_json: bytes) -> BatchFunction:
    """Build a batch token counter from a tokenizer's JSON. Each special token counts as one."""
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    config = json.loads(tokenizer_json)
    merges = config["model"].get("merges", ())
    pairs = (merge.split(" ") if isinstance(merge, str) else merge for merge in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    word_suffix = config["model"].get("end_of_word_suffix") or ""
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_token_pattern = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
    cache = WordCache(
        lambda word: count_bpe_tokens([*word[:-1], word[-1] + word_suffix], ranks)
    )
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def count_text(text: str) -> int:
        parts = special_token_pattern.split(text)
        words = (word for part in parts for word, _ in pre_tokenize(normalise(part)))
        return len(parts) - 1 + sum(map(cache.__getitem__, words))

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(count_text, texts.to_pylist()), pa.int64())

    tokenizer.no_padding()
    tokenizer.no_truncation()
    return _validate_token_counter(
        count_batch, len(tokenizer.encode(_PROBE_TEXT, add_special_tokens=False))
    )


def _validate_token_counter(
    counter: BatchFunction, expected_count: int
) -> BatchFunction:
    if counter(pa.array([_PROBE_TEXT])).to_pylist() != [expected_count]:
        raise ValueError(
            "The vocabulary is not a byte-pair model that covers every byte."
        )
    return counter
