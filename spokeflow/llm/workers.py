"""Utilities for passing text and vocabularies to Python workers with bounded memory."""

import gc
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import set_if_unset

BatchFunction = Callable[[pa.Array], pa.Array]

# Latin-1 letters and common trailing punctuation.
LETTERS = "".join(
    char for char in map(chr, range(256)) if char.isalpha() and char not in "ªµº"
)
PUNCTUATION = '!"#$%&)*,.:;?'

_BATCH_BYTES = 2 * 1024 * 1024
_SLICE_BYTES = 512 * 1024


def prepare_text_column(spark: SparkSession) -> Column:
    """Return the ``text`` column for a Python worker, with nulls replaced by empty strings.

    Spark's default Arrow batch size assumes short rows, so this also sets a byte limit suited to
    documents unless the session already has one.
    """
    set_if_unset(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Return consecutive slices of whole texts, each small enough for per-character arrays."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def split_trailing_punctuation(
    words: pa.Array, prefix: str = ""
) -> tuple[pa.Array, pa.Array]:
    """Split each word into its letters, with an optional ``prefix``, and trailing punctuation.

    A word that does not match this pattern gives an empty string and the whole word.
    """
    parts = pc.extract_regex(
        words, f"^(?P<letters>(?:{prefix})?[{LETTERS}]+)(?P<rest>[{PUNCTUATION}]*)$"
    )
    letters, suffixes = (pc.struct_field(parts, name) for name in ("letters", "rest"))
    return letters.fill_null(""), pc.coalesce(suffixes, words)


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def load_once_per_worker(
    spark: SparkSession, file: Path | str, loader: Callable[[bytes], BatchFunction]
) -> BatchFunction:
    """Return a batch function that ``loader`` builds from ``file`` once per Python worker.

    The file is read on the driver and broadcast, so executors need no access to it.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(file).read_bytes()})

    def process_batch(texts: pa.Array) -> pa.Array:
        if "loaded" not in broadcast.value:
            # Workers are reused, and this one may still hold the vocabulary of an earlier job.
            gc.collect()
            broadcast.value["loaded"] = loader(broadcast.value["content"])
        result = broadcast.value["loaded"](texts)
        pa.default_memory_pool().release_unused()
        return result

    return process_batch


class WordCache(dict):
    """Memoizes ``compute(word)`` for at most ``limit`` short words.

    When full, the newest half is evicted, because frequent words tend to appear early.
    """

    _LONGEST_WORD = 64

    def __init__(self, compute: Callable[[str], Any], limit: int = 200_000) -> None:
        super().__init__()
        self.compute, self.limit = compute, limit

    def look_up(self, words: pa.Array, data_type: pa.DataType) -> pa.Array:
        """Return the value for every word, with one Python lookup per distinct word."""
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        return pa.array(list(map(self.__getitem__, distinct_words)), data_type).take(
            encoded.indices
        )

    def __missing__(self, word: str) -> Any:
        value = self.compute(word)
        if len(self) >= self.limit:
            for _ in range(self.limit // 2):
                self.popitem()
        if len(word) <= self._LONGEST_WORD:
            self[word] = value
        return value
