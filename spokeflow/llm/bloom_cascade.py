"""Bloom filter cascade for exact membership tests over a known universe of keys."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spokeflow.session import stored

MAX_BYTES = 128 * 1024 * 1024

_CORRECTION_HASHES = 4
# Conservative bound on the hashes per member key, summed over all correction levels.
_TOTAL_CORRECTION_HASHES = 3 * _CORRECTION_HASHES
_BYTES_PER_HASH = 1 / math.log(2) / 8


@dataclass(frozen=True)
class _BloomHasher:
    seed: int
    hashes: int
    words: int

    def bits(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the keys' 64-bit word indices and bit masks for each hash function."""
        digests = b"".join(map(xxh3_128_digest, keys, repeat(self.seed)))
        state, step = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        for _ in range(self.hashes):
            state = state + (step | 1)
            position = (state % (64 * self.words)).astype(np.int64)
            yield position >> 6, 1 << (position & 63)


@dataclass(frozen=True)
class _BloomLevel:
    hashing: _BloomHasher
    bitmap: Broadcast

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bitmap = self.bitmap.value
        return np.all(
            [bitmap[word] & mask for word, mask in self.hashing.bits(keys)], axis=0
        )


@dataclass(frozen=True)
class BloomCascade:
    """Level 0 holds the member keys, and each later level the previous level's false positives.

    A key is a member if it passes an odd number of levels before the first one that rejects it.
    """

    levels: Sequence[_BloomLevel]

    @property
    def size_bytes(self) -> int:
        return sum(8 * level.hashing.words for level in self.levels)

    def members(self, keys: Column) -> Column:
        """Filter an array of keys to the members. Keys must be non-null and in the universe."""

        @F.arrow_udf("array<string>")
        def filter_members(key_lists: pa.Array) -> pa.Array:
            flat_keys = key_lists.flatten()
            is_member = self._contains(
                flat_keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
            )
            ends = np.cumsum(key_lists.value_lengths().fill_null(0).to_numpy())
            offsets = np.searchsorted(np.flatnonzero(is_member), np.insert(ends, 0, 0))
            return pa.ListArray.from_arrays(offsets, flat_keys.filter(is_member))

        return filter_members(keys)

    def release(self) -> None:
        """Destroy the broadcast bitmaps. Query plans that use them can no longer run."""
        for level in self.levels:
            level.bitmap.destroy()

    def _contains(self, keys: np.ndarray) -> np.ndarray:
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.passes(keys[candidates])]
            is_member[candidates] ^= True
        return is_member


def build_cascades(
    keys_df: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> Iterator[BloomCascade]:
    """Lazily build cascades that together hold the ``key`` values of ``keys_df``.

    Lookups are exact for all ``keys`` in ``universe``, which is scanned but never shuffled. The
    first level admits about as many false positives as there are members, so a cascade takes a few
    bytes per member and grows only logarithmically with the universe. If a single cascade would
    exceed ``max_bytes``, the keys are hash-partitioned across several.
    """
    members = stored(keys_df.select("key").distinct())
    num_probes = universe.agg(F.sum(F.array_size("keys"))).first()[0] or 0
    pending_shards = [(0, 1)]
    while pending_shards:
        shard_id, num_shards = pending_shards.pop()
        shard = members.where(F.pmod(F.xxhash64("key"), F.lit(num_shards)) == shard_id)
        if count := shard.count():
            num_hashes = max(1, (num_probes // count).bit_length())
            if (
                count > 1
                and count * (num_hashes + _TOTAL_CORRECTION_HASHES) * _BYTES_PER_HASH
                > max_bytes
            ):
                pending_shards += [
                    (shard_id, 2 * num_shards),
                    (shard_id + num_shards, 2 * num_shards),
                ]
            else:
                yield _add_correction_levels(
                    _build_level(shard, count, 0, num_hashes), shard, universe
                )


def _add_correction_levels(
    first_level: _BloomLevel, members: DataFrame, universe: DataFrame
) -> BloomCascade:
    """Add a level for the previous level's false positives until none remain."""
    levels = [first_level]
    false_positives = stored(
        _filter_by_level(universe, first_level).distinct().exceptAll(members)
    )
    level_keys = members
    while count := false_positives.count():
        levels.append(
            _build_level(false_positives, count, len(levels), _CORRECTION_HASHES)
        )
        probe_df = level_keys.select(F.array("key").alias("keys"))
        false_positives, level_keys = (
            stored(_filter_by_level(probe_df, levels[-1])),
            false_positives,
        )
    return BloomCascade(tuple(levels))


def _filter_by_level(df: DataFrame, level: _BloomLevel) -> DataFrame:
    return df.select(
        F.explode(BloomCascade([level]).members(F.col("keys"))).alias("key")
    )


def _build_level(
    keys_df: DataFrame, num_keys: int, seed: int, num_hashes: int
) -> _BloomLevel:
    hashing = _BloomHasher(
        seed, num_hashes, math.ceil(num_keys * num_hashes * _BYTES_PER_HASH / 8)
    )
    words = (
        keys_df.select(F.col("key").cast("binary"))
        .mapInArrow(
            partial(_emit_bit_masks, hashing=hashing), "word bigint, bits bigint"
        )
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(hashing.words, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return _BloomLevel(hashing, keys_df.sparkSession.sparkContext.broadcast(bitmap))


def _emit_bit_masks(
    batches: Iterator[pa.RecordBatch], hashing: _BloomHasher
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for word, mask in hashing.bits(batch["key"].to_numpy(zero_copy_only=False)):
            yield pa.record_batch({"word": word, "bits": mask})
