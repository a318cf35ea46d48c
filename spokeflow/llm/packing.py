"""Pack documents into training sequences using minimum bin slack (MBS) bin packing."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.llm.encoding import ID_BYTES, count_token_ids, token_ids
from spokeflow.operators.joins import find_skewed_keys
from spokeflow.session import stored, get_task_count

_SLOT_TYPE = pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
_SLOT_KEYS = ["shard", "length", "lane"]
_SLOTS_SCHEMA = pa.schema(
    {**dict.fromkeys(_SLOT_KEYS, pa.int64()), "slots": pa.list_(_SLOT_TYPE)}
)

# Number of salt buckets (lanes) per piece length, to reduce skew from common lengths.
_NUM_LANES = 32
# A length is hard to pack if packing it on its own would waste this fraction of all tokens.
_HARD_TO_PACK_SHARE = 0.001


def split_into_pieces(
    documents_df: DataFrame, vocabulary_path: Path | str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split the tokens into pieces.

    Returns the columns ``doc_id, piece, start, length, ids``. Only documents longer than
    ``capacity`` are split, into full-length pieces and a remainder. A null or empty text yields
    one piece containing only the EOS token. Duplicate rows and rows with a null ID each get their
    own pieces. Other input columns are ignored.
    """
    ids = token_ids(documents_df.sparkSession, vocabulary_path, eos_id)
    starts = F.sequence(F.lit(0), count_token_ids("ids") - 1, F.lit(capacity))
    first_byte = (F.col("start") * ID_BYTES + 1).cast("int")
    return (
        documents_df.select("doc_id", ids.alias("ids"))
        .select("*", F.posexplode(starts).alias("piece", "start"))
        .withColumn("ids", F.substring("ids", first_byte, capacity * ID_BYTES))
        .select(
            "doc_id", "piece", "start", count_token_ids("ids").alias("length"), "ids"
        )
    )


def pack_pieces(
    pieces_df: DataFrame, capacity: int, shard_pieces: int = 100_000
) -> DataFrame:
    """Bin-pack rows into sequences by ``length``, adding ``sequence_id`` and ``offset`` columns.

    Pieces are hash-partitioned on the whole row into shards of about ``shard_pieces`` rows, so all
    shards have a similar length distribution. Each shard is planned by ``pack_bins`` from its
    length histogram alone, so the pieces are never serialized to Python. Offsets are contiguous.

    Pieces of equal length are assigned slots in hash order, and each duplicate row gets its own
    slot. The result depends on partitioning only if a row has more than ``busyKeyRows`` duplicates,
    which are then salted across all shards. Raises ``ValueError`` if a length is null or outside
    1 to ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    stored_df = stored(pieces_df.drop("sequence_id", "offset"))
    total_count, valid_count = stored_df.agg(
        F.count("*"), F.count_if(stored_df["length"].between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}."
        )
    num_shards = total_count // shard_pieces + 1
    sharded_df = stored_df.select(
        F.struct("*").alias("row"),
        _row_hash(stored_df),
        stored_df["length"].cast("bigint"),
    )
    sharded_df = sharded_df.selectExpr(
        "*",
        f"pmod(lot, {num_shards}) AS shard",
        f"pmod(lot DIV {num_shards}, {_NUM_LANES}) AS lane",
    )

    def plan_shard(histogram: pa.Table) -> pa.Table:
        shard = histogram["shard"][0].as_py()
        counts = Counter()
        slots = defaultdict(list)
        lane_counts = sorted(
            zip(*(histogram[name].to_pylist() for name in ("length", "lane", "count")))
        )
        for length, _, count in lane_counts:
            counts[length] += count
        for bin_index, lengths in enumerate(pack_bins(counts, capacity)):
            offset = 0
            for length in lengths:
                slots[length].append((bin_index * num_shards + shard, offset))
                offset += length
        assignments = [
            (shard, length, lane, [slots[length].pop() for _ in range(count)])
            for length, lane, count in lane_counts
        ]
        return pa.Table.from_struct_array(
            pa.array(assignments, pa.struct(_SLOTS_SCHEMA))
        )

    plan_df = (
        sharded_df.groupBy(_SLOT_KEYS)
        .count()
        .repartition(get_task_count(stored_df.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(plan_shard, from_arrow_schema(_SLOTS_SCHEMA))
    )
    slot_index = F.row_number().over(Window.partitionBy(_SLOT_KEYS).orderBy("lot"))
    return (
        sharded_df.withColumn("turn", slot_index)
        .join(plan_df.hint("merge"), _SLOT_KEYS)
        .select("row", F.element_at("slots", F.col("turn")).alias("slot"))
        .select("row.*", "slot.*")
    )


def _row_hash(stored_df: DataFrame) -> Column:
    """Hash each stored row, salting skewed rows by file position, which is stable on retry."""
    row_hash = F.xxhash64(
        *(
            stored_df[i]
            for i, (_, dtype) in enumerate(stored_df.dtypes)
            if "map<" not in dtype
        )
    )
    if skewed_hashes := find_skewed_keys(stored_df, row_hash):
        metadata = stored_df.metadataColumn("_metadata")
        position_hash = F.xxhash64(metadata["file_name"], metadata["row_index"])
        row_hash = F.when(row_hash.isin(skewed_hashes), position_hash).otherwise(
            row_hash
        )
    return row_hash.alias("lot")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` into sequences: ``sequence_id, ids, doc_ids, offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_bins(counts: Mapping[int, int], capacity: int) -> Iterator[list[int]]:
    """Yield the piece lengths in each bin, given the number of pieces of each length.

    Each bin gets the longest remaining piece plus the combination that minimizes its slack.
    Starting from the longest avoids exhausting the short pieces early. A combination stays optimal
    until one of its lengths runs out, so it is reused without searching again.

    A very frequent length could be left over once the pieces that fill its gaps are gone. Ties are
    therefore broken in favor of the most pieces of the length with the highest potential waste.
    """
    remaining = Counter(counts)
    lengths = sorted(counts)

    def estimate_waste(length: int) -> int:
        return remaining[length] // (capacity // length) * (capacity % length)

    waste_threshold = max(
        capacity,
        _HARD_TO_PACK_SHARE * sum(length * remaining[length] for length in lengths),
    )
    hard_to_pack = [
        length for length in lengths if estimate_waste(length) > waste_threshold
    ]
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        free_space = capacity - longest
        fillers = _solve_subset_sum(lengths, remaining, free_space)
        if candidates := hard_to_pack[: bisect_right(hard_to_pack, free_space)]:
            fillers = _maximize_length_count(
                max(candidates, key=estimate_waste), fillers, lengths, remaining
            )
        bin_lengths = [longest, *fillers]
        remaining[longest] += 1
        bin_counts = Counter(bin_lengths)
        num_bins = min(
            remaining[length] // count for length, count in bin_counts.items()
        )
        yield from [bin_lengths] * num_bins
        for length, count in bin_counts.items():
            remaining[length] -= count * num_bins
            if not remaining[length]:
                del lengths[bisect_left(lengths, length)]


def _maximize_length_count(
    length: int, combination: list[int], lengths: Sequence[int], remaining: Counter
) -> list[int]:
    """Return a combination with the same sum and as many pieces of ``length`` as possible."""
    total = sum(combination)
    for count in range(
        min(remaining[length], total // length), combination.count(length), -1
    ):
        remaining[length] -= count
        fillers = _solve_subset_sum(lengths, remaining, total - count * length)
        remaining[length] += count
        if sum(fillers) + count * length == total:
            return [length] * count + fillers
    return combination


def _solve_subset_sum(
    lengths: Sequence[int], counts: Mapping[int, int], max_sum: int
) -> list[int]:
    """Solve subset sum with a bitset in which bit ``n`` is set if some pieces sum to ``n``."""
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length in reversed(lengths[: bisect_right(lengths, max_sum)]):
        for _ in range(counts[length]):
            next_reachable = (reachable | reachable << length) & mask
            if next_reachable == reachable:
                break
            steps.append((length, reachable))
            reachable = next_reachable
        if reachable >> max_sum:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not prev_reachable >> total & 1:
            selected.append(length)
            total -= length
    return selected[::-1]
