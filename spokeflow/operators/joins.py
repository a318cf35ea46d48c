"""Skew-aware joins that stay balanced when one key accounts for a large share of the rows."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from spokeflow.session import checkpointed, get_size_limit, get_task_count

BLOCK_COLUMNS = ("left_block", "right_block")

_MAX_SKEWED_KEYS = 10_000
_ROW_OVERHEAD_BYTES = 32
_SKEW_SETTINGS = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")


def find_skewed_keys(df: DataFrame, column: Column | str) -> list:
    """Return the values of ``column`` that have more than ``busyKeyRows`` rows.

    The list is capped to the most frequent keys; any key omitted by the cap accounts for less than
    0.01% of the rows. The list only affects load balancing, never results.

    Counting requires a full scan. If the skewed keys of a named column are known, set
    ``spark.spokeflow.busyValues.<column>`` to a JSON list of them to skip the scan in every job.
    """
    return measure_key_skew(df, column)[0]


def measure_key_skew(
    df: DataFrame, column: Column | str, key_counts: DataFrame | None = None
) -> tuple[list, int]:
    """Return the skewed keys and the total row count of non-skewed keys (0 if none were counted).

    Args:
        key_counts: precomputed counts to read instead of ``df``, with ``column`` and ``size``
            columns. The sizes for each key must sum to at least its row count.
    """
    if isinstance(column, str):
        if configured_keys := df.sparkSession.conf.get(
            f"spark.spokeflow.busyValues.{column}", None
        ):
            return json.loads(configured_keys), 0
    threshold = get_size_limit(df.sparkSession, "busyKeyRows")
    counts = (
        df.groupBy(column).count()
        if key_counts is None
        else key_counts.groupBy(column).sum("size")
    )
    skewed_key = F.when(F.col("size") > threshold, F.struct("value")).alias("busy")
    groups = (
        counts.toDF("value", "size")
        .groupBy(skewed_key)
        .agg(F.sum("size").alias("size"))
    )
    top_groups = groups.orderBy(F.isnotnull("busy"), F.desc("size")).head(
        _MAX_SKEWED_KEYS + 1
    )
    skewed_keys = [row.busy.value for row in top_groups if row.busy]
    return skewed_keys[:_MAX_SKEWED_KEYS], sum(
        row.size for row in top_groups if not row.busy
    )


class Lookup:
    """A lookup table with few rows per key, materialized and sized once for joins to larger tables.

    A table within ``broadcastBytes`` is broadcast, which avoids shuffling the large side.
    Otherwise both sides are shuffled: the skewed keys of the large side are salted, and the
    matching lookup rows are replicated for every salt value.

    ``keep`` materializes the table. A checkpoint is cleaned up with the lookup; a ``stored`` table
    outlives it, but is read back in as few tasks as its size requires.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        keep: Callable[[DataFrame], DataFrame] = checkpointed,
    ) -> None:
        self.rows = keep(df)
        self.keys = list(keys)
        size_bytes = (
            self.rows.agg(F.sum(_estimate_row_bytes(self.rows))).first()[0] or 0
        )
        self.is_small = size_bytes <= get_size_limit(df.sparkSession, "broadcastBytes")

    def attach_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to this table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.keys, how)
        key_hash = F.xxhash64(*self.keys)
        is_skewed = key_hash.isin(find_skewed_keys(facts, key_hash))
        num_salts = F.when(is_skewed, get_task_count(self.rows.sparkSession)).otherwise(
            1
        )
        replicated = self.rows.withColumn("salt", _explode_range(num_salts))
        # Salt by partition ID: unlike a random salt it is stable across task retries, and unlike a
        # row hash it spreads duplicate rows.
        salted = facts.withColumn("salt", F.spark_partition_id() % num_salts)
        return salted.join(replicated.hint("merge"), [*self.keys, "salt"], how).drop(
            "salt"
        )


class SinglePassLookup(Lookup):
    """A lookup for facts that are too expensive to compute twice, such as rows parsed from text.

    Skips the skew detection scan and relies on adaptive query execution (AQE) to split skewed
    partitions. Falls back to counting and salting only if AQE skew join handling is disabled.
    """

    def attach_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        conf = facts.sparkSession.conf
        if self.is_small or any(
            conf.get(name).lower() != "true" for name in _SKEW_SETTINGS
        ):
            return super().attach_to(facts, how)
        return facts.join(self.rows.hint("merge"), self.keys, how)


def attach(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a lookup table that is used only once; see ``Lookup``."""
    return Lookup(table, keys).attach_to(facts, how)


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides; see ``split_into_blocks``."""
    left, right = split_into_blocks(left, right, keys)
    return left.join(right.hint("merge"), [*keys, *BLOCK_COLUMNS]).drop(*BLOCK_COLUMNS)


def split_into_blocks(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``BLOCK_COLUMNS`` so each left/right row pair with equal keys shares exactly one block.

    A key with many rows on both sides can be small in bytes but expensive to join, so AQE does not
    detect the skew. Each side of a key is split into buckets of about ``blockRows`` rows, and each
    pair of buckets forms a block that can run in any task. Both inputs are read twice.
    """
    spark = left.sparkSession
    block_rows = get_size_limit(spark, "blockRows")
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).unionByName(
        right.select(*keys, F.lit(False).alias("is_left"))
    )
    block_counts = tagged_keys.groupBy(*keys).agg(
        F.ceil(F.count_if("is_left") / block_rows).alias("left_blocks"),
        F.ceil(F.count_if(~F.col("is_left")) / block_rows).alias("right_blocks"),
    )
    skew_lookup = Lookup(block_counts.where("left_blocks * right_blocks > 1"), keys)

    def assign_blocks(df: DataFrame, this_side: str, other_side: str) -> DataFrame:
        this_count, other_count = (
            F.coalesce(f"{side}_blocks", F.lit(1)) for side in (this_side, other_side)
        )
        return (
            skew_lookup.attach_to(df)
            .withColumn(
                f"{this_side}_block", F.pmod(F.xxhash64(*df.columns), this_count)
            )
            .withColumn(f"{other_side}_block", _explode_range(other_count))
            .drop("left_blocks", "right_blocks")
            .repartition(get_task_count(spark), *keys, *BLOCK_COLUMNS)
        )

    return assign_blocks(left, "left", "right"), assign_blocks(right, "right", "left")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table, using the JSON length for non-numeric columns."""
    non_numeric_columns = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    return fixed_bytes + F.octet_length(F.to_json(F.struct(*non_numeric_columns)))


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))
