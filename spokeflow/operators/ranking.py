"""Per-key ranking and running aggregates that avoid sorting a whole group in one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.session import checkpointed


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per key, with their 1-based rank as ``place``.

    Spark also applies the limit inside every map task, so even a heavily skewed key shuffles only
    ``count`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).where(F.col("place") <= count)


def first_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(rows, keys, order, 1).drop("place")


def last_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key in the given sort order."""
    return first_row_per_key(rows, keys, [F.desc(name) for name in order])


def cut_into_stretches(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition the rows by ``order`` and add the partition id as ``stretch``."""
    partitioned = rows.repartitionByRange(*order).withColumn(
        "stretch", F.spark_partition_id()
    )
    # Range boundaries are sampled, so checkpoint to keep them stable for downstream steps.
    return checkpointed(partitioned)


def running_total(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row.

    Each range partition sums its own rows and adds the totals of the preceding partitions, so a
    large key is spread over many tasks. Keys must not be null, and ``order`` must be unique per key.
    """
    totals = {name: F.sum(value)}
    return _running_aggregate(
        rows,
        keys,
        order,
        totals,
        F.sum,
        lambda local, prefix: local + F.zeroifnull(prefix),
    )


def running_max(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace each of ``columns`` with its running maximum; see ``running_total``."""
    return _running_aggregate(
        rows, keys, order, {name: F.max(name) for name in columns}, F.max, F.greatest
    )


def _running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Column],
    merge: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    rows = cut_into_stretches(rows, [*keys, *order])
    partition_keys = [*keys, "stretch"]
    local_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_window = (
        Window.partitionBy(*keys)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_struct = F.struct(
        *(merge(name).over(prefix_window).alias(name) for name in aggregates)
    )
    prefix_aggregates = (
        rows.groupBy(*partition_keys)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(*partition_keys, prefix_struct.alias("carried"))
    )
    results = {
        name: combine(aggregate.over(local_window), F.col("carried")[name])
        for name, aggregate in aggregates.items()
    }
    return (
        rows.join(prefix_aggregates, partition_keys)
        .withColumns(results)
        .drop("stretch", "carried")
    )
