"""Temperature-based source mixing: flatten source weights, then sample blocks to a token budget."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokeflow.operators.joins import attach
from spokeflow.session import stored

_BISECTION_STEPS = 60


@dataclass(frozen=True)
class MixTarget:
    """Targets and limits for a data mixture.

    ``entropy`` is the minimum entropy of the weights, as a fraction of that of uniform weights.
    ``max_repeats`` caps the number of epochs per source and takes precedence over ``entropy``.
    ``budget`` is the mixture size in tokens and defaults to the corpus size.
    """

    entropy: float = 0.998
    max_repeats: float = 2.0
    budget: int | None = None
    seed: int = 0


def mix_sources(
    documents: DataFrame, token_count: Column, target: MixTarget = MixTarget()
) -> DataFrame:
    """Upsample and downsample documents so that each ``source`` fills its share of a token budget.

    A source's weight is its token share raised to the exponent from ``find_exponent``, normalised.
    Its documents are hashed into blocks, and every epoch visits the blocks in a new permutation.
    The last epoch stops before the first document that would exceed the source's quota. Only ids
    and sizes are shuffled; the documents are filtered against a plan with one row per source.

    Returns one row per sampled copy of a document, with a ``mix`` struct: ``epoch``, ``block``, the
    source's ``weight`` and ``quota``, the ``exponent``, and a ``position`` from roughly 0 to 1.
    Sorting by position interleaves the blocks of all sources in proportion to their weights.

    A null source is treated as a separate source. A null or negative ``token_count`` counts as 0,
    and a source with no tokens gets no weight and no rows. Within a source, rows with the same
    ``doc_id`` (including null) are kept or dropped together. An existing ``mix`` column is replaced.
    """
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    size = F.greatest(token_count.cast("bigint"), F.lit(0)).alias("size")
    sizes = stored(documents.select("doc_id", source_key, size))
    plan = _with_epoch_cutoffs(
        sizes, stored(_compute_quotas(sizes, target)), target.seed
    )

    keyed_df = documents.drop("mix").select(
        F.struct("*").alias("row"), "doc_id", source_key
    )
    last_epoch_key = _block_sort_key(F.col("full_epochs"), target.seed)
    before_cutoff = (last_epoch_key < F.col("stop_block")) | (
        (last_epoch_key == F.col("stop_block"))
        & (_document_sort_key(target.seed) < F.col("stop_document"))
    )
    num_copies = F.col("full_epochs") + F.when(before_cutoff, 1).otherwise(0)
    progress = (
        F.col("epoch") + _block_sort_key(F.col("epoch"), target.seed) / 2.0**64 + 0.5
    )
    mix = F.struct(
        "epoch",
        _block_id(target.seed).alias("block"),
        (progress * F.col("tokens") / F.col("quota")).alias("position"),
        "weight",
        "quota",
        "exponent",
    )
    return (
        attach(keyed_df, plan, ["origin"], "inner")
        .withColumn(
            "epoch",
            F.explode(F.when(num_copies > 0, F.sequence(F.lit(0), num_copies - 1))),
        )
        .select("row.*", mix.alias("mix"))
    )


def find_exponent(
    sizes: np.ndarray, counts: np.ndarray, budget: int, target: MixTarget
) -> float:
    """Find the sampling exponent in [0, 1], given ``counts[i]`` sources of ``sizes[i]`` tokens each.

    A lower exponent increases both the entropy and the repetition of the smallest source. It is
    lowered from 1 until the entropy target is met or ``max_repeats`` would be exceeded.
    """
    if budget > target.max_repeats * (sizes @ counts) > 0:
        raise ValueError(
            f"{budget} tokens need more than {target.max_repeats} repeats."
        )
    if counts.sum() < 2:
        return 1.0

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def should_flatten(exponent: float) -> bool:
        weights = compute_weights(exponent)
        entropy = -(weights * np.log(weights)) @ counts / np.log(counts.sum())
        return (
            entropy < target.entropy
            and (weights * budget / sizes).max() < target.max_repeats
        )

    return _bisect_min_exponent(should_flatten) if should_flatten(1.0) else 1.0


def _bisect_min_exponent(predicate: Callable[[float], bool]) -> float:
    low, high = 0.0, 1.0
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_quotas(sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's weight and token quota, split into full epochs and a remainder."""
    # With sqrt(n) blocks of about sqrt(n) documents, no later step sorts more than about sqrt(n) rows.
    sources = sizes.groupBy("origin").agg(
        F.sum("size").alias("tokens"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    sources = sources.where("tokens > 0")
    # Safe to collect: any number of sources totalling n tokens has fewer than sqrt(2n) distinct sizes.
    histogram = sources.groupBy("tokens").count().toArrow().sort_by("tokens")
    tokens, counts = (column.to_numpy() for column in histogram.columns)
    budget = int(tokens @ counts) if target.budget is None else target.budget
    exponent = find_exponent(tokens, counts, budget, target)
    weight = F.try_divide(
        F.pow("tokens", exponent), F.lit(float(tokens**exponent @ counts))
    )
    return (
        sources.withColumns({"exponent": F.lit(exponent), "weight": weight})
        .withColumn("quota", F.round(F.col("weight") * budget).cast("bigint"))
        .where("quota > 0")
        .selectExpr("*", "quota DIV tokens AS full_epochs", "quota % tokens AS rest")
    )


def _with_epoch_cutoffs(sizes: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Add the sort keys of the block and document at which each source's last epoch stops."""
    keyed_df = attach(sizes, quotas, ["origin"], "inner").select(
        "origin",
        "size",
        "rest",
        _block_sort_key(F.col("full_epochs"), seed).alias("stop_block"),
        _document_sort_key(seed).alias("stop_document"),
    )
    cutoff_blocks = _find_first_overflow(keyed_df, ["origin"], "stop_block")
    cutoff_block_docs = attach(
        keyed_df.drop("rest"), cutoff_blocks, ["origin", "stop_block"], "inner"
    )
    cutoffs = _find_first_overflow(
        cutoff_block_docs, ["origin", "stop_block"], "stop_document"
    )
    return quotas.join(cutoffs.drop("rest"), "origin")


def _find_first_overflow(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Find, per key, the first ``order_col`` value whose cumulative size exceeds ``rest``.

    In the result, ``rest`` is the budget remaining just before that value.
    """
    cumulative_size = F.sum("size").over(Window.partitionBy(*keys).orderBy(order_col))
    return (
        df.groupBy(*keys, order_col, "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("rest", F.col("rest") - cumulative_size + F.col("size"))
        .where("rest >= 0 AND rest < size")
        .drop("size")
    )


def _document_sort_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")


def _block_id(seed: int) -> Column:
    return F.pmod(_document_sort_key(seed), F.col("blocks"))


def _block_sort_key(epoch: Column, seed: int) -> Column:
    """Return the sort key that permutes a source's blocks for the given epoch."""
    return F.xxhash64(F.lit(seed), "origin", epoch, _block_id(seed))
