from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeflow.llm import queries
from spokeflow.llm.mixing import MixTarget, find_exponent, mix_sources
from tests.support import to_tuples

SCHEMA = "doc_id bigint, source string, size bigint"
SIZES = np.array([100, 1_000, 50_000])
COUNTS = np.array([2, 3, 1])


def compute_weights(target):
    weights = np.repeat(SIZES, COUNTS) ** find_exponent(SIZES, COUNTS, 53_200, target)
    return weights / weights.sum()


def test_exponent_meets_target_entropy_unless_limited_by_max_repeats():
    weights = compute_weights(MixTarget(entropy=0.8, max_repeats=1_000))
    assert -(weights @ np.log(weights)) / np.log(6) == pytest.approx(0.8)
    assert compute_weights(MixTarget(entropy=0.8, max_repeats=4))[
        0
    ] * 53_200 == pytest.approx(400)
    assert find_exponent(SIZES, COUNTS, 53_200, MixTarget(entropy=0.01)) == 1
    with pytest.raises(ValueError):
        find_exponent(SIZES, COUNTS, 200_000, MixTarget(max_repeats=3))


def test_sources_fill_quotas_with_full_epochs_and_block_prefix(spark, at_scale):
    rng = Random(0)
    sources = rng.choices(["hot", "warm", None, ""], [30, 6, 3, 2], k=4_000)
    rows = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS mix", "2 AS epoch", "3 AS origin"
    )
    target = MixTarget(entropy=0.95, max_repeats=10, budget=70_000)
    mixed = mix_sources(df, F.col("size"), target).collect()

    tokens = Counter()
    for _, source, size in rows:
        tokens[source] += size
    raw_weights = {
        source: total ** mixed[0].mix.exponent for source, total in tokens.items()
    }
    for source, raw_weight in raw_weights.items():
        source_rows = [row for row in mixed if row.source == source]
        quota = round(70_000 * raw_weight / sum(raw_weights.values()))
        assert quota - 40 < sum(row.size for row in source_rows) <= quota
        doc_counts = Counter(row.doc_id for row in source_rows)
        epochs = quota // tokens[source]
        assert {doc_counts[doc_id] for doc_id, name, _ in rows if name == source} == {
            epochs,
            epochs + 1,
        }
        assert (
            0.35
            < sum(row.size for row in source_rows if row.mix.position < 0.5) / quota
            < 0.65
        )
        if epochs:
            blocks = defaultdict(Counter)
            for row in source_rows:
                blocks[row.mix.block][row.mix.epoch] += 1
            assert sum(0 < block[epochs] < block[0] for block in blocks.values()) <= 1
    assert {(row.epoch, row.origin) for row in mixed} == {(2, 3)}
    repartitioned = mix_sources(df.repartition(5), F.col("size"), target).collect()
    assert Counter(repartitioned) == Counter(mixed)


def test_balanced_sources_are_unchanged_including_edge_case_rows(spark):
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", None), (2, "a", -3), (None, None, 10)]
    df = spark.createDataFrame([*rows, (9, "no tokens", 0)], SCHEMA)
    assert Counter(to_tuples(mix_sources(df, F.col("size")).drop("mix"))) == Counter(
        rows
    )
    assert mix_sources(spark.createDataFrame([], SCHEMA), F.col("size")).isEmpty()


def test_report_stays_within_source_quotas(spark, sample_dir):
    report = queries.source_mixture(spark, sample_dir)
    sources = to_tuples(
        report.groupBy("source", "weight", "quota").agg(F.sum("n_tokens"))
    )
    assert sum(weight for _, weight, _, _ in sources) == pytest.approx(1)
    assert all(0.7 * quota < tokens <= quota for _, _, quota, tokens in sources)
