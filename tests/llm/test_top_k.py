import math
from random import Random

import pytest
from pyspark.sql import functions as F

from spokeflow.llm import queries, sql
from spokeflow.llm.top_k import quantize_vector, search_top_k
from tests.llm.support import assert_matches_sql
from tests.support import assert_same_rows, to_tuples


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    return df.selectExpr("*", "'extra' AS block", "'extra' AS score")


def brute_force_top_k(query_rows, candidate_rows, k):
    def filter_valid(rows):
        return [
            (i, v) for i, v in rows if i is not None and v is not None and None not in v
        ]

    for query_id, query in filter_valid(query_rows):
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in filter_valid(candidate_rows)
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "largest, k, panel_bytes",
    [(2, 7, 10**6), (2, 7, 0), (128, 400, 10**6), (10**8, 3, 3_000)],
)
def test_matches_brute_force_with_ties_and_edge_cases(spark, largest, k, panel_bytes):
    rng = Random(k)
    vectors = [[rng.randint(-largest, largest) for _ in range(4)] for _ in range(200)]
    vectors += [[largest] * 4] * 100
    rows = list(zip(rng.sample(range(1_000), 300), vectors))
    edge_cases = [
        (-1, None),
        (-2, [1, None]),
        (None, [1]),
        (-3, []),
        (-4, [0] * 4),
        (-5, [1] * 6),
        rows[0],
    ]
    query_rows = rows[::9] + edge_cases
    candidate_rows = rows + edge_cases
    actual = search_top_k(
        make_vectors_df(spark, query_rows),
        make_vectors_df(spark, candidate_rows),
        k,
        32,
        panel_bytes,
    )
    assert_same_rows(actual, brute_force_top_k(query_rows, candidate_rows, k))


def test_heavily_duplicated_row_is_ranked_once_per_occurrence(spark):
    rng = Random(0)
    rows = [(i, [rng.randint(-3, 3), rng.randint(-3, 3)]) for i in range(600)]
    rows[::3] = [(7, [3, 3])] * 200
    actual = search_top_k(
        make_vectors_df(spark, rows[:20]),
        make_vectors_df(spark, rows),
        25,
        block_rows=8,
    )
    assert_same_rows(actual, brute_force_top_k(rows[:20], rows, 25))


def test_empty_inputs_return_no_rows_and_score_overflow_raises(spark):
    single_row_df = make_vectors_df(spark, [(1, [1])])
    empty_df = make_vectors_df(spark, [])
    assert (
        search_top_k(single_row_df, empty_df, 3).isEmpty()
        and search_top_k(empty_df, single_row_df, 3).isEmpty()
    )
    with pytest.raises(ValueError, match="too long"):
        search_top_k(single_row_df, make_vectors_df(spark, [(2, [2**62])]), 3)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []]
    df = spark.createDataFrame([(vector,) for vector in vectors], "v array<float>")
    actual = [row[0] for row in to_tuples(df.select(quantize_vector(F.col("v"), 64)))]
    assert actual == [[32, -1], None, None, None, None, []]


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.nearest_vectors(spark, sample_dir)
    assert_matches_sql(report, sample_dir, sql.HIGHEST_INNER_PRODUCTS)
