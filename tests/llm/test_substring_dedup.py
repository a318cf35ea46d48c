from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import queries, sql
from spokeflow.llm.block_directory import (
    BlockingConfig,
    find_candidate_block_pairs,
    build_context_directory,
)
from spokeflow.llm.lempel_ziv import ReferenceBlock
from spokeflow.llm.substring_dedup import remove_repeated_passages
from spokeflow.session import stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    get_final_plan,
    make_random_words,
    words_of,
)
from tests.support import assert_same_rows


def get_ngrams(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def brute_force_substring_dedup(rows, size):
    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(words_of(text), size) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for start, ngram in enumerate(get_ngrams(words, size)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed.update(range(start, start + size))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        yield doc_id, len(words), len(removed), " ".join(remaining_words)


small_vocab_words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=40)


@settings(max_examples=400, deadline=None, database=None)
@given(small_vocab_words, small_vocab_words, st.integers(1, 7))
def test_duplicate_spans_exactly_cover_shared_ngrams(block, words, size):
    shared = set(get_ngrams(block, size))
    starts = [
        start for start, ngram in enumerate(get_ngrams(words, size)) if ngram in shared
    ]
    spans = ReferenceBlock(block).duplicate_spans(words, size)
    assert {p for span in spans for p in range(*span)} == {
        s + n for s in starts for n in range(size)
    }


def test_finds_match_across_greedy_factor_boundary():
    block = ReferenceBlock(b"a b c x b c d e".split())
    assert list(block.duplicate_spans(b"a b c d e".split(), 4)) == [(1, 5)]


@pytest.mark.parametrize("size, block_words, vocabulary", [(50, 256, 5_000), (7, 5, 4)])
def test_matches_brute_force_on_overlapping_documents_and_edge_cases(
    spark, at_scale, size, block_words, vocabulary
):
    rng = Random(size)
    texts = [
        make_random_words(rng, 300, vocabulary),
        ["loop"] * 400,
        ["loop"] * size,
        ["tick", "tock"] * 90,
    ]
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice((size - 1, size, size + 1, 400))]
            words += make_random_words(rng, rng.choice((0, 1, 30)), vocabulary)
        texts.append(words)
    texts.append(make_random_words(rng, 20_000) + texts[0])
    ids = rng.sample(range(-50, 10**12), len(texts))
    rows = [(i, rng.choice((" ", "\n\t")).join(words)) for i, words in zip(ids, texts)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        rows[9],
        (rows[7][0], rows[2][1]),
        (None, rows[0][1]),
    ]

    df = make_documents_df(spark, rows, "start", "spans", "references", "block")
    result = remove_repeated_passages(df, size, block_words)
    assert_same_rows(result.drop("spans"), brute_force_substring_dedup(rows, size))


def test_spans_are_word_offsets_and_lowest_doc_id_is_unchanged(spark):
    rows = [(2, "x a b c y a b c"), (1, "a b c a b c")]
    result = (
        remove_repeated_passages(make_documents_df(spark, rows), 3)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.spans, row.text) for row in result] == [
        ([], rows[1][1]),
        ([(1, 4), (5, 8)], "x y"),
    ]


def test_passage_in_every_document_does_not_create_hot_reference_block(spark):
    rng = Random(1)
    passage = make_random_words(rng, 70)
    rows = [
        (i, " ".join(make_random_words(rng, 40) + passage + make_random_words(rng, 40)))
        for i in range(600)
    ]
    pairs_df = find_candidate_block_pairs(
        make_documents_df(spark, rows), BlockingConfig(50, 256)
    ).distinct()
    pair_counts = [row["count"] for row in pairs_df.groupBy("ref_id").count().collect()]
    assert pairs_df.select("doc_id").distinct().count() == 599 and max(pair_counts) < 20


def test_phrase_in_many_distinct_contexts_does_not_skew_anchors(spark):
    rng = Random(2)
    phrase = make_random_words(rng, 45)
    rows = [
        (i, " ".join(make_random_words(rng, 20) + phrase + make_random_words(rng, 20)))
        for i in range(2_000)
    ]
    directory_df = build_context_directory(
        make_documents_df(spark, rows).coalesce(4), BlockingConfig(50, 256)
    )
    assert directory_df.groupBy("anchor").count().agg({"count": "max"}).first()[0] <= 16


@pytest.mark.parametrize("first_of_crowd", [0, 1_000])
def test_finds_duplicates_across_partitions_when_anchor_is_hot_in_only_one(
    spark, first_of_crowd
):
    rng = Random(3)
    skewed_texts, sparse_texts = [], []
    for phrase in (make_random_words(rng, 48) for _ in range(10)):
        variants = [[f"before{n}", *phrase, f"after{n}"] for n in range(30)]
        skewed_texts += [" ".join(words) for words in variants]
        sparse_texts.append(" ".join(rng.choice(variants)))
    partitions = list(enumerate(skewed_texts, first_of_crowd)), list(
        enumerate(sparse_texts, 500)
    )
    dfs = [make_documents_df(spark, rows).coalesce(1) for rows in partitions]
    result = remove_repeated_passages(dfs[0].union(dfs[1]))
    assert_same_rows(
        result.drop("spans"),
        brute_force_substring_dedup([*partitions[0], *partitions[1]], 50),
    )


def test_three_joins_reuse_one_text_shuffle(spark, at_scale):
    df = stored(make_documents_df(spark, [(1, "a b c d e f g"), (2, "x b c d e f y")]))
    assert get_final_plan(remove_repeated_passages(df, 4)).count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_dir):
    report = queries.substring_dedup(spark, sample_dir)
    assert_matches_sql(report, sample_dir, sql.WORDS_OUTSIDE_EARLIER_WINDOWS)
