"""The documents and the email address in these tests are synthetic."""

from collections import Counter
from random import Random

import corpus_pipeline
from spokeflow.session import stored
from tests.llm.support import EDGE_CASE_TEXTS
from tests.llm.test_packing import pieces_of, validate_and_count_sequences
from tests.llm.test_quality import make_sentence
from tests.support import assert_same_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_previous_stage_output(spark):
    rng = Random(0)
    valid_texts = [" ".join(make_sentence(rng)) for _ in range(90)]
    valid_texts[0] += " write to jo@mail.example.com"
    valid_texts[1] = " ".join(make_sentence(rng, 5_000))
    texts = [
        *valid_texts,
        valid_texts[5],
        valid_texts[6].replace(" the ", " The\n"),
        valid_texts[7].upper(),
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, "en", "hot" if n % 3 else None, 0) for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame([*rows, rows[8]], DOCUMENTS_SCHEMA)
    df = df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in ("quality", "pii", "mix", "row"))
    )

    results, schema = [], df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == schema
        df = stored(stage(spark, df, "unused"))
        results.append(df.collect())
    filtered, deduplicated, redacted, mixed, packed = results

    assert sorted(row.doc_id for row in filtered) == sorted([*range(92), 8])
    assert sorted(row.doc_id for row in deduplicated) == list(range(90))
    valid_texts[0] = valid_texts[0].replace("jo@mail.example.com", "[email]")
    assert sorted((row.doc_id, row.text) for row in redacted) == list(
        enumerate(valid_texts)
    )
    assert (
        set(mixed) < set(redacted) and Counter(row.source for row in mixed)[None] > 50
    )
    expected = [
        piece[:4] for row in mixed for piece in pieces_of(row.doc_id, row.text, 4096)
    ]
    assert_same_rows(df.select(df.columns[:4]), expected)
    assert (
        validate_and_count_sequences(packed, 4096)
        < sum(piece[3] for piece in expected) / 4096 + 1
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
