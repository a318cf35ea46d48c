"""Small test corpora and helpers. All text is synthetic."""

import re
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.support import assert_same_rows, to_tuples

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  WORDS\n",
    "no\xa0break\u2003space\x1c\x85stays",
    "ÉCOLE İstanbul ΟΔΟΣ ﬁn e\u0301 你好 😀 \x00",
    "<s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b ▁ ▁▁x",
    "it's 'quoted', isn't it?! (3.14)",
    "x" * 30_000,
    " " * 100 + "indented" + " " * 37,
)


def make_random_words(
    rng: Random, num_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents_df(
    spark: SparkSession, rows, *conflicting_columns: str
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns that collide with an operator's own."""
    df = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in conflicting_columns))


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(query).to_arrow_table()
    actual = actual_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, to_tuples(expected))


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
