"""Reports that run each corpus operator with production settings on a full table in ``data_dir``.

The reports return counts and digests instead of large texts and token arrays.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.chat import build_perspective_examples
from spokeflow.llm.corpus import read_corpus, read_documents
from spokeflow.llm.encoding import count_token_ids, token_ids
from spokeflow.llm.mixing import mix_sources
from spokeflow.llm.packing import split_into_pieces, pack_pieces
from spokeflow.llm.pii import find_personal_data, train_tagger
from spokeflow.llm.pii_patterns import PATTERN_KINDS
from spokeflow.llm.quality import assess_quality
from spokeflow.llm.simhash import NearDuplicates
from spokeflow.llm.substring_dedup import remove_repeated_passages
from spokeflow.llm.token_counts import count_tokens
from spokeflow.llm.top_k import quantize_vector, search_top_k
from spokeflow.llm.url_filter import apply_url_rules
from spokeflow.llm.workers import resolve_tokenizer_file
from spokeflow.session import stored

CONTEXT_TOKENS = 4096
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TRAINING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages from earlier documents, and hash the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir), window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document. Counts and digest cover pattern matches; ``spans`` lists all PII."""
    tagger = train_tagger(read_corpus(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii.spans", lambda span: span["kind"].isin(*kinds))

    fields = ("kind", "start", "end")
    return find_personal_data(read_documents(spark, data_dir), tagger).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_listed(filter_spans(*PATTERN_KINDS), *fields), 256).alias(
            "base_sha256"
        ),
        _listed(F.col("pii.spans"), *fields).alias("spans"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a flattened, corpus-sized source mixture."""
    token_count = count_training_tokens(spark).alias("n_tokens")
    sizes_df = stored(
        read_documents(spark, data_dir).select("doc_id", "source", token_count)
    )
    return mix_sources(sizes_df, F.col("n_tokens")).select(*sizes_df.columns, "mix.*")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching rule from ``URL_RULES``."""
    rules_df = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    verdicts_df = apply_url_rules(read_corpus(spark, data_dir, "pages"), rules_df)
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantised inner product."""
    vectors_df = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantize_vector(F.col("embedding"), 64).alias("vector")
    )
    return search_top_k(vectors_df.where("vec_id % 20 = 0"), vectors_df, k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = NearDuplicates(
        read_documents(spark, data_dir), shingle_words=3, distance=2
    )
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.components().withColumn("fingerprint", hex_fingerprint)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training example per conversation participant; ``mask`` lists start:end spans."""
    examples_df = build_perspective_examples(
        read_corpus(spark, data_dir, "conversations")
    )
    return examples_df.withColumn("mask", _listed(F.col("mask"), "start", "end"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_file(COUNTING_VOCABULARY)
    )
    return counts_df.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality filter result and failed rules."""
    quality_df = assess_quality(read_documents(spark, data_dir)).select(
        "doc_id", "quality.*"
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", failed_rules)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_documents(spark, data_dir))


def build_packing_manifest(documents: DataFrame) -> DataFrame:
    """Split and pack ``documents``, replacing each piece's token ids with their checksum."""
    tokenizer_path = resolve_tokenizer_file(TRAINING_VOCABULARY)
    pieces_df = split_into_pieces(
        documents, tokenizer_path, CONTEXT_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), CONTEXT_TOKENS
    )


def count_training_tokens(spark: SparkSession) -> Column:
    """Count the tokens that the ``text`` column occupies in the training sequences."""
    return count_token_ids(
        token_ids(
            spark, resolve_tokenizer_file(TRAINING_VOCABULARY), END_OF_DOCUMENT_ID
        )
    )


def _listed(spans: Column, *fields: str) -> Column:
    span_strings = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
    )
    return F.array_join(span_strings, ",")
