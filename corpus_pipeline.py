"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All but the last preserve the
input schema, including extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.corpus import read_documents
from spokeflow.llm.mixing import mix_sources
from spokeflow.llm.pii import redact_personal_data, train_tagger
from spokeflow.llm.quality import filter_by_quality
from spokeflow.llm.queries import build_packing_manifest, count_training_tokens
from spokeflow.llm.simhash import NearDuplicates
from spokeflow.session import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return NearDuplicates(docs, shingle_words=3, distance=2).one_per_group()


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs, train_tagger(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones. Repeated documents keep their id.

    A null source is treated as a separate source. Null text counts as one token, the end marker.
    """
    nested_docs = docs.select(
        F.struct("*").alias("document"), "doc_id", "source", "text"
    )
    return mix_sources(nested_docs, count_training_tokens(spark)).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence, once per occurrence of the document."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
