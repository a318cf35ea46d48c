"""Readers for the corpus tables, each a Parquet file or directory at ``data_dir/<name>.parquet``.

- ``documents``: ``doc_id, text, lang, source, n_chars``
- ``pages``: ``page_id, url, html``
- ``embeddings``: ``vec_id, embedding``
- ``conversations``: ``conv_id, turn, role, text``
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without transforming it."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning only if it has fewer partitions than cores."""
    documents = read_corpus(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, "doc_id")
