"""Validate and name fetched files, and minify stored JSON snapshots."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, METADATA
from spokeflow.functions import json_values, names


def filter_allowed_files(
    fetches: DataFrame, extensions: Collection[str] = names.ALLOWED_EXTENSIONS
) -> tuple[DataFrame, DataFrame]:
    """Split fetches into allowed and rejected by file extension. Rejected rows get a ``reason``."""
    filename = F.col("filename")
    is_allowed = filename.isNotNull() & names.has_extension(filename, extensions)
    reason = F.when(filename.isNull(), "no_name").otherwise("bad_extension")
    return fetches.where(is_allowed), fetches.where(~is_allowed).withColumn(
        "reason", reason
    )


def add_object_name(fetches: DataFrame) -> DataFrame:
    """Add ``object_name``: the fetch time plus the sanitized file name, or null if it has no dot."""
    sanitized_name = F.col("safe_name")
    timestamped_name = F.concat(
        names.format_time_prefix(F.col("fetched_at")), F.lit("-"), sanitized_name
    )
    return (
        fetches.withColumn("safe_name", names.sanitize_file_name(F.col("filename")))
        .withColumn(
            "object_name", F.when(sanitized_name.contains("."), timestamped_name)
        )
        .drop("safe_name")
    )


def validate_fetches(fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split fetches into accepted rows with ``object_name`` and rejected rows with ``reason``."""
    allowed, disallowed = filter_allowed_files(fetches)
    reason = F.when(F.col("object_name").isNull(), "unsafe_name").when(
        F.col("payload").isNull(), "no_payload"
    )
    validated = add_object_name(allowed).withColumn("reason", reason)
    invalid = validated.where(F.col("reason").isNotNull()).drop("object_name")
    accepted = validated.where(F.col("reason").isNull()).drop("reason")
    return accepted, disallowed.unionByName(invalid).drop("payload", "content_type")


def compact_json_files(files: DataFrame) -> DataFrame:
    """Minify each availability or metadata snapshot to a single line, dropping all other files.

    Replaces ``file_text`` with ``out_name``, ``ok`` and ``value``. Only whitespace between tokens
    is removed. Text that is not exactly one JSON value is not repaired: its ``value`` is null.
    """
    name = F.col("file_name")
    text = F.col("file_text")
    return (
        files.where(
            names.is_feed_file(name, AVAILABILITY) | names.is_feed_file(name, METADATA)
        )
        .withColumn("out_name", names.compacted_name(name))
        .withColumn("ok", json_values.is_single_json_value(text))
        .withColumn("value", F.when(F.col("ok"), json_values.minify_json(text)))
        .drop("file_text")
    )
