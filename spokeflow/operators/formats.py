"""Format records as text lines or typed table rows."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.feeds import TABLE_COLUMNS
from spokeflow.functions.conversions import convert
from spokeflow.functions.records import (
    field_text,
    field_texts,
    overlay,
    build_record,
    format_record,
)
from spokeflow.operators.enrich import extra_fields, merged_field

_VALUE_COLUMNS = {name: dtype for name, dtype in TABLE_COLUMNS.items() if name != "id"}


def format_record_text(records: DataFrame) -> DataFrame:
    """Add a ``value`` column with the record formatted as ``{name=text, name=text}``."""
    return records.withColumn("value", format_record(F.col("fields")))


def format_joined_text(joined: DataFrame) -> DataFrame:
    """Add the same ``value`` as ``merge_records``, ``fill_defaults`` and ``format_record_text``.

    Table fields are formatted directly from the two join sides; only extra fields are merged.
    """
    return joined.withColumn("value", _record_text())


@cache
def _record_text() -> Column:
    table_texts = [
        field_text(F.lit(name), merged_field(name, default=""))
        for name in TABLE_COLUMNS
    ]
    extras_by_side = [
        F.array(extra_fields(F.col(side))) for side in ("fields", "metadata")
    ]
    extra_texts = F.transform(F.zip_with(*extras_by_side, overlay), field_texts)[0]
    return F.concat(
        F.lit("{"), F.concat_ws(", ", *table_texts, extra_texts), F.lit("}")
    )


def format_keyed_text(records: DataFrame) -> DataFrame:
    """Add a ``value`` column with the record formatted as ``KV{key, {name=text, name=text}}``."""
    key = F.col("station_key").cast("string")
    text = F.concat(
        F.lit("KV{"), key, F.lit(", "), format_record(F.col("fields")), F.lit("}")
    )
    return records.withColumn("value", text)


def to_checked_rows(joined: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns, the typed table columns, and cast errors in ``misfits``.

    Values that cannot be cast to their column type become null. ``misfits`` maps column names to
    the raw text of those values, and is null for rows with no cast errors.
    """
    raw_columns, typed_columns, cast_errors = _build_cast_expressions()
    station_id = F.col("station_key").cast("bigint").alias("id")
    # Codegen would put the join, lookups and casts in one method, too large for the JVM to
    # JIT-compile and several times slower. Inlining a single-element array starts a new method.
    packed = joined.select(
        F.array(F.struct(*keep, station_id, "converted", *raw_columns)).alias("row")
    )
    typed_rows = packed.select(F.inline_outer("row")).withColumns(typed_columns)
    return typed_rows.select(*keep, *TABLE_COLUMNS, cast_errors.alias("misfits"))


@cache
def _build_cast_expressions() -> tuple[list[Column], dict[str, Column], Column]:
    raw_columns = []
    typed_columns = {}
    cast_errors = {}
    for name, dtype in _VALUE_COLUMNS.items():
        text = F.col(f"{name}_text")
        source = merged_field(name)
        typed_columns[name] = convert(text, dtype)
        if dtype != "string":
            precomputed = F.col("converted")[name]
            source, typed_columns[name] = F.when(
                precomputed.isNull(), source
            ), F.coalesce(precomputed, typed_columns[name])
            cast_errors[name] = F.when(F.col(name).isNull() & (text != ""), text)
        raw_columns.append(source.alias(f"{name}_text"))
    return (
        raw_columns,
        typed_columns,
        F.when(
            F.coalesce(*cast_errors.values()).isNotNull(), build_record(cast_errors)
        ),
    )


def to_table_rows(joined: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and the typed table columns. Extra fields are dropped."""
    return to_checked_rows(joined, keep).drop("misfits")


def count_cast_errors(checked_rows: DataFrame) -> DataFrame:
    """Count the affected readings and stations for each column and value that failed to cast."""
    return (
        checked_rows.select(
            "id", F.explode_outer("misfits").alias("column_name", "bad_value")
        )
        .where(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            F.count("*").alias("reading_count"),
            F.count_distinct("id").alias("station_count"),
            F.min("id").cast("int").alias("least_station"),
        )
    )
