"""Station records as ordered ``map<string,string>`` columns.

Feed schemas gain fields without notice, and a missing field differs from a null one. Unlike a
struct, a map handles both cases and preserves field order.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def build_record(fields: Mapping[str, Column]) -> Column:
    """Build a record from the given fields, preserving their order."""
    return F.create_map(
        *(arg for name, value in fields.items() for arg in (F.lit(name), value))
    )


def get_field_or_default(record: Column, name: str | Column, default: Column) -> Column:
    """Return the field's value, even if null, or ``default`` if the field is missing."""
    return F.when(F.map_contains_key(record, name), record[name]).otherwise(default)


def overlay(base: Column, updates: Column) -> Column:
    """Merge ``updates`` into ``base``, overwriting existing fields in place and appending new ones."""
    replaced = F.transform_values(
        base, lambda name, value: get_field_or_default(updates, name, value)
    )
    added = F.map_filter(updates, lambda name, _: ~F.map_contains_key(base, name))
    return (
        F.when(updates.isNull(), base)
        .when(
            F.arrays_overlap(F.map_keys(base), F.map_keys(updates)),
            F.map_concat(replaced, added),
        )
        .otherwise(F.map_concat(base, updates))
    )


def last_value_wins(record: Column) -> Column:
    """Deduplicate map keys, keeping each key's first position and last value."""
    names = F.array_distinct(F.map_keys(record))

    def get_last_value(name: Column) -> Column:
        return F.element_at(
            F.map_values(F.map_filter(record, lambda key, _: key == name)), -1
        )

    has_duplicates = F.size(names) < F.size(record)
    return F.when(
        has_duplicates, F.map_from_arrays(names, F.transform(names, get_last_value))
    ).otherwise(record)


def field_text(name: Column, value: Column) -> Column:
    """Format a field as ``name=value``, without quoting or escaping."""
    return F.concat(name, F.lit("="), F.coalesce(value, F.lit("null")))


def field_texts(record: Column) -> Column:
    return F.zip_with(F.map_keys(record), F.map_values(record), field_text)


def format_record(record: Column) -> Column:
    """Format a record as ``{name=value, name=value}``."""
    return F.concat(F.lit("{"), F.concat_ws(", ", field_texts(record)), F.lit("}"))
