"""Helpers for reading test tables without Spark and comparing results regardless of row order."""

import json
import math
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.tables import SCHEMAS


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (to_tuples(actual), expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} is not {other}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that ``actual`` is non-empty and matches the query's columns, types and rows."""
    result, expected = _to_arrow(actual), run_sql(data_dir, query)
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert result.num_rows == expected.num_rows > 0
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(expected.schema.names, key=float_columns.__contains__)
    ]
    result, expected = result.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.schema.names:
        if name in float_columns:
            assert result[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                result[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert result[name].equals(expected[name]), name


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def make_availability_line(*ids, bikes=3) -> str:
    stations = [
        {"id": station_id, "availability": {"bikes": bikes, "locks": 9}}
        for station_id in ids
    ]
    return (
        json.dumps({"stations": stations, "updated_at": "2024-04-01T00:00:00+02:00"})
        + "\n"
    )


def make_metadata_line(title: str, *ids) -> str:
    return (
        json.dumps(
            {"stations": [{"id": station_id, "title": title} for station_id in ids]}
        )
        + "\n"
    )


def make_fetches_df(spark: SparkSession, *fetches) -> DataFrame:
    """Build synthetic ``fetched_payloads`` from ``(fetch_id, second, filename, payload)`` tuples."""
    rows = [
        (fetch_id, "a", filename, None, datetime(2024, 4, 3, 0, 0, second), payload)
        for fetch_id, second, filename, payload in fetches
    ]
    return spark.createDataFrame(rows, SCHEMAS["fetched_payloads"])


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [
        f"{value:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(value, other) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        both_nan = math.isnan(value) and math.isnan(other)
        return both_nan or math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
