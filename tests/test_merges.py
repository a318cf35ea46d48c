"""Incremental tables reach the same state however their batches are split, ordered or replayed."""

import math
from datetime import date, datetime, timedelta
from unittest.mock import patch
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, METADATA, TABLE_SCHEMA
from spokeflow.plans import sql
from spokeflow.plans.daily_files import DailyTable
from spokeflow.plans.history import join_first_record
from spokeflow.plans.merges import HourlySummary, KeyedWarehouse, StationDimension
from spokeflow.sinks import batch_table
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.sources.listing import matching_paths
from spokeflow.sources.tables import dock_readings, read_feed_lines, station_records
from tests.brute_force import Load, group_by
from tests.support import assert_matches_sql, assert_same_rows, to_tuples


def make_out_of_order_batches(df):
    """Return two batches that overlap in time, followed by a replay of the first."""
    bucket = F.pmod(F.hash(df.columns[0]), F.lit(2))
    return [df.where(bucket == bucket_id) for bucket_id in (0, 1, 0)]


def test_batch_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "value int, day date", day_column="day")
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    df = spark.createDataFrame([(1, day1), (2, day2)], table.schema)
    assert table.read_all().isEmpty()
    table.write(df)
    with pytest.raises(SparkRuntimeException):
        table.write(df.where(F.assert_true(F.col("value") == 1).isNull()), 1)
    assert table.next_number() == 1
    for value in (3, 4):
        table.write(spark.createDataFrame([(value, day2)], table.schema), 1)
    assert_same_rows(table.read_all(), [(1, day1), (2, day2), (3, day2)])
    assert_same_rows(table.read_latest(), [(3, day2)])
    assert_same_rows(table.read_days([day2]), [(2, day2), (3, day2)])
    table.replace_days(spark.createDataFrame([(5, day2)], table.schema))
    assert_same_rows(table.read_days(), [(1, day1), (5, day2)])
    assert_same_rows(table.read([0, 9]), [(1, day1), (2, day2)])


def test_path_listing_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    def spy_matching_paths(*args):
        paths = matching_paths(*args)
        listed_paths.extend(paths)
        return paths

    table = BatchTable(spark, str(tmp_path), "value int, day date", "day")
    listed_paths = []
    counts = []
    monkeypatch.setattr(batch_table, "matching_paths", spy_matching_paths)
    for batch_id in range(201):
        day = date(2024, 1, 1) + timedelta(days=batch_id)
        if batch_id in (1, 2, 199, 200):
            listed_paths.clear()
            table.write(spark.createDataFrame([(batch_id, day)], table.schema))
            assert (
                to_tuples(table.read_latest())
                == to_tuples(table.read_days([day]))
                == [(batch_id, day)]
            )
            counts.append(len(listed_paths))
        else:
            # Stub the other batches with empty directories to avoid the cost of writing them.
            name = f"{batch_id:010d}_0"
            for folder in (
                f"batch={name}",
                f"_done/{name[:10]}/{name}",
                f"_days/{day}/{name}",
            ):
                (tmp_path / folder).mkdir(parents=True)
    assert counts[1] == counts[3] and table.next_number() == 201


def test_compaction_preserves_rows_and_writes_few_sorted_files(
    spark, awkward_dir, tmp_path
):
    table = DailyTable(spark, str(tmp_path))
    records_df = station_records(spark, awkward_dir)
    for batch_df in make_out_of_order_batches(dock_readings(spark, awkward_dir)):
        table.append(join_first_record(batch_df, records_df))
    table.append(
        spark.createDataFrame(
            [{"id": 1, "updated_at": datetime(2030, 1, 1)}], TABLE_SCHEMA
        )
    )
    original_rows, (already_compact_file,) = (
        to_tuples(table.read()),
        table.table.read_latest().inputFiles(),
    )
    with patch.object(batch_table, "make_folders", side_effect=KeyboardInterrupt):
        pytest.raises(KeyboardInterrupt, table.compact, 700)
    assert_same_rows(table.read(), original_rows)

    table.compact(700)
    assert_same_rows(table.read(), original_rows)
    files = table.read().inputFiles()
    for file in files:
        rows = to_tuples(pq.ParquetFile(urlparse(file).path).read(["id", "updated_at"]))
        assert rows == sorted(rows) and len(rows) <= 700
        assert len({time and time.date() for _, time in rows}) == 1
    rows_by_day = group_by(original_rows, lambda row: row[-1] and row[-1].date())
    for (
        day,
        row_count,
        station_count,
        total_bikes,
        file_count,
        max_file_rows,
    ) in to_tuples(table.describe()):
        rows = rows_by_day.pop(day)
        assert (row_count, station_count) == (len(rows), len({row[0] for row in rows}))
        assert total_bikes == sum(row[7] or 0 for row in rows)
        assert row_count / max_file_rows <= file_count <= math.ceil(2 * row_count / 700)
    table.compact(700)
    assert (
        not rows_by_day
        and already_compact_file in files
        and sorted(table.read().inputFiles()) == sorted(files)
    )


def test_keyed_warehouse_upsert_keeps_last_ingested_reading(
    spark, awkward_dir, tmp_path
):
    warehouse = KeyedWarehouse(spark, str(tmp_path))
    metadata = warehouse.prepare_metadata(read_feed_lines(spark, awkward_dir, METADATA))
    for batch_df in make_out_of_order_batches(
        read_feed_lines(spark, awkward_dir, AVAILABILITY)
    ):
        warehouse.merge(batch_df, metadata)
    load = Load.of(awkward_dir)
    assert_same_rows(warehouse.read(), load.upserted())
    assert len(warehouse.table.batches()) == 2
    assert warehouse.quarantine.read_all().count() == sum(
        row[-1] is None for row in load.table()
    )
    assert warehouse.rejects.read_all().count() == sum(
        bool(line.reason) for line in load.lines
    )


def test_incremental_station_dimension_matches_full_rebuild(spark, data_dir, tmp_path):
    dimension = StationDimension(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches(station_records(spark, data_dir)):
        dimension.merge(batch_df)
    assert_matches_sql(dimension.read(), data_dir, sql.CURRENT_STATIONS)


@pytest.mark.usefixtures("at_scale")
def test_incremental_hourly_summary_matches_full_rebuild(spark, awkward_dir, tmp_path):
    summary = HourlySummary(spark, str(tmp_path))
    for batch_df in make_out_of_order_batches(dock_readings(spark, awkward_dir)):
        summary.refresh(batch_df)
    assert_matches_sql(summary.read(), awkward_dir, sql.HOURLY_SUMMARY)


def test_correction_can_empty_a_day_without_rewriting_other_days(spark, tmp_path):
    def ingest_readings(*readings):
        schema = "reading_id long, updated_at timestamp_ntz, bikes long, locks long, station_id long"
        rows = [
            (reading_id, datetime(2024, 3, day), bikes, 1, 7)
            for reading_id, day, bikes in readings
        ]
        summary.refresh(
            spark.createDataFrame(rows, schema).withColumn(
                "fetched_at", F.col("updated_at")
            )
        )

    summary = HourlySummary(spark, str(tmp_path))
    ingest_readings((1, 1, 5), (2, 2, 6))
    ingest_readings((3, 1, -1))
    assert_same_rows(
        summary.read().select("hour_start", "last_bikes"), [(datetime(2024, 3, 2), 6)]
    )
    assert_same_rows(summary.hours.read_latest().select("day"), [(date(2024, 3, 1),)])
