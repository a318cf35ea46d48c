"""Tests that jobs scale partition counts with table size and avoid unnecessary shuffles."""

import re
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from spokeflow.functions.clock import timestamp_literal, interval_seconds
from spokeflow.models.imputation import impute_bikes
from spokeflow.operators.touched import AffectedHours
from spokeflow.plans.daily_files import DailyTable
from spokeflow.plans.history import join_first_record
from spokeflow.plans.merges import HourlySummary
from spokeflow.quality.readings import find_duplicates
from spokeflow.session import preferring, stored
from spokeflow.sources.tables import SCHEMAS, flatten_records
from spokeflow.streaming import feed_join, tables
from tests.support import assert_same_rows, to_tuples

SMALL_TASK_CONF = {"spark.spokeflow.taskRows": "100"}


@pytest.fixture
def readings(spark):
    """Return readings for 20 stations, each reporting three times an hour for 20 hours."""
    row_id = F.col("id")
    timestamp = timestamp_literal(datetime(2024, 3, 18)) + F.floor(
        row_id / 20
    ) * interval_seconds(1200)
    columns = {
        "reading_id": row_id,
        "station_id": row_id % 20,
        "updated_at": timestamp,
        "fetched_at": timestamp,
        "folder": F.lit("a"),
        "bikes": row_id % 7,
        "locks": 9 - row_id % 7,
        "overflow_capacity": F.lit(False),
    }
    return stored(spark.range(1200).withColumns(columns).drop("id"))


@pytest.fixture
def records(spark):
    rows = [{"record_id": n, "station_id": n, "title": f"Quay {n}"} for n in range(19)]
    return flatten_records(spark.createDataFrame(rows, SCHEMAS["station_records"]))


def get_shuffle_partition_counts(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(count)
        for count in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ", plan)
    ]


def test_imputation_shuffles_once_with_bounded_partition_size(spark, readings):
    expected = to_tuples(impute_bikes(readings))
    with preferring(spark, SMALL_TASK_CONF):
        estimates_df = impute_bikes(readings)
    assert get_shuffle_partition_counts(estimates_df) == [12] and len(expected) == 80
    assert_same_rows(estimates_df, expected)


def test_duplicate_detection_shuffles_once(spark, readings):
    with preferring(spark, SMALL_TASK_CONF):
        duplicates_df = find_duplicates(
            readings.union(readings.where("reading_id = 3"))
        )
    assert get_shuffle_partition_counts(duplicates_df) == [13]
    assert_same_rows(duplicates_df, [(3, datetime(2024, 3, 18), 2, 1, 1, "reload", 3)])


def test_late_readings_refresh_only_affected_station_hours(spark, readings, tmp_path):
    is_second_batch = F.expr("reading_id = 3 OR reading_id >= 610")
    incremental_summary, full_summary = (
        HourlySummary(spark, str(tmp_path / name)) for name in "ab"
    )
    full_summary.refresh(readings)
    with preferring(spark, {"spark.spokeflow.broadcastBytes": "640"}):
        affected_df, unaffected_df = AffectedHours(
            readings.where(is_second_batch)
        ).split(readings, "updated_at")
        incremental_summary.refresh(readings.where(~is_second_batch))
        incremental_summary.refresh(readings.where(is_second_batch))
    assert (
        get_shuffle_partition_counts(affected_df)
        == get_shuffle_partition_counts(unaffected_df)
        == []
    )
    assert (affected_df.count(), unaffected_df.count()) == (603, 597)
    assert_same_rows(incremental_summary.read(), to_tuples(full_summary.read()))


def test_compaction_clusters_rows_by_station(spark, readings, records, tmp_path):
    table = DailyTable(spark, str(tmp_path))
    table.append(join_first_record(readings, records).repartition(12))
    rows_before = to_tuples(table.read())
    table.compact(file_rows=400)
    station_files_df = table.read().select("id", F.input_file_name()).distinct()
    assert station_files_df.groupBy("id").count().agg(F.max("count")).first()[0] <= 2
    assert_same_rows(table.read(), rows_before)


def test_deduplication_compares_only_within_affected_station_hour(
    spark, readings, tmp_path
):
    job = tables.DistinctReadings(spark, str(tmp_path / "inbox"), str(tmp_path / "job"))
    job.process(readings, 0)
    with patch.object(tables, "_only_new", wraps=tables._only_new) as dedup_spy:
        job.process(readings.where("reading_id = 3"), 1)
    assert dedup_spy.call_args.args[0].count() == 4
    assert job.read().count() == 1200


def test_feed_join_partition_count_scales_with_row_count(spark, readings, records):
    with preferring(spark, SMALL_TASK_CONF):
        joined_df = feed_join._join_readings_to_records(readings, records)
    assert get_shuffle_partition_counts(joined_df) == [13] and joined_df.count() == 1200


def test_large_history_join_is_sorted_by_station(spark, readings, records):
    with preferring(spark, SMALL_TASK_CONF):
        rows = to_tuples(join_first_record(readings, records))
    assert rows == sorted(rows, key=lambda row: (row[0], row[-1]))
    assert_same_rows(join_first_record(readings, records), rows)
