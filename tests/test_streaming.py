"""Streaming results match the batch results across restarts and micro-batch retries."""

import os
from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from spokeflow.functions.clock import timestamp_literal
from spokeflow.sources.snapshot_files import scan_snapshot_lines
from spokeflow.sources.tables import read_table, station_records
from spokeflow.streaming import sql
from spokeflow.streaming.alerts import EmptyStationAlerts, SilentStationMonitor
from spokeflow.streaming.feed_join import TwoFeedJoin
from spokeflow.streaming.ingest import SnapshotIngest, ingest_new_snapshots
from spokeflow.streaming.occupancy import SlidingOccupancy
from spokeflow.streaming.tables import DistinctReadings, StationBoard
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_availability_line,
    make_metadata_line,
    run_sql,
    write_files,
)

DELIVERY_BOUNDARIES = [
    datetime.min,
    datetime(2024, 3, 6),
    datetime(2024, 3, 6, 1),
    datetime(2024, 3, 10, 3),
    datetime.max,
]


def split_into_deliveries(spark, data_dir, table="dock_readings"):
    """Split a table by fetch time. Rows exactly on a boundary appear in both deliveries."""
    df = read_table(spark, data_dir, table)
    return [
        df.where(
            F.col("fetched_at").between(
                timestamp_literal(start), timestamp_literal(end)
            )
        )
        for start, end in pairwise(DELIVERY_BOUNDARIES)
    ]


def catch_up_after_crash(job):
    """Fail once after a micro-batch's tables are written, then restart so Spark retries it."""
    original_process = job.process

    def process_then_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("made-up crash")

    job.process = process_then_fail
    with pytest.raises(Exception, match="made-up crash"):
        job.catch_up()
    job.process = original_process
    job.catch_up()


def replay(job, data_dir):
    for index, delivery_df in enumerate(split_into_deliveries(job.spark, data_dir)):
        delivery_df.write.mode("append").parquet(job.inbox)
        if index == 1:
            catch_up_after_crash(job)
        else:
            job.catch_up()
    return job.read()


def count_readings_where(data_dir, condition):
    return run_sql(data_dir, f"FROM dock_readings WHERE {condition}").num_rows


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "inbox"), str(tmp_path / "job")


def test_deduplicates_readings(spark, awkward_dir, folders):
    job = DistinctReadings(spark, *folders)
    assert_matches_sql(replay(job, awkward_dir), awkward_dir, sql.DISTINCT_READINGS)
    assert (
        job.quarantine.read_all().count()
        >= count_readings_where(awkward_dir, "updated_at IS NULL")
        > 0
    )


def test_station_board_shows_latest_reading(spark, awkward_dir, folders):
    job = StationBoard(
        spark, folders[0], station_records(spark, awkward_dir), folders[1]
    )
    assert_matches_sql(replay(job, awkward_dir), awkward_dir, sql.STATION_BOARD)


def test_windows_count_on_time_readings_once(spark, awkward_dir, folders):
    job = SlidingOccupancy(spark, *folders)
    assert_matches_sql(replay(job, awkward_dir), awkward_dir, sql.SLIDING_OCCUPANCY)
    late_or_invalid = (
        "(updated_at BETWEEN fetched_at - INTERVAL 2 HOUR AND fetched_at) IS NOT TRUE"
    )
    assert (
        job.read_set_aside().count()
        >= count_readings_where(awkward_dir, late_or_invalid)
        > 0
    )


@pytest.mark.usefixtures("at_scale")
def test_emits_one_alert_per_empty_period(spark, awkward_dir, folders):
    job = EmptyStationAlerts(spark, *folders)
    assert_matches_sql(replay(job, awkward_dir), awkward_dir, sql.EMPTY_ALERTS)
    assert (
        job.state.read_latest().count() < count_readings_where(awkward_dir, "true") / 20
    )


def test_detects_silent_stations_before_they_resume_reporting(
    spark, awkward_dir, folders
):
    job = SilentStationMonitor(spark, *folders)
    assert_matches_sql(replay(job, awkward_dir), awkward_dir, sql.SILENCES)
    initial_open_df = job.open.read([0])
    assert not initial_open_df.join(
        job.closed.read_all(), ["station_id", "last_heard"]
    ).isEmpty()


@pytest.mark.parametrize("ahead", [0, 1], ids=["readings_ahead", "records_ahead"])
def test_feed_join_handles_either_feed_arriving_first(
    spark, awkward_dir, tmp_path, ahead
):
    input_dirs = [tmp_path / "readings", tmp_path / "records"]
    for input_dir in input_dirs:
        input_dir.mkdir()
    job = TwoFeedJoin(spark, *map(str, input_dirs), str(tmp_path / "job"))
    deliveries_by_feed = [
        split_into_deliveries(spark, awkward_dir, table)
        for table in ("dock_readings", "station_records")
    ]
    for feed_index, num_deliveries in [
        (ahead, 3),
        (1 - ahead, 1),
        (ahead, 1),
        (1 - ahead, 3),
    ]:
        for _ in range(num_deliveries):
            deliveries_by_feed[feed_index].pop(0).write.mode("append").parquet(
                str(input_dirs[feed_index])
            )
        if num_deliveries == 1:
            catch_up_after_crash(job)
            job.flush()
        else:
            job.catch_up()
    job.flush()
    assert_matches_sql(job.read(), awkward_dir, sql.READINGS_WITH_FRESH_RECORD)


def write_overlapping_files(spark, data_dir, input_dir, table="dock_readings"):
    """Write a table as four files ordered by fetch time; the middle two cover the same range."""
    df = read_table(spark, data_dir, table)
    fetched_at = F.col("fetched_at")
    is_early = fetched_at < timestamp_literal(DELIVERY_BOUNDARIES[1])
    is_late = fetched_at > timestamp_literal(DELIVERY_BOUNDARIES[3])
    is_odd = df[0] % 2 == 1
    for condition in (
        is_early,
        ~is_early & ~is_late & is_odd,
        ~is_early & ~is_late & ~is_odd,
        is_late,
    ):
        df.where(condition).coalesce(1).write.mode("append").parquet(input_dir)


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (SlidingOccupancy, sql.SLIDING_OCCUPANCY),
        (EmptyStationAlerts, sql.EMPTY_ALERTS),
        (SilentStationMonitor, sql.SILENCES),
    ],
    ids=["windows", "empty", "silent"],
)
def test_handles_micro_batches_that_overlap_in_time(
    spark, awkward_dir, folders, kind, query
):
    job = kind(spark, *folders, files_per_batch=1)
    write_overlapping_files(spark, awkward_dir, job.inbox)
    job.catch_up()
    assert_matches_sql(job.read(), awkward_dir, query)
    assert job.steps_in_force() == [3, 2, 0]


def test_feed_join_handles_files_that_overlap_in_time(spark, awkward_dir, tmp_path):
    job = TwoFeedJoin(
        spark, *(f"{tmp_path}/a {name}" for name in "123"), files_per_batch=1
    )
    for table, input_dir in job.inboxes().items():
        write_overlapping_files(spark, awkward_dir, input_dir, table)
    job.catch_up()
    job.flush()
    assert_matches_sql(job.read(), awkward_dir, sql.READINGS_WITH_FRESH_RECORD)


def test_ingests_files_exactly_once_including_late_arrivals(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = {
        "a/2-availability.txt": make_availability_line(1) * 2 + "{\n",
        "a/1-stations.txt": make_metadata_line("Quay", 1) + "[]\n" * 2,
    }
    landing_dir = write_files(tmp_path / "landed", files)
    job_dir = str(tmp_path / "job")
    ingest_args = (
        f"{landing_dir}/*/*-availability.txt",
        scan_snapshot_lines(spark, f"{landing_dir}/*/*-stations.txt"),
        job_dir,
    )
    job = SnapshotIngest(spark, *ingest_args)
    catch_up_after_crash(job)
    write_files(
        tmp_path / "landed", {"b/[1]-availability.txt": make_availability_line(2)}
    )
    os.utime(f"{landing_dir}/b/[1]-availability.txt", (1e9, 1e9))
    for _ in range(2):
        ingested_df = ingest_new_snapshots(spark, *ingest_args).select(
            "folder", "id", "title"
        )
        assert_same_rows(
            ingested_df, [("a", 1, "Quay"), ("a", 1, "Quay"), ("b", 2, None)]
        )
    assert_same_rows(
        job.rejects.read_all().select("line_text", "reason"), [("{", "bad_json")]
    )
    assert job.metadata_rejects.read_all().count() == 2
