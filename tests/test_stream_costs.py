"""Test that streaming jobs avoid redundant file scans. All readings are synthetic."""

from datetime import datetime, timedelta
from unittest.mock import patch

import pytest

from spokeflow.operators.timeline import Timeline
from spokeflow.session import preferring
from spokeflow.sources.tables import SCHEMAS
from spokeflow.streaming.alerts import EmptyStationAlerts
from spokeflow.streaming.feed_join import TwoFeedJoin
from spokeflow.streaming.occupancy import SlidingOccupancy
from tests.support import assert_same_rows


def timestamp_at(minutes):
    return datetime(2024, 3, 5) + timedelta(minutes=minutes)


def make_reading(reading_id, minutes, station=1, bikes=0, delay=0):
    return (
        reading_id,
        station,
        (bikes, 3, False),
        timestamp_at(minutes),
        "net",
        timestamp_at(minutes + delay),
    )


def make_metadata_record(record_id, minutes, station=1):
    return {
        "record_id": record_id,
        "station_id": station,
        "fetched_at": timestamp_at(minutes),
    }


def write_inbox_file(job, rows, table="dock_readings"):
    """Append the rows to the table's input directory as a single Parquet file."""
    df = job.spark.createDataFrame(rows, SCHEMAS[table])
    df.coalesce(1).write.mode("append").parquet(job.inboxes()[table])


def count_catch_up_input_rows(job):
    sc = job.spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    job.catch_up()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@pytest.fixture
def join(spark, tmp_path):
    return TwoFeedJoin(
        spark, *(f"{tmp_path}/a b+{name}" for name in ("in", "records", "job"))
    )


def test_join_counts_stations_without_an_extra_scan(join):
    write_inbox_file(
        join, [make_reading(n, n // 10, station=n % 10) for n in range(1000)]
    )
    write_inbox_file(
        join,
        [make_metadata_record(0, 0), make_metadata_record(1, 100)],
        "station_records",
    )
    assert 1000 < count_catch_up_input_rows(join) < 2100
    join.flush()
    assert_same_rows(join.read().groupBy("record_id").count(), [(0, 100), (None, 900)])


def test_paths_are_not_decoded_for_every_row(join):
    for table in join.inboxes():
        write_inbox_file(join, [], table)
    assert "url_decode" not in join.source()._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize("start", [100, 30], ids=["waiting", "redone"])
def test_hot_key_detection_counts_both_existing_and_new_rows(spark, join, start):
    write_inbox_file(join, [make_reading(n, n) for n in range(60)])
    write_inbox_file(join, [make_metadata_record(0, 0)], "station_records")
    join.catch_up()
    write_inbox_file(join, [make_reading(60 + n, start + n) for n in range(60)])
    write_inbox_file(join, [make_metadata_record(1, 200)], "station_records")
    with (
        preferring(spark, {"spark.spokeflow.busyKeyRows": "100"}),
        patch.object(
            Timeline, "running", autospec=True, side_effect=Timeline.running
        ) as running_spy,
    ):
        join.catch_up()
    assert running_spy.call_args.args[0].calm.isEmpty()
    join.flush()
    assert_same_rows(
        join.read().select("reading_id", "record_id"), [(n, 0) for n in range(120)]
    )


def test_join_handles_empty_files_nulls_and_duplicates(join):
    for table in join.inboxes():
        write_inbox_file(join, [], table)
    join.catch_up()
    null_fetched_at = (3, 1, None, timestamp_at(1), "net", None)
    null_updated_at = (4, 1, None, None, None, timestamp_at(2))
    write_inbox_file(
        join,
        [
            *[make_reading(1, 1), make_reading(2, 1, station=None)] * 2,
            null_fetched_at,
            null_updated_at,
        ],
    )
    write_inbox_file(
        join,
        [make_metadata_record(0, 0), make_metadata_record(1, 100)],
        "station_records",
    )
    join.catch_up()
    join.flush()
    assert_same_rows(
        join.read().select("reading_id", "record_id"), [(1, 0), (2, None), (4, 0)]
    )


@pytest.mark.parametrize(
    ("busy_rows", "passes"), [(2000, 2), (500, 3)], ids=["calm", "busy"]
)
def test_alerts_rescan_finalised_files_only_for_sorting(
    spark, tmp_path, busy_rows, passes
):
    job = EmptyStationAlerts(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    write_inbox_file(job, [make_reading(n, n, bikes=int(n > 60)) for n in range(1000)])
    write_inbox_file(job, [make_reading(1000, 2000)])
    with preferring(spark, {"spark.spokeflow.busyKeyRows": str(busy_rows)}):
        assert count_catch_up_input_rows(job) // 1000 == passes
    assert_same_rows(
        job.read(), [(1, timestamp_at(0), timestamp_at(60), timestamp_at(60), 61)]
    )


def test_file_ending_exactly_at_two_hour_cutoff_accepts_corrections(spark, tmp_path):
    job = EmptyStationAlerts(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    write_inbox_file(job, [])
    job.catch_up()
    null_fetched_at = (3, 1, None, timestamp_at(1), "net", None)
    null_updated_at = (4, 1, None, None, None, timestamp_at(2))
    write_inbox_file(
        job,
        [
            *[make_reading(1, 0), make_reading(2, 60)] * 2,
            null_fetched_at,
            null_updated_at,
        ],
    )
    write_inbox_file(
        job, [make_reading(5, 120, station=None), make_reading(6, 180, station=None)]
    )
    job.catch_up()
    null_station_alert = (
        None,
        timestamp_at(120),
        timestamp_at(180),
        timestamp_at(180),
        2,
    )
    assert_same_rows(
        job.read(),
        [
            (1, timestamp_at(0), timestamp_at(60), timestamp_at(60), 2),
            null_station_alert,
        ],
    )
    write_inbox_file(job, [make_reading(7, 60, bikes=None, delay=120)])
    job.catch_up()
    assert_same_rows(job.read(), [null_station_alert])


def test_empty_period_continues_from_file_ending_exactly_at_two_hour_cutoff(
    spark, tmp_path
):
    job = EmptyStationAlerts(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    write_inbox_file(job, [make_reading(1, 0)])
    write_inbox_file(job, [make_reading(2, 120, station=2)])
    job.catch_up()
    write_inbox_file(job, [make_reading(3, 60, delay=70)])
    job.catch_up()
    assert_same_rows(
        job.read(), [(1, timestamp_at(0), timestamp_at(60), timestamp_at(60), 2)]
    )


def test_sliding_windows_scan_only_latest_files_for_deduplication_state(
    spark, tmp_path
):
    job = SlidingOccupancy(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    write_inbox_file(job, [make_reading(n, 0) for n in range(1000)])
    write_inbox_file(job, [make_reading(1000, 0), make_reading(1001, 1)])
    write_inbox_file(job, [make_reading(1002, 1)])
    assert count_catch_up_input_rows(job) // 1000 == 3
    assert_same_rows(
        job.state.read_latest(), [(1001, timestamp_at(1)), (1002, timestamp_at(1))]
    )


def test_sliding_windows_handle_empty_files_nulls_and_duplicates_at_latest_fetch_time(
    spark, tmp_path
):
    job = SlidingOccupancy(spark, f"{tmp_path}/in", f"{tmp_path}/job")
    null_fetched_at = (3, 1, None, timestamp_at(1), "net", None)
    null_updated_at = (4, 1, None, None, None, timestamp_at(2))
    first = make_reading(1, 2, bikes=4)
    second = make_reading(2, 2, station=None, bikes=None)
    for rows in (
        [],
        [first, first, null_fetched_at, null_updated_at],
        [second],
        [first, second],
    ):
        write_inbox_file(job, rows)
        job.catch_up()
    assert_same_rows(
        job.read(), [("net", timestamp_at(-15 * n), 2, 1, 0, 4.0) for n in range(4)]
    )
    assert_same_rows(job.read_set_aside().select("reading_id"), [(3,), (4,)])
