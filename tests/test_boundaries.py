"""Boundary-condition tests with hand-computed expected results. All readings are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from spokeflow.analytics import flows, occupancy, service
from spokeflow.plans import history
from spokeflow.quality import readings
from spokeflow.sources.tables import SCHEMAS
from spokeflow.streaming.alerts import EmptyStationAlerts, SilentStationMonitor
from spokeflow.streaming.feed_join import TwoFeedJoin
from spokeflow.streaming.occupancy import SlidingOccupancy
from tests.support import assert_same_rows

MONDAY, TUESDAY, WEDNESDAY = (date(2024, 3, day) for day in (4, 5, 6))
ONE_MICROSECOND = 1e-6


def timestamp_at(seconds):
    """Return the timestamp at an offset of `seconds` from Tuesday 00:00."""
    return datetime(2024, 3, 5) + timedelta(seconds=seconds)


def reading(time, bikes=3, locks=3, delay=0, station=1):
    return (
        station,
        (bikes, locks, False),
        timestamp_at(time),
        "net",
        timestamp_at(time + delay),
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the input tables with sequential IDs.

    It writes the given readings, plus one record for station 1 per fetch time in `record_times`.
    """

    def write_tables(*rows, record_times=()):
        records = [
            {"station_id": 1, "fetched_at": timestamp_at(time)} for time in record_times
        ]
        rows_by_table = {
            "dock_readings": [
                (reading_id, *row) for reading_id, row in enumerate(rows)
            ],
            "station_records": [
                {"record_id": n, **record} for n, record in enumerate(records)
            ],
        }
        for name, table_rows in rows_by_table.items():
            if table_rows:
                df = spark.createDataFrame(table_rows, SCHEMAS[name])
                df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


def run_streaming_job(spark, job_class, input_dir):
    job = job_class(spark, f"{input_dir}/dock_readings.parquet", f"{input_dir}/job")
    job.catch_up()
    return job.read()


def test_episode_continues_across_gap_of_exactly_one_hour(spark, tables):
    input_dir = tables(
        *(reading(time, 0) for time in (-1800, 1800, 5400 + ONE_MICROSECOND)),
        reading(9000),
    )
    expected = [
        (1, timestamp_at(-1800), "empty", timestamp_at(1800), None, 2),
        (
            1,
            timestamp_at(5400 + ONE_MICROSECOND),
            "empty",
            timestamp_at(5400 + ONE_MICROSECOND),
            timestamp_at(9000),
            1,
        ),
    ]
    assert_same_rows(service.station_state_episodes(spark, input_dir), expected)


def test_service_time_splits_at_midnight_and_breaks_ties_by_highest_id(spark, tables):
    input_dir = tables(
        reading(-600), reading(-600, 0), reading(1200), reading(-3600, station=2)
    )
    expected = [
        (1, MONDAY, 0.0, 600.0, 0.0, 0.0, 0.0),
        (1, TUESDAY, 3600.0, 1200.0, 0.0, 0.0, 0.75),
        (2, MONDAY, 3600.0, 0.0, 0.0, 0.0, 1.0),
    ]
    assert_same_rows(service.daily_service_level(spark, input_dir), expected)


def test_flows_assign_delta_to_later_day_and_pick_earliest_tied_peak_hour(
    spark, tables
):
    input_dir = tables(
        reading(-1, 5),
        reading(0, 3),
        reading(3600, 5),
        reading(7200 + ONE_MICROSECOND, 0),
    )
    assert_same_rows(
        flows.station_flows(spark, input_dir), [(1, TUESDAY, 2, 2, 2, 0, 0)]
    )


def test_rebalancing_requires_at_least_eight_bikes_within_30_minutes(spark, tables):
    counts = [
        (0, 0, 20),
        (1800, 8, 12),
        (1801, 15, 5),
        (3601 + ONE_MICROSECOND, 0, 20),
        (3602, 9, 20),
    ]
    events_df = flows.rebalancing_events(
        spark, tables(*(reading(*row) for row in counts))
    )
    assert_same_rows(
        events_df, [(1, timestamp_at(1800), timestamp_at(0), 0, 8, "delivery", True)]
    )


def test_unmet_demand_uses_confirmed_rate_for_same_hour(spark, tables):
    seconds_per_day = 86_400
    counts = [
        (0, 9, 1),
        (600, 5, 4),
        (seconds_per_day, 0, 9),
        (seconds_per_day + 1000, 9, 0),
        (seconds_per_day + 3600, 9, 0),
    ]
    unmet_demand_df = flows.unmet_demand(
        spark, tables(*(reading(*row) for row in counts))
    )
    assert_same_rows(
        unmet_demand_df, [(1, WEDNESDAY, 1000.0, 2600.0, 5.0, 0.0, 2600.0)]
    )


def test_grid_interpolates_two_hour_gap_and_forward_fills_under_two_hours(
    spark, tables
):
    grid_df = occupancy.regular_grid(spark, tables(reading(0, 0), reading(7200, 8)))
    expected = [(timestamp_at(1800 * n), min(2.0 * n, 8.0)) for n in range(8)]
    assert_same_rows(grid_df.select("tick_at", "interpolated_bikes"), expected)


def test_stuck_counter_requires_at_least_24_hours(spark, tables):
    rows = [reading(10_800 * n) for n in range(9)]
    rows += [reading(max(10_800 * n, ONE_MICROSECOND), station=2) for n in range(9)]
    stuck_df = readings.stuck_counters(spark, tables(*rows))
    assert_same_rows(stuck_df, [(1, timestamp_at(0), timestamp_at(86_400), 3, 3, 9)])


def test_outages_and_late_readings_require_more_than_one_hour(spark, tables):
    input_dir = tables(reading(0, delay=3600), reading(3600, delay=3601), reading(7201))
    expected_outage = (
        "net",
        timestamp_at(3600),
        timestamp_at(7201),
        3601.0,
        0,
        "collector_down",
    )
    assert_same_rows(readings.feed_outages(spark, input_dir), [expected_outage])
    expected_freshness = ("net", TUESDAY, 3, 0, 0, 1, 3600.0, 3601.0, 3601.0)
    assert_same_rows(readings.feed_freshness(spark, input_dir), [expected_freshness])


def test_record_is_valid_from_fetch_time_and_stale_after_36_hours(spark, tables):
    input_dir = tables(
        *map(reading, (-ONE_MICROSECOND, 0, 129_600, 129_600 + ONE_MICROSECOND)),
        record_times=(0, 0),
    )
    id_columns = ("reading_id", "record_id")
    as_of_df = history.enrich_as_of(spark, input_dir).select(*id_columns)
    assert_same_rows(as_of_df, [(0, None), (1, 1), (2, 1), (3, 1)])
    subdirs = ("dock_readings.parquet", "station_records.parquet", "job")
    job = TwoFeedJoin(spark, *(f"{input_dir}/{subdir}" for subdir in subdirs))
    job.catch_up()
    job.flush()
    assert_same_rows(
        job.read().select(*id_columns), [(0, None), (1, 1), (2, 1), (3, None)]
    )


def test_sliding_windows_accept_delays_from_zero_to_two_hours_inclusive(spark, tables):
    bikes_by_delay = {-ONE_MICROSECOND: 9, 0: 0, 7200: 4, 7200 + ONE_MICROSECOND: 9}
    input_dir = tables(
        *(reading(0, bikes, delay=delay) for delay, bikes in bikes_by_delay.items())
    )
    expected = [("net", timestamp_at(-900 * n), 2, 2, 1, 2.0) for n in range(4)]
    assert_same_rows(run_streaming_job(spark, SlidingOccupancy, input_dir), expected)


def test_empty_station_alert_requires_at_least_one_hour(spark, tables):
    other_station_readings = (
        reading(time, 0, station=2) for time in (ONE_MICROSECOND, 3600)
    )
    input_dir = tables(
        reading(0, 0),
        reading(3600, 0),
        reading(7200 + ONE_MICROSECOND, 0),
        *other_station_readings,
    )
    assert_same_rows(
        run_streaming_job(spark, EmptyStationAlerts, input_dir),
        [(1, timestamp_at(0), timestamp_at(3600), timestamp_at(3600), 2)],
    )


def test_silent_station_alert_requires_gap_over_two_hours(spark, tables):
    other_station_readings = reading(7200, station=2), reading(7201, station=3)
    input_dir = tables(*map(reading, (0, 7200, 14_401)), *other_station_readings)
    expected = [
        (1, timestamp_at(7200), timestamp_at(14_401), 7201.0),
        (2, timestamp_at(7200), None, 7201.0),
    ]
    assert_same_rows(
        run_streaming_job(spark, SilentStationMonitor, input_dir), expected
    )
