"""Occupancy aggregates over sliding event-time windows."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    HOUR,
    MINUTE,
    timestamp_literal,
    period_index,
    period_start,
    interval_seconds,
)
from spokeflow.operators.readings import has_valid_counts
from spokeflow.session import cached
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.streaming.base import ALLOWED_LATENESS, READING_SCHEMA, is_on_time
from spokeflow.streaming.ordered import READINGS_TABLE, FinalizingStream, BatchPlan

_SLIDE_INTERVAL = 15 * MINUTE
_AGGREGATE_COLUMNS = ("reading_count", "usable_count", "empty_count", "bikes_sum")


class SlidingOccupancy(FinalizingStream):
    """Aggregate each network's on-time readings in one-hour windows that slide every 15 minutes.

    A window is visible while still open, and closes at its end time plus the allowed lateness.
    Readings with a late, future or missing event time are quarantined in ``set_aside``.
    Duplicates of a reading share its fetch time, so the deduplication state only needs the IDs
    seen at the latest fetch time.
    """

    result_schema = (
        "folder string, window_start timestamp_ntz, reading_count bigint, usable_count bigint, "
        "empty_count bigint, bikes_sum double"
    )
    state_schema = "reading_id bigint, fetched_at timestamp_ntz"

    @cached_property
    def set_aside(self) -> BatchTable:
        return self._table("set_aside", READING_SCHEMA)

    def advance(self, previous_plan: BatchPlan, plan: BatchPlan) -> None:
        readings_df = self._rows_of(plan.files)
        max_fetched_at = timestamp_literal(plan.clocks.get(READINGS_TABLE))
        self.set_aside.write(
            readings_df.where(~is_on_time()).hint("rebalance"), plan.number
        )
        on_time_df = readings_df.where(is_on_time())
        processed_ids_df = self.state.read([previous_plan.number])
        recent_df = self._rows_of(plan.recent_files(max_age=0)).where(is_on_time())
        seen_ids_df = processed_ids_df.unionByName(
            recent_df.select(processed_ids_df.columns)
        )
        self.state.write(
            seen_ids_df.where(F.col("fetched_at") == max_fetched_at).distinct(),
            plan.number,
        )

        totals_df = (
            _aggregate_windows(on_time_df, processed_ids_df)
            .unionByName(self.open.read([previous_plan.number]))
            .groupBy("folder", "window_start")
            .agg(*(F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS))
        )
        is_closed = (
            F.col("window_start") + interval_seconds(HOUR + ALLOWED_LATENESS)
            <= max_fetched_at
        )
        with cached(totals_df) as windows_df:
            self.closed.write(
                windows_df.where(is_closed).hint("rebalance"), plan.number
            )
            self.open.write(windows_df.where(~is_closed).hint("rebalance"), plan.number)

    def read(self) -> DataFrame:
        mean_bikes = F.try_divide("bikes_sum", "usable_count")
        return super().read().withColumn("mean_bikes", mean_bikes).drop("bikes_sum")

    def read_set_aside(self) -> DataFrame:
        """Return readings with a late, future or missing event time, including duplicates."""
        return self.set_aside.read(self.steps_in_force())


def _aggregate_windows(
    readings_df: DataFrame, processed_ids_df: DataFrame
) -> DataFrame:
    """Aggregate new readings into 15-minute buckets and emit each once per containing window."""
    bucket_index = period_index("updated_at", _SLIDE_INTERVAL).alias("quarter")
    return (
        readings_df.select(
            "reading_id",
            "folder",
            bucket_index,
            F.when(has_valid_counts(), F.col("bikes")),
        )
        .toDF("reading_id", "folder", "quarter", "bikes")
        .distinct()
        .join(processed_ids_df, "reading_id", "anti")
        .groupBy("folder", "quarter")
        .agg(
            F.count("*").alias("reading_count"),
            F.count("bikes").alias("usable_count"),
            F.count_if(F.col("bikes") == 0).alias("empty_count"),
            F.sum(F.col("bikes").cast("double")).alias("bikes_sum"),
        )
        .withColumn("back", F.explode(F.lit(list(range(HOUR // _SLIDE_INTERVAL)))))
        .withColumn(
            "window_start",
            period_start(F.col("quarter") - F.col("back"), _SLIDE_INTERVAL),
        )
        .drop("quarter", "back")
    )
