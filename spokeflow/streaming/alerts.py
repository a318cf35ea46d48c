"""Alerts for stations that stay empty or stop reporting.

Both jobs keep their state in a small table that each micro-batch reads and rewrites. A stateful
function keyed by station would send all of a high-volume station's readings through one Python
call, whereas native DataFrame operations can aggregate and partition them like any other rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    HOUR,
    elapsed_seconds,
    timestamp_literal,
    period_index,
    interval_seconds,
)
from spokeflow.operators.timeline import Timeline
from spokeflow.session import cached
from spokeflow.streaming.base import ALLOWED_LATENESS, is_on_time
from spokeflow.streaming.ordered import READINGS_TABLE, FinalizingStream, BatchPlan

_ALERT_SCHEMA = (
    "station_id bigint, started_at timestamp_ntz, alert_at timestamp_ntz, last_at timestamp_ntz, "
    "reading_count bigint"
)
_SILENCE_SCHEMA = "station_id bigint, last_heard timestamp_ntz, resumed_at timestamp_ntz, silent_seconds double"


class EmptyStationAlerts(FinalizingStream):
    """Emit one alert per interval of an hour or more in which a station has no bikes.

    Only on-time readings are used. An interval ends at any bike count other than zero, or at a
    gap of over an hour. Readings stay in the state until the watermark passes them, because
    corrections and out-of-order readings can still arrive. Older readings are finalized, and only
    a summary of each station's open interval is retained. Completed alerts are appended to
    ``closed`` permanently; the rest are rewritten to ``open`` in each batch.
    """

    result_schema = _ALERT_SCHEMA
    state_schema = f"{_ALERT_SCHEMA}, is_empty boolean, fetched_at timestamp_ntz, reading_id bigint"
    counts_stations = True

    def advance(self, previous_plan: BatchPlan, plan: BatchPlan) -> None:
        state_df = self.state.read([previous_plan.number])
        sizes_df = state_df.select("station_id", F.lit(1).alias("size")).unionByName(
            plan.sizes
        )
        watermark = timestamp_literal(
            plan.clocks.get(READINGS_TABLE)
        ) - interval_seconds(ALLOWED_LATENESS)
        is_finalized = F.col("last_at") < watermark
        is_open = F.col("is_latest") & (
            F.col("last_at") + interval_seconds(HOUR) >= watermark
        )
        finalized_df = self._pieces(plan.files, state_df).where(is_finalized)
        # An on-time reading is never fetched before its event time, so older files are finalized.
        pending_df = self._pieces(plan.recent_files(ALLOWED_LATENESS), state_df).where(
            ~is_finalized
        )
        with cached(_merge_intervals(finalized_df, sizes_df)) as intervals_df:
            self.closed.write(
                intervals_df.where(~is_open).dropna(subset="alert_at"), plan.number
            )
            open_intervals_df = intervals_df.where(is_open).withColumn(
                "is_empty", F.lit(True)
            )
            next_state_df = pending_df.unionByName(
                open_intervals_df, allowMissingColumns=True
            )
            self.state.write(next_state_df.hint("rebalance"), plan.number)
        current_intervals_df = _merge_intervals(self.state.read([plan.number]))
        self.open.write(current_intervals_df.dropna(subset="alert_at"), plan.number)

    def _pieces(self, files: Sequence[Row], state_df: DataFrame) -> DataFrame:
        # Union order matters: an empty state on the left prevents shuffle reuse for skewed stations.
        return _to_intervals(self._rows_of(files).where(is_on_time())).unionByName(
            state_df
        )


def _to_intervals(readings_df: DataFrame) -> DataFrame:
    """Convert each reading to a zero-length interval."""
    return readings_df.select(
        "station_id",
        F.col("updated_at").alias("started_at"),
        timestamp_literal(None).alias("alert_at"),
        F.col("updated_at").alias("last_at"),
        F.lit(1).alias("reading_count"),
        F.col("bikes").eqNullSafe(0).alias("is_empty"),
        "fetched_at",
        "reading_id",
    )


def _merge_intervals(
    intervals_df: DataFrame, sizes_df: DataFrame | None = None
) -> DataFrame:
    """Merge each station's consecutive zero-bike intervals.

    ``is_latest`` marks an interval that no later reading follows.
    """
    last_at = F.col("last_at")
    extends_previous = F.col("previous_is_empty") & (
        last_at - F.col("previous_last_at") <= interval_seconds(HOUR)
    )
    meets_alert_threshold = last_at - F.col("started_at") >= interval_seconds(HOUR)

    def aggregate_intervals(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id", "started_at").agg(
            F.min(F.coalesce("alert_at", F.when(meets_alert_threshold, last_at))).alias(
                "alert_at"
            ),
            F.max(last_at).alias("last_at"),
            F.sum("reading_count").alias("reading_count"),
            F.bool_or(F.col("next_last_at").isNull()).alias("is_latest"),
        )

    return (
        Timeline.of(intervals_df, ["station_id"], "last_at", sizes_df)
        .keep_last(["last_at"], order=["fetched_at", "reading_id"])
        .with_neighbours("is_empty")
        .where("is_empty")
        .with_columns(
            started_at=F.when(extends_previous, None).otherwise(F.col("started_at"))
        )
        .running("started_at", F.max)
        .transform(aggregate_intervals)
        .rows
    )


class SilentStationMonitor(FinalizingStream):
    """Detect gaps in which a station is missing from the feed for over two hours.

    The current time is the maximum ``fetched_at`` seen, so a gap appears in ``open`` as soon as
    other stations' readings pass the threshold, and moves to ``closed`` when reporting resumes.
    """

    limit = 2 * HOUR
    result_schema = _SILENCE_SCHEMA
    state_schema = "station_id bigint, last_heard timestamp_ntz"

    def advance(self, previous_plan: BatchPlan, plan: BatchPlan) -> None:
        # No gap within a period can exceed the limit, so only its first and last timestamps matter.
        periods_df = (
            self.state.read([previous_plan.number])
            .union(self._rows_of(plan.files).select("station_id", "fetched_at"))
            .groupBy("station_id", period_index("last_heard", self.limit))
            .agg(
                F.min("last_heard").alias("first_heard"),
                F.max("last_heard").alias("last_heard"),
            )
        )
        station_window = Window.partitionBy("station_id").orderBy("last_heard")
        resumed_at = F.lead("first_heard").over(station_window).alias("resumed_at")
        with cached(
            periods_df.select("station_id", "last_heard", resumed_at)
        ) as gaps_df:
            gap_end = F.coalesce(
                "resumed_at", timestamp_literal(plan.clocks.get(READINGS_TABLE))
            )
            alerts_df = gaps_df.withColumn(
                "silent_seconds", elapsed_seconds("last_heard", gap_end).cast("double")
            )
            alerts_df = alerts_df.where(F.col("silent_seconds") > self.limit)
            is_ongoing = F.col("resumed_at").isNull()
            self.closed.write(alerts_df.where(~is_ongoing), plan.number)
            self.state.write(gaps_df.where(is_ongoing), plan.number)
            self.open.write(alerts_df.where(is_ongoing), plan.number)
