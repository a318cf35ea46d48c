"""Streaming jobs that maintain deduplicated readings or the latest reading per station."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.clock import date_of
from spokeflow.operators.ranking import last_row_per_key
from spokeflow.operators.readings import COUNT_COLUMNS
from spokeflow.operators.stations import get_latest_records
from spokeflow.operators.timeline import Timeline
from spokeflow.operators.touched import AffectedHours
from spokeflow.session import checkpointed
from spokeflow.sinks.batch_table import BatchTable, collect_distinct_dates
from spokeflow.streaming.base import READING_SCHEMA, FeedStream

_COUNTS_SCHEMA = "bikes bigint, locks bigint, overflow_capacity boolean"


class DistinctReadings(FeedStream):
    """Appends each distinct combination of station, event time and counts exactly once.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the state store. Instead,
    each batch is deduplicated against the output table, reading only the affected event dates.
    Readings with a null event time go to ``quarantine``.
    """

    @cached_property
    def readings(self) -> BatchTable:
        schema = (
            f"station_id bigint, updated_at timestamp_ntz, {_COUNTS_SCHEMA}, day date"
        )
        return self._table("readings", schema, day_column="day")

    @cached_property
    def quarantine(self) -> BatchTable:
        return self._table("quarantine", READING_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        missing_event_time = F.col("updated_at").isNull()
        self.quarantine.write(
            batch_df.where(missing_event_time).hint("rebalance"), batch_id
        )
        valid_df = batch_df.where(~missing_event_time).select(
            "station_id",
            "updated_at",
            *COUNT_COLUMNS,
            date_of("updated_at").alias("day"),
        )
        affected_days_df = self.readings.read_days(
            collect_distinct_dates(valid_df, "day")
        )
        existing_df, _ = AffectedHours(valid_df).split(affected_days_df, "updated_at")
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            valid_df.withColumn("is_new", F.lit(True))
        )
        new_df = (
            Timeline.of(combined_df, ["station_id"], "updated_at")
            .transform(_only_new)
            .rows
        )
        self.readings.write(new_df.hint("rebalance", "day"), batch_id)

    def read(self) -> DataFrame:
        return self.readings.read_all().drop("day")


def _only_new(rows: DataFrame) -> DataFrame:
    # Unlike an anti-join, partial aggregation collapses a hot key's duplicates before the shuffle.
    grouped = rows.groupBy("station_id", "updated_at", *COUNT_COLUMNS)
    new_df = grouped.agg(F.bool_and("is_new").alias("is_new")).where("is_new")
    return new_df.drop("is_new").withColumn("day", date_of("updated_at"))


class StationBoard(FeedStream):
    """Maintains each station's latest reading, enriched with its name, capacity and location.

    A late-arriving older reading never replaces a newer one, but a correction to the latest reading
    does. Future-dated readings are ignored because they would block subsequent valid updates.
    """

    _READING = (
        "station_id",
        "reading_id",
        "updated_at",
        "bikes",
        "locks",
        "fetched_at",
    )

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        records: DataFrame,
        path: str,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, inbox, path, files_per_batch)
        self.stations = checkpointed(
            get_latest_records(records).select(
                "station_id",
                "title",
                "in_service",
                "number_of_locks",
                "latitude",
                "longitude",
            )
        )
        self.board = self._table(
            "board",
            "station_id bigint, reading_id bigint, updated_at timestamp_ntz, bikes bigint, "
            "locks bigint, title string, in_service boolean, number_of_locks bigint, "
            "latitude double, longitude double, fetched_at timestamp_ntz",
        )

    def source(self) -> DataFrame:
        return super().source().where("updated_at <= fetched_at").select(*self._READING)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            self.board.read([batch_id - 1]).select(*self._READING).unionByName(batch_df)
        )
        order_by = ["updated_at", "fetched_at", "reading_id"]
        latest_df = last_row_per_key(candidates_df, ["station_id"], order_by)
        self.board.write(latest_df.join(self.stations, "station_id", "left"), batch_id)

    def read(self) -> DataFrame:
        return self.board.read_latest().drop("fetched_at")
