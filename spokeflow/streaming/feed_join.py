"""Streaming as-of join of the availability and metadata feeds."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from spokeflow.functions.clock import HOUR, timestamp_literal, interval_seconds
from spokeflow.operators.stations import join_record_as_of
from spokeflow.streaming.ordered import (
    FILE_SCHEMA,
    READINGS_TABLE,
    OrderedStream,
    BatchPlan,
)

RECORDS_TABLE = "station_records"
MAX_RECORD_AGE = 36 * HOUR

_READING = ("reading_id", "station_id", "updated_at", "bikes", "locks")
_ATTRIBUTES = ("title", "in_service", "number_of_locks")
_JOINED_SCHEMA = (
    "reading_id bigint, station_id bigint, updated_at timestamp_ntz, bikes bigint, locks bigint, "
    "record_id bigint, title string, in_service boolean, number_of_locks bigint"
)
# Joined rows are sorted by station and time, so they benefit from Parquet v2 delta encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
}


class TwoFeedJoin(OrderedStream):
    """Join each reading to its station's latest record in the 36 hours up to its fetch time.

    Either feed may run ahead, so a reading is emitted only once the joint watermark passes it.
    Pending readings and candidate records stay in their source files; the state holds only the
    list of those files. Spark's stream-stream join would pair a reading with every record in
    range, in one task per station. An as-of join per micro-batch selects only the latest match.
    """

    counts_stations = True

    def __init__(
        self,
        spark: SparkSession,
        readings_dir: str,
        records_dir: str,
        path: str,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, readings_dir, path, files_per_batch)
        self.records_inbox = records_dir
        self.joined = self._table("joined", _JOINED_SCHEMA)
        self.waiting = self._table("waiting", FILE_SCHEMA)
        self.flushed = self._table("flushed", _JOINED_SCHEMA)

    def inboxes(self) -> dict[str, str]:
        return {READINGS_TABLE: self.inbox, RECORDS_TABLE: self.records_inbox}

    def advance(self, previous_plan: BatchPlan, plan: BatchPlan) -> None:
        pending_files = self.waiting.read([previous_plan.number]).collect()
        files = [*pending_files, *plan.files]
        previous_watermark = _get_joint_watermark(previous_plan)
        watermark = _get_joint_watermark(plan)
        if previous_watermark < watermark:
            ready_files = [file for file in pending_files if file.earliest < watermark]
            sizes_df = self._sizes_of(ready_files).unionByName(plan.sizes)
            joined_df = self._join_between(
                files, previous_watermark, watermark, sizes_df
            )
            self.joined.write(joined_df, plan.number, **_PARQUET_WRITE_OPTIONS)
        retention_seconds = {READINGS_TABLE: 0, RECORDS_TABLE: MAX_RECORD_AGE}
        retained_files = [
            f
            for f in files
            if (watermark - f.latest).total_seconds() <= retention_seconds[f.kind]
        ]
        self._write_rows(self.waiting, retained_files, plan.number)

    def flush(self) -> None:
        """Join the pending readings with the available records at the end of the input.

        If more input arrives later, the next batch retracts these rows and they are recomputed.
        """
        if next_batch_id := self.journal.next_number():
            files = self.waiting.read([next_batch_id - 1]).collect()
            watermark = _get_joint_watermark(self._step(next_batch_id - 1))
            self.flushed.write(
                self._join_between(files, watermark, datetime.max),
                next_batch_id - 1,
                **_PARQUET_WRITE_OPTIONS,
            )

    def read(self) -> DataFrame:
        batch_ids = self.steps_in_force()
        return self.joined.read(batch_ids).unionByName(self.flushed.read(batch_ids[:1]))

    def _join_between(
        self,
        files: Sequence[Row],
        start_time: datetime,
        end_time: datetime,
        sizes_df: DataFrame | None = None,
    ) -> DataFrame:
        files, fetched_at = [file for file in files if file.earliest < end_time], F.col(
            "fetched_at"
        )
        is_in_range = (fetched_at >= timestamp_literal(start_time)) & (
            fetched_at < timestamp_literal(end_time)
        )
        readings_df = (
            self._rows_of(files).where(is_in_range).select(*_READING, "fetched_at")
        )
        return _join_readings_to_records(
            readings_df, self._rows_of(files, RECORDS_TABLE), sizes_df
        )


def _get_joint_watermark(plan: BatchPlan) -> datetime:
    """Return the latest fetch time that both feeds have reached."""
    return min(
        plan.clocks.get(table_name, datetime.min)
        for table_name in (READINGS_TABLE, RECORDS_TABLE)
    )


def _join_readings_to_records(
    readings_df: DataFrame, records_df: DataFrame, sizes_df: DataFrame | None = None
) -> DataFrame:
    joined_df = join_record_as_of(
        readings_df, records_df, _ATTRIBUTES, time="fetched_at", sizes=sizes_df
    ).rows
    is_fresh = F.col("fetched_at") - F.col("record.fetched_at") <= interval_seconds(
        MAX_RECORD_AGE
    )
    record = F.when(is_fresh, F.col("record"))
    return joined_df.select(
        *_READING, *(record[name].alias(name) for name in ("record_id", *_ATTRIBUTES))
    )
