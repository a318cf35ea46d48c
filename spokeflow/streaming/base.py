"""Base class and shared definitions for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokeflow.functions.clock import HOUR, interval_seconds
from spokeflow.session import use_small_file_settings
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.sources.tables import flatten_readings, stream_table

# Maximum delay from event time (updated_at) to fetch time for a reading to count as on time.
ALLOWED_LATENESS = 2 * HOUR

DEFAULT_TRIGGER = {"processingTime": "1 minute"}

READING_SCHEMA = (
    "reading_id bigint, station_id bigint, updated_at timestamp_ntz, folder string, "
    "fetched_at timestamp_ntz, bikes bigint, locks bigint, overflow_capacity boolean"
)


def is_on_time() -> Column:
    """Return a non-null predicate that rejects missing, future and overly late event times."""
    delay = F.col("fetched_at") - F.col("updated_at")
    return F.coalesce(
        delay.between(interval_seconds(0), interval_seconds(ALLOWED_LATENESS)),
        F.lit(False),
    )


class FeedStream(ABC):
    """Base job that streams files from ``input_path`` and keeps tables and checkpoints in ``path``.

    After a failure, Spark replays the last micro-batch with the same batch ID. Jobs write to
    ``BatchTable``s under that ID and read their state from earlier batches, which gives
    exactly-once semantics.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        path: str,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self.inbox = input_path
        self.path = path
        self.files_per_batch = files_per_batch

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the query, passing keyword arguments to ``DataStreamWriter.trigger``."""
        return (
            self.source()
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.path}/progress")
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have landed since the last run, then stop."""
        with use_small_file_settings(self.spark):
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def source(self) -> DataFrame:
        """Return the input stream for ``process``. Defaults to the typed readings."""
        readings_df = stream_table(
            self.spark, self.inbox, "dock_readings", self.files_per_batch
        )
        return flatten_readings(readings_df)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result for all input processed so far."""

    def _table(
        self, name: str, schema: str, day_column: str | None = None
    ) -> BatchTable:
        return BatchTable(self.spark, f"{self.path}/{name}", schema, day_column)
