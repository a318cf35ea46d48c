"""Restartable backfill with strict validation, applied per network and day."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, FEEDS, METADATA, TABLE_SCHEMA, Feed
from spokeflow.functions.names import extract_date_prefix
from spokeflow.operators.enrich import prune_metadata_lines, build_metadata_lookup
from spokeflow.operators.extract import extract_metadata
from spokeflow.operators.joins import Lookup
from spokeflow.operators.ranking import last_row_per_key
from spokeflow.plans.load import find_all_rejects, build_typed_rows
from spokeflow.session import use_small_file_settings, stored
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.sinks.reports import REJECTS, Reports
from spokeflow.sources.snapshot_files import list_snapshot_files, scan_listed_lines

SLICE_KEYS = ["folder", "slice_day"]
_SLICE_SCHEMA = "folder string, slice_day string"
_STATUS_SCHEMA = "status string, fatal_lines bigint, soft_lines bigint, attempt int"


class DailyBackfill:
    """Loads slices atomically. A slice is the files in one folder that share a date prefix.

    A slice is ``loaded`` using only its own files. It is marked ``failed`` if any line has a fatal
    validation error, or ``no_input`` if a feed is missing. Loaded slices are never reloaded; the
    others are retried on every run, in case their files have been fixed or have since arrived.

    Each attempt writes its statuses first and its rows last, under the same batch ID. Statuses
    are ignored until the rows are committed, so an interrupted attempt commits both or neither.

    Inputs are listed once, on the executors, and an attempt reads only its pending slices' files.
    Create a new instance to pick up files that landed after the listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        availability_input: str,
        metadata_input: str,
        path: str,
    ) -> None:
        self.spark = spark
        self.inputs = (availability_input, metadata_input)
        self.table = BatchTable(
            spark, f"{path}/rows", f"{_SLICE_SCHEMA}, {TABLE_SCHEMA}"
        )
        self.ledger = BatchTable(
            spark, f"{path}/slices", f"{_SLICE_SCHEMA}, {_STATUS_SCHEMA}"
        )
        self.reports = Reports(spark, f"{path}/reports")

    def run(self, days_per_attempt: int = 7) -> None:
        """Process all pending slices, oldest first. An interruption loses at most one attempt."""
        days = self.open_days()
        for start in range(0, len(days), days_per_attempt):
            self.load_days(days[start : start + days_per_attempt])

    def open_days(self) -> list[str]:
        """Return the days that have a pending slice, based on file names only."""
        days_df = self._open_files().select("slice_day").distinct()
        return sorted(row.slice_day for row in days_df.collect())

    def load_days(self, days: Sequence[str]) -> None:
        """Run one load attempt for the pending slices of the given days, across all folders."""
        in_attempt = F.col("slice_day").isin(*days)
        files = stored(self._open_files().where(in_attempt))
        batch_id = self.ledger.next_number()
        with use_small_file_settings(self.spark):
            metadata_lines = prune_metadata_lines(
                _read_feed_lines(files, METADATA), within=SLICE_KEYS
            )
            rejects = stored(
                find_all_rejects(_read_feed_lines(files, AVAILABILITY), metadata_lines)
            )
            self.reports.add_new(REJECTS, rejects, among=in_attempt)
            statuses = _compute_slice_status(files, rejects).withColumn(
                "attempt", F.lit(batch_id)
            )
            self.ledger.write(statuses, batch_id)
            valid_slices = (
                self.ledger.read([batch_id])
                .where("status = 'loaded'")
                .select(SLICE_KEYS)
            )
            slice_lookup = Lookup(valid_slices, SLICE_KEYS)
            lines = _read_feed_lines(
                slice_lookup.attach_to(files, "semi"), AVAILABILITY
            )
            records = extract_metadata(slice_lookup.attach_to(metadata_lines, "semi"))
            metadata = build_metadata_lookup(records, within=SLICE_KEYS)
            self.table.write(
                build_typed_rows(lines, metadata, self.reports, SLICE_KEYS), batch_id
            )

    def rows(self) -> DataFrame:
        """Return the loaded rows with their slice keys."""
        return self.table.read_all()

    def status(self) -> DataFrame:
        """Return the latest status and loaded row count of each attempted slice."""
        row_counts = (
            self.rows().groupBy(SLICE_KEYS).agg(F.count("*").alias("rows_loaded"))
        )
        return (
            self._statuses()
            .join(row_counts, SLICE_KEYS, "left")
            .fillna({"rows_loaded": 0})
        )

    def _statuses(self) -> DataFrame:
        committed = self.ledger.read_all().where(
            F.col("attempt").isin(self.table.batches())
        )
        return last_row_per_key(committed, SLICE_KEYS, ["attempt"]).drop("attempt")

    def _open_files(self) -> DataFrame:
        loaded_slices = self._statuses().where("status = 'loaded'").select(SLICE_KEYS)
        return self._files.join(loaded_slices, SLICE_KEYS, "anti")

    @cached_property
    def _files(self) -> DataFrame:
        availability, metadata = (
            list_snapshot_files(self.spark, pattern).withColumn(
                "feed", F.lit(feed.name)
            )
            for feed, pattern in zip(FEEDS, self.inputs)
        )
        files = stored(_with_slice_day(availability.unionByName(metadata)))
        found_feeds = files.agg(F.collect_set("feed")).first()[0]
        for feed, pattern in zip(FEEDS, self.inputs):
            if feed.name not in found_feeds:
                raise FileNotFoundError(f"No file matches {pattern}")
        return files.where("size > 0 AND slice_day IS NOT NULL")


def _read_feed_lines(files: DataFrame, feed: Feed) -> DataFrame:
    return _with_slice_day(scan_listed_lines(files.where(F.col("feed") == feed.name)))


def _with_slice_day(df: DataFrame) -> DataFrame:
    return df.withColumn("slice_day", extract_date_prefix(F.col("file_name")))


def _compute_slice_status(files: DataFrame, rejects: DataFrame) -> DataFrame:
    is_fatal = F.col("fatal")
    status = (
        F.when(F.min("feed") == F.max("feed"), "no_input")
        .when(F.count_if(is_fatal) > 0, "failed")
        .otherwise("loaded")
    )
    files_and_rejects = files.unionByName(rejects, allowMissingColumns=True)
    return files_and_rejects.groupBy(SLICE_KEYS).agg(
        status.alias("status"),
        F.count_if(is_fatal).alias("fatal_lines"),
        F.count_if(~is_fatal).alias("soft_lines"),
    )
