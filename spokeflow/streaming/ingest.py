"""Incremental ingestion of availability snapshots."""

import logging
import time
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from spokeflow.feeds import AVAILABILITY, METADATA, TABLE_SCHEMA
from spokeflow.operators.enrich import prune_metadata_lines, build_metadata_lookup
from spokeflow.operators.extract import (
    extract_availability,
    extract_metadata,
    find_rejects,
)
from spokeflow.operators.formats import to_table_rows
from spokeflow.session import cached, use_small_file_settings
from spokeflow.sources.listing import escape_glob, make_folders
from spokeflow.sources.snapshot_files import list_snapshot_files, scan_listed_lines
from spokeflow.streaming.base import DEFAULT_TRIGGER, FeedStream

_FILES_SCHEMA = "path string, size bigint"
_REJECTS_SCHEMA = "folder string, file_name string, line_text string, reason string, pos int, fatal boolean"

log = logging.getLogger(__name__)


class SnapshotIngest(FeedStream):
    """Append the readings of each new file matching ``pattern`` exactly once, however late it is.

    Spark's file source would track every snapshot path on the driver. Instead, executors list the
    folders and append new paths to the ``arrivals`` table. That table is the streaming source,
    and each micro-batch reads the files it lists.

    Station metadata is parsed when the job is created and stays fixed while it runs. Recreate
    the job to pick up newer metadata.
    """

    def __init__(
        self,
        spark: SparkSession,
        pattern: str,
        metadata_lines_df: DataFrame,
        path: str,
        files_per_batch: int | None = None,
    ) -> None:
        super().__init__(spark, pattern, path, files_per_batch)
        self.rows = self._table(
            "rows", f"folder string, file_name string, pos int, {TABLE_SCHEMA}"
        )
        self.arrivals = f"{path}/arrivals"
        self.files = self._table("files", _FILES_SCHEMA)
        self.rejects = self._table("rejects", _REJECTS_SCHEMA)
        if self.rejects.has(0) and not self.files.has(0):
            raise ValueError(
                f"{path} has no list of the files that it holds; use a new path."
            )
        self.metadata_rejects = self._table("metadata_rejects", _REJECTS_SCHEMA)
        existing_rejects_df = self.metadata_rejects.read_all()
        with use_small_file_settings(spark):
            pruned_lines_df = prune_metadata_lines(metadata_lines_df)
            rejects_df = find_rejects(pruned_lines_df, METADATA).select(
                existing_rejects_df.columns
            )
            self.metadata_rejects.write(rejects_df.exceptAll(existing_rejects_df))
            self.metadata = build_metadata_lookup(extract_metadata(pruned_lines_df))

    def start(self, **trigger) -> StreamingQuery:
        """Discover new files and start the query.

        With a processing-time trigger, keep polling for files until the query stops.
        """
        self.find_arrivals()
        query = super().start(**trigger)
        if interval := (trigger or DEFAULT_TRIGGER).get("processingTime"):
            duration = interval.strip().lower().removeprefix("interval")
            poll_seconds = (
                self.spark.sql(f"SELECT INTERVAL '{duration}'")
                .first()[0]
                .total_seconds()
            )
            Thread(
                target=self._keep_looking, args=(query, poll_seconds), daemon=True
            ).start()
        return query

    def find_arrivals(self) -> None:
        """Append the files that have landed since the last poll to ``arrivals``."""
        make_folders(self.spark, [self.arrivals])
        known_files_df = self.spark.read.schema(_FILES_SCHEMA).parquet(
            escape_glob(self.arrivals)
        )
        listed_files_df = (
            list_snapshot_files(self.spark, self.inbox)
            .where("size > 0")
            .select(known_files_df.columns)
        )
        with cached(
            _exclude_known_files(listed_files_df, known_files_df)
        ) as new_files_df:
            if new_files_df.count():
                writer = new_files_df.hint("rebalance").write.mode("append")
                writer.option("maxRecordsPerFile", self.files_per_batch or 0).parquet(
                    self.arrivals
                )

    def source(self) -> DataFrame:
        reader = self.spark.readStream.schema(_FILES_SCHEMA).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", 1)
        return reader.parquet(escape_glob(self.arrivals))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate paths: a stopped job's last poll may overlap the next job's first poll.
        new_files_df = _exclude_known_files(
            batch_df.dropDuplicates(["path"]), self.files.read_all()
        )
        self.files.write(new_files_df, batch_id)
        lines_df = scan_listed_lines(self.files.read([batch_id]))
        self.rejects.write(
            find_rejects(lines_df, AVAILABILITY).hint("rebalance"), batch_id
        )
        enriched_df = self.metadata.attach_to(extract_availability(lines_df))
        self.rows.write(
            to_table_rows(enriched_df, keep=["folder", "file_name", "pos"]), batch_id
        )

    def read(self) -> DataFrame:
        return self.rows.read_all()

    def _keep_looking(self, query: StreamingQuery, poll_seconds: float) -> None:
        time.sleep(poll_seconds)
        while query.isActive:
            try:
                self.find_arrivals()
            except Exception:
                log.exception(
                    "Could not list %s; trying again in %g s", self.inbox, poll_seconds
                )
            time.sleep(poll_seconds)


def _exclude_known_files(files_df: DataFrame, known_files_df: DataFrame) -> DataFrame:
    # Force a sort-merge join: paths compress so well that Spark would otherwise collect a million
    # of them on the driver for a broadcast join.
    return files_df.join(known_files_df.hint("merge"), "path", "anti")


def ingest_new_snapshots(
    spark: SparkSession, pattern: str, metadata_lines_df: DataFrame, path: str
) -> DataFrame:
    """Ingest files added since the last call with this ``path`` and return the full table."""
    job = SnapshotIngest(spark, pattern, metadata_lines_df, path)
    job.catch_up()
    return job.read()
