"""Ingestion jobs that archive raw responses and load the warehouse table from the archive."""

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import FEEDS
from spokeflow.functions.clock import date_of
from spokeflow.functions.names import is_feed_file
from spokeflow.operators.enrich import first_metadata_per_station, build_metadata_lookup
from spokeflow.operators.extract import extract_metadata
from spokeflow.operators.joins import attach
from spokeflow.operators.landing import compact_json_files, validate_fetches
from spokeflow.operators.ranking import last_row_per_key
from spokeflow.plans.load import report_faults, build_typed_rows
from spokeflow.session import new_scratch_path, stored
from spokeflow.sinks.batch_table import BatchTable, collect_distinct_dates
from spokeflow.sinks.reports import INVALID_FILES, REFUSED_FETCHES, Reports
from spokeflow.sinks.warehouse import (
    WarehouseTable,
    append_table,
    resume_append,
    scratch_table,
)
from spokeflow.sources.tables import read_table, read_json_text_table

_SCHEMA = (
    "fetch_id bigint, folder string, object_name string, content_type string, "
    "fetched_at timestamp_ntz, payload_bytes bigint, payload_sha256 string, payload string, "
    "fetch_date date"
)
_RECORD_SCHEMA = (
    "station_key int, file_name string, folder string, line_no int, pos int, "
    "fields map<string, string>"
)


class Archive:
    """Raw payloads with safe, timestamped object names, stored as Parquet by fetch date.

    One object per fetch would create billions of small files. Retries within a second share a name;
    all are retained, and the name resolves to the latest.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(spark, path, _SCHEMA, day_column="fetch_date")

    def add(self, fetches: DataFrame, reports: Reports) -> None:
        """Append the valid fetches that are not archived yet, and report the rejected ones."""
        fetches = fetches.withColumn("fetch_date", date_of("fetched_at"))
        accepted, rejected = validate_fetches(fetches)
        reports.add(REFUSED_FETCHES, rejected.drop("fetch_date"))
        if self.table.has(0):
            existing_ids = self.table.read_days(
                collect_distinct_dates(fetches, "fetch_date")
            ).select("fetch_id")
            accepted = accepted.join(existing_ids, "fetch_id", "anti")
        integrity_columns = {
            "payload_bytes": F.octet_length("payload").cast("bigint"),
            "payload_sha256": F.sha2("payload", 256),
        }
        self.table.write(accepted.withColumns(integrity_columns))

    def manifest(self) -> DataFrame:
        """List every archived fetch with its checksum, ``location`` and ``is_current`` flag."""
        fetches = self.table.read_all()
        with_location = fetches.withColumn(
            "location", F.concat_ws("#", F.input_file_name(), "fetch_id")
        )
        current_ids = _get_latest_fetch_ids(fetches).withColumn(
            "is_current", F.lit(True)
        )
        return with_location.join(current_ids, "fetch_id", "left").select(
            "fetch_id",
            "folder",
            "object_name",
            "content_type",
            "payload_bytes",
            "payload_sha256",
            F.col("is_current").isNotNull().alias("is_current"),
            "location",
        )

    def current_files(self) -> DataFrame:
        """Return each file's latest version as ``folder, file_name, file_text, fetch_date``."""
        fetches = self.table.read_all()
        return _get_latest_files(fetches, among=fetches)

    @contextmanager
    def new_files(
        self, consumer: str, end_batch: int | None = None
    ) -> Iterator[DataFrame]:
        """Yield the current files added since the consumer's offset, and advance it on success.

        If ``end_batch`` is given, batches from that number on are left for a later call.
        """
        end_batch = self.table.next_number() if end_batch is None else end_batch
        new_fetches = self.table.read(range(self.mark_of(consumer), end_batch))
        yield _get_latest_files(
            new_fetches,
            among=self.table.read_days(
                collect_distinct_dates(new_fetches, "fetch_date")
            ),
        )
        self.set_mark(consumer, end_batch)

    def mark_of(self, consumer: str) -> int:
        """Return the consumer's offset: the number of its first unprocessed batch."""
        return (self._marks(consumer).read_latest().first() or (0,))[0]

    def set_mark(self, consumer: str, next_batch: int) -> None:
        self._marks(consumer).write(
            self.table.spark.sql(f"SELECT {next_batch:d} AS next_batch")
        )

    def notes_of(self, consumer: str, name: str, schema: str) -> BatchTable:
        """Return a per-consumer state table stored inside the archive."""
        folder = hashlib.sha256(consumer.encode()).hexdigest()[:16]
        return BatchTable(
            self.table.spark, f"{self.table.path}/readers/{folder}/{name}", schema
        )

    def _marks(self, consumer: str) -> BatchTable:
        return self.notes_of(consumer, "marks", "next_batch int")


def _get_latest_fetch_ids(fetches: DataFrame) -> DataFrame:
    keys = ["folder", "object_name"]
    order = ["fetched_at", "fetch_id"]
    return last_row_per_key(fetches, keys, order).select("fetch_id")


def _get_latest_files(fetches: DataFrame, among: DataFrame) -> DataFrame:
    # Superseded fetches are rare, so anti-joining on their ids avoids shuffling the payloads.
    superseded = fetches.select("fetch_id").join(
        _get_latest_fetch_ids(among), "fetch_id", "anti"
    )
    return attach(fetches, superseded, ["fetch_id"], "anti").selectExpr(
        "folder", "object_name AS file_name", "payload AS file_text", "fetch_date"
    )


def load_new_files(archive: Archive, table: WarehouseTable, reports: Reports) -> None:
    """Compact, parse and join the files not yet loaded into ``table``, and append the rows.

    Each station's first metadata record is persisted between loads, so no file is read twice.
    An interrupted load is resumed first, without duplicating its rows.
    """
    consumer = f"load {table.identifier} {table.location}"
    attempt_key = f"attempt to {consumer}"
    if (attempted_end := archive.mark_of(attempt_key)) > archive.mark_of(consumer):
        _load_until(
            attempted_end,
            archive,
            consumer,
            reports,
            partial(resume_append, table=table),
        )
    end_batch = archive.table.next_number()
    archive.set_mark(attempt_key, end_batch)
    _load_until(
        end_batch, archive, consumer, reports, partial(append_table, table=table)
    )


def _load_until(
    end_batch: int,
    archive: Archive,
    consumer: str,
    reports: Reports,
    append: Callable[[DataFrame], None],
) -> None:
    first_records = archive.notes_of(consumer, "first_records", _RECORD_SCHEMA)
    with archive.new_files(consumer, end_batch) as files:
        compacted = stored(compact_json_files(files))
        reports.add(
            INVALID_FILES, compacted.where("NOT ok").select("folder", "file_name")
        )
        valid = compacted.where("ok").selectExpr(
            "folder", "file_name", "1 AS line_no", "value AS line_text"
        )
        lines, metadata_lines = (
            valid.where(is_feed_file(valid.file_name, feed)) for feed in FEEDS
        )
        report_faults(lines, metadata_lines, reports)
        existing = first_records.read_latest()
        records = (
            extract_metadata(metadata_lines).select(existing.columns).union(existing)
        )
        first_records.write(first_metadata_per_station(records))
        metadata = build_metadata_lookup(first_records.read_latest())
        append(build_typed_rows(lines, metadata, reports))


def archive_snapshots(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Add the fetched payloads to the archive at ``path`` and return its manifest."""
    archive = Archive(spark, path or new_scratch_path(spark, "archive"))
    archive.add(read_table(spark, data_dir, "fetched_payloads"), Reports(spark))
    return archive.manifest()


def refused_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches the archive would reject, each with its first validation failure."""
    _, rejected = validate_fetches(read_table(spark, data_dir, "fetched_payloads"))
    return rejected


def collect_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    archive_path: str | None = None,
    table: WarehouseTable | None = None,
) -> DataFrame:
    """Archive the fetched payloads, load them into the warehouse table and return its contents."""
    reports = Reports(spark)
    table = table or scratch_table(spark)
    archive = Archive(spark, archive_path or new_scratch_path(spark, "archive"))
    archive.add(read_json_text_table(spark, data_dir, "fetched_payloads"), reports)
    load_new_files(archive, table, reports)
    return table.read(spark)
