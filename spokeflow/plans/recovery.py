"""Recover valid readings that a load dropped because they follow an invalid entry in their line."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, FEEDS, TABLE_COLUMNS, TABLE_SCHEMA
from spokeflow.operators.documents import validate_entries
from spokeflow.operators.enrich import build_metadata_lookup
from spokeflow.operators.extract import build_records, extract_metadata, extract_records
from spokeflow.operators.formats import to_table_rows
from spokeflow.operators.joins import Lookup
from spokeflow.plans.load import report_faults, build_typed_rows
from spokeflow.session import stored
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.sinks.reports import REJECTS, Reports
from spokeflow.sinks.warehouse import (
    WarehouseTable,
    append_table,
    resume_append,
    scratch_table,
)
from spokeflow.sources.tables import read_feed_lines


class RejectReplayer:
    """Replays each availability line in a load's rejects report exactly once.

    Entries after a line's first error are validated individually; malformed text is not repaired.
    ``recovered`` holds the rows appended to the table, and ``lost`` holds the unrecoverable lines
    and entries with their reject reasons. Both include the report's source line columns.
    """

    def __init__(self, reports: Reports) -> None:
        self.reports = reports
        lines = self._rejected_lines()
        origin_schema = lines.drop("line_text").schema
        self._origin = origin_schema.names
        self.replayed, self.lost, self.recovered = (
            BatchTable(reports.spark, f"{reports.path}/recovery/{name}", schema)
            for name, schema in (
                ("replayed", lines.schema.toDDL()),
                ("lost", f"{origin_schema.toDDL()}, pos int, reason string"),
                ("recovered", f"{origin_schema.toDDL()}, pos int, {TABLE_SCHEMA}"),
            )
        )

    def replay(self, metadata: Lookup, table: WarehouseTable) -> None:
        """Append the readings recovered from new rejects, enriched with the load's metadata.

        An interrupted replay is resumed first, without duplicating its rows.
        """
        batch_id = self.recovered.next_number()
        if self.replayed.has(batch_id):
            self._recover(batch_id, metadata, partial(resume_append, table=table))
            batch_id += 1
        self.replayed.write(
            self._rejected_lines().exceptAll(self.replayed.read_all()), batch_id
        )
        self._recover(batch_id, metadata, partial(append_table, table=table))

    def _recover(
        self, batch_id: int, metadata: Lookup, append: Callable[[DataFrame], None]
    ) -> None:
        documents = validate_entries(self.replayed.read([batch_id]), AVAILABILITY)

        errors = documents.select(
            "*", F.posexplode_outer("faults").alias("pos", "fault")
        )
        unrecoverable_df = errors.where("pos IS NULL OR fault IS NOT NULL")
        self.lost.write(
            unrecoverable_df.withColumn("reason", F.coalesce("fault", "reason")),
            batch_id,
        )

        recoverable_entries = F.transform(
            "entries",
            lambda entry, pos: F.when(
                (pos > F.col("fault_pos")) & F.get("faults", pos).isNull(), entry
            ),
        )
        records = build_records(
            documents.withColumn("entries", recoverable_entries), AVAILABILITY
        )
        joined = metadata.attach_to(extract_records(records))
        recovered_df = stored(to_table_rows(joined, keep=[*self._origin, "pos"]))
        if not recovered_df.isEmpty():
            append(recovered_df.select(*TABLE_COLUMNS))
        self.recovered.write(recovered_df, batch_id)

    def _rejected_lines(self) -> DataFrame:
        rejects = self.reports.read(REJECTS).where(F.col("feed") == AVAILABILITY.name)
        return rejects.drop("feed", "reason", "pos", "fatal")


def recover_rejected_readings(
    spark: SparkSession,
    data_dir: str,
    table: WarehouseTable | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Load both feeds into the table, replay the rejected lines, and return the recovered rows."""
    table = table or scratch_table(spark)
    reports = Reports(spark, report_path)
    lines, metadata_lines = (read_feed_lines(spark, data_dir, feed) for feed in FEEDS)
    report_faults(lines, metadata_lines, reports)
    metadata = build_metadata_lookup(extract_metadata(metadata_lines))
    append_table(build_typed_rows(lines, metadata, reports), table)
    replayer = RejectReplayer(reports)
    replayer.replay(metadata, table)
    return replayer.recovered.read_all().select("line_id", "pos", *TABLE_COLUMNS)
