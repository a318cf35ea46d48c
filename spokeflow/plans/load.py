"""Main load job: read both feeds, enrich readings with metadata, and write text or table rows.

Readings stream from the source files to the sink and are never cached. Reports are built in
separate passes, which parse only the lines that deviate from the feed's canonical format.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokeflow.feeds import AVAILABILITY, METADATA, Feed
from spokeflow.operators.cogroup import cogroup_by_station
from spokeflow.operators.enrich import prune_metadata_lines, build_metadata_lookup
from spokeflow.operators.extract import (
    extract_availability,
    extract_metadata,
    extract_records,
    find_rejects,
    read_documents,
    extract_availability_for_counts,
)
from spokeflow.operators.formats import (
    count_cast_errors,
    to_checked_rows,
    to_table_rows,
)
from spokeflow.operators.joins import Lookup, SinglePassLookup
from spokeflow.session import use_small_file_settings, side_jobs
from spokeflow.sinks.reports import MISFITS, REJECTS, Reports
from spokeflow.sinks.text import write_cogroups, write_joined_text, write_keyed_text
from spokeflow.sinks.warehouse import WarehouseTable, append_table
from spokeflow.sources.listing import exists
from spokeflow.sources.snapshot_files import scan_snapshot_lines, scan_time_slice

# Maps each supported output format to its sink.
SINKS = {"files": "text", "table": "table", "bq": "table"}


class FatalFaultError(RuntimeError):
    """Raised when a strict load finds a structurally invalid line, before writing to the sink."""


@dataclass(frozen=True)
class LoadOptions:
    """Input and output options for ``run_load``, validated on construction.

    Attributes:
        availability_input: path or glob pattern of the availability files.
        metadata_input: path or glob pattern of the station metadata files.
        output_format: a key of ``SINKS``, case-insensitive.
        text_path: directory for text output; must not exist yet.
        table: target table for table output.
        report_path: directory for the reports on rejected lines and cast errors.
        strict: fail on a fatal validation error instead of keeping the entries before it.
        availability_text_path: if set, also write the readings before enrichment.
        metadata_text_path: if set, also write all metadata records.
        cogroup_path: if set, also write both feeds cogrouped by station.
    """

    availability_input: str = "landed/*/*-availability.txt"
    metadata_input: str = "landed/*/*-stations.txt"
    output_format: str = "files"
    text_path: str = "stations-and-availability"
    table: WarehouseTable = WarehouseTable()
    report_path: str | None = None
    strict: bool = False
    availability_text_path: str | None = None
    metadata_text_path: str | None = None
    cogroup_path: str | None = None

    def __post_init__(self) -> None:
        for option in (
            "availability_input",
            "metadata_input",
            "output_format",
            "text_path",
        ):
            if not (getattr(self, option) or "").strip():
                raise ValueError(f"The option {option} must not be empty.")
        if self.output_format.lower() not in SINKS:
            raise ValueError(
                f"Unknown output format {self.output_format!r}; use one of {', '.join(SINKS)}."
            )

    @property
    def sink(self) -> str:
        return SINKS[self.output_format.lower()]

    @property
    def new_folders(self) -> list[str]:
        """The output directories that the load creates."""
        optional_paths = [
            self.availability_text_path,
            self.metadata_text_path,
            self.cogroup_path,
        ]
        return [
            path
            for path in [self.sink == "text" and self.text_path, *optional_paths]
            if path
        ]


def run_load(spark: SparkSession, options: LoadOptions) -> Reports:
    """Join the two feeds and write one record per reading to the configured sink.

    Raises:
        FileExistsError: if an output directory already exists. Checked before reading any input.
    """
    _require_paths_absent(spark, options.new_folders)
    reports = Reports(spark, options.report_path)
    with use_small_file_settings(spark), side_jobs(spark) as submit:
        availability_lines = scan_snapshot_lines(spark, options.availability_input)
        metadata_lines = scan_snapshot_lines(spark, options.metadata_input)
        pruned_metadata = prune_metadata_lines(metadata_lines)
        validation_future = submit(
            report_faults, availability_lines, pruned_metadata, reports, options.strict
        )
        metadata = build_metadata_lookup(extract_metadata(pruned_metadata))
        joined = metadata.attach_to(extract_availability(availability_lines))
        if options.strict:
            validation_future.result()
        if options.sink == "text":
            write_joined_text(joined, options.text_path)
        else:
            submit(report_misfits, availability_lines, metadata, reports)
            append_table(to_table_rows(joined), options.table)
        if path := options.availability_text_path:
            write_keyed_text(extract_availability(availability_lines), path)
        if path := options.metadata_text_path:
            write_keyed_text(extract_metadata(metadata_lines), path)
        if path := options.cogroup_path:
            write_cogroups(cogroup_by_station(availability_lines, metadata_lines), path)
    return reports


def load_time_slice(
    spark: SparkSession,
    availability_root: str,
    metadata_root: str,
    prefix: str,
    path: str,
    *,
    compacted: bool = False,
    report_path: str | None = None,
) -> Reports:
    """Load one hour, day, month or year, selected by file name prefix, into Parquet at ``path``.

    Only metadata within the slice is joined, so stations with no record in it are unmatched. Each
    row includes the source ``folder`` and ``file_name`` of its reading.
    """
    _require_paths_absent(spark, [path])
    reports = Reports(spark, report_path)
    with use_small_file_settings(spark):
        lines = scan_time_slice(
            spark, availability_root, AVAILABILITY, prefix, compacted
        )
        metadata_lines = scan_time_slice(
            spark, metadata_root, METADATA, prefix, compacted
        )
        pruned_metadata = prune_metadata_lines(metadata_lines)
        report_faults(lines, pruned_metadata, reports)
        metadata = build_metadata_lookup(extract_metadata(pruned_metadata))
        build_typed_rows(
            lines, metadata, reports, keep=["folder", "file_name"]
        ).write.parquet(path)
    return reports


def export_keyed_text(spark: SparkSession, feed: Feed, pattern: str, path: str) -> None:
    """Write one feed's keyed records as text, without enrichment."""
    with use_small_file_settings(spark):
        documents = read_documents(scan_snapshot_lines(spark, pattern), feed)
        write_keyed_text(extract_records(documents), path)


def find_all_rejects(
    availability_lines: DataFrame, metadata_lines: DataFrame
) -> DataFrame:
    """Return the invalid lines of both feeds in the rejects report schema."""
    rejects = find_rejects(availability_lines, AVAILABILITY)
    return rejects.unionByName(find_rejects(metadata_lines, METADATA)).drop("line_no")


def report_faults(
    availability_lines: DataFrame,
    metadata_lines: DataFrame,
    reports: Reports,
    strict: bool = False,
) -> None:
    """Add the invalid lines of both feeds to the rejects report.

    Raises:
        FatalFaultError: if ``strict`` is set and a line of either feed has a fatal error.
    """
    rejects = find_all_rejects(availability_lines, metadata_lines)
    reports.add(REJECTS, rejects)
    if strict and (error := rejects.where("fatal").drop("line_text").first()):
        raise FatalFaultError(
            f"{error.reason} at entry {error.pos} in {error.folder}/{error.file_name}; "
            f"all faulty lines are listed in {reports.path}/{REJECTS}"
        )


def report_misfits(lines: DataFrame, metadata: Lookup, reports: Reports) -> None:
    """Report values in the enriched readings that cannot be cast to the table schema."""
    readings = extract_availability_for_counts(lines)
    needs_cast_check = "has_misfits OR NOT is_well_typed"
    if not metadata.is_small:
        # Few stations have cast errors, so most readings can be filtered out before the shuffle.
        invalid_stations = metadata.rows.where("has_misfits").select(
            *metadata.keys, "has_misfits"
        )
        flagged = SinglePassLookup(invalid_stations, metadata.keys).attach_to(readings)
        readings = flagged.where(needs_cast_check).drop("has_misfits")
    candidates = metadata.attach_to(readings).where(needs_cast_check)
    reports.add(MISFITS, count_cast_errors(to_checked_rows(candidates)))


def build_typed_rows(
    lines: DataFrame, metadata: Lookup, reports: Reports, keep: Sequence[str] = ()
) -> DataFrame:
    """Report cast errors, then convert the availability lines to enriched table rows."""
    report_misfits(lines, metadata, reports)
    return to_table_rows(metadata.attach_to(extract_availability(lines)), keep)


def _require_paths_absent(spark: SparkSession, paths: Sequence[str]) -> None:
    if existing_paths := [path for path in paths if exists(spark, path)]:
        raise FileExistsError(f"The output {existing_paths[0]} exists already.")
