"""Command-line entry point: ``python -m spokeflow <job> --help``."""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from spokeflow.plans.archive import Archive
from spokeflow.plans.backfill import DailyBackfill
from spokeflow.plans.compaction import compact_files
from spokeflow.plans.export import export_new_files
from spokeflow.plans.load import (
    SINKS,
    FatalFaultError,
    LoadOptions,
    load_time_slice,
    run_load,
)
from spokeflow.session import build_session
from spokeflow.sinks.reports import Reports
from spokeflow.sinks.warehouse import WarehouseTable
from spokeflow.sources.snapshot_files import scan_snapshot_lines, scan_whole_files
from spokeflow.sources.tables import SCHEMAS
from spokeflow.streaming.ingest import ingest_new_snapshots

log = logging.getLogger("spokeflow")


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def load(args: argparse.Namespace) -> None:
    """Attach station metadata to every reading, and write text files or table rows."""
    table_args = args.dataset, args.table, args.catalog, args.provider, args.location
    options = LoadOptions(
        availability_input=args.availability,
        metadata_input=args.metadata,
        output_format=args.format,
        text_path=args.text_path,
        table=WarehouseTable(
            *table_args, dict(args.table_property), dict(args.write_option)
        ),
        report_path=args.reports,
        strict=args.strict,
        availability_text_path=args.availability_text_path,
        metadata_text_path=args.metadata_text_path,
        cogroup_path=args.cogroup_path,
    )
    run_load(_get_or_create_session(), options)


def backfill(args: argparse.Namespace) -> None:
    """Load every network and day that is not loaded yet, each atomically."""
    job = DailyBackfill(
        _get_or_create_session(), args.availability, args.metadata, args.path
    )
    job.run()
    job.status().groupBy("status").sum(
        "rows_loaded", "fatal_lines", "soft_lines"
    ).show()


def ingest(args: argparse.Namespace) -> None:
    """Load the availability files that have landed since the last run."""
    spark = _get_or_create_session()
    ingest_new_snapshots(
        spark, args.availability, scan_snapshot_lines(spark, args.metadata), args.path
    )


def compact(args: argparse.Namespace) -> None:
    """Rewrite pretty-printed snapshots as one-line files."""
    spark = _get_or_create_session()
    compact_files(
        scan_whole_files(spark, args.files), args.path, Reports(spark, args.reports)
    )


def time_slice(args: argparse.Namespace) -> None:
    """Load one hour, day, month or year of both feeds, chosen by file name, into Parquet files."""
    kwargs = {"compacted": args.compacted, "report_path": args.reports}
    load_time_slice(
        _get_or_create_session(), args.root, args.root, args.prefix, args.path, **kwargs
    )


def archive(args: argparse.Namespace) -> None:
    """Validate, name and store fetched payloads, and optionally export them as snapshot files."""
    spark = _get_or_create_session()
    store = Archive(spark, args.path)
    reports = Reports(spark, args.reports)
    store.add(
        spark.read.schema(SCHEMAS["fetched_payloads"]).parquet(args.fetches), reports
    )
    if args.export_root:
        export_new_files(store, args.export_root, reports)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokeflow")
    subparsers = parser.add_subparsers(required=True)
    job_parsers = {}
    for job in (load, time_slice, backfill, ingest, compact, archive):
        name = "slice" if job is time_slice else job.__name__
        job_parsers[job] = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parsers[job].set_defaults(job=job)

    for job in (load, backfill, ingest):
        for feed in ("availability", "metadata"):
            default = getattr(LoadOptions, f"{feed}_input")
            job_parsers[job].add_argument(
                f"--{feed}", default=default, help=f"pattern of {feed} files"
            )
    job_parsers[compact].add_argument(
        "--files", required=True, help="pattern of the stored snapshots"
    )
    job_parsers[archive].add_argument(
        "--fetches", required=True, help="Parquet files of fetched payloads"
    )
    job_parsers[archive].add_argument(
        "--export-root", help="folder in which to keep the files current"
    )
    job_parsers[time_slice].add_argument(
        "--root", required=True, help="folder of snapshots or networks"
    )
    job_parsers[time_slice].add_argument(
        "--prefix", required=True, help="YYYY[-MM[-DD[-HH]]]"
    )
    job_parsers[time_slice].add_argument(
        "--compacted", action="store_true", help="read compacted files"
    )
    for job in (time_slice, backfill, ingest, compact, archive):
        job_parsers[job].add_argument(
            "--path", required=True, help="folder for the job's output"
        )
    for job in (load, time_slice, compact, archive):
        job_parsers[job].add_argument(
            "--reports", help="folder for the reports on faulty input"
        )

    add_load_arg = job_parsers[load].add_argument
    add_load_arg(
        "--format", default=LoadOptions.output_format, help=f"one of {', '.join(SINKS)}"
    )
    add_load_arg("--strict", action="store_true", help="fail on a fatal fault")
    add_load_arg(
        "--text-path", default=LoadOptions.text_path, help="new folder for text output"
    )
    add_load_arg("--catalog", help="Spark catalog of the table")
    add_load_arg("--dataset", default=WarehouseTable.dataset)
    add_load_arg("--table", default=WarehouseTable.name)
    add_load_arg(
        "--provider", default=WarehouseTable.provider, help="data source of a new table"
    )
    add_load_arg("--location", help="folder of the dataset")
    setting_kwargs = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "NAME=VALUE",
    }
    add_load_arg("--table-property", help="a property of a new table", **setting_kwargs)
    add_load_arg(
        "--write-option", help="an option for the table's writer", **setting_kwargs
    )
    add_load_arg(
        "--availability-text-path", help="also write the readings before the join"
    )
    add_load_arg("--metadata-text-path", help="also write all metadata records")
    add_load_arg("--cogroup-path", help="also write both feeds grouped by station")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(args)
    except (ValueError, FileExistsError, FileNotFoundError, FatalFaultError) as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
