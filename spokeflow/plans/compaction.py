"""Compact pretty-printed snapshots into single-line JSON files and load them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import FEEDS
from spokeflow.functions.names import COMPACTED_SUFFIX, uncompacted_name
from spokeflow.operators.landing import compact_json_files
from spokeflow.plans.load import LoadOptions, run_load
from spokeflow.session import use_small_file_settings, new_scratch_path, stored
from spokeflow.sinks.named_files import write_named_files
from spokeflow.sinks.reports import INVALID_FILES, UNWRITTEN_FILES, Reports
from spokeflow.sinks.warehouse import WarehouseTable
from spokeflow.sources.snapshot_files import scan_whole_files
from spokeflow.sources.tables import read_json_text_table


def compact_files(files: DataFrame, out_root: str, reports: Reports) -> None:
    """Write each valid snapshot as one line to ``out_root/folder/out_name`` and report the rest.

    ``files`` must have ``folder``, ``file_name`` and ``file_text`` columns and is scanned once.
    Source files are not modified, and an output is overwritten only if its source has changed.
    """
    with use_small_file_settings(files.sparkSession):
        _write_compacted(compact_json_files(files), out_root, reports)


def _write_compacted(compacted: DataFrame, out_root: str, reports: Reports) -> None:
    lines = compacted.select(
        "folder",
        F.col("out_name").alias("file_name"),
        F.concat("value", F.lit("\n")).alias("text"),
    )
    write_results = write_named_files(lines, out_root)
    invalid_files = write_results.where("outcome = 'no_text'")
    source_name = uncompacted_name(F.col("file_name")).alias("file_name")
    reports.add(INVALID_FILES, invalid_files.select("folder", source_name))
    reports.add(UNWRITTEN_FILES, write_results.where("outcome = 'name_too_long'"))


def compact_and_load(
    spark: SparkSession,
    pattern: str,
    out_root: str,
    table: WarehouseTable,
    report_path: str | None = None,
) -> Reports:
    """Compact the snapshots of both feeds that match ``pattern``, then append them to the table.

    All compacted files under ``out_root`` are loaded, so use a separate directory for each run.
    """
    reports = Reports(spark, report_path)
    compact_files(scan_whole_files(spark, pattern), out_root, reports)
    input_patterns = [f"{out_root}/*/*-{feed.name}{COMPACTED_SUFFIX}" for feed in FEEDS]
    options = LoadOptions(
        *input_patterns, output_format="table", table=table, report_path=reports.path
    )
    return run_load(spark, options)


def compact_snapshot_files(
    spark: SparkSession, data_dir: str, out_root: str | None = None
) -> DataFrame:
    """Compact the stored snapshots into files under ``out_root`` and return per-file results."""
    compacted = stored(
        compact_json_files(read_json_text_table(spark, data_dir, "snapshot_files"))
    )
    _write_compacted(
        compacted, out_root or new_scratch_path(spark, "compacted"), Reports(spark)
    )
    return compacted.drop("file_name")
