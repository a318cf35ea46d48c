"""Export the archive as folders of timestamped files for the load jobs to read."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import FEEDS, Feed
from spokeflow.plans.archive import Archive
from spokeflow.sinks.named_files import write_named_files
from spokeflow.sinks.reports import UNWRITTEN_FILES, Reports
from spokeflow.sources.listing import exists, escape_glob, qualify_path
from spokeflow.sources.snapshot_files import (
    path_origin_columns,
    scan_whole_files,
    list_time_slice_paths,
)

_MANIFEST_SCHEMA = "folder string, file_name string, file_bytes bigint, file_sha256 string, slice_feed string"


def export_new_files(archive: Archive, root: str, reports: Reports) -> None:
    """Incrementally export the latest payload of each object to ``root/folder/object_name``.

    Only data archived since the last export to this root is read. A retry overwrites its file
    and leaves other files unchanged. Names that exceed the file name limit are reported.
    """
    with archive.new_files(f"export {qualify_path(reports.spark, root)}") as files:
        write_results = write_named_files(
            files.withColumnRenamed("file_text", "text"), root
        )
        reports.add(UNWRITTEN_FILES, write_results.where("outcome = 'name_too_long'"))


def build_export_manifest(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Read back the files in the folders under ``root`` and return their sizes and checksums.

    ``slice_feed`` is the feed whose time-slice load for ``prefix`` would read the file, if any.
    """
    if not exists(spark, root):
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    folder_glob = f"{escape_glob(root)}/*"

    def list_slice_files(feed: Feed) -> DataFrame:
        paths = list_time_slice_paths(spark, folder_glob, feed, prefix)
        return paths.select(
            *path_origin_columns("path"), F.lit(feed.name).alias("slice_feed")
        )

    files = scan_whole_files(spark, f"{folder_glob}/*").select(
        "folder",
        "file_name",
        F.octet_length("file_text").cast("bigint").alias("file_bytes"),
        F.sha2("file_text", 256).alias("file_sha256"),
    )
    slice_files = reduce(DataFrame.unionByName, map(list_slice_files, FEEDS))
    return files.join(slice_files, ["folder", "file_name"], "left")
