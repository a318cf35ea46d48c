"""Read snapshot files into DataFrames. A file's containing ``folder`` identifies its network.

Spark's text reader handles all large or compressed files and up to ``indexedFiles`` small files.
Above that threshold, small files are listed and read entirely on the executors.
"""

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import Feed
from spokeflow.functions.names import (
    COMPACTED_SUFFIX,
    SNAPSHOT_SUFFIX,
    decode_stored_name,
)
from spokeflow.session import get_size_limit, stored
from spokeflow.sources.listing import (
    is_pyarrow_accessible,
    is_glob_pattern,
    list_folders,
    escape_glob,
    matching_paths,
    name_matches,
)
from spokeflow.sources.small_files import read_small_files
from spokeflow.sources.stores import Store

_SLICE_PREFIX_PATTERN = re.compile(r"[0-9]{4}(-[0-9]{2}){0,3}-?")
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|snappy|zstd?)\z"
_MAX_SMALL_FILE_BYTES = 16 * 1024 * 1024
_TASK_BYTES = 32 * 1024 * 1024
_OPEN_COST_BYTES = 1024


def scan_snapshot_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the lines of a file, folder or glob as ``folder, file_name, line_no, line_text``.

    Large files are split across tasks, so ``line_no`` is not a sequential number. It is a
    ``(block, row)`` sort key that preserves line order within a file and requires no shuffle.

    Raises:
        FileNotFoundError: if no file matches.
    """
    return _to_line_rows(_read_matching(spark, pattern))


def scan_listed_lines(files_df: DataFrame, depth: int = 1) -> DataFrame:
    """Read the lines of the listed files, which are ``depth`` levels below their ``folder``.

    ``files_df`` must have ``path`` and ``size`` columns. It is evaluated several times, so it
    should be materialized.
    """
    return _to_line_rows(_read_listed(files_df), depth)


def list_snapshot_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List a file, folder or glob on the executors, returning ``folder, file_name, path, size``."""
    folder_glob, name_glob = _split_glob(pattern)
    folders = matching_paths(spark, folder_glob, folders_only=True)
    if not (name_glob or folders):
        folder_glob, _, name_glob = pattern.rpartition("/")
        folders = matching_paths(spark, folder_glob or ".", folders_only=True)
    return _list_matching_files(spark, folders, name_glob).select(
        *path_origin_columns("path"), "path", "size"
    )


def list_time_slice_paths(
    spark: SparkSession, root: str, feed: Feed, prefix: str, compacted: bool = False
) -> DataFrame:
    """List a feed's files for one year, month, day or hour as ``path, size, depth``.

    Files may be directly in ``root``, in ``root/network``, or in ``root/network/YYYY-MM-DD``.
    Executors list the folders and materialize only the matches. Other days' folders are pruned.
    """
    if not _SLICE_PREFIX_PATTERN.fullmatch(prefix):
        raise ValueError(
            f"A time prefix looks like YYYY[-MM[-DD[-HH]]], not {prefix!r}."
        )
    suffix = COMPACTED_SUFFIX if compacted else SNAPSHOT_SUFFIX
    is_slice_file = name_matches(spark, f"{prefix}*-{feed.name}{suffix}")
    is_slice_day = F.col("name").rlike(r"\A\d{4}-\d\d-\d\d\z") & F.col(
        "name"
    ).startswith(prefix[:10])
    folders = matching_paths(spark, root, folders_only=True)
    level_dfs = []
    for depth, should_descend in (
        (1, F.lit(True)),
        (1, is_slice_day),
        (2, F.lit(False)),
    ):
        entry_filter = F.when(F.col("is_folder"), should_descend).otherwise(
            is_slice_file
        )
        entries_df = stored(
            list_folders(spark, folders).where(entry_filter).drop("name")
        )
        level_dfs.append(
            entries_df.where("NOT is_folder").withColumn("depth", F.lit(depth))
        )
        if not (
            folders := [entry.path for entry in entries_df.where("is_folder").collect()]
        ):
            break
    return reduce(DataFrame.unionByName, level_dfs).drop("is_folder")


def scan_time_slice(
    spark: SparkSession, root: str, feed: Feed, prefix: str, compacted: bool = False
) -> DataFrame:
    """Read the lines of one time slice of a feed; see ``list_time_slice_paths``.

    Raises:
        FileNotFoundError: if the slice contains no files.
    """
    files_df = list_time_slice_paths(spark, root, feed, prefix, compacted)
    depths = sorted(files_df.agg(F.collect_set("depth")).first()[0])
    line_dfs = [
        scan_listed_lines(files_df.where(F.col("depth") == depth), depth)
        for depth in depths
    ]
    if not line_dfs:
        raise FileNotFoundError(f"No {feed.name} file of {prefix} lies in {root}")
    return reduce(DataFrame.unionByName, line_dfs)


def scan_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read each matching file into one row of ``folder, file_name, file_text``.

    Empty files, which Spark's readers skip, are included so that they can be reported.
    """
    text_df = _read_matching(spark, pattern, whole=True)
    empty_files_df = list_snapshot_files(spark, pattern).where("size = 0")
    return text_df.select(
        *path_origin_columns("path"), F.col("value").alias("file_text")
    ).unionByName(
        empty_files_df.select("folder", "file_name", F.lit("").alias("file_text"))
    )


def input_file_path() -> Column:
    """Return each row's decoded source file path. Spark reports it URI-encoded."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def path_origin_columns(path: Column | str, depth: int = 1) -> list[Column]:
    """Extract the ``folder`` and ``file_name`` columns from a path."""
    folder = F.substring_index(F.substring_index(path, "/", -1 - depth), "/", 1)
    file_name = F.substring_index(path, "/", -1)
    return [
        decode_stored_name(folder).alias("folder"),
        decode_stored_name(file_name).alias("file_name"),
    ]


def _split_glob(pattern: str) -> tuple[str, str | None]:
    """Split off the file name glob, if any, to avoid expanding it on the driver."""
    folder_glob, _, name_glob = pattern.rpartition("/")
    if (
        folder_glob
        and is_glob_pattern(name_glob)
        and name_glob.count("{") == name_glob.count("}")
    ):
        return folder_glob, name_glob
    return pattern, None


def _list_matching_files(
    spark: SparkSession, folders: Sequence[str], name_glob: str | None
) -> DataFrame:
    files_df = list_folders(spark, folders).where(~F.col("is_folder"))
    return files_df.where(name_matches(spark, name_glob or "*")).select("path", "size")


def _read_matching(spark: SparkSession, pattern: str, whole: bool = False) -> DataFrame:
    """Read matching files as ``path, block, value``, with one row per line or per whole file."""
    folder_glob, name_glob = _split_glob(pattern)
    folders = matching_paths(spark, folder_glob, folders_only=True)
    can_list_by_folder = folders and (
        name_glob or folders == matching_paths(spark, folder_glob)
    )
    if can_list_by_folder and is_pyarrow_accessible(spark, folders[0]):
        files_df = stored(_list_matching_files(spark, folders, name_glob))
        if files_df.count() > get_size_limit(spark, "indexedFiles"):
            return _read_listed(files_df, whole)
    return _with_source_location(
        _load_files(spark, pattern, "text", lineSep="\n", wholetext=whole)
    )


def _read_listed(files_df: DataFrame, whole: bool = False) -> DataFrame:
    """Read listed files from a single store as ``path, block, value``, per line or whole file."""
    spark, files_df, text_dfs = files_df.sparkSession, files_df.where("size > 0"), []
    is_small = (F.col("size") <= _MAX_SMALL_FILE_BYTES) & ~F.col("path").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    small_files_df = files_df.where(is_small)
    file_count, total_bytes, sample_path = small_files_df.agg(
        F.count("*"), F.sum("size"), F.min("path")
    ).first()
    if file_count > get_size_limit(spark, "indexedFiles") and is_pyarrow_accessible(
        spark, sample_path
    ):
        cost_bytes = total_bytes + file_count * _OPEN_COST_BYTES
        num_partitions = max(
            cost_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism
        )
        paths_df = (
            small_files_df.select("path")
            .repartition(num_partitions, "path")
            .sortWithinPartitions("path")
        )
        text_df = read_small_files(paths_df, Store.of(spark, sample_path), whole)
        text_dfs.append(text_df.withColumn("block", F.lit(0).cast("bigint")))
        files_df = files_df.where(~is_small)
    if paths := [escape_glob(path) for (path,) in files_df.select("path").collect()]:
        text_dfs.append(
            _with_source_location(spark.read.text(paths, wholetext=whole, lineSep="\n"))
        )
    if not text_dfs:
        return spark.createDataFrame([], "path string, block bigint, value string")
    return reduce(DataFrame.unionByName, text_dfs)


def _with_source_location(text_df: DataFrame) -> DataFrame:
    block = F.col("_metadata.file_block_start").alias("block")
    return text_df.select(input_file_path().alias("path"), block, "value")


def _load_files(
    spark: SparkSession, pattern: str, file_format: str, **options
) -> DataFrame:
    folder_glob, name_glob = _split_glob(pattern)
    if not name_glob:
        paths = [pattern]
    elif name_glob.startswith("*"):
        paths = [
            escape_glob(path)
            for path in matching_paths(spark, folder_glob, folders_only=True)
        ]
        options["pathGlobFilter"] = name_glob
    else:
        # File names start with a timestamp, so this glob selects a subset of the history. Pass
        # explicit paths, since Spark would index the full history before applying a filter.
        matches = list_snapshot_files(spark, pattern).select("path").collect()
        paths = [escape_glob(path) for (path,) in matches]
    try:
        df = spark.read.load(paths, file_format, **options)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"No file matches {pattern}") from error
        raise
    if not df.select(F.lit(1)).take(1) and not df.inputFiles():
        raise FileNotFoundError(f"No file matches {pattern}")
    return df


def _to_line_rows(text_df: DataFrame, depth: int = 1) -> DataFrame:
    line_no = F.struct("block", F.monotonically_increasing_id().alias("row"))
    return text_df.select(
        *path_origin_columns("path", depth), line_no.alias("line_no"), _line_text()
    )


def _line_text() -> Column:
    line = F.col("value")
    line_without_cr = F.left(line, F.length(line) - 1)
    return (
        F.when(line.endswith("\r"), line_without_cr).otherwise(line).alias("line_text")
    )
