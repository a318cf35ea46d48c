"""Path resolution and listing for any file system the Spark session can read."""

import re
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.sources.stores import Store, root_of

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_glob_pattern(path: str) -> bool:
    return _GLOB_CHARACTER.search(path) is not None


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path that includes its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folders(spark: SparkSession, paths: Sequence[str]) -> None:
    """Create any missing folders in the given order. All paths must be on the same file system."""
    file_system = _resolve_hadoop_path(spark, paths[0])[0]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for path in paths:
        if not file_system.mkdirs(path_class(path)):
            raise OSError(f"Could not create {path}")


def matching_paths(
    spark: SparkSession, pattern: str, folders_only: bool = False
) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
        if not folders_only or status.isDirectory()
    )


def is_pyarrow_accessible(spark: SparkSession, path: str) -> bool:
    """Check whether PyArrow can access a qualified path. Some file systems are Hadoop-only."""
    try:
        file_system, fs_path = Store.of(spark, path).open(path)
        return file_system.get_file_info(fs_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def list_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the contents of fully qualified folders as ``path, name, size, is_folder``.

    Like Spark's readers, this skips in-progress copies and names that start with a dot or an
    underscore. Listing runs on the executors, falling back to the driver only when PyArrow
    cannot access the file system.
    """
    schema = pa.schema(
        {
            "path": pa.string(),
            "name": pa.string(),
            "size": pa.int64(),
            "is_folder": pa.bool_(),
        }
    )

    def to_record_batch(
        folder: str, entries: Iterable[tuple[str, int, bool]]
    ) -> pa.RecordBatch:
        rows = [
            (f"{folder}/{name}", name, size, is_folder)
            for name, size, is_folder in entries
            if not (name.startswith((".", "_")) or name.endswith("._COPYING_"))
        ]
        return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    if folders and not is_pyarrow_accessible(spark, folders[0]):
        batches = [
            to_record_batch(folder, _list_hadoop_entries(spark, folder))
            for folder in folders
        ]
        return spark.createDataFrame(pa.Table.from_batches(batches).combine_chunks())
    stores_by_root = {
        root: Store.of(spark, root) for root in set(map(root_of, folders))
    }

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            file_system, fs_path = stores_by_root[root_of(folder)].open(folder)
            entries = file_system.get_file_info(fs.FileSelector(fs_path))
            yield to_record_batch(
                folder, ((e.base_name, e.size, not e.is_file) for e in entries)
            )

    return create_paths_df(spark, folders).mapInArrow(
        list_partition, from_arrow_schema(schema)
    )


def _list_hadoop_entries(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, int, bool]]:
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(hadoop_path):
        yield status.getPath().getName(), status.getLen(), status.isDirectory()


def create_paths_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))


def name_matches(spark: SparkSession, pattern: str) -> Column:
    """Return a predicate that matches the ``name`` column against a glob pattern."""
    regex = spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()
    return F.col("name").rlike(rf"(?s)\A(?:{regex})\z")
