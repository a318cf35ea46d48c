"""Spark session configuration and the shared directory for intermediate results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.listing import qualify_path

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Size thresholds at which operators switch execution strategy. They never affect results. Set
# ``spark.spokeflow.<name>`` on the session to override one.
DEFAULT_LIMITS = {
    "broadcastBytes": 64 * 1024 * 1024,
    "busyKeyRows": 200_000,
    "blockRows": 2_000,
    "crowdRows": 50,
    "indexedFiles": 500,
    "taskRows": 1_000_000,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    builder = SparkSession.builder.appName("spokeflow")
    builder = builder.config(map={**_SESSION_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_if_unset(spark, get_small_file_settings(spark))
    return spark


def get_small_file_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for reading many small files of a few kilobytes each.

    By default Spark packs only 32 such files into a task, and starts one listing task per path.
    """
    return {
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        ),
    }


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for a threshold, falling back to ``DEFAULT_LIMITS``."""
    return int(spark.conf.get(f"spark.spokeflow.{name}", str(DEFAULT_LIMITS[name])))


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is CPU-bound rather than I/O-bound."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_sort_task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count to sort ``row_count`` rows in memory, or None if one task is enough."""
    min_tasks = math.ceil(row_count / get_size_limit(spark, "taskRows"))
    return (
        max(min_tasks, spark.sparkContext.defaultParallelism) if min_tasks > 1 else None
    )


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply the settings not already set on the session, and unset them on exit."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def use_small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    return preferring(spark, get_small_file_settings(spark))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def side_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits ``job(*args)`` to a thread pool; wait for all jobs on exit."""
    futures = []

    def submit(job: Callable, *args) -> Future:
        futures.append(pool.submit(inheritable_thread_target(spark)(job), *args))
        return futures[-1]

    with ThreadPoolExecutor() as pool:
        yield submit
    for future in futures:
        future.result()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir or "").startswith(qualify_path(spark, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spokeflow-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as a new Parquet table, by default in the shared directory, and read it back.

    Iterative jobs must truncate lineage this way. A checkpoint inherits its plan's size estimate,
    which every join multiplies until computing the estimate itself stalls the optimizer.
    """
    path = path or new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
