"""Parquet tables written in numbered, atomic batches."""

import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokeflow.sources.listing import escape_glob, make_folders, matching_paths

_REPLACING_MARKER = "_replacing"


@dataclass
class BatchTable:
    """A directory of batches, each written as plain Parquet to ``batch=<batch_id>_<attempt>``.

    A batch is visible to readers only once it is committed to ``_done``, and a committed batch ID
    is never rewritten. Writes are therefore idempotent per batch ID: a failed job can safely be
    retried, and a job may read the table it is appending to. No files are overwritten.

    ``_done`` is indexed by batch ID and ``_days`` by date. Only ``batches``, ``read_all`` and an
    unfiltered ``read_days`` scan the full history; other calls access only the requested entries.

    Attributes:
        schema: the schema as a DDL string, which also allows reading an empty table.
        day_column: a date column by which every batch is partitioned.
    """

    spark: SparkSession
    path: str
    schema: str
    day_column: str | None = None
    _taken: int = field(default=0, init=False)

    def batches(self) -> list[int]:
        """Return the IDs of all committed batches in ascending order."""
        return [int(batch_id) for batch_id, _ in self._entries("_done", ["*"])]

    def has(self, batch_id: int) -> bool:
        return bool(self._complete([batch_id]))

    def next_number(self) -> int:
        """Find the first unused batch ID by exponential search. Assumes contiguous IDs."""
        step = 1
        while self.has(self._taken + step - 1):
            self._taken, step = self._taken + step, 2 * step
        candidates = range(self._taken, self._taken + step - 1)
        self._taken += bisect_left(
            candidates, True, key=lambda batch_id: not self.has(batch_id)
        )
        return self._taken

    def write(self, df: DataFrame, batch_id: int | None = None, **options) -> None:
        """Write ``df`` as ``batch_id`` (default: the next ID) unless it is already committed."""
        if batch_id is None:
            self._write(df, self.next_number(), **options)
        elif not self.has(batch_id):
            self._write(df, batch_id, **options)

    def replace_days(self, df: DataFrame, **options) -> None:
        """Write a batch that supersedes all earlier rows for the dates present in ``df``."""
        self._write(df, self.next_number(), _REPLACING_MARKER, **options)

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, skipping any that are not committed."""
        return self._read(self._complete(batch_ids))

    def read_all(self) -> DataFrame:
        """Read all committed batches."""
        return self._read([name for _, name in self._entries("_done", ["*"])])

    def read_latest(self) -> DataFrame:
        """Read the latest committed batch. Assumes contiguous IDs."""
        return self.read([self.next_number() - 1])

    def read_days(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given date partitions (default: all), excluding superseded rows."""
        entries = self._entries(
            "_days", ["*"] if days is None else map(date.isoformat, days)
        )
        committed = set(
            self._complete({int(name.partition("_")[0]) for _, name in entries})
        )
        paths_by_day = defaultdict(list)
        for day, name in entries:
            if name in committed:
                if name.endswith(_REPLACING_MARKER):
                    paths_by_day[day].clear()
                paths_by_day[day].append(f"{name}/{self.day_column}={day}")
        return self._read([path for paths in paths_by_day.values() for path in paths])

    def _write(self, df: DataFrame, batch_id: int, suffix: str = "", **options) -> None:
        name = f"{batch_id:010d}_{uuid.uuid4().hex[:8]}{suffix}"
        batch_dir = f"{self.path}/batch={name}"
        writer = df.select(*self._read([]).columns).write.options(**options)
        writer.parquet(batch_dir, partitionBy=self.day_column)
        partition_paths = (
            matching_paths(self.spark, f"{escape_glob(batch_dir)}/*=*")
            if self.day_column
            else []
        )
        keys = [
            *(f"_days/{path.rpartition('=')[2]}" for path in partition_paths),
            f"_done/{batch_id:010d}",
        ]
        make_folders(self.spark, [f"{self.path}/{key}/{name}" for key in keys])

    def _complete(self, batch_ids: Iterable[int]) -> list[str]:
        return [
            name for _, name in self._entries("_done", (f"{n:010d}" for n in batch_ids))
        ]

    def _entries(self, index: str, keys: Iterable[str]) -> list[list[str]]:
        """Look up ``keys`` in an index and return the sorted (key, batch name) pairs."""
        if not (patterns := ",".join(f"{key}/*" for key in keys)):
            return []
        paths = matching_paths(
            self.spark, f"{escape_glob(self.path)}/{index}/{{{patterns}}}"
        )
        return [path.split("/")[-2:] for path in paths]

    def _read(self, names: Collection[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{escape_glob(self.path)}/batch={n}" for n in names)
        ).drop("batch")


def collect_distinct_dates(df: DataFrame, day_column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. Size is bounded by date range, not row count."""
    return sorted(row[0] for row in df.select(day_column).distinct().collect())
