"""Streaming jobs that evict state as fetch time advances while accepting out-of-order files."""

from abc import abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cached_property, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from spokeflow.session import cached
from spokeflow.sinks.batch_table import BatchTable
from spokeflow.sources.listing import escape_glob
from spokeflow.sources.snapshot_files import input_file_path
from spokeflow.sources.tables import SCHEMAS, flatten_readings, stream_table
from spokeflow.streaming.base import FeedStream

READINGS_TABLE = "dock_readings"
FILE_SCHEMA = "kind string, path string, earliest timestamp_ntz, latest timestamp_ntz"


class BatchPlan(NamedTuple):
    """Plan for a micro-batch: apply ``files`` to the state written by batch ``follows``.

    ``clocks`` holds the high-water mark (maximum fetch time) per input kind, including this batch.
    ``sizes`` holds per-station row counts for ``files``. It is only set while the batch is running,
    and only for jobs that enable ``counts_stations``.
    """

    number: int
    follows: int
    files: Sequence[Row]
    clocks: Mapping[str, datetime]
    sizes: DataFrame | None = None

    def recent_files(self, max_age: int) -> list[Row]:
        """Return files with a row fetched within ``max_age`` seconds of the high-water mark."""
        max_lag = timedelta(seconds=max_age)
        return [
            file
            for file in self.files
            if self.clocks[file.kind] - file.latest <= max_lag
        ]


_INITIAL_PLAN = BatchPlan(-1, -1, [], {})


class OrderedStream(FeedStream):
    """Stream whose ``advance`` never sees rows fetched before the previous high-water mark.

    Files can arrive out of order: the part files of one delivery overlap in time, a batch boundary
    may fall between them, and a collector may catch up late. A watermark would drop such rows.
    Instead, a batch with rows older than the high-water mark adds the files of the batches it
    overlaps and reprocesses them from the state that preceded them. Results are therefore
    independent of file order and batch size. The trade-off is that out-of-order input causes
    reprocessing, and files must stay in the inbox for as long as that can happen.

    Attributes:
        counts_stations: Whether the scan that computes each new file's time range also counts rows
            per station. This saves jobs that sort by station an extra scan to detect hot keys.
    """

    counts_stations = False

    @cached_property
    def journal(self) -> BatchTable:
        return self._table(
            "journal",
            f"number int, follows int, files array<struct<{FILE_SCHEMA}>>, "
            "clocks map<string, timestamp_ntz>",
        )

    def inboxes(self) -> Mapping[str, str]:
        """Return the input directory for each input kind."""
        return {READINGS_TABLE: self.inbox}

    def source(self) -> DataFrame:
        station_columns = ["station_id"] if self.counts_stations else []
        streams = (
            stream_table(self.spark, inbox, kind, self.files_per_batch).select(
                F.lit(kind).alias("kind"),
                "_metadata.file_path",
                "fetched_at",
                *station_columns,
            )
            for kind, inbox in self.inboxes().items()
        )
        return reduce(DataFrame.unionByName, streams)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        file_key = "kind", "file_path"
        time_aggs = F.min("fetched_at").alias("earliest"), F.max("fetched_at").alias(
            "latest"
        )
        if self.counts_stations:
            grouped = batch_df.groupingSets(
                [file_key, ["station_id"]], *file_key, "station_id"
            )
            with cached(
                grouped.agg(*time_aggs, F.count("*").alias("size"))
            ) as stats_df:
                counts_df = stats_df.where("kind IS NULL").select("station_id", "size")
                self._take_step(
                    _to_file_rows(stats_df.where("kind IS NOT NULL")),
                    batch_id,
                    counts_df,
                )
        else:
            self._take_step(
                _to_file_rows(batch_df.groupBy(*file_key).agg(*time_aggs)), batch_id
            )

    @abstractmethod
    def advance(self, previous: BatchPlan, plan: BatchPlan) -> None:
        """Read the state of batch ``previous.number`` and write all tables as ``plan.number``."""

    def steps_in_force(self) -> list[int]:
        """Return the IDs of completed batches not superseded by reprocessing, newest first."""
        predecessors = dict(
            self.journal.read_all().select("number", "follows").collect()
        )
        batch_ids = [max(predecessors, default=_INITIAL_PLAN.number)]
        while batch_ids[-1] != _INITIAL_PLAN.number:
            batch_ids.append(predecessors[batch_ids[-1]])
        return batch_ids[:-1]

    def _take_step(
        self, new_files: list[Row], batch_id: int, counts_df: DataFrame | None = None
    ) -> None:
        replay_files = []
        previous = self._step(batch_id - 1)
        high_water_marks = dict(previous.clocks)
        for file in new_files:
            high_water_marks[file.kind] = max(
                file.latest, high_water_marks.get(file.kind, datetime.min)
            )
            while file.earliest < previous.clocks.get(file.kind, datetime.min):
                replay_files = [*previous.files, *replay_files]
                previous = self._step(previous.follows)
        if counts_df is not None:
            counts_df = self._sizes_of(replay_files).unionByName(counts_df)
        journal_entry = (
            batch_id,
            previous.number,
            [*replay_files, *new_files],
            high_water_marks,
        )
        self.advance(previous, BatchPlan(*journal_entry, counts_df))
        self._write_rows(self.journal, [journal_entry], batch_id)

    def _step(self, batch_id: int) -> BatchPlan:
        return (
            _INITIAL_PLAN
            if batch_id == _INITIAL_PLAN.number
            else BatchPlan(*self.journal.read([batch_id]).first())
        )

    def _rows_of(self, files: Iterable[Row], kind: str = READINGS_TABLE) -> DataFrame:
        if paths := [escape_glob(file.path) for file in files if file.kind == kind]:
            df = self.spark.read.schema(SCHEMAS[kind]).parquet(*paths)
        else:
            df = self.spark.createDataFrame([], SCHEMAS[kind]).limit(0)
        return flatten_readings(df) if kind == READINGS_TABLE else df

    def _sizes_of(self, files: Sequence[Row]) -> DataFrame:
        """Re-read files from earlier batches to build their ``BatchPlan.sizes`` rows."""
        station_dfs = (
            self._rows_of(files, kind).select("station_id") for kind in self.inboxes()
        )
        return reduce(DataFrame.unionByName, station_dfs).withColumn("size", F.lit(1))

    def _write_rows(
        self, table: BatchTable, rows: Sequence[tuple], batch_id: int
    ) -> None:
        struct_array = pa.array(rows, to_arrow_type(DataType.fromDDL(table.schema)))
        df = self.spark.createDataFrame(
            pa.Table.from_struct_array(struct_array), table.schema
        )
        table.write(df.coalesce(1), batch_id)


def _to_file_rows(time_ranges_df: DataFrame) -> list[Row]:
    """Collect ``FILE_SCHEMA`` rows. Paths are decoded here, once per file rather than per row."""
    files_df = time_ranges_df.withColumn("_metadata", F.struct("file_path"))
    return files_df.select(
        "kind", input_file_path().alias("path"), "earliest", "latest"
    ).collect()


class FinalizingStream(OrderedStream):
    """Stream that writes final results to ``closed`` and provisional results to ``open``."""

    result_schema: str
    state_schema: str

    @cached_property
    def closed(self) -> BatchTable:
        return self._table("closed", self.result_schema)

    @cached_property
    def open(self) -> BatchTable:
        return self._table("open", self.result_schema)

    @cached_property
    def state(self) -> BatchTable:
        return self._table("state", self.state_schema)

    def read(self) -> DataFrame:
        batch_ids = self.steps_in_force()
        return self.closed.read(batch_ids).unionByName(self.open.read(batch_ids[:1]))
