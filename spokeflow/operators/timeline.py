"""Per-key time-series operations that stay parallel under heavy key skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.clock import MINUTE, period_index, interval_seconds
from spokeflow.operators.joins import attach, measure_key_skew
from spokeflow.operators.ranking import last_row_per_key
from spokeflow.session import checkpointed, get_sort_task_count

_SLICE_COLUMN = "time_slice"

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered by ``time`` within non-null ``keys``, split into regular and skewed keys.

    ``calm`` holds the regular keys. It is shuffled and sorted by key once, and chained operations
    reuse that order. ``busy`` holds the skewed keys, which are too large for one task. It is
    processed in one-minute slices, and only the boundary rows are combined across slices, so a
    task's row count for a key is bounded by the time range rather than by the key's volume.
    """

    keys: tuple[str, ...]
    time: str
    calm: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        time: str,
        sizes: DataFrame | None = None,
    ) -> "Timeline":
        """Split ``df`` by key skew, running a separate job to count rows by the first key.

        The count also sizes ``calm`` to about ``taskRows`` rows per task. Passing ``sizes`` avoids
        the scan of ``df``; see ``measure_key_skew``.
        """
        skewed_keys, regular_row_count = measure_key_skew(df, keys[0], sizes)
        regular_df, skewed_df = df, None
        if skewed_keys:
            is_skewed = F.coalesce(F.col(keys[0]).isin(skewed_keys), F.lit(False))
            regular_df = df.where(~is_skewed)
            skewed_df = df.where(is_skewed)
        if partition_count := get_sort_task_count(df.sparkSession, regular_row_count):
            regular_df = regular_df.repartition(partition_count, *keys)
        return cls(tuple(keys), time, regular_df, skewed_df)

    @property
    def rows(self) -> DataFrame:
        return self.calm if self.busy is None else self.calm.unionByName(self.busy)

    def transform(
        self, func: Transform, skewed_func: Transform | None = None
    ) -> "Timeline":
        """Apply a transformation that never mixes keys. Aggregating ``calm`` needs no shuffle."""
        skewed_df = None if self.busy is None else (skewed_func or func)(self.busy)
        return replace(self, calm=func(self.calm), busy=skewed_df)

    def where(self, condition: Column | str) -> "Timeline":
        return self.transform(lambda df: df.where(condition))

    def with_columns(self, **columns: Column) -> "Timeline":
        return self.transform(lambda df: df.withColumns(columns))

    def keep_last(self, subset: Sequence[str], order: Sequence[str] = ()) -> "Timeline":
        """Deduplicate each key's rows on ``subset``, keeping the last by time and then ``order``.

        Duplicates must be contiguous in that order, as rows with the same timestamp or hour are.
        """

        def deduplicate_regular(df: DataFrame) -> DataFrame:
            group = F.struct(*subset)
            next_group = F.lead(group).over(self._window().orderBy(self.time, *order))
            is_last = ~group.eqNullSafe(next_group)
            return df.withColumn("is_last", is_last).where("is_last").drop("is_last")

        def deduplicate_skewed(df: DataFrame) -> DataFrame:
            return last_row_per_key(df, [*self.keys, *subset], [self.time, *order])

        return self.transform(deduplicate_regular, deduplicate_skewed)

    def with_neighbours(self, *columns: str) -> "Timeline":
        """Add ``previous_<column>`` and ``next_<column>`` for the time and the given columns.

        Timestamps must be unique within a key.
        """
        offset_funcs = {"previous": F.lag, "next": F.lead}

        def build_offset_columns(window: WindowSpec, side: str) -> dict[str, Column]:
            names = (self.time, *columns)
            return {
                f"{side}_{name}": offset_funcs[side](name).over(window)
                for name in names
            }

        def add_neighbours(df: DataFrame, *partition_keys: str) -> DataFrame:
            window = self._window(*partition_keys)
            return df.withColumns(
                build_offset_columns(window, "previous")
                | build_offset_columns(window, "next")
            )

        def add_neighbours_skewed(df: DataFrame) -> DataFrame:
            df = add_neighbours(self._sliced(df), _SLICE_COLUMN).drop(_SLICE_COLUMN)
            is_missing = {
                side: F.col(f"{side}_{self.time}").isNull() for side in offset_funcs
            }
            is_boundary = is_missing["previous"] | is_missing["next"]
            boundary_columns = {
                name: F.when(is_missing[side], value).otherwise(F.col(name))
                for side in offset_funcs
                for name, value in build_offset_columns(self._window(), side).items()
            }
            return df.where(~is_boundary).unionByName(
                df.where(is_boundary).withColumns(boundary_columns)
            )

        return self.transform(add_neighbours, add_neighbours_skewed)

    def runs(self, columns: Sequence[str], max_gap: int | None = None) -> "Timeline":
        """Collapse consecutive rows with equal ``columns`` into one row per run.

        A gap longer than ``max_gap`` seconds starts a new run. Each run has the keys, ``columns``,
        ``started_at``, ``last_at``, ``row_count`` and ``next_at``, the time of the key's next row.
        Comparisons are null-safe. Timestamps must be unique within a key.
        """

        def to_spans(df: DataFrame) -> DataFrame:
            time = F.col(self.time)
            null_time = F.lit(None).cast("timestamp_ntz")
            return df.withColumns(
                {
                    "started_at": time,
                    "last_at": time,
                    "row_count": F.lit(1),
                    "next_at": null_time,
                }
            )

        def find_runs_regular(df: DataFrame) -> DataFrame:
            return _merge_spans(to_spans(df), self.keys, columns, max_gap).drop(
                "run_no"
            )

        def find_runs_skewed(df: DataFrame) -> DataFrame:
            spans = _merge_spans(
                to_spans(self._sliced(df)),
                [*self.keys, _SLICE_COLUMN],
                columns,
                max_gap,
            )
            is_boundary = (F.col("run_no") == 1) | F.col("next_at").isNull()
            boundary_runs = _merge_spans(
                spans.where(is_boundary), self.keys, columns, max_gap
            )
            return (
                spans.where(~is_boundary)
                .drop(_SLICE_COLUMN)
                .unionByName(boundary_runs)
                .drop("run_no")
            )

        return replace(
            self.transform(find_runs_regular, find_runs_skewed), time="started_at"
        )

    def running(self, column: str, aggregate: Callable[[str], Column]) -> "Timeline":
        """Replace ``column`` with its aggregate over the key's rows at or before each row's time.

        The aggregate must be able to merge its own partial results, as ``sum`` and ``max`` can.
        """

        def aggregate_regular(df: DataFrame) -> DataFrame:
            return df.withColumn(column, aggregate(column).over(self._window()))

        def aggregate_skewed(df: DataFrame) -> DataFrame:
            # Even one timestamp may have too many rows for a task, so pre-aggregate and join back.
            df = checkpointed(df)
            join_keys = [*self.keys, self.time]
            per_timestamp = self._sliced(
                df.groupBy(join_keys).agg(aggregate(column).alias(column))
            )
            prefix_window = (
                self._window()
                .orderBy(_SLICE_COLUMN)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            # Seed each slice with the aggregate of all earlier slices; its null time sorts first.
            prefix_aggregates = (
                per_timestamp.groupBy(*self.keys, _SLICE_COLUMN)
                .agg(aggregate(column).alias(column))
                .withColumn(column, aggregate(column).over(prefix_window))
            )
            results = per_timestamp.unionByName(
                prefix_aggregates, allowMissingColumns=True
            ).select(
                *join_keys,
                aggregate(column).over(self._window(_SLICE_COLUMN)).alias(column),
            )
            return attach(df.drop(column), results.dropna(subset=self.time), join_keys)

        return self.transform(aggregate_regular, aggregate_skewed)

    def _window(self, *partition_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *partition_keys).orderBy(self.time)

    def _sliced(self, df: DataFrame) -> DataFrame:
        return df.withColumn(_SLICE_COLUMN, period_index(self.time, MINUTE))


def _merge_spans(
    spans: DataFrame,
    partition_keys: Sequence[str],
    columns: Sequence[str],
    max_gap: int | None,
) -> DataFrame:
    """Merge each span into the previous one if that is still open and has equal ``columns``."""
    window = Window.partitionBy(*partition_keys).orderBy("started_at")
    gap = F.col("started_at") - F.lag("last_at").over(window)
    is_same_run = (
        F.lag("last_at").over(window).isNotNull()
        & F.lag("next_at").over(window).isNull()
    )
    if max_gap is not None:
        is_same_run &= gap <= interval_seconds(max_gap)
    for name in columns:
        is_same_run &= F.col(name).eqNullSafe(F.lag(name).over(window))
    next_at = F.coalesce("next_at", F.lead("started_at").over(window))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumns({"opens": ~is_same_run, "next_at": next_at})
        .withColumn("run_no", F.count_if("opens").over(cumulative_window))
        .groupBy(*partition_keys, "run_no", *columns)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.max_by("next_at", "started_at").alias("next_at"),
        )
    )
