"""Date-partitioned table of enriched readings, with sorted files and small-file compaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import TABLE_COLUMNS, TABLE_SCHEMA
from spokeflow.functions.clock import date_of
from spokeflow.operators.joins import find_skewed_keys
from spokeflow.session import get_task_count
from spokeflow.sinks.batch_table import BatchTable

_DATE_COLUMN = "service_date"


class DailyTable:
    """Warehouse rows stored as Parquet, partitioned by date and sorted by station and time.

    Each append writes one file per task and date. ``compact`` rewrites partitions that have too
    many files. Readers switch to the new files atomically, so it is safe to interrupt.
    Rows with a null timestamp go into a separate partition.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = BatchTable(
            spark, path, f"{TABLE_SCHEMA}, {_DATE_COLUMN} date", day_column=_DATE_COLUMN
        )

    def append(self, df: DataFrame) -> None:
        self.table.write(
            _sort_within_partitions(df.withColumn(_DATE_COLUMN, date_of("updated_at")))
        )

    def read(self) -> DataFrame:
        return self.table.read_days().select(*TABLE_COLUMNS)

    def compact(self, file_rows: int = 1_000_000) -> None:
        """Rewrite partitions whose files exceed ``file_rows`` or are on average under half full."""
        df = self.table.read_days()
        has_small_files = F.col("file_count") > F.ceil(
            2 * F.col("row_count") / file_rows
        )
        to_compact = _compute_file_stats(df).where(
            has_small_files | (F.col("largest_file_rows") > file_rows)
        )
        # Each bucket ends with a partial file, so allocate only one bucket per full file.
        bucket_counts = {
            row[_DATE_COLUMN]: max(1, row.row_count // file_rows)
            for row in to_compact.collect()
        }
        if not bucket_counts:
            return
        dates = [date for date in bucket_counts if date]
        date_col = F.col(_DATE_COLUMN)
        bucket_count_map = F.map_from_arrays(
            F.lit(dates).cast("array<date>"),
            F.lit([bucket_counts[d] for d in dates]).cast("array<int>"),
        )
        num_buckets = F.when(date_col.isNull(), bucket_counts.get(None)).otherwise(
            bucket_count_map[date_col]
        )
        rewrite_df = df.where(
            date_col.isin(dates) | (date_col.isNull() & F.lit(None in bucket_counts))
        )
        # A station's rows compress well together, so salt only skewed or null station IDs.
        is_skewed = F.col("id").isNull() | F.col("id").isin(
            find_skewed_keys(rewrite_df, "id")
        )
        salt = F.when(is_skewed, F.xxhash64("updated_at", F.spark_partition_id()))
        bucket = F.pmod(F.xxhash64("id", salt), num_buckets)
        num_partitions = max(
            get_task_count(df.sparkSession), sum(bucket_counts.values())
        )
        repartitioned_df = rewrite_df.withColumn("part", bucket).repartition(
            num_partitions, date_col, "part"
        )
        self.table.replace_days(
            _sort_within_partitions(repartitioned_df), maxRecordsPerFile=file_rows
        )

    def describe(self) -> DataFrame:
        """Return row, station and file counts, total bikes and max rows per file for each date."""
        df = self.table.read_days()
        data_stats = df.groupBy(F.col(_DATE_COLUMN).alias("date")).agg(
            F.count_distinct("id").alias("station_count"),
            F.coalesce(F.sum("availability_bikes"), F.lit(0)).alias("bikes_sum"),
        )
        joined = _compute_file_stats(df).join(
            data_stats, F.col(_DATE_COLUMN).eqNullSafe(F.col("date"))
        )
        return joined.select(
            _DATE_COLUMN,
            "row_count",
            "station_count",
            "bikes_sum",
            "file_count",
            "largest_file_rows",
        )


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(_DATE_COLUMN, "id", "updated_at")


def _compute_file_stats(df: DataFrame) -> DataFrame:
    rows_per_file = (
        df.select(_DATE_COLUMN, F.input_file_name().alias("file"))
        .groupBy(_DATE_COLUMN, "file")
        .count()
    )
    return rows_per_file.groupBy(_DATE_COLUMN).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("file_count"),
        F.max("count").alias("largest_file_rows"),
    )
