"""Tables maintained by idempotent, order-independent batch merges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, METADATA, TABLE_COLUMNS, TABLE_SCHEMA, Feed
from spokeflow.functions.clock import HOUR, date_of, period_index, period_start
from spokeflow.operators.enrich import prune_metadata_lines, build_metadata_lookup
from spokeflow.operators.extract import (
    extract_availability,
    extract_metadata,
    find_rejects,
)
from spokeflow.operators.formats import to_table_rows
from spokeflow.operators.joins import Lookup
from spokeflow.operators.ranking import last_row_per_key
from spokeflow.operators.readings import has_valid_counts, deduplicate_readings
from spokeflow.operators.stations import ATTRIBUTES
from spokeflow.operators.touched import AffectedHours
from spokeflow.session import stored
from spokeflow.sinks.batch_table import BatchTable, collect_distinct_dates


class KeyedWarehouse:
    """Warehouse table that keeps the most recently landed reading per station and timestamp.

    Input lines must have ``line_id`` and ``landed_at`` columns. A merge reads only the event-date
    partitions in its batch, and rewrites only those with an inserted or updated row.
    """

    _KEY = ("id", "updated_at")
    _PRECEDENCE = ("landed_at", "line_id", "pos")

    def __init__(self, spark: SparkSession, path: str) -> None:
        row_schema = f"{TABLE_SCHEMA}, landed_at timestamp_ntz, line_id bigint, pos int"
        self.table = BatchTable(
            spark, f"{path}/rows", f"{row_schema}, day date", day_column="day"
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            f"{row_schema}, landed_on date",
            day_column="landed_on",
        )
        self.rejects = BatchTable(
            spark,
            f"{path}/rejects",
            "feed string, line_id bigint, folder string, file_name string, line_text string, "
            "reason string, pos int, fatal boolean, landed_on date",
            day_column="landed_on",
        )

    def prepare_metadata(self, lines: DataFrame) -> Lookup:
        """Report invalid metadata lines and return the metadata lookup for ``merge``."""
        pruned_metadata = prune_metadata_lines(lines)
        self._report(pruned_metadata, METADATA)
        return build_metadata_lookup(extract_metadata(pruned_metadata))

    def merge(self, lines: DataFrame, metadata: Lookup) -> None:
        """Upsert a batch of availability lines. Rows without a valid timestamp are quarantined."""
        self._report(lines, AVAILABILITY)
        joined = metadata.attach_to(extract_availability(lines))
        batch_df = stored(to_table_rows(joined, keep=self._PRECEDENCE))
        missing_timestamp = F.col("updated_at").isNull()
        _insert_missing_rows(
            self.quarantine,
            batch_df.where(missing_timestamp),
            ["line_id", "pos"],
            lines,
        )
        self._merge_rows(
            batch_df.where(~missing_timestamp).withColumn("day", date_of("updated_at"))
        )

    def read(self) -> DataFrame:
        """Return the table rows with their source ``line_id``."""
        return self.table.read_days().select(*TABLE_COLUMNS, "line_id")

    def _report(self, lines: DataFrame, feed: Feed) -> None:
        _insert_missing_rows(
            self.rejects, find_rejects(lines, feed), ["feed", "line_id"], lines
        )

    def _merge_rows(self, batch_df: DataFrame) -> None:
        days = collect_distinct_dates(batch_df, "day")
        existing_df = self.table.read_days(days)
        candidates = existing_df.withColumn("is_stored", F.lit(True)).unionByName(
            batch_df.withColumn("is_stored", F.lit(False))
        )
        # The key determines the day, but including it lets Spark push day filters below the sort.
        keys = [*self._KEY, "day"]
        sort_columns = [*self._PRECEDENCE, "is_stored"]
        latest_df = last_row_per_key(candidates, keys, sort_columns)
        existing_days = collect_distinct_dates(existing_df, "day")
        changed_days = [day for day in days if day not in existing_days]
        if existing_days:
            upserts_df = latest_df.where(F.col("day").isin(existing_days)).where(
                "NOT is_stored"
            )
            changed_days += collect_distinct_dates(upserts_df, "day")
        if changed_days:
            rewrite_df = latest_df.where(F.col("day").isin(changed_days))
            self.table.replace_days(rewrite_df.hint("rebalance", "day"))


def _insert_missing_rows(
    table: BatchTable, df: DataFrame, keys: list[str], lines: DataFrame
) -> None:
    """Insert rows with new keys, checking only the landing-date partitions of ``lines``."""
    landed_on = date_of("landed_at").alias("landed_on")
    existing_df = table.read_days(
        collect_distinct_dates(lines.select(landed_on), "landed_on")
    )
    table.write(
        df.select("*", landed_on).join(existing_df, keys, "anti").hint("rebalance")
    )


class StationDimension:
    """Latest record per station, flagged as retired when its network no longer lists it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.stations = BatchTable(
            spark,
            f"{path}/stations",
            "station_id bigint, record_id bigint, folder string, in_service boolean, title string, "
            "subtitle string, number_of_locks bigint, latitude double, longitude double, "
            "first_seen timestamp_ntz, last_seen timestamp_ntz, retired boolean",
        )
        # Stored separately because the stations in a folder's last fetch may have moved folders.
        self.folders = BatchTable(
            spark, f"{path}/folders", "folder string, last_fetch timestamp_ntz"
        )

    def merge(self, records: DataFrame) -> None:
        """Upsert and retire stations based on a batch of typed metadata records."""
        fetches = self.folders.read_latest().union(
            records.select("folder", "fetched_at")
        )
        self.folders.write(
            fetches.groupBy("folder").agg(F.max("last_fetch").alias("last_fetch"))
        )

        payload_columns = ["record_id", "folder", *ATTRIBUTES]
        batch_df = records.select(
            "station_id",
            *payload_columns,
            F.col("fetched_at").alias("first_seen"),
            F.col("fetched_at").alias("last_seen"),
        )
        merged = (
            batch_df.unionByName(self.read().drop("retired"))
            .groupBy("station_id")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(F.struct("last_seen", *payload_columns)).alias("latest"),
            )
            .select("station_id", "first_seen", "latest.*")
            .join(self.folders.read_latest(), "folder")
        )
        self.stations.write(
            merged.withColumn("retired", F.col("last_fetch") > F.col("last_seen"))
        )

    def read(self) -> DataFrame:
        return self.stations.read_latest()


class HourlySummary:
    """Hourly availability aggregates per station, updated as late and corrected readings arrive.

    A correction can retract an hour's min, max or last value, which a running aggregate cannot
    undo. Readings are therefore stored by day, and the hours affected by a batch are recomputed.
    """

    _HOUR = ("station_id", "hour_start")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = BatchTable(
            spark,
            f"{path}/readings",
            "station_id bigint, hour_start timestamp_ntz, updated_at timestamp_ntz, "
            "fetched_at timestamp_ntz, reading_id bigint, bikes bigint, locks bigint, day date",
            day_column="day",
        )
        self.hours = BatchTable(
            spark,
            f"{path}/hours",
            "station_id bigint, hour_start timestamp_ntz, sample_count bigint, min_bikes bigint, "
            "max_bikes bigint, mean_bikes double, mean_locks double, last_bikes bigint, day date",
            day_column="day",
        )

    def refresh(self, readings: DataFrame) -> None:
        """Merge a batch of typed readings, scanning only the affected day partitions."""
        timestamped_df = _with_hour_and_day(
            readings.where(F.col("updated_at").isNotNull())
        )
        self.readings.write(timestamped_df)
        batch_df = self.readings.read_latest()
        days = collect_distinct_dates(batch_df, "day")
        affected_hours = AffectedHours(batch_df)
        affected_df, _ = affected_hours.split(
            self.readings.read_days(days), "updated_at"
        )
        _, unaffected_df = affected_hours.split(
            self.hours.read_days(days), "hour_start"
        )
        recomputed_df = (
            deduplicate_readings(affected_df).transform(self._summarize).rows
        )
        self.hours.replace_days(
            recomputed_df.hint("rebalance", "day").unionByName(unaffected_df)
        )

    def read(self) -> DataFrame:
        return self.hours.read_days().where("sample_count > 0").drop("day")

    def _summarize(self, readings: DataFrame) -> DataFrame:
        # Keep hours with no valid samples, so a day left empty still overwrites its old partition.
        bikes, locks, event_time = (
            F.when(has_valid_counts(), F.col(c))
            for c in ("bikes", "locks", "updated_at")
        )
        return (
            _with_hour_and_day(readings)
            .groupBy(*self._HOUR, "day")
            .agg(
                F.count(bikes).alias("sample_count"),
                F.min(bikes).alias("min_bikes"),
                F.max(bikes).alias("max_bikes"),
                F.avg(bikes).alias("mean_bikes"),
                F.avg(locks).alias("mean_locks"),
                F.max_by("bikes", event_time).alias("last_bikes"),
            )
        )


def _with_hour_and_day(readings: DataFrame) -> DataFrame:
    hour_start = period_start(period_index("updated_at", HOUR), HOUR)
    return readings.withColumns(
        {"hour_start": hour_start, "day": date_of("updated_at")}
    )
