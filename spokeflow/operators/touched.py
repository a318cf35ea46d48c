"""Find the stored rows that a batch of readings may affect, without shuffling the history."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.clock import HOUR, period_index
from spokeflow.session import checkpointed, get_size_limit

_KEY_BYTES = 64


class AffectedHours:
    """A superset of the (station, hour) pairs in which a batch has a timestamped reading.

    Most of a batch falls in a few hours, while late readings are spread sparsely over many. The
    sparsest hours are tracked per station, up to the ``broadcastBytes`` limit. The rest count as
    affected for all stations, so the set can be broadcast regardless of batch size.
    """

    def __init__(self, batch: DataFrame) -> None:
        hour = period_index("updated_at", HOUR)
        counts = sorted(
            (count, hour_no) for hour_no, count in batch.groupBy(hour).count().collect()
        )
        max_keys = get_size_limit(batch.sparkSession, "broadcastBytes") // _KEY_BYTES
        totals = accumulate(count for count, _ in counts)
        self._whole = [
            hour_no for (_, hour_no), total in zip(counts, totals) if total > max_keys
        ]
        sparse_df = batch.where(~hour.isin(self._whole))
        self._listed = checkpointed(
            sparse_df.select(
                _station_hour_key("updated_at").alias("listed_key")
            ).distinct()
        )

    def split(self, df: DataFrame, time_column: str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into affected and unaffected rows by station and hour of ``time_column``."""
        joined = df.join(
            F.broadcast(self._listed),
            _station_hour_key(time_column) == F.col("listed_key"),
            "left",
        )
        is_affected = (
            period_index(time_column, HOUR).isin(self._whole)
            | F.col("listed_key").isNotNull()
        )
        return joined.where(is_affected).drop("listed_key"), joined.where(
            ~is_affected
        ).drop("listed_key")


def _station_hour_key(time_column: str) -> Column:
    return F.xxhash64(
        F.col("station_id").cast("bigint"), period_index(time_column, HOUR)
    )
