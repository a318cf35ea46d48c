"""Stockout probabilities from a Markov chain over each station's fill levels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.operators.readings import fill_ratio, get_hourly_values
from spokeflow.sources.tables import dock_readings

# Level 0 is an empty station; levels 1 to 4 each cover a quarter of its capacity.
_FILL_LEVELS = range(5)


def compute_stockout_probabilities(
    readings: DataFrame, horizons: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return the stockout probability within each horizon (in hours) per station and fill level.

    Transitions between levels are counted over consecutive clock hours. Empty is an absorbing
    state, as is any level with no observed outgoing transitions.
    """
    station_window = Window.partitionBy("station_id").orderBy("updated_at")
    is_next_hour = F.lead("hour_no").over(station_window) == F.col("hour_no") + 1
    transition = F.when(
        is_next_hour,
        F.col("level") * len(_FILL_LEVELS) + F.lead("level").over(station_window),
    )
    count_matrix = F.array(
        *(
            F.array(
                *(
                    F.count_if(
                        F.col("move") == from_level * len(_FILL_LEVELS) + to_level
                    )
                    for to_level in _FILL_LEVELS
                )
            )
            for from_level in _FILL_LEVELS[1:]
        )
    )
    horizon_cols = {hours: f"empty_{hours}h" for hours in horizons}
    return (
        get_hourly_values(readings)
        .with_columns(level=F.coalesce(F.ceil(4 * fill_ratio()), F.lit(0)))
        .rows.withColumn("move", transition)
        .groupBy("station_id")
        .agg(count_matrix.alias("moves"))
        .withColumns(
            {
                name: _stockout_probability_within(F.col("moves"), hours)
                for hours, name in horizon_cols.items()
            }
        )
        .select("*", F.posexplode("moves").alias("row", "counts"))
        .select(
            "station_id",
            (F.col("row") + 1).alias("fill_level"),
            _row_total(F.col("counts")).alias("transition_count"),
            *(F.col(name)[F.col("row")].alias(name) for name in horizon_cols.values()),
        )
        .where("transition_count > 0")
    )


def _row_total(counts: Column) -> Column:
    return sum(counts[level] for level in _FILL_LEVELS)


def _stockout_probability_within(transition_counts: Column, hours: int) -> Column:
    """Compute the stockout probability from each of levels 1 to 4, iterating once per hour."""

    def advance_one_hour(probabilities: Column, _: Column) -> Column:
        def level_probability(counts: Column) -> Column:
            expected_stockouts = counts[0] + sum(
                counts[level] * probabilities[level - 1] for level in _FILL_LEVELS[1:]
            )
            return expected_stockouts / F.greatest(_row_total(counts), F.lit(1))

        return F.transform(transition_counts, level_probability)

    initial_probabilities = F.transform(transition_counts, lambda _: F.lit(0.0))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(hours)), initial_probabilities, advance_one_hour
    )


def empty_outlook_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's stockout probability within 1, 6 and 24 hours, by fill level."""
    return compute_stockout_probabilities(dock_readings(spark, data_dir))
