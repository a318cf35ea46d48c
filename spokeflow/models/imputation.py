"""Imputation of bike counts for hours in which a station reported no valid counts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.functions.clock import (
    HOUR,
    hour_of_day,
    is_weekend,
    period_index,
    period_start,
)
from spokeflow.models.evaluation import DEFAULT_TEST_START, to_hour_no, write_metrics
from spokeflow.operators.readings import (
    SPIKE_FACTOR,
    total_docks,
    is_spike,
    has_valid_counts,
    deduplicate_readings,
)
from spokeflow.session import checkpointed, new_scratch_path
from spokeflow.sources.tables import dock_readings

# The morning rush, when counts change fastest, is held out during the test period.
HOLDOUT_HOURS = (6, 7, 8, 9)

# Fraction of a station's residual (deviation from its seasonal mean) remaining after one hour.
_DECAY_FACTOR = 0.9


def impute_bikes(
    readings: DataFrame,
    test_start: datetime = DEFAULT_TEST_START,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Impute bike counts for ``offline`` hours and for held-out (``hidden``) hours.

    An estimate is the station's seasonal mean for that hour plus the residuals at the nearest
    observed hours before and after. The residuals are weighted to give the best linear estimate
    under an AR(1) model, in which they decay by a fixed factor per hour. Held-out readings provide
    ground truth and are never used in an estimate. ``carried_bikes`` is the forward-fill baseline.
    """
    is_holdout = hour_of_day("hour_no").isin(*HOLDOUT_HOURS) & (
        F.col("hour_no") >= to_hour_no(test_start)
    )
    observed_at = F.when(
        has_valid_counts() & ~is_holdout & (total_docks() > 0), F.col("updated_at")
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy("station_id", "hour_no").agg(
            F.max_by("bikes", F.when(has_valid_counts(), F.col("updated_at"))).alias(
                "actual_bikes"
            ),
            F.max_by("bikes", observed_at).alias("known"),
            F.max_by(total_docks(), observed_at).alias("docks"),
        )

    deduplicated = deduplicate_readings(readings).with_columns(
        hour_no=period_index("updated_at", HOUR)
    )
    gap_type = F.when(F.col("actual_bikes").isNull(), "offline").when(
        is_holdout, "hidden"
    )
    last_observed = F.last(F.when(~is_holdout, F.col("actual_bikes")), ignorenulls=True)
    forward_filled = F.coalesce(
        last_observed.over(Window.partitionBy("station_id").orderBy("hour_no")),
        F.lit(0),
    )
    trusted_bikes = F.when(~is_spike(F.col("docks"), spike_factor), F.col("known"))
    hourly = deduplicated.transform(aggregate_hourly).with_columns(
        kind=gap_type, carried_bikes=forward_filled, known=trusted_bikes
    )
    return (
        hourly.transform(_with_estimates)
        .rows.where("kind IS NOT NULL")
        .select(
            "station_id",
            period_start("hour_no", HOUR).alias("hour_start"),
            "kind",
            "actual_bikes",
            "estimated_bikes",
            "carried_bikes",
        )
    )


def _with_estimates(hours: DataFrame) -> DataFrame:
    # A station has at most one row per hour here, so partition size is bounded by the time range.
    station_window = Window.partitionBy("station_id")
    seasonal_window = Window.partitionBy(
        "station_id", hour_of_day("hour_no"), is_weekend("hour_no")
    )
    seasonal_mean = F.coalesce(
        F.avg("known").over(seasonal_window),
        F.avg("known").over(station_window),
        F.lit(0.0),
    )
    observation = F.when(
        F.col("known").isNotNull(),
        F.struct("hour_no", (F.col("known") - F.col("usual")).alias("departure")),
    )

    def nearest_observation(order: Column) -> Column:
        preceding_window = station_window.orderBy(order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.last(observation, ignorenulls=True).over(preceding_window)

    def autocorrelation(side: str) -> Column:
        lag_hours = F.abs(F.col("hour_no") - F.col(side)["hour_no"])
        return F.coalesce(F.pow(_DECAY_FACTOR, lag_hours), F.lit(0.0))

    def weighted_residual(side: str, other_side: str) -> Column:
        corr = autocorrelation(side)
        other_corr = autocorrelation(other_side)
        weight = (
            corr * (1 - other_corr * other_corr) / (1 - F.pow(corr * other_corr, 2))
        )
        return F.coalesce(weight * F.col(side)["departure"], F.lit(0.0))

    estimate = (
        F.col("usual")
        + weighted_residual("before", "after")
        + weighted_residual("after", "before")
    )
    return (
        hours.withColumns(
            {"usual": seasonal_mean, "most": F.max("known").over(station_window)}
        )
        .withColumns(
            {
                "before": nearest_observation(F.asc("hour_no")),
                "after": nearest_observation(F.desc("hour_no")),
            }
        )
        .withColumn(
            "estimated_bikes", F.greatest(F.least(estimate, "most"), F.lit(0.0))
        )
    )


def offline_count_imputation(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Impute bike counts for offline and held-out hours, and write the holdout MAE to ``path``."""
    estimates = checkpointed(impute_bikes(dock_readings(spark, data_dir)))
    metrics = estimates.where("kind = 'hidden'").agg(
        F.count("*").alias("cases"),
        F.avg(F.abs(F.col("estimated_bikes") - F.col("actual_bikes"))).alias("mae"),
        F.avg(F.abs(F.col("carried_bikes") - F.col("actual_bikes"))).alias(
            "carry_forward_mae"
        ),
    )
    write_metrics(metrics, path or new_scratch_path(spark, "imputation"))
    return estimates.drop("carried_bikes")
