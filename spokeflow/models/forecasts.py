"""Short-term forecasts of bike counts and stockout risk per station.

A single global model covers all stations. Station-specific behavior is captured by features,
mainly the station's history at the same hour on previous days. Features use no future data, which
avoids training/serving skew, and a new station does not need its own model.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spokeflow.functions.clock import HOUR, hour_of_day, is_weekend, period_start
from spokeflow.models.evaluation import DEFAULT_TEST_START, to_hour_no, write_metrics
from spokeflow.operators.readings import (
    SPIKE_FACTOR,
    total_docks,
    get_hourly_values,
    is_spike,
)
from spokeflow.session import cached, checkpointed, new_scratch_path
from spokeflow.sources.tables import dock_readings

# Distributed floating-point sums vary slightly between runs; rounding makes predictions repeatable.
_DECIMALS = 4


def forecast_bikes(
    readings: DataFrame,
    path: str,
    test_start: datetime = DEFAULT_TEST_START,
    hours_ahead: int = 3,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Fit a linear regression on the change in bikes, save it, and score the test period.

    The test RMSE of the model and of a no-change baseline are written alongside the model.
    """
    level, docks = F.col("level"), F.col("docks")
    hourly_df = _build_hourly_features(readings, spike_factor).withColumns(
        {
            "actual_bikes": _lead_by_hours("bikes", hours_ahead),
            "target": _lead_by_hours("trusted", hours_ahead),
        }
    )
    change = F.col("target") - level
    seasonal_change = _smoothed_seasonal_mean(change)
    seasonal_target = _smoothed_seasonal_mean(F.col("target"), fallback=level)
    features = [
        seasonal_change,
        seasonal_target - level,
        F.least(F.greatest(level + seasonal_change, F.lit(0)), docks) - level,
        F.col("mean_level") - level,
        docks / 2 - level,
        F.col("trend"),
    ]
    examples_df = _build_examples(
        hourly_df.where("actual_bikes IS NOT NULL"), change, features, "actual_bikes"
    )
    with cached(examples_df):
        train_df = _build_training_set(
            examples_df, test_start, hours_ahead, len(features), [0.0]
        )
        LinearRegression(solver="normal", regParam=1e-3).fit(train_df).save(
            f"{path}/model"
        )
        predicted_bikes = F.least(
            F.greatest(level + F.col("prediction"), F.lit(0.0)), F.col("ceiling")
        )
        predictions_df = _evaluate_predictions(
            LinearRegressionModel.load(f"{path}/model").transform(examples_df),
            test_start,
            {
                "actual_bikes": F.col("actual_bikes"),
                "predicted_bikes": F.round(predicted_bikes, _DECIMALS),
            },
        )

    def rmse(column: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual_bikes"), 2)))

    metrics = predictions_df.agg(
        F.count("*").alias("cases"),
        rmse("predicted_bikes").alias("rmse"),
        rmse("bikes_now").alias("no_change_rmse"),
    )
    write_metrics(metrics, path)
    return predictions_df


def forecast_stockouts(
    readings: DataFrame,
    path: str,
    test_start: datetime = DEFAULT_TEST_START,
    spike_factor: float = SPIKE_FACTOR,
) -> DataFrame:
    """Fit a logistic regression on stockouts within two hours, save it, and score the test period.

    The ROC AUC, the Brier score and the Brier score of the best constant baseline are written
    alongside the model.
    """
    level = F.col("level")
    hourly_df = _build_hourly_features(readings, spike_factor).withColumns(
        {"first": _lead_by_hours("bikes", 1), "second": _lead_by_hours("bikes", 2)}
    )
    min_future_bikes = F.least("first", "second")
    stockout_label = (min_future_bikes == 0).cast("double")
    expected_min = F.greatest(
        level + _smoothed_seasonal_mean(F.least(min_future_bikes, "docks") - level),
        F.lit(0),
    )
    features = [
        F.log1p(level),
        F.log1p(expected_min),
        F.log1p(
            _smoothed_seasonal_mean(F.least(min_future_bikes, "docks"), fallback=level)
        ),
        F.log1p(F.greatest(level + F.col("trend"), F.lit(0))),
        F.sqrt(_smoothed_seasonal_mean(stockout_label)),
        F.log(
            _smoothed_seasonal_mean(
                F.abs(F.least("first", "docks") - level), F.col("activity")
            )
            + 0.1
        ),
        F.log(F.col("activity") + 0.1),
    ]
    eligible_df = hourly_df.where(
        "bikes > 0 AND first IS NOT NULL AND second IS NOT NULL"
    )
    with cached(_build_examples(eligible_df, stockout_label, features)) as examples_df:
        train_df = _build_training_set(
            examples_df, test_start, 2, len(features), [0.0, 1.0]
        )
        LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4).fit(train_df).save(
            f"{path}/model"
        )
        risk = F.round(vector_to_array("probability")[1], _DECIMALS + 2)
        predictions_df = _evaluate_predictions(
            LogisticRegressionModel.load(f"{path}/model").transform(examples_df),
            test_start,
            {"ran_empty": F.col("label") == 1, "risk": risk},
        )

    eval_df = predictions_df.select(
        "risk", F.col("ran_empty").cast("double").alias("label")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
    metrics = eval_df.agg(
        F.count("*").alias("cases"),
        F.lit(auc).alias("area_under_roc"),
        F.avg(F.pow(F.col("risk") - F.col("label"), 2)).alias("brier"),
        F.var_pop("label").alias("constant_brier"),
    )
    write_metrics(metrics, path)
    return predictions_df


def _station_hour_window() -> WindowSpec:
    # A station has at most one row per hour, so partition size is bounded by the time range.
    return Window.partitionBy("station_id").orderBy("hour_no")


def _build_hourly_features(readings: DataFrame, spike_factor: float) -> DataFrame:
    """Return hourly values with the last trusted bike count (``level``) and running statistics."""
    expanding_window = _station_hour_window().rowsBetween(Window.unboundedPreceding, 0)
    is_trusted = F.col("is_trusted")

    def forward_fill_trusted(value: Column) -> Column:
        return F.coalesce(
            F.last(F.when(is_trusted, value), True).over(expanding_window), F.lit(0.0)
        )

    return (
        get_hourly_values(readings)
        .rows.select("station_id", "hour_no", "bikes", "locks")
        .withColumn(
            "is_trusted", ~is_spike(total_docks(), spike_factor) & (total_docks() > 0)
        )
        .withColumn("trusted", F.when(is_trusted, F.col("bikes")))
        .withColumns(
            {
                "level": forward_fill_trusted(F.col("bikes")),
                "docks": forward_fill_trusted(total_docks()),
            }
        )
        .withColumn(
            "trend",
            F.coalesce(F.col("level") - _lead_by_hours("level", -1), F.lit(0.0)),
        )
        .withColumns(
            {
                "mean_level": F.avg("level").over(expanding_window),
                "activity": F.avg(F.abs("trend")).over(expanding_window),
                "ceiling": F.max("docks").over(expanding_window),
            }
        )
    )


def _lead_by_hours(column: str, hours: int) -> Column:
    """Return the station's value exactly ``hours`` clock hours later, or null if missing."""
    return F.max(column).over(_station_hour_window().rangeBetween(hours, hours))


def _smoothed_seasonal_mean(value: Column, fallback: Column | float = 0.0) -> Column:
    """Return the mean at the same hour on previous days of the same type (weekday or weekend).

    The mean is shrunk toward ``fallback`` when there are few observations.
    """
    seasonal_window = (
        Window.partitionBy("station_id", "slot")
        .orderBy("hour_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    total = F.coalesce(F.sum(value).over(seasonal_window), F.lit(0.0))
    return (total + fallback) / (F.count(value).over(seasonal_window) + 1)


def _build_examples(
    hourly_df: DataFrame, label: Column, features: Sequence[Column], *extra_cols: str
) -> DataFrame:
    seasonal_slot = hour_of_day("hour_no") + 24 * is_weekend("hour_no").cast("int")
    return hourly_df.withColumn("slot", seasonal_slot).select(
        "station_id",
        "hour_no",
        "bikes",
        "level",
        "ceiling",
        *extra_cols,
        label.alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )


def _build_training_set(
    examples_df: DataFrame,
    test_start: datetime,
    hours_ahead: int,
    num_features: int,
    prior_labels: list[float],
) -> DataFrame:
    """Return the examples whose label is observed before the test period.

    One all-zero feature row is added per prior label so that a model can always be fitted.
    """
    is_before_test = F.col("hour_no") + hours_ahead < to_hour_no(test_start)
    prior_df = examples_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(prior_labels)).alias("label"),
        array_to_vector(F.array_repeat(F.lit(0.0), num_features)).alias("features"),
    )
    labeled_df = examples_df.where(is_before_test & F.col("label").isNotNull())
    return labeled_df.select("label", "features").unionByName(prior_df)


def _evaluate_predictions(
    predictions_df: DataFrame, test_start: datetime, output_cols: Mapping[str, Column]
) -> DataFrame:
    test_df = predictions_df.where(F.col("hour_no") >= to_hour_no(test_start)).select(
        "station_id",
        period_start("hour_no", HOUR).alias("hour_start"),
        F.col("bikes").alias("bikes_now"),
        *(value.alias(name) for name, value in output_cols.items()),
    )
    return checkpointed(test_df)


def bikes_forecast(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Forecast each station's bike count three hours ahead for every hour of the test period."""
    path = path or new_scratch_path(spark, "bikes-forecast")
    return forecast_bikes(dock_readings(spark, data_dir), path)


def stockout_risk(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Predict the probability that a non-empty station runs out of bikes within two hours."""
    path = path or new_scratch_path(spark, "stockout-risk")
    return forecast_stockouts(dock_readings(spark, data_dir), path)
