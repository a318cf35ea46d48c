"""Train/test split and metrics reporting for model evaluation."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame

from spokeflow.functions.clock import HOUR, timestamp_literal, period_index

# Default train/test cutoff: models train on earlier data and are tested from this time onward.
DEFAULT_TEST_START = datetime(2024, 3, 18)

log = logging.getLogger(__name__)


def to_hour_no(timestamp: datetime) -> Column:
    return period_index(timestamp_literal(timestamp), HOUR)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Write a single row of test metrics as JSON under ``path`` and log it."""
    metrics.write.json(f"{path}/scores")
    json_row = metrics.sparkSession.read.text(f"{path}/scores").first()
    log.info("Test scores in %s/scores: %s", path, json_row.value)
