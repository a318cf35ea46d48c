"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokeflow.analytics.flows import compute_daily_flows
from spokeflow.feeds import METADATA
from spokeflow.functions.clock import timestamp_literal, interval_seconds
from spokeflow.operators.enrich import enrich_availability
from spokeflow.operators.extract import extract_availability, extract_metadata
from spokeflow.operators.formats import format_joined_text, to_checked_rows
from spokeflow.operators.joins import Lookup, block_join
from spokeflow.operators.timeline import Timeline
from spokeflow.session import checkpointed, preferring, new_scratch_path
from spokeflow.sources.tables import dock_readings, read_feed_lines, read_table

# The JVM interprets methods larger than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            df.explain(mode)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
        return capsys.readouterr().out

    return explain


def get_largest_task_share(df):
    partition_sizes = df.rdd.mapPartitions(
        lambda partition: [sum(1 for _ in partition)]
    ).collect()
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("finish", [to_checked_rows, format_joined_text])
def test_readings_pipeline_runs_in_one_compiled_stage(
    spark, sample_dir, plan_of, finish
):
    joined_df = enrich_availability(
        extract_availability(read_table(spark, sample_dir, "availability_lines")),
        extract_metadata(read_feed_lines(spark, sample_dir, METADATA)),
    )
    plan = plan_of(finish(joined_df))
    assert re.findall(r"\w*Exchange", plan) == ["BroadcastExchange"]
    assert "Python" not in plan and "Arrow" not in plan
    assert plan.count("StructField(unparsed") == 1
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(finish(joined_df), "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_non_skewed_stations_are_shuffled_once_with_column_pruning(
    spark, sample_dir, plan_of
):
    plan = plan_of(compute_daily_flows(dock_readings(spark, sample_dir)), "formatted")
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "IsNotNull(updated_at)" in plan
    assert "overflow_capacity" not in plan and "folder" not in plan


@pytest.mark.usefixtures("at_scale")
def test_hot_key_is_distributed_across_tasks(spark):
    time = timestamp_literal(datetime(2024, 3, 4)) + F.col("id") * interval_seconds(1)
    df = spark.range(20_000).select(
        "id", (F.col("id") >= 0).alias("key"), time.alias("time")
    )
    timeline = Timeline.of(df, ["key"], "time")
    for result in (
        timeline.with_neighbours("id"),
        timeline.runs(["id"]),
        timeline.running("id", F.sum),
    ):
        assert get_largest_task_share(result.rows) < 0.4

    lookup = Lookup(spark.createDataFrame([(True, "found")], ["key", "value"]), ["key"])
    assert not lookup.is_small
    assert get_largest_task_share(lookup.attach_to(df)) <= 0.5
    assert lookup.attach_to(df, "inner").count() == 20_000

    subset_df = df.where("id < 100").drop("time")
    pairs_df = block_join(
        subset_df, subset_df.withColumnRenamed("id", "other_id"), ["key"]
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 100 * 100
    assert get_largest_task_share(pairs_df) < 0.4


def test_configured_hot_keys_skip_skew_detection(spark):
    unreadable_df = spark.range(1).where(F.assert_true(F.col("id") < 0).isNull())
    with preferring(spark, {"spark.spokeflow.busyValues.id": "[42]"}):
        assert Timeline.of(unreadable_df, ["id"], "time").busy is not None


def test_intermediate_results_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert checkpointed(session.range(3)).count() == 3
    assert list(tmp_path.glob("*/rdd-*/part-*"))
    assert new_scratch_path(session, "text").startswith(f"file:{tmp_path}/")


def test_session_config_is_respected_and_restored(spark):
    with preferring(
        spark, {"spark.sql.shuffle.partitions": "99", "spark.spokeflow.blockRows": "1"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") != "99"
        assert spark.conf.get("spark.spokeflow.blockRows") == "1"
    assert spark.conf.get("spark.spokeflow.blockRows", None) is None
