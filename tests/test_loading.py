"""Tests for file readers and load jobs. All snapshots, including malformed ones, are synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from spokeflow.__main__ import main
from spokeflow.feeds import AVAILABILITY, METADATA
from spokeflow.plans import load
from spokeflow.plans.load import (
    export_keyed_text,
    load_time_slice,
)
from spokeflow.plans.recovery import recover_rejected_readings
from spokeflow.session import preferring
from spokeflow.sinks.named_files import write_named_files
from spokeflow.sources.snapshot_files import scan_snapshot_lines, scan_time_slice
from tests.support import (
    assert_same_rows,
    make_availability_line,
    make_metadata_line,
    to_tuples,
    write_files,
)


@pytest.fixture
def root(tmp_path):
    return write_files(
        tmp_path / "landed",
        {
            "a/2024-03-31-230000-availability.txt": make_availability_line(1, 2)
            + "<html>\n",
            "a/2024-03-31-230000-stations.txt": make_metadata_line("March", 1, 2),
            "a/2024-04-01-000000-availability.txt": make_availability_line(
                1, 2, bikes="many"
            ),
            "a/2024-04-01-000000-stations.txt": make_metadata_line("April", 1, 9),
            "b/2024-04-01-010000-availability.txt": make_availability_line(3, "x", 4),
            "b/2024-04-01-010000-stations.txt": make_metadata_line("April"),
            "b/2024-04-02-000000-availability-out.txt": make_availability_line(5),
        },
    )


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    expected_lines = [f"line {number}" for number in range(2000)]
    root = write_files(tmp_path, {"net/big.txt": "\r\n".join(expected_lines)})
    with preferring(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = scan_snapshot_lines(spark, f"{root}/net/big.txt")
        assert lines_df.rdd.getNumPartitions() > 5
        assert [
            row.line_text for row in lines_df.orderBy("line_no").collect()
        ] == expected_lines


def test_file_names_with_special_characters_round_trip(spark, tmp_path):
    names = ["_a", ".b", "c d+e", "100%20", "ø:[1]", "../f", "g.gz", "h=1"]
    files_df = spark.createDataFrame(
        [(n, n, n) for n in names], "folder string, file_name string, text string"
    )
    root = str(tmp_path / "a root")
    inputs_by_outcome = {
        "created": files_df.withColumn("text", F.lit("?")),
        "replaced": files_df,
        "unchanged": files_df,
    }
    for outcome, df in inputs_by_outcome.items():
        assert [row.outcome for row in write_named_files(df, root).collect()] == [
            outcome
        ] * 8
    assert_same_rows(
        scan_snapshot_lines(spark, f"{root}/*/*").drop("line_no"), to_tuples(files_df)
    )


@pytest.mark.parametrize("pattern", ["*/*.csv", "c*/*.txt", "a/none.txt", "none"])
def test_scan_raises_when_glob_matches_no_files(spark, root, pattern):
    with pytest.raises(FileNotFoundError):
        scan_snapshot_lines(spark, f"{root}/{pattern}")


def test_time_slice_filters_by_file_name_prefix(spark, root):
    def get_scanned_hours(prefix, **scan_options):
        lines_df = scan_time_slice(spark, root, AVAILABILITY, prefix, **scan_options)
        return {row.file_name[5:13] for row in lines_df.collect()}

    assert get_scanned_hours("2024") == {"03-31-23", "04-01-00", "04-01-01"}
    assert get_scanned_hours("2024-04-01-01") == {"04-01-01"}
    assert get_scanned_hours("2024-04-", compacted=True) == {"04-02-00"}
    with pytest.raises(ValueError, match="time prefix"):
        get_scanned_hours("2024-*")


def test_time_slice_uses_only_its_own_metadata(spark, root, tmp_path):
    load_time_slice(spark, root, root, "2024-04-", str(tmp_path / "slice"))
    loaded_df = spark.read.parquet(str(tmp_path / "slice")).select(
        "folder", "id", "title"
    )
    assert_same_rows(loaded_df, [("a", 1, "April"), ("a", 2, None), ("b", 3, None)])


def test_keyed_text_is_written_without_a_join(spark, root, tmp_path):
    export_keyed_text(
        spark, METADATA, f"{root}/a/2024-04*-stations.txt", str(tmp_path / "keyed")
    )
    common_fields = "title=April, station_center_lat=, station_center_lon="
    expected = [(f"KV{{{key}, {{id={key}, {common_fields}}}}}",) for key in (1, 9)]
    assert_same_rows(spark.read.text(str(tmp_path / "keyed")), expected)


def test_cli_loads_time_slice_from_flat_directory(spark, root, tmp_path):
    path = str(tmp_path / "slice")
    assert (
        main(["slice", "--root", f"{root}/a", "--prefix", "2024-03", "--path", path])
        == 0
    )
    loaded_df = spark.read.parquet(path).select("folder", "id", "title")
    assert_same_rows(loaded_df, [("a", 1, "March"), ("a", 2, "March")])


@pytest.mark.parametrize("layout", ["{name}", "net/{name}", "net/{name:.10}/{name}"])
def test_time_slice_prunes_input_files_in_every_layout(spark, tmp_path, layout):
    names = [
        f"2024-04-0{d}-{h:02}0000-availability.txt" for d in (1, 2) for h in range(24)
    ]
    root = write_files(
        tmp_path / "net", {layout.format(name=name): "{}" for name in names}
    )
    lines_df = scan_time_slice(spark, root, AVAILABILITY, "2024-04-02-05")
    assert_same_rows(lines_df.select("folder", "file_name"), [("net", names[29])])
    assert len(lines_df.inputFiles()) == 1
    pattern = layout.format(name="2024-04-02-05*")
    assert len(scan_snapshot_lines(spark, f"{root}/{pattern}").inputFiles()) == 1
