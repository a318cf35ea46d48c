"""Tests for naming, archiving and compacting snapshots, and loading them into the warehouse."""

import hashlib
import json
import re

from pyspark.sql import functions as F

from spokeflow.__main__ import main
from spokeflow.plans import archive, compaction, export, stages
from spokeflow.sources.snapshot_files import scan_snapshot_lines, scan_whole_files
from spokeflow.sources.tables import read_table
from tests.brute_force import (
    Load,
    compacted,
    resolve_current_objects,
    build_object_name,
    get_rejection_reason,
)
from tests.support import (
    assert_same_rows,
    make_fetches_df,
    read_table_rows,
)


def test_every_fetch_is_rejected_or_archived(spark, data_dir):
    fetches = read_table_rows(data_dir, "fetched_payloads")
    assert_same_rows(
        archive.refused_uploads(spark, data_dir),
        [
            (
                f["fetch_id"],
                f["folder"],
                f["filename"],
                f["fetched_at"],
                get_rejection_reason(f),
            )
            for f in fetches
            if get_rejection_reason(f)
        ],
    )
    current_objects = resolve_current_objects(fetches)

    def build_manifest_row(fetch):
        object_key = (fetch["folder"], build_object_name(fetch))
        payload = fetch["payload"].encode()
        size_and_checksum = len(payload), hashlib.sha256(payload).hexdigest()
        return (
            fetch["fetch_id"],
            *object_key,
            fetch["content_type"],
            *size_and_checksum,
            current_objects[object_key] is fetch,
        )

    manifest_df = archive.archive_snapshots(spark, data_dir)
    assert_same_rows(
        manifest_df.drop("location"),
        [build_manifest_row(f) for f in fetches if not get_rejection_reason(f)],
    )

    manifest_row = manifest_df.first()
    path, fetch_id = manifest_row.location.split("#")
    archived_df = spark.read.parquet(path).where(F.col("fetch_id") == int(fetch_id))
    assert_same_rows(
        archived_df.select(F.sha2("payload", 256)), [(manifest_row.payload_sha256,)]
    )


def test_file_names_are_validated_and_sanitized(spark, data_dir):
    fetches = read_table_rows(data_dir, "fetched_payloads")
    allowed_fetches = [
        f
        for f in fetches
        if get_rejection_reason(f) not in ("no_name", "bad_extension")
    ]
    assert_same_rows(
        stages.extension_verdicts(spark, data_dir),
        [(f["fetch_id"], f["filename"], f in allowed_fetches) for f in fetches],
    )
    assert_same_rows(
        stages.object_names(spark, data_dir),
        [
            (
                f["fetch_id"],
                f["filename"],
                (
                    None
                    if get_rejection_reason(f) == "unsafe_name"
                    else build_object_name(f)
                ),
            )
            for f in allowed_fetches
        ],
    )


def test_fetches_load_into_warehouse_end_to_end(spark, data_dir):
    current_objects = resolve_current_objects(
        read_table_rows(data_dir, "fetched_payloads")
    )
    load = Load.of_files(
        [
            (*object_key, fetch["payload"])
            for object_key, fetch in current_objects.items()
        ],
        ".txt",
    )
    assert load.readings
    assert_same_rows(archive.collect_to_warehouse(spark, data_dir), load.table())


def test_valid_snapshots_are_compacted_to_one_line(spark, data_dir, tmp_path):
    expected = [
        (
            file["file_id"],
            file["folder"],
            file["file_name"][:-4] + "-out.txt",
            compacted_text is not None,
            compacted_text,
        )
        for file in read_table_rows(data_dir, "snapshot_files")
        if file["file_name"].endswith(("-availability.txt", "-stations.txt"))
        for compacted_text in [compacted(file["file_text"])]
    ]
    assert_same_rows(
        compaction.compact_snapshot_files(spark, data_dir, str(tmp_path)), expected
    )
    written_files = {
        (p.parent.name, p.name): p.read_text("utf-8") for p in tmp_path.glob("*/*")
    }
    assert written_files == {
        (
            folder,
            re.sub("^_", "\uf05f", name).replace(":", "\uf03a"),
        ): f"{compacted_text}\n"
        for _, folder, name, is_valid, compacted_text in expected
        if is_valid
    }


def test_export_overwrites_only_retried_files(spark, tmp_path):
    root = tmp_path / "exported"

    def archive_and_get_inodes(*fetches):
        make_fetches_df(spark, *fetches).write.mode("append").parquet(
            f"{tmp_path}/fetches"
        )
        path_args = [
            "--fetches",
            f"{tmp_path}/fetches",
            "--path",
            f"{tmp_path}/archive",
        ]
        assert main(["archive", *path_args, "--export-root", str(root)]) == 0
        return {path.name[15:]: path.stat().st_ino for path in root.glob("a/*")}

    initial_inodes = archive_and_get_inodes(
        (1, 0, "availability.txt", "<html>"),
        (2, 0, "x.json", ""),
        (3, 0, "y" * 250 + ".txt", "1"),
    )
    assert (
        initial_inodes.keys() == {"00-availability.txt", "00-x.json"}
        and archive_and_get_inodes() == initial_inodes
    )
    retry_payload = "\ufeffø\r\n"
    assert (
        archive_and_get_inodes((4, 0, "availability.txt", retry_payload))["00-x.json"]
        == initial_inodes["00-x.json"]
    )
    assert_same_rows(
        export.build_export_manifest(spark, str(root), "2024-04-03"),
        [
            (
                "a",
                f"2024-04-03-000000-{name}",
                len(data),
                hashlib.sha256(data).hexdigest(),
                feed,
            )
            for name, data, feed in [
                ("availability.txt", retry_payload.encode(), "availability"),
                ("x.json", b"", None),
            ]
        ],
    )
