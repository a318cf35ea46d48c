"""Compare each query over the landed lines with its brute-force reference implementation."""

import json
from functools import cache

import pytest

from spokeflow.feeds import AVAILABILITY, METADATA, TABLE_COLUMNS
from spokeflow.plans import extracts, stages
from tests.brute_force import (
    FATAL_ERRORS,
    Load,
    group_by,
    format_keyed_record,
    printed,
    to_text,
    get_json_type,
)
from tests.support import assert_same_rows, to_tuples

READING_FIELDS = ["id", *AVAILABILITY.leaves, "updated_at"]
RECORD_FIELDS = [
    "id",
    "in_service",
    "title",
    "subtitle",
    "number_of_locks",
    *METADATA.leaves,
]
EXPECTED_BY_QUERY = {}

get_cached_load = cache(Load.of)


def register_expected(query):
    return lambda expected_fn: EXPECTED_BY_QUERY.setdefault(query, expected_fn)


def size(items):
    return None if items is None else len(items)


def format_entry_keys(record, feed):
    return ",".join(name for name in record.entry if name not in feed.dropped)


def get_line_key(line):
    return line.feed.name, line.row["line_id"]


def get_all_records(load):
    return [(line.feed, record) for line in load.lines for record in line.records]


def rejects(lines):
    for line in lines:
        if line.reason:
            source_fields = (
                line.row[name] for name in ("line_id", "folder", "file_name")
            )
            yield *source_fields, line.reason, line.fault_pos, line.reason in FATAL_ERRORS


@register_expected(extracts.availability_readings)
def readings(load):
    for r in load.readings:
        yield *r.place, r.key, *map(r.fields.get, READING_FIELDS), format_entry_keys(
            r, AVAILABILITY
        )


@register_expected(extracts.metadata_records)
def records(load):
    for r in load.records:
        yield *r.place, r.key, *map(r.fields.get, RECORD_FIELDS), format_entry_keys(
            r, METADATA
        )


@register_expected(extracts.first_metadata_records)
def first_records(load):
    records_by_key = group_by(load.records, lambda record: record.key)
    for key, r in load.first.items():
        yield key, r.line["file_name"], *r.place, *map(
            r.fields.get, RECORD_FIELDS
        ), len(records_by_key[key])


@register_expected(extracts.availability_rejects)
def availability_rejects(load):
    return rejects(load.availability)


@register_expected(extracts.metadata_rejects)
def metadata_rejects(load):
    return rejects(load.metadata)


@register_expected(extracts.cogroup_dump)
def group_sizes(load):
    grouped_feeds = [
        group_by(feed_records, lambda record: record.key)
        for feed_records in (load.readings, load.records)
    ]
    for key in grouped_feeds[0] | grouped_feeds[1]:
        timestamps = {r.fields["updated_at"] for r in grouped_feeds[0][key]} - {None}
        titles = {r.fields.get("title") for r in grouped_feeds[1][key]} - {None}
        sizes = (len(records_by_key[key]) for records_by_key in grouped_feeds)
        yield key, *sizes, min(timestamps, default=None), max(
            timestamps, default=None
        ), len(titles)


@register_expected(stages.parsed_lines)
def parsed(load):
    for line in load.lines:
        json_types = (
            get_json_type(line.document.get(name))
            for name in ("stations", "updated_at")
        )
        yield *get_line_key(line), line.well_formed, *json_types


@register_expected(stages.well_formed_lines)
def well_formed(load):
    well_formed_lines = [line for line in load.lines if line.well_formed]
    return [
        (*get_line_key(line), line.row["folder"], line.row["file_name"])
        for line in well_formed_lines
    ]


@register_expected(stages.coerced_members)
def coerced(load):
    return [
        (*get_line_key(line), size(line.entries), size(line.times))
        for line in load.lines
    ]


@register_expected(stages.valid_prefixes)
def prefixes(load):
    for line in load.lines:
        yield *get_line_key(line), size(line.entries), (
            None if line.entries is None else len(line.kept)
        )


@register_expected(stages.faulty_lines)
def faulty(load):
    for line in load.lines:
        if line.reason:
            error_fields = line.reason, line.fault_pos, line.reason in FATAL_ERRORS
            yield *get_line_key(line), *error_fields, line.row["line_text"]


@register_expected(stages.all_entries)
def entries(load):
    for line in load.lines:
        for pos, entry in enumerate(line.entries or []):
            yield *get_line_key(line), pos, (
                ",".join(entry) if isinstance(entry, dict) else None
            )


@register_expected(stages.non_null_entries)
def non_null(load):
    return [(*record.place, ",".join(record.entry)) for record in load.records]


@register_expected(stages.station_keys)
def keys(load):
    return [
        (feed.name, *r.place, r.fields["id"], r.key)
        for feed, r in get_all_records(load)
    ]


@register_expected(stages.remaining_fields)
def remaining(load):
    return [
        (feed.name, *r.place, format_entry_keys(r, feed))
        for feed, r in get_all_records(load)
    ]


@register_expected(stages.lifted_counts)
def counts(load):
    return [(*r.place, *map(r.fields.get, AVAILABILITY.leaves)) for r in load.readings]


@register_expected(stages.lifted_centers)
def centers(load):
    return [(*r.place, *map(r.fields.get, METADATA.leaves)) for r in load.records]


@register_expected(stages.stamped_times)
def stamps(load):
    for r in load.readings:
        yield *r.place, to_text(r.entry.get("updated_at")), r.fields["updated_at"]


@register_expected(stages.matched_readings)
def matches(load):
    for r in load.readings:
        record = load.first.get(r.key)
        yield *r.place, r.key, record is not None, record and record.fields.get("title")


@register_expected(stages.merged_records)
def merged(load):
    return [(*r.place, printed(load.merged(r))) for r in load.readings]


@register_expected(stages.completed_records)
def completed(load):
    for r in load.readings:
        fields = load.completed(r)
        yield *r.place, *map(fields.get, TABLE_COLUMNS), ",".join(fields)


@register_expected(stages.record_lines)
def text_lines(load):
    return [(*r.place, printed(load.completed(r))) for r in load.readings]


@register_expected(stages.keyed_lines)
def keyed(load):
    return [
        (feed.name, *r.place, format_keyed_record(r))
        for feed, r in get_all_records(load)
    ]


@register_expected(stages.written_joined_text)
def written_text(load):
    return load.text_lines()


@register_expected(stages.written_readings)
def written_readings(load):
    return [(format_keyed_record(reading),) for reading in load.readings]


@register_expected(stages.written_metadata)
def written_metadata(load):
    return [(format_keyed_record(record),) for record in load.records]


@register_expected(stages.appended_rows)
@register_expected(stages.table_rows)
def table(load):
    return load.table()


@pytest.mark.parametrize("query", EXPECTED_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_brute_force(result, data_dir, query):
    expected = list(EXPECTED_BY_QUERY[query](get_cached_load(data_dir)))
    assert expected
    assert_same_rows(result, expected)


def test_station_groups_contain_all_records_with_bounded_page_size(spark, sample_dir):
    load = get_cached_load(sample_dir)
    pages = to_tuples(stages.station_groups(spark, sample_dir))
    for column_index, feed_records in [(3, load.readings), (4, load.records)]:
        actual = [
            (page[0], printed(fields))
            for page in pages
            for fields in json.loads(page[column_index])
        ]
        assert sorted(actual) == sorted(
            (record.key, printed(record.fields)) for record in feed_records
        )
    assert max(page[2] for page in pages) > 1
    assert max(len(json.loads(page[3])) for page in pages) < 1200
