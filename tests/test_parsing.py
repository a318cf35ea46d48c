"""Tests for parsing, reject reasons and flattening. All lines, valid or malformed, are synthetic."""

import json
import random
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY, FEEDS, METADATA
from spokeflow.functions import json_values
from spokeflow.functions.conversions import convert
from spokeflow.functions.plain_lines import is_plain
from spokeflow.operators.documents import get_rejected_snapshots
from spokeflow.operators.enrich import enrich_availability, fill_defaults, merge_records
from spokeflow.operators.extract import (
    extract_availability,
    extract_metadata,
    extract_records,
    read_documents,
)
from spokeflow.operators.formats import (
    format_joined_text,
    format_keyed_text,
    format_record_text,
)
from tests import awkward_tables, brute_force
from tests.support import assert_same_rows, to_tuples

T = '"updated_at":"2024-01-01T00:00:00+00:00"'

# Each case is an input line, then the expected (keys, reject reason) for availability and metadata.
CASES = [
    ('{"stations":[{"id":1},{"id":2}],T}', ([1, 2], None), ([1, 2], None)),
    ('{"stations":{"id":1},T}', ([1], None), ([1], None)),
    ('{"stations":[],T}', ([], None), ([], None)),
    ("{T}", ([], "no_stations"), ([], "no_stations")),
    ('{"stations":[{"id":1},null,{"id":3}],T}', ([1], "null_station"), ([1, 3], None)),
    ('{"stations":[{"id":1},{},{"id":"x"}],T}', ([1], "no_id"), ([1], "no_id")),
    (
        '{"stations":[{"id":1},{"id":2,"availability":null}],T}',
        ([1], "null_nested"),
        ([1, 2], None),
    ),
    (
        '{"stations":[{"id":1},{"id":2,"center":null}],T}',
        ([1, 2], None),
        ([1], "null_nested"),
    ),
    ('{"stations":[{"id":1,"center":"{}"}],T}', ([1], None), ([], "not_object")),
    ('{"stations":[{"id":1}]}', ([], "no_updated_at"), ([1], None)),
    ('{"stations":[{"id":1}],"updated_at":["a","b"]}', ([1], None), ([1], None)),
    ('{"stations":[{"id":1}],"updated_at":[]}', ([], "empty_updated_at"), ([1], None)),
    (
        '{"stations":[{"id":"007"},{"id":"+8"},{"id":-9}],T}',
        ([7, 8, -9], None),
        ([7, 8, -9], None),
    ),
    ('{"stations":[{"id":" 7"}],T}', ([], "bad_id"), ([], "bad_id")),
    ('{"stations":[{"id":7.0}],T}', ([], "bad_id"), ([], "bad_id")),
    ('{"stations":[{"id":2147483648}],T}', ([], "bad_id"), ([], "bad_id")),
    ('{"stations":[{"id":1},5],T}', ([1], "not_object"), ([1], "not_object")),
    ('{"stations":[{"id":1},{"id":1}],T}', ([1, 1], None), ([1, 1], None)),
    ('{"stations":[{"id":1,"id":2}],T}', ([2], None), ([2], None)),
    (
        '{"stations":[{"id":1}],T,"stations":null}',
        ([], "no_stations"),
        ([], "no_stations"),
    ),
    ('{"stations":[{"id":1}],T,"unparsed":"x"} junk', ([1], None), ([1], None)),
    ('{"stations":[{"id":1},', ([], "bad_json"), ([], "bad_json")),
    ('{"stations":[{"id":1}],T,1.5:2}', ([], "bad_json"), ([], "bad_json")),
    ('{"stations":[{"id":1}],T,"rate":NaN}', ([], "bad_json"), ([], "bad_json")),
    ('[{"stations":[{"id":1}],T}]', ([], "bad_json"), ([], "bad_json")),
    ("{'stations':[{'id':1}]}", ([], "bad_json"), ([], "bad_json")),
    ("", ([], "bad_json"), ([], "bad_json")),
]

_JSON_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | st.text(max_size=8),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(max_size=3), children, max_size=3),
    max_leaves=8,
)


def make_lines_df(spark, texts):
    rows = [
        (line_id, "net", "file", line_id, text) for line_id, text in enumerate(texts)
    ]
    schema = (
        "line_id bigint, folder string, file_name string, line_no int, line_text string"
    )
    return spark.createDataFrame(rows, schema)


def assert_extraction_matches_brute_force(spark, texts, feed):
    documents_df = read_documents(make_lines_df(spark, texts), feed)
    lines = [
        brute_force.ParsedLine({"line_id": n, "line_text": t}, feed)
        for n, t in enumerate(texts)
    ]
    assert_same_rows(
        get_rejected_snapshots(documents_df, feed).select("line_text", "reason", "pos"),
        [
            (line.row["line_text"], line.reason, line.fault_pos)
            for line in lines
            if line.reason
        ],
    )
    assert_same_rows(
        format_keyed_text(extract_records(documents_df)).select(
            "line_id", "pos", "value"
        ),
        [
            (*record.place, brute_force.format_keyed_record(record))
            for line in lines
            for record in line.records
        ],
    )


def mutate_text(rng, text):
    offset = rng.randrange(len(text) + 1)
    return (
        text[:offset]
        + rng.choice(['"', "\\", ",", ":", "0", ".", "e", "-", "}", "]", "\t", ""])
        + text[offset + rng.randint(0, 1) :]
    )


@pytest.mark.parametrize(("feed", "column"), [(AVAILABILITY, 1), (METADATA, 2)])
def test_extracts_expected_keys_and_reject_reasons(spark, feed, column):
    documents_df = read_documents(
        make_lines_df(spark, [case[0].replace("T", T) for case in CASES]), feed
    )
    keys = sorted(
        to_tuples(extract_records(documents_df).select("line_id", "pos", "station_key"))
    )
    reasons = dict(
        to_tuples(
            get_rejected_snapshots(documents_df, feed).select("line_id", "reason")
        )
    )
    for index, case in enumerate(CASES):
        actual = [key for line_id, _, key in keys if line_id == index], reasons.get(
            index
        )
        assert actual == case[column], case[0]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_extraction_of_fuzzed_lines_matches_brute_force(spark, feed):
    rng = random.Random(5)
    texts = [
        mutate_text(rng, awkward_tables.document(rng, feed.name)) for _ in range(4000)
    ]
    assert_extraction_matches_brute_force(spark, texts, feed)


def test_plain_line_fast_path_matches_brute_force(spark):
    rng = random.Random(7)
    texts = [awkward_tables.make_typical_document(rng) for _ in range(1000)]
    fast_path_count = make_lines_df(spark, texts).where(is_plain("line_text")).count()
    assert 300 < fast_path_count < len(texts)
    mutated_texts = [mutate_text(rng, text) for text in texts * 8]
    assert_extraction_matches_brute_force(spark, texts + mutated_texts, AVAILABILITY)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(_JSON_STRATEGY, min_size=20, max_size=30), st.booleans())
def test_formats_arbitrary_json_values(spark, values, ensure_ascii):
    documents = [{"stations": [{"id": 1, "extra": value}]} for value in values]
    texts = [json.dumps(document, ensure_ascii=ensure_ascii) for document in documents]
    assert_extraction_matches_brute_force(spark, texts, METADATA)


def test_long_and_deeply_nested_values_are_not_truncated(spark):
    entry = {
        "id": 1,
        "subtitle": 'a"\\' * 300_000,
        "deep": json.loads("[" * 60 + "]" * 60),
    }
    stations = [
        {"id": station_id, "center": {"latitude": 0.5}} for station_id in range(20_000)
    ]
    texts = [
        json.dumps({"stations": [entry, *stations]}),
        '{"stations":"' + '\\"' * 200_000,
    ]
    assert_extraction_matches_brute_force(spark, texts, METADATA)
    template = '{"id":1,"availability":{"bikes":1,"locks":2,"overflow_capacity":true},"note":"%s"}'
    entries = ",".join([template % ("é " * 100_000), *[template % ""] * 20_000])
    assert_extraction_matches_brute_force(
        spark, [f'{{"stations":[{entries}],{T}}}'], AVAILABILITY
    )


def test_json_minification_accepts_exactly_one_value_and_is_idempotent(spark):
    rng = random.Random(6)
    texts = [
        mutate_text(rng, awkward_tables.document(rng, "stations")) for _ in range(2000)
    ]
    texts += [
        "",
        " ",
        "null",
        ' "a b"\n',
        "1 2",
        "1,2",
        '1,"x"] ',
        "[1]]",
        "1e999",
        "{}\x0b",
        "[\n]",
    ]
    text_col = F.col("line_text")
    minified = F.when(
        json_values.is_single_json_value(text_col), json_values.minify_json(text_col)
    )
    assert_same_rows(
        make_lines_df(spark, texts).select(
            text_col, minified, json_values.minify_json(minified)
        ),
        [(t, brute_force.compacted(t), brute_force.compacted(t)) for t in texts],
    )


def test_metadata_overrides_shared_fields_even_when_null(spark):
    availability_json = '{"stations":[{"id":"007","note":"a","availability":{"bikes":3,"locks":null}},{"id":8}],T}'
    metadata_json = '{"stations":[{"id":7,"title":"Sjøbod","note":null,"center":{"latitude":60.50}},{"id":9}]}'
    joined_df = enrich_availability(
        extract_availability(make_lines_df(spark, [availability_json.replace("T", T)])),
        extract_metadata(
            make_lines_df(
                spark, [metadata_json, metadata_json.replace("Sjøbod", "later")]
            )
        ),
    )
    time = "updated_at=2024-01-01T00:00:00+00:00"
    expected = [
        "{id=7, in_service=, title=Sjøbod, subtitle=, number_of_locks=, station_center_lat=60.50, "
        "station_center_lon=, availability_bikes=3, availability_locks=null, "
        f"availability_overflow_capacity=, {time}, note=null}}",
        "{id=8, in_service=, title=, subtitle=, number_of_locks=, station_center_lat=, "
        "station_center_lon=, availability_bikes=, availability_locks=, "
        f"availability_overflow_capacity=, {time}}}",
    ]
    stepwise_df = format_record_text(fill_defaults(merge_records(joined_df)))
    for lines_df in (stepwise_df, format_joined_text(joined_df)):
        assert_same_rows(lines_df.select("value"), [(line,) for line in expected])


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "bigint",
            {"+007": 7, "-9223372036854775808": -(2**63)},
            [" 1", "1\n", "1.0", "١", str(2**63)],
        ),
        (
            "double",
            {"-0.50": -0.5, "1E2": 100.0, "3": 3.0},
            ["NaN", "+1", ".5", "1.", "01", "1d"],
        ),
        ("boolean", {"TRUE": True, "faLse": False}, ["1", "yes", " true", "falſe"]),
        (
            "timestamp_ntz",
            {
                "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
                "2024-03-10T02:30:00.25-00:30": datetime(2024, 3, 10, 3, 0, 0, 250_000),
                "2024-03-01T00:00:00+05:45": datetime(2024, 2, 29, 18, 15),
            },
            [
                "2024-02-30T00:00:00Z",
                "2024-03-01T24:00:00Z",
                "2024-03-01T23:59:60Z",
                "2024-03-01T00:00:00",
                "2024-03-01T00:00:00.1234567Z",
                "2024-03-01T00:00:00+01:60",
            ],
        ),
    ],
)
def test_conversions_are_strict(spark, kind, fitting, unfit):
    expected = fitting | dict.fromkeys([*unfit, ""])
    converted_df = make_lines_df(spark, expected).select(
        "line_text", convert(F.col("line_text"), kind)
    )
    assert_same_rows(converted_df, expected.items())
