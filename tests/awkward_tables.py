"""Small test tables covering edge cases. All data, including malformed records, is synthetic."""

import json
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = pa.timestamp("us")
_POINT_TYPE = pa.struct({"latitude": pa.float64(), "longitude": pa.float64()})
_COLUMN_TYPES = {
    "line_no": pa.int32(),
    "availability": pa.struct(
        {"bikes": pa.int64(), "locks": pa.int64(), "overflow_capacity": pa.bool_()}
    ),
    "center": _POINT_TYPE,
    "bounds": pa.list_(_POINT_TYPE),
    "updated_at": _TIMESTAMP_TYPE,
}

START_TIME = datetime(2024, 3, 4)
HUB_STATION_ID = 42
STATION_IDS = range(1, 61)


def write_all_tables(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "availability_lines": lines(rng, "availability"),
        "station_lines": lines(rng, "stations"),
        "snapshot_files": make_stored_file_rows(rng),
        "fetched_payloads": fetches(rng),
        "dock_readings": readings(rng),
        "station_records": records(rng),
        "truck_depots": make_depot_rows(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        columns = {
            key: pa.array([row[key] for row in rows], _COLUMN_TYPES.get(key))
            for key in rows[0]
        }
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")


def readings(rng: random.Random) -> list[dict]:
    """Generate readings at and around every time threshold, skewed towards the hub station."""
    gaps = [
        600,
        1200,
        1200,
        1800,
        1800,
        3600,
        3600,
        3600.000001,
        3599.999999,
        7200,
        10800,
        10801,
    ]
    delays = [0, 0, 0, 0, 5, 60, 61, 1800, 3600, 7200, 7200.000001, 90_000, -1]
    edge_case_counts = [(-1, -1), (None, 3), (3, None), (0, 0), (255, 4), (0, -1), None]
    rows, ids = [], count(1)

    def add_reading(
        station_id: int,
        updated_at: datetime | None,
        fetched_at: datetime,
        counts: tuple | None,
    ) -> None:
        overflow = rng.choice([False] * 30 + [True, None])
        row = {
            "reading_id": next(ids) * 7919 % 1_000_003,
            "station_id": station_id,
            "availability": counts and (*counts, overflow),
            "updated_at": updated_at,
            "folder": f"net-{station_id % 7 if rng.random() < 0.98 else 9}",
            "fetched_at": fetched_at,
        }
        rows.extend([row] * rng.choice([1] * 20 + [2, 3]))

    for station_id in STATION_IDS:
        event_time, bikes = START_TIME, 5
        while event_time < START_TIME + timedelta(days=8):
            if station_id == HUB_STATION_ID:
                event_time += timedelta(
                    seconds=rng.choice([0.001, 1, 7, 20, 60] * 40 + gaps)
                )
            else:
                event_time += timedelta(
                    seconds=rng.choice(gaps[:-1] if station_id % 10 == 0 else gaps)
                )
            if rng.random() < (
                0.02 if station_id % 10 == 0 or station_id == HUB_STATION_ID else 0.35
            ):
                bikes = rng.choice([0, 0, 0, 1, 2, 4, 8, 9, 12, 12])
            counts = (
                rng.choice(edge_case_counts)
                if rng.random() < 0.03
                else (bikes, 12 - bikes)
            )
            add_reading(
                station_id,
                event_time,
                event_time + timedelta(seconds=rng.choice(delays)),
                counts,
            )
            if rng.random() < 0.05:
                correction_time = rng.choice(
                    [event_time] * 4
                    + [
                        None,
                        datetime(1970, 1, 1),
                        datetime(1969, 12, 31, 23, 59, 59, 5),
                    ]
                )
                corrected_counts = rng.choice([counts, (0, 12), (7, 5), (-1, -1)])
                add_reading(
                    station_id,
                    correction_time,
                    event_time + timedelta(seconds=rng.choice(delays)),
                    corrected_counts,
                )
    return rows


def records(rng: random.Random) -> list[dict]:
    """Generate stations with clustered, identical, polar, antimeridian and invalid locations."""

    def make_location(station_id: int) -> tuple | None:
        if station_id <= 12:
            return 54.4, 89.2
        if station_id <= 16:
            return 90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)
        if station_id <= 21:
            return rng.uniform(-0.002, 0.002), rng.choice([-1, 1]) * (
                180 - rng.uniform(0, 0.003)
            )
        if station_id <= 26:
            return [None, (0.0, 0.0), (None, 3.0), (91.0, 3.0), (-33.0, 20.0)][
                station_id - 22
            ]
        spread = 0.0002 if station_id <= 34 else 0.012
        return 54.4 + rng.uniform(-spread, spread), 89.2 + rng.uniform(-spread, spread)

    def make_bounds() -> list | None:
        ring = [
            (54.4 + rng.uniform(-1, 1), 89.2 + rng.uniform(-1, 1))
            for _ in range(rng.randint(2, 7))
        ]
        return rng.choice(
            [[*ring, ring[0]]] * 5
            + [ring, [], None, [*ring, None], [(95.0, 1.0)], [(1.0, None)]]
        )

    titles = [
        "Mill Quay",
        " mill  QUAY",
        "Mill Quays",
        "Ｍill\u00a0Quay",
        "Mill 🚲uay",
        "Old Gate",
        " ",
        None,
    ]
    rows, ids = [], count(1)
    for station_id in range(4, 66):
        fetch_times = [
            START_TIME + timedelta(hours=12 * n)
            for n in range(1, 16)
            if rng.random() < 0.6
        ]
        if station_id == HUB_STATION_ID:
            fetch_times += [
                START_TIME + timedelta(days=2, seconds=10 * n) for n in range(450)
            ]
        attributes = {"center": make_location(station_id)}
        for fetched_at in fetch_times + fetch_times[:2]:
            if "title" not in attributes or rng.random() < 0.2:
                attributes |= {
                    "in_service": rng.choice([True, True, True, False, None]),
                    "title": rng.choice(titles),
                    "subtitle": rng.choice(["", "by the river", None]),
                    "number_of_locks": rng.choice(
                        [None, -1, 0, 10, 12, 15, 16, 30, 31]
                    ),
                }
            overrides = {"center": (54.5, None)} if rng.random() < 0.03 else {}
            folder = f"net-{station_id % 2 if rng.random() < 0.95 else 9}"
            rows.append(
                {
                    "record_id": next(ids) * 7919 % 100_003,
                    "station_id": station_id,
                    **attributes,
                    **overrides,
                }
                | {"bounds": make_bounds(), "folder": folder, "fetched_at": fetched_at}
            )
    return rows


def make_depot_rows() -> list[dict]:
    """Build depots, including a network whose latest rows are invalid and one with none valid."""
    entries = [
        ("net-0", (54.3, 89.1), 40),
        ("net-0", (54.41, 89.21), 2),
        ("net-0", (0.0, 0.0), 30),
        ("net-1", None, 9),
        ("net-1", (None, 89.2), -1),
        ("no stations", (1.0, 1.0), None),
    ]
    columns = ("depot_id", "folder", "center", "truck_capacity")
    return [
        dict(zip(columns, (depot_id, *entry))) for depot_id, entry in enumerate(entries)
    ]


_BOUNDS_JSON = '[{"latitude":54.10,"longitude":-8e1},{"latitude":0,"longitude":89.2}]'
_EDGE_CASE_VALUES = [
    f'{{"id":1,"bounds":{_BOUNDS_JSON}}}',
    f'[{{}},{{"id":1,"bounds":{_BOUNDS_JSON}}}]',
    "null",
    '""',
    '" "',
    '"12"',
    '" 12"',
    '"+5"',
    "12.50",
    "-0",
    "1E2",
    "1e-400",
    "true",
    '"TRUE"',
    "9223372036854775808",
    '"n/a"',
    '"two\\nlines"',
    '"null"',
    '"{}"',
    '"[1]"',
    "{}",
    "[]",
    '"a\\"b\\\\"',
    '"\\u00f8 \\ud83d\\udeb2"',
    '"x: 1.0, \\"y\\": [2]"',
    '[1.0,[null,{"k":"v"}],"s"]',
    '{"a":1,"b":{"c":[],"c":{"d":null}},"a":2.50}',
]
_EDGE_CASE_IDS = [
    '"007"',
    '"+7"',
    "-0",
    '"-3"',
    "null",
    "7.0",
    '" 7"',
    '"7\\n"',
    "2147483648",
    "[7]",
    "true",
]
_TIMESTAMPS = [
    '"2024-04-01T00:00:00+00:00"',
    '"2024-04-01T02:00:00+02:00"',
    '"2024-03-10T02:30:00.5Z"',
    '"2024-03-31T23:30:00-00:30"',
    '"2024-04-02T10:00:00.123456+05:45"',
]
_EDGE_CASE_TIMESTAMPS = [
    "null",
    "[]",
    "[null]",
    f'[{_TIMESTAMPS[0]},"x"]',
    "1712091564",
    '"2024-02-30T00:00:00Z"',
    '{"t":1}',
    '"2024-04-01T24:00:00Z"',
    '"2024-04-01 00:00:00Z"',
    '"2024-04-01T00:00:00"',
    '""',
]


def document(rng: random.Random, feed: str) -> str:
    """Generate a feed line that is usually valid but may contain edge cases or be malformed."""
    if feed == "availability" and rng.random() < 0.2:
        return make_typical_document(rng)

    def maybe_replace(
        value: str,
        alternatives: list[str] = _EDGE_CASE_VALUES,
        probability: float = 0.15,
    ) -> str:
        return rng.choice(alternatives) if rng.random() < probability else value

    def make_json_object(members: list[tuple[str, str]]) -> str:
        serialized_members = [
            f'"{name}"{maybe_replace(":", [" : "])}{value}'
            for name, value in members
            if rng.random() < 0.98
        ]
        return "{" + maybe_replace(",", [", "]).join(serialized_members) + "}"

    def make_entry() -> str:
        members = [
            (
                "id",
                maybe_replace(
                    str(rng.choice([7, rng.randint(0, 40)])), _EDGE_CASE_IDS, 0.05
                ),
            )
        ]
        if feed == "availability":
            nested_fields = [
                ("bikes", str(rng.randint(-1, 9))),
                ("locks", "4"),
                ("overflow_capacity", "false"),
            ]
            nested_key = "availability"
        else:
            nested_fields = [
                ("latitude", f"54.{rng.randint(0, 999)}0"),
                ("longitude", "89.2"),
            ]
            nested_key = "center"
            members += [
                ("in_service", maybe_replace("true")),
                ("title", maybe_replace('"Sjøbod"')),
            ]
            members += [
                ("subtitle", maybe_replace('""')),
                ("number_of_locks", maybe_replace("12")),
                ("bounds", _BOUNDS_JSON),
            ]
        nested_json = make_json_object(
            [(name, maybe_replace(value)) for name, value in nested_fields]
        )
        members.append((nested_key, maybe_replace(nested_json, probability=0.02)))
        extra_keys = [
            "note",
            "title",
            "updated_at",
            "availability_bikes",
            "station_center_lat",
            "\\u006eote",
        ]
        for _ in range(rng.choice([0, 0, 1, 3])):
            name = rng.choice(
                [
                    *extra_keys,
                    f"{nested_key}.{nested_fields[0][0]}",
                    "bounds",
                    "Note",
                    "",
                ]
            )
            members.insert(
                rng.randint(0, len(members)), (name, rng.choice(_EDGE_CASE_VALUES))
            )
        return maybe_replace(
            make_json_object(members), ["null", "null", "5", '"{}"', "[]", "{}"], 0.04
        )

    entries = "[" + ",".join(make_entry() for _ in range(rng.randint(0, 8))) + "]"
    stations = maybe_replace(entries, [make_entry(), "null", "3", '"[]"'], 0.08)
    updated_at = maybe_replace(rng.choice(_TIMESTAMPS), _EDGE_CASE_TIMESTAMPS)
    duplicate_members = [("stations", "[1]")] if rng.random() < 0.05 else []
    text = make_json_object(
        [
            *duplicate_members,
            ("stations", stations),
            ("updated_at", updated_at),
            ("refresh_rate", "10.0"),
        ]
    )
    malformed_texts = [
        text[: rng.randint(0, len(text))],
        f"{text} junk",
        f"[{text}]",
        text.replace('"', "'"),
    ]
    return maybe_replace(
        text,
        [
            *malformed_texts,
            f" \t{text}",
            f"\ufeff{text}",
            "",
            "null",
            "<html>",
            text + text,
        ],
        0.12,
    )


def make_typical_document(rng: random.Random) -> str:
    """Generate an availability line in the feed's normal format, with minor deviations at most."""
    names = ["note", "ebikes", "updated_at", "title"] * 4 + [
        "id",
        "availability_bikes",
        "stations",
    ]
    values = [
        "5",
        "-1",
        "0",
        "true",
        '""',
        '"a: b, $1 ø]"',
        '"2024-04-02T23:59:10.478+00:00"',
    ] * 3
    values += ["null", "-0", "1.50", '"}"', '"a\\"b"', "[1]"]

    def make_entry() -> str:
        counts = f'"bikes":{rng.randint(-1, 12)},"locks":10,"overflow_capacity":false'
        extras = [
            f',"{rng.choice(names)}":{rng.choice(values)}'
            for _ in range(rng.randint(-2, 3))
        ]
        return f'{{"id":{rng.randint(1, 40)},"availability":{{{counts}}}{"".join(extras)}}}'

    entries = ",".join(make_entry() for _ in range(rng.randint(1, 3)))
    return f'{{"stations":[{entries}],"updated_at":{rng.choice(_TIMESTAMPS)},"refresh_rate":15.0}}'


def _make_file_name(rng: random.Random, feed: str) -> str:
    day = rng.choice(["2024-03-31", "2024-04-01", "2024-04-02"])
    name = f"{day}-{rng.randint(0, 23):02d}{rng.randint(0, 59):02d}00-{feed}.txt"
    edge_cases = [
        name.upper(),
        f"copy of {name}",
        f"_{name}",
        name.replace(".txt", "-out.txt"),
    ]
    edge_cases += [name.replace(f"-{feed}", f"-ø+100%:[a]-{feed}"), f"{name}.gz"]
    return rng.choice(edge_cases) if rng.random() < 0.2 else name


def lines(rng: random.Random, feed: str) -> list[dict]:
    folders = [f"net {n}" for n in range(12)] + ["_é=1"]
    files = sorted(
        {(rng.choice(folders), _make_file_name(rng, feed)) for _ in range(110)}
    )
    rows, ids = [], count(1)
    for folder, file_name in files:
        landed_at = START_TIME + timedelta(hours=rng.randint(0, 30))
        for line_no in range(1, rng.choice([1, 1, 1, 2, 12]) + 1):
            rows.append(
                {
                    "line_id": next(ids) * 7919 % 100_003,
                    "folder": folder,
                    "file_name": file_name,
                }
                | {
                    "line_no": line_no,
                    "landed_at": landed_at,
                    "line_text": document(rng, feed),
                }
            )
    return rows


def _make_file_text(rng: random.Random, feed: str) -> str:
    text = document(rng, feed)
    edge_cases = [
        "12",
        "1 2",
        '"a b" ',
        "[1,]",
        " \n",
        "NaN",
        "01",
        '1,"x"',
        json.dumps({"a": " b "}, indent=2),
    ]
    return (
        rng.choice(edge_cases)
        if rng.random() < 0.1
        else text.replace('{"', '{\r\n\t"') + "\n"
    )


def make_stored_file_rows(rng: random.Random) -> list[dict]:
    feeds = ["availability", "stations"] * 50
    files = {
        (rng.choice("ab"), _make_file_name(rng, feed)): _make_file_text(rng, feed)
        for feed in feeds
    }
    files["a", "empty-stations.txt"] = ""
    return [
        {"file_id": file_id, "folder": folder, "file_name": name, "file_text": text}
        for file_id, ((folder, name), text) in enumerate(files.items())
    ]


def fetches(rng: random.Random) -> list[dict]:
    edge_case_names = [
        None,
        "",
        "txt",
        ".txt",
        "a.txt.gz",
        "a.txt ",
        "my feed.v2.JSON",
        "ø.json",
        "x.TXT",
    ]
    edge_case_names += [
        "../a/b.txt",
        "a \t/ b.txt",
        "på kafé.txt",
        "ﬁrst-availability.txt",
        "a ø b.txt",
    ]
    rows = []
    for i in range(160):
        feed = rng.choice(["availability", "stations"])
        rows.append(
            {
                "fetch_id": i * 7919 % 1009,
                "folder": rng.choice("ab"),
                "filename": (
                    rng.choice(edge_case_names) if rng.random() < 0.3 else f"{feed}.txt"
                ),
                "content_type": rng.choice(["application/json", None]),
                "fetched_at": datetime(
                    2024,
                    3,
                    rng.choice([9, 10]),
                    2,
                    30,
                    rng.randint(0, 20),
                    rng.choice([0, 5]),
                ),
                "payload": None if rng.random() < 0.05 else _make_file_text(rng, feed),
            }
        )
    return rows
