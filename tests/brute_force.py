"""Pure-Python reference logic for feed lines and fetched files, used to verify Spark's results."""

import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime

from spokeflow.feeds import AVAILABILITY, FEEDS, METADATA, TABLE_COLUMNS, Feed
from spokeflow.sources.tables import LINE_TABLES
from tests.support import read_table_rows

FATAL_ERRORS = {"not_object", "empty_updated_at", "bad_id"}
_JSON_WHITESPACE = " \t\r\n"


class RawNumber(str):
    """A JSON number preserved as its source text."""


def _reject_constant(constant: str):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=RawNumber, parse_float=RawNumber, parse_constant=_reject_constant
)


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def printed(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ", ".join(f"{name}={printed(item)}" for name, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ", ".join(map(printed, value)) + "]"
    # A lone surrogate is valid in a JSON escape but cannot be encoded as UTF-8, so it becomes "?".
    return (
        value.encode(errors="replace").decode()
        if isinstance(value, str)
        else json.dumps(value)
    )


def to_text(value) -> str | None:
    return None if value is None else printed(value)


def get_json_type(value) -> str:
    names = {
        RawNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return names.get(type(value), "null")


def as_list(value) -> list | None:
    return value if value is None or isinstance(value, list) else [value]


def parse_integer(text: str, bits: int) -> int | None:
    is_valid = re.fullmatch("[+-]?[0-9]+", text) and int(text) in range(
        -(2 ** (bits - 1)), 2 ** (bits - 1)
    )
    return int(text) if is_valid else None


def cast_text(text: str | None, data_type: str):
    if text is None or data_type == "string":
        return text
    if data_type == "bigint":
        return parse_integer(text, 64)
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text.lower())
    try:
        if data_type == "double":
            return float(text) if _DECODER.decode(text) == text else None
        iso_match = re.fullmatch(
            r"[-0-9]{10}T[:0-9]{8}(\.[0-9]{1,6})?(Z|[+-]\d\d:\d\d)", text
        )
        return iso_match and datetime.fromisoformat(text).astimezone(UTC).replace(
            tzinfo=None
        )
    except ValueError:
        return None


@dataclass
class Record:
    line: dict
    pos: int
    entry: dict
    fields: dict

    @property
    def key(self) -> int:
        return int(self.entry["id"])

    @property
    def place(self) -> tuple:
        return self.line["line_id"], self.pos


class ParsedLine:
    """A parsed feed line with its JSON document, first validation error and records."""

    def __init__(self, row: dict, feed: Feed) -> None:
        self.row, self.feed = row, feed
        try:
            value, _ = _DECODER.raw_decode(row["line_text"].lstrip(_JSON_WHITESPACE))
        except ValueError:
            value = None
        self.well_formed = isinstance(value, dict)
        self.document = value if self.well_formed else {}
        self.entries = as_list(self.document.get("stations"))
        self.times = as_list(self.document.get("updated_at"))
        entries = enumerate(self.entries or [])
        self.faults = [
            (reason, pos) for pos, e in entries for reason in self._faults(e)[:1]
        ]
        if self.entries is None:
            self.faults = [("no_stations" if self.well_formed else "bad_json", None)]
        self.reason, self.fault_pos = self.faults[0] if self.faults else (None, None)
        self.kept = (self.entries or [])[: self.fault_pos]
        self.records = [
            Record(row, pos, e, self._fields(e)) for pos, e in enumerate(self.kept) if e
        ]

    def recoverable(self) -> list[Record]:
        """Return records for the valid entries after the first validation error."""
        remaining = list(enumerate(self.entries or []))[len(self.kept) :]
        return [
            Record(self.row, pos, e, self._fields(e))
            for pos, e in remaining
            if not self._faults(e)
        ]

    def _faults(self, entry) -> list[str]:
        if entry is None:
            return ["null_station"] if self.feed == AVAILABILITY else []
        if not isinstance(entry, dict):
            return ["not_object"]
        nested_type = get_json_type(entry.get(self.feed.nested, {}))
        checks = {
            "no_id": entry.get("id") is None,
            "null_nested": nested_type == "null",
            "not_object": nested_type != "object",
            "no_updated_at": self.feed == AVAILABILITY and self.times is None,
            "empty_updated_at": self.feed == AVAILABILITY and self.times == [],
            "bad_id": parse_integer(printed(entry.get("id")), 32) is None,
        }
        return [reason for reason, failed in checks.items() if failed]

    def _fields(self, entry: dict) -> dict:
        nested = entry.get(self.feed.nested, {})
        flattened = {
            name: nested.get(leaf, "") for name, leaf in self.feed.leaves.items()
        }
        timestamp_field = (
            {"updated_at": self.times[0]} if self.feed == AVAILABILITY else {}
        )
        fields = entry | flattened | timestamp_field
        return {
            name: to_text(fields[name])
            for name in fields
            if name not in self.feed.dropped
        }


class Load:
    """Expected result of joining the given availability and metadata rows."""

    def __init__(self, availability: Iterable[dict], metadata: Iterable[dict]) -> None:
        self.availability = [ParsedLine(row, AVAILABILITY) for row in availability]
        self.metadata = [ParsedLine(row, METADATA) for row in metadata]
        self.lines = self.availability + self.metadata
        self.readings = [
            record for line in self.availability for record in line.records
        ]
        self.records = [record for line in self.metadata for record in line.records]
        self.first = {
            key: min(
                group,
                key=lambda r: (
                    r.line["file_name"],
                    r.line["folder"],
                    r.line["line_no"],
                    r.pos,
                ),
            )
            for key, group in group_by(self.records, lambda record: record.key).items()
        }

    @classmethod
    def of(cls, data_dir: str) -> "Load":
        return cls(
            *(read_table_rows(data_dir, LINE_TABLES[feed.name]) for feed in FEEDS)
        )

    @classmethod
    def of_files(cls, files: Iterable[tuple[str, str, str]], suffix: str) -> "Load":
        """Build a ``Load`` from ``(folder, file_name, text)`` tuples.

        Only valid JSON files named ``*-<feed><suffix>`` are included.
        """
        rows = [
            {"folder": folder, "file_name": name, "line_no": 1, "line_text": text}
            for folder, name, text in files
            if compacted(text) is not None
        ]
        return cls(
            *(
                [r for r in rows if r["file_name"].endswith(f"-{f.name}{suffix}")]
                for f in FEEDS
            )
        )

    def merged(self, reading: Record) -> dict:
        return reading.fields | (
            self.first[reading.key].fields if reading.key in self.first else {}
        )

    def completed(self, reading: Record) -> dict:
        return dict.fromkeys(TABLE_COLUMNS, "") | self.merged(reading)

    def typed(self, reading: Record) -> tuple:
        fields = self.merged(reading)
        return tuple(
            cast_text(fields.get(name), data_type)
            for name, data_type in TABLE_COLUMNS.items()
        )

    def table(self) -> list[tuple]:
        return [self.typed(reading) for reading in self.readings]

    def upserted(self) -> list[tuple]:
        sorted_readings = sorted(
            self.readings, key=lambda r: (r.line["landed_at"], *r.place)
        )
        rows = [
            (*self.typed(reading), reading.line["line_id"])
            for reading in sorted_readings
        ]
        return list({(row[0], row[-2]): row for row in rows if row[-2]}.values())

    def text_lines(self) -> list[tuple]:
        return [(printed(self.completed(reading)),) for reading in self.readings]


def format_keyed_record(record: Record) -> str:
    return f"KV{{{record.key}, {printed(record.fields)}}}"


def compacted(text: str) -> str | None:
    try:
        _DECODER.decode(text)
    except ValueError:
        return None
    return "".join(re.findall(r'"(?:\\.|[^"\\])*"|[^ \t\r\n]', text))


def sanitize_filename(filename: str) -> str:
    ascii_name = (
        unicodedata.normalize("NFKD", filename).encode("ascii", "ignore").decode()
    )
    return re.sub(r"[^\w.-]", "", "_".join(ascii_name.replace("/", " ").split())).strip(
        "._"
    )


def get_rejection_reason(fetch: dict) -> str | None:
    if fetch["filename"] is None:
        return "no_name"
    if not fetch["filename"].lower().endswith((".txt", ".json")):
        return "bad_extension"
    if "." not in sanitize_filename(fetch["filename"]):
        return "unsafe_name"
    return "no_payload" if fetch["payload"] is None else None


def build_object_name(fetch: dict) -> str:
    return (
        f"{fetch['fetched_at']:%Y-%m-%d-%H%M%S}-{sanitize_filename(fetch['filename'])}"
    )


def resolve_current_objects(fetches: Iterable[dict]) -> dict[tuple, dict]:
    """Return the latest accepted fetch for each ``(folder, object_name)``."""
    sorted_fetches = sorted(
        fetches, key=lambda fetch: (fetch["fetched_at"], fetch["fetch_id"])
    )
    return {
        (f["folder"], build_object_name(f)): f
        for f in sorted_fetches
        if get_rejection_reason(f) is None
    }
