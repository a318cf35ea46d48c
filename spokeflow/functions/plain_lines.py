"""Regex fast paths for lines in the feed's canonical format.

These are purely an optimization. Lines that do not match the patterns fall back to the general
parser, which would produce the same records for the lines that do.
"""

from functools import cache
from itertools import cycle

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.feeds import AVAILABILITY
from spokeflow.functions.conversions import to_utc_time
from spokeflow.functions.json_values import INNERMOST_CONTAINER, NUMBER, STRING

# Example of a plain line. Extra scalar fields may follow an entry's availability object:
#   {"stations":[{"id":7,"availability":{"bikes":3,"locks":9,"overflow_capacity":false}}],
#    "updated_at":"2024-04-01T00:00:00+00:00","refresh_rate":10.0}
_UNQUOTED_VALUE = r"[1-9]\d{0,17}+|false|0|true|-[1-9]\d{0,17}+"
_PLAIN_STRING = r'"(?:[\w :.+-]++|[^"\\{}\x00-\x1f])*+"'
_UPDATED_AT_KEY = ',"updated_at":'
_INTEGER = r"0|-?[1-9]\d{0,17}+"


def _nested_object_pattern(*value_patterns: str) -> str:
    leaves = zip(AVAILABILITY.leaves.values(), cycle(value_patterns))
    members = ",".join(f'"{leaf}":(?>{pattern})' for leaf, pattern in leaves)
    return rf'"{AVAILABILITY.nested}":\{{{members}\}}'


def _line_pattern(nested_object: str, excluded_keys: str) -> str:
    extra = rf',"(?!{excluded_keys})(\w++)":(?:{_PLAIN_STRING}|{_UNQUOTED_VALUE})(?![^}}]*"\1":)'
    entry = rf'\{{"id":[1-9]\d{{0,8}}+,{nested_object}(?:{extra})*+\}}'
    return (
        rf'\A\{{"stations":\[(?:{entry}(?:,(?=\{{)|(?=\])))++\]'
        rf'{_UPDATED_AT_KEY}"[\w:.+-]++"(?:,"refresh_rate":{NUMBER})?\}}\z'
    )


_PLAIN_LINE = _line_pattern(_nested_object_pattern(_UNQUOTED_VALUE), 'id"|availability')
_WELL_TYPED_LINE = _line_pattern(
    _nested_object_pattern(_INTEGER, _INTEGER, "false|true"),
    'id"|availability|in_service|number_of_locks|station_center',
)

# Capture groups 1 to 4 are the id and the three leaf fields.
_ENTRY_START = r'\{"id":(\d++),' + _nested_object_pattern(r"(-?\w++)")
_FLATTENED_FIELDS = "".join(
    f',"{name}":"${group}"' for group, name in enumerate(AVAILABILITY.leaves, 2)
)

_POINT = rf'\{{"latitude":{NUMBER},"longitude":{NUMBER}\}}'
_BOUNDS_ARRAY = rf'(?<=,"bounds":)\[{_POINT}(?:,{_POINT})*+\]'
# Consumes tokens, flat containers and entry separators, staying at the entry fields' nesting depth.
_ENTRY_TOKENS = (
    rf'(?:"\w++":|,|\}},\{{|[^"\[\]{{}}]++|{STRING}|{INNERMOST_CONTAINER})*+'
)
_NEXT_BOUNDS_ARRAY = (
    rf'\G((?:\A\{{"stations":\[\{{|(?!\A)){_ENTRY_TOKENS}){_BOUNDS_ARRAY}'
)


def _list_pattern(item: str) -> str:
    return f"(?:(?>{item})(?:,(?>{item}))*+)?+"


# A valid metadata line: each entry starts with its only id, center (if present) is an object, and
# other fields nest no deeper than arrays of flat objects. Only entries may start with an id.
_NAME = r'"\w{1,200}+":'
_SCALAR = (
    r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'
    + f"|{NUMBER}|true|false|null"
)
_FLAT_OBJECT = r'\{(?!"id")' + _list_pattern(f"{_NAME}(?>{_SCALAR})") + r"\}"
_ITEM = f"{_FLAT_OBJECT}|{_SCALAR}"
_VALID_METADATA_ENTRY = (
    r'\{"id":(?:[1-9]\d{0,8}+|"\d{1,9}+")'
    rf'(?:,(?!"id"|"center"){_NAME}(?>{_ITEM}|\[{_list_pattern(_ITEM)}\])|,"center":{_FLAT_OBJECT})*+\}}'
)
_VALID_METADATA_LINE = (
    rf'\A\{{"stations":\[{_list_pattern(_VALID_METADATA_ENTRY + "|null")}\]\}}\z'
)


def is_valid_metadata(column: str) -> Column:
    """Return whether a metadata line can be confirmed valid without parsing it."""
    return F.col(column).rlike(_VALID_METADATA_LINE)


def is_plain(column: str) -> Column:
    """Return whether an availability line is valid JSON that needs no special handling.

    A plain line has no errors, duplicate keys, escapes or numbers that parsing could reformat.
    """
    return F.col(column).rlike(_PLAIN_LINE)


def is_well_typed(column: str) -> Column:
    """Return whether an availability line is plain and every value fits its column type."""
    has_valid_timestamp = to_utc_time(_extract_updated_at(F.col(column))).isNotNull()
    return F.when(F.col(column).rlike(_WELL_TYPED_LINE), has_valid_timestamp).otherwise(
        False
    )


def extract_station_ids(column: str) -> Column:
    """Extract the station ids from a plain line or a valid metadata line."""
    return F.regexp_extract_all(column, F.lit(r'\{"id":"?(\d++)'))


def _extract_updated_at(line: Column) -> Column:
    return F.substring_index(
        F.substring_index(line, f']{_UPDATED_AT_KEY}"', -1), '"', 1
    )


@cache
def plain_readings(column: str) -> Column:
    """Return the final records of a plain line by flattening its text and parsing it once."""
    line = F.col(column)
    ts_field = F.concat(
        F.lit(f'{_UPDATED_AT_KEY}"'), _extract_updated_at(line), F.lit('"')
    )

    def rewrite_entries(
        text: Column, tail_pattern: str, before_ts: str, after_ts: str
    ) -> Column:
        template = F.concat(F.lit('{"id":"$1"' + before_ts), ts_field, F.lit(after_ts))
        return F.regexp_replace(text, F.lit(_ENTRY_START + tail_pattern), template)

    # An entry-level updated_at is overwritten in place with the document-level value.
    # Entries without one get it appended.
    has_entry_ts = F.substring_index(line, f"]{_UPDATED_AT_KEY}", 1).contains(
        _UPDATED_AT_KEY
    )
    ts_pattern = (
        rf"([^}}]*?){_UPDATED_AT_KEY}(?:{_PLAIN_STRING}|{_UNQUOTED_VALUE})([^}}]*+)"
    )
    updated = F.when(
        has_entry_ts, rewrite_entries(line, ts_pattern, "$5", f"$6{_FLATTENED_FIELDS}")
    )
    flattened = rewrite_entries(
        updated.otherwise(line), "([^}]*+)", f"$5{_FLATTENED_FIELDS}", ""
    )
    return F.from_json(flattened, "stations array<map<string,string>>")["stations"]


def strip_bounds(column: str) -> Column:
    """Empty a metadata line's valid ``bounds`` arrays, which dominate its size and are not loaded."""
    return F.regexp_replace(column, _NEXT_BOUNDS_ARRAY, "$1[]")
