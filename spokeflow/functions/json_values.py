"""Schemaless JSON parsing with ``from_json`` that preserves each value's type and source text.

When reading values as strings, ``from_json`` returns the same text for ``"12"`` and ``12`` and
normalizes ``1.50`` to ``1.5``. ``mark_values`` prevents both before parsing: it prefixes every
string value with a space, and turns every number that could be normalized into a string with a
trailing space. The first character of such a *marked value* then identifies its JSON type; SQL
null represents JSON null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.records import last_value_wins, format_record

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
VALUE_MARKER = " "
NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+"

# All quantifiers are possessive, so matching takes linear time and constant stack on any input.
_STRING_BODY = r'(?:\w++|[^"\\]|\\.)*+'
STRING = f'"{_STRING_BODY}"'
_NAME = rf'[,{{]*+"\w++":|{STRING}\s*+:'
_SKIPPED_TOKEN = rf'{_NAME}|[^"\d-]++|(?:0|-?+[1-9]\d{{0,17}}+)(?![.eE\d])'
_NEXT_VALUE_TO_MARK = (
    rf'\G((?:{_SKIPPED_TOKEN})*+)(?:({NUMBER})(?!\s*+:)|"({_STRING_BODY})")'
)
INNERMOST_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{STRING})*+[\]}}]'
_INNERMOST_OR_OTHER = rf'{INNERMOST_CONTAINER}|{STRING}|[^"\[{{]++|.'


def mark_values(json_text: Column) -> Column:
    """Mark the values in JSON text. Valid JSON stays valid and malformed JSON stays malformed."""
    return F.regexp_replace(json_text, _NEXT_VALUE_TO_MARK, f'$1"$2{VALUE_MARKER}$3"')


def is_object(value: Column) -> Column:
    return value.startswith("{")


def is_array(value: Column) -> Column:
    return value.startswith("[")


def json_type(value: Column) -> Column:
    """Return the JSON type of a marked value."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(VALUE_MARKER), "string")
        .when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(value.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def elements(value: Column) -> Column:
    """Parse a JSON array into one string per element."""
    return F.from_json(value, "array<string>", STRICT_JSON_OPTIONS)


def members(value: Column) -> Column:
    """Parse a marked object into a map of marked values. Return null for any other value."""
    parsed = F.from_json(value, "map<string,string>", STRICT_JSON_OPTIONS)
    # Wrap in a one-element array so the JSON is parsed once, however often the result is used.
    return F.when(is_object(value), F.transform(F.array(parsed), last_value_wins)[0])


def scalar_text(value: Column) -> Column:
    """Return a marked string without its marker, or the source text of a number or boolean."""
    return F.when(value.startswith(VALUE_MARKER), F.substr(value, F.lit(2))).otherwise(
        F.rtrim(value)
    )


def format_value(value: Column) -> Column:
    """Format a marked value as text: objects as ``{name=text}`` and arrays as ``[text, text]``."""
    is_nested = is_object(value) | is_array(value)
    return F.when(is_nested, _format_nested_value(value)).otherwise(scalar_text(value))


def _format_nested_value(value: Column) -> Column:
    """Format a nested value bottom-up, turning the innermost containers into marked strings."""

    def format_innermost(text: Column, _: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_INNERMOST_OR_OTHER), 0)
        formatted = F.concat_ws("", F.transform(tokens, _format_if_container))
        return F.when(text.startswith('"'), text).otherwise(formatted)

    def unquote(text: Column) -> Column:
        return F.substr(elements(F.concat(F.lit("["), text, F.lit("]")))[0], F.lit(2))

    max_depth = F.regexp_count(value, F.lit(r"[\[{]"))
    return F.aggregate(
        F.sequence(F.lit(1), max_depth), value, format_innermost, unquote
    )


def _format_if_container(piece: Column) -> Column:
    object_text = format_record(
        F.transform_values(members(piece), lambda _, item: scalar_text(item))
    )
    items = F.array_join(F.transform(elements(piece), scalar_text), ", ", "null")
    text = F.when(is_object(piece), object_text).otherwise(
        F.concat(F.lit("["), items, F.lit("]"))
    )
    quoted = F.btrim(
        F.to_json(F.array(F.concat(F.lit(VALUE_MARKER), text))), F.lit("[]")
    )
    return F.when(piece.rlike(r"(?s)^[\[{]."), quoted).otherwise(piece)


def is_single_json_value(text: Column) -> Column:
    """Return whether unmarked ``text`` is exactly one strict JSON value, ignoring outer whitespace.

    ``from_json`` ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with its own digest as a sentinel, which the text cannot contain. The
    sentinel must be parsed as the second of exactly two elements.
    """
    digest = F.md5(text)
    parsed = elements(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    return F.slice(parsed, 2, 2).eqNullSafe(F.array(digest))


def minify_json(text: Column) -> Column:
    """Remove whitespace outside string literals from valid JSON text."""
    return F.regexp_replace(text, rf'\G((?:[^" \t\r\n]++|{STRING})*+)[ \t\r\n]++', "$1")
