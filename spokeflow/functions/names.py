"""Validation, normalization and matching of snapshot file names and station names."""

import re
from collections.abc import Collection
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.feeds import Feed

# The extensions that the collector accepts, and the suffixes of a feed's files before and after
# compaction.
ALLOWED_EXTENSIONS = ("txt", "json")
SNAPSHOT_SUFFIX = ".txt"
COMPACTED_SUFFIX = "-out.txt"

# The first three characters are illegal in a Hadoop path segment. Spark skips names that start with
# one of the other two, and skips or decompresses names with the suffixes in the pattern.
_RESERVED_CHARS = "/:\0._"
_UNSAFE_NAME_PATTERN = re.compile(
    r"[/:\0]|\A[._]|\.(?=(_COPYING_|bz2|deflate|gz|gzip|lz4|snappy|zstd?)\Z)"
)
_ESCAPE_MAP = {char: chr(0xF000 + ord(char)) for char in _RESERVED_CHARS}
_EMPTY_NAME_PLACEHOLDER = "\uf0ff"


def stored_name(name: str) -> str:
    """Encode a file or folder name for storage. Nearly all names are returned unchanged.

    Only characters that would prevent Spark from reading the file are replaced, each by a code
    point from Unicode's private use area. Unlike an escape sequence, that cannot be mistaken for
    a real name.
    """
    return (
        _UNSAFE_NAME_PATTERN.sub(lambda match: _ESCAPE_MAP[match[0]], name)
        or _EMPTY_NAME_PLACEHOLDER
    )


def decode_stored_name(encoded_name: Column) -> Column:
    """Decode a name encoded by ``stored_name``."""
    return F.translate(
        encoded_name,
        "".join(_ESCAPE_MAP.values()) + _EMPTY_NAME_PLACEHOLDER,
        _RESERVED_CHARS,
    )


def normalize_unicode(text: Column, form: str) -> Column:
    """Convert ``text`` to a Unicode normal form. Uses a pandas UDF as Spark has no built-in."""
    return F.pandas_udf(lambda values: values.str.normalize(form), "string")(text)


def has_extension(
    name: Column, extensions: Collection[str] = ALLOWED_EXTENSIONS
) -> Column:
    """Return whether the text after the name's last dot is in ``extensions``, ignoring case."""
    return name.contains(".") & F.lower(F.substring_index(name, ".", -1)).isin(
        *extensions
    )


def sanitize_file_name(name: Column) -> Column:
    """Reduce a file name to safe ASCII characters, preventing path traversal."""
    ascii_only = F.regexp_replace(normalize_unicode(name, "NFKD"), r"[^\x00-\x7f]+", "")
    underscored = F.regexp_replace(ascii_only, r"[/\p{javaWhitespace}]+", "_")
    return F.btrim(F.regexp_replace(underscored, r"[^A-Za-z0-9_.-]+", ""), F.lit("._"))


def format_time_prefix(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``YYYY-MM-DD-HHMMSS``."""
    return F.translate(F.substring(timestamp.cast("string"), 1, 19), " :", "-")


def extract_date_prefix(file_name: Column) -> Column:
    """Return the ``YYYY-MM-DD`` prefix of a file name, or null if it has none."""
    return F.regexp_substr(file_name, F.lit(r"\A\d{4}-\d\d-\d\d"))


def has_time_prefix(file_name: Column) -> Column:
    return file_name.rlike(r"\A\d{4}-\d\d-\d\d-\d{6}-")


def is_feed_file(file_name: Column, feed: Feed) -> Column:
    """Return whether the name has the suffix that the collector uses for the feed's snapshots."""
    return file_name.endswith(f"-{feed.name}{SNAPSHOT_SUFFIX}")


def compacted_name(file_name: Column) -> Column:
    stem = F.left(file_name, F.length(file_name) - len(SNAPSHOT_SUFFIX))
    return F.concat(stem, F.lit(COMPACTED_SUFFIX))


def uncompacted_name(file_name: Column) -> Column:
    stem = F.left(file_name, F.length(file_name) - len(COMPACTED_SUFFIX))
    return F.concat(stem, F.lit(SNAPSHOT_SUFFIX))


def normalize_title(title: Column) -> Column:
    """Normalize the case, whitespace and Unicode form of a station title."""
    lowercased = F.lower(normalize_unicode(title, "NFKC"))
    return F.trim(
        F.regexp_replace(lowercased, r"[\p{IsWhite_Space}\p{javaWhitespace}]+", " ")
    )


def segment_index_keys(name: Column, max_edits: int) -> Column:
    """Return a blocking key for each of the name's ``max_edits + 1`` segments.

    By the pigeonhole principle, ``max_edits`` edits leave at least one segment unchanged.
    """
    segment_indices = F.sequence(F.lit(0), F.lit(max_edits))
    return F.transform(
        segment_indices,
        lambda i: _segment_key(name, F.length(name), i, F.lit(0), max_edits),
    )


def segment_probe_keys(name: Column, max_edits: int) -> Column:
    """Return keys matching one of the ``segment_index_keys`` of every name within ``max_edits``."""
    offsets = range(-max_edits, max_edits + 1)
    probes = [
        [length_delta, segment_index, shift]
        for length_delta, segment_index, shift in product(
            offsets, range(max_edits + 1), offsets
        )
        if abs(shift) + abs(length_delta + shift) <= max_edits
    ]

    def to_probe_key(probe: Column) -> Column:
        return _segment_key(
            name, F.length(name) + probe[0], probe[1], probe[2], max_edits
        )

    return F.array_distinct(F.transform(F.lit(probes), to_probe_key))


def _segment_key(
    text: Column, length: Column, segment_index: Column, shift: Column, max_edits: int
) -> Column:
    """Hash a segment of ``text``, using the bounds for a name of ``length`` offset by ``shift``."""
    start, end = (
        F.floor(length * i / (max_edits + 1)).cast("int")
        for i in (segment_index, segment_index + 1)
    )
    return F.xxhash64(
        length, segment_index, F.substr(text, start + shift + 1, end - start)
    )
