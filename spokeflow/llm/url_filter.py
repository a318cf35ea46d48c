"""URL allowlists and blocklists, applied with a Bloom filter cascade instead of a join."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.llm.bloom_cascade import MAX_BYTES, build_cascades
from spokeflow.session import stored

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and its ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the URL's path. The longest matching rule takes precedence, then the
    longer host, then ``block``. If none matches, ``rule`` is null and the verdict is ``default``.

    Each page has a lookup key for every rule that could match it. The cascade is built over the
    keys of all pages, so it has no false positives for them, and the pages are neither joined nor
    shuffled. If the cascade would exceed ``max_bytes``, the rules are split and applied in
    multiple passes.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. A rule with
    a null or empty path matches every path; a malformed rule raises ``ValueError``. Duplicate rules
    have no effect, duplicate pages are preserved, and existing columns with the same names as the
    four output columns are overwritten.
    """
    rules = _validate_rules(rules)
    parsed_df = pages.withColumns(
        {
            "host": _ascii_lower(
                F.regexp_extract(
                    F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 1
                )
            ),
            "path": F.regexp_extract(
                F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, 2
            ),
        }
    )
    lookup_keys = _candidate_rule_keys(rules)
    rule_keys_df = rules.select(_rule_key("verdict", "host", "path").alias("key"))
    matched_df = parsed_df.withColumn("rule", F.array().cast("array<string>"))
    previous_cascade = None
    for cascade in build_cascades(
        rule_keys_df, parsed_df.select(lookup_keys.alias("keys")), max_bytes
    ):
        if previous_cascade:
            matched_df = stored(matched_df)
            previous_cascade.release()
        matched_df = matched_df.withColumn(
            "rule", F.concat("rule", cascade.members(lookup_keys))
        )
        previous_cascade = cascade
    return (
        matched_df.withColumn(
            "rule", F.array_max(F.transform("rule", _precedence_sort_key))
        )
        .withColumn("verdict", F.coalesce("rule.verdict", F.lit(default)))
        .withColumn("rule", F.col("rule.rule"))
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        F.col("host").rlike(r"\A[^/]+\z")
        & F.col("path").rlike(r"\A(/|\z)")
        & F.col("verdict").isin(*VERDICTS)
    )
    if malformed := rules.where(~F.coalesce(is_valid, F.lit(False))).first():
        raise ValueError(f"Malformed rule: {malformed.asDict()}")
    return rules


def _candidate_rule_keys(rules: DataFrame) -> Column:
    """Build a lookup key from a ``host`` suffix and ``path`` prefix for each distinct rule shape.

    A shape is a verdict, host label count and path length, so the number of shapes is bounded by
    URL length rather than by the number of rules.
    """
    size_cols = F.size(F.split("host", r"\.")), F.length("path")
    rule_shapes = sorted(rules.select("verdict", *size_cols).distinct().collect())
    keys = (
        _rule_key(
            F.lit(verdict),
            F.substring_index("host", ".", -num_labels),
            F.left("path", F.lit(path_length)),
        )
        for verdict, num_labels, path_length in rule_shapes
    )
    return F.array(*keys).cast("array<string>")


def _rule_key(verdict: Column | str, host: Column | str, path: Column | str) -> Column:
    return F.concat(verdict, F.lit(" "), host, path)


def _precedence_sort_key(key: Column) -> Column:
    verdict, rule = (F.split(key, " ", 2)[index] for index in (0, 1))
    host_length = F.length(F.substring_index(rule, "/", 1))
    return F.struct(
        F.length(rule), host_length, verdict.alias("verdict"), rule.alias("rule")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
