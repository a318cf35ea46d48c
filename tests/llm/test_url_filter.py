from random import Random

import pytest
from pyspark.sql import functions as F

from spokeflow.llm import queries, sql
from spokeflow.llm.bloom_cascade import build_cascades
from spokeflow.llm.url_filter import apply_url_rules
from tests.llm.support import assert_matches_sql, get_final_plan
from tests.support import assert_same_rows

RULES_SCHEMA = "host string, path string, verdict string"


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_bloom_cascade_is_exact_on_universe_and_uses_few_bytes_per_key(spark):
    keys_df = spark.range(200_000).select(
        "id", F.concat(F.lit("key "), "id").alias("key")
    )
    members_df = keys_df.where("id % 97 = 0")
    universe_df = keys_df.where("id > 5000").select(
        F.array("key", F.lit("everywhere")).alias("keys")
    )
    (cascade,) = build_cascades(members_df, universe_df)
    actual = universe_df.select(F.explode(cascade.members(F.col("keys"))))
    assert_same_rows(
        actual, [(f"key {n}",) for n in range(5001, 200_000) if n % 97 == 0]
    )
    assert len(cascade.levels) >= 3 and cascade.size_bytes < 4 * 200_000 / 97
    assert (
        next(build_cascades(members_df, universe_df, max_bytes=1_000)).size_bytes
        <= 1_000
    )


def test_handles_edge_case_urls_without_join_or_shuffle(spark):
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.net/de/", "", "", None, "allow"),
        (
            "http://A.Example.NET/en/X?q=/y#z",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("://net/a://b", "net", "/a://b", "net/", "block"),
        (
            "x://É.org/fr/\n" + "é" * 50_000,
            "É.org",
            "/fr/\n" + "é" * 50_000,
            "org/fr/",
            "allow",
        ),
    ]
    df = make_urls_df(spark, [row[0] for row in expected]).selectExpr(
        "url", "1 AS host", "2 AS path"
    )
    result = apply_url_rules(
        df, spark.createDataFrame(list(queries.URL_RULES), RULES_SCHEMA)
    )
    assert_same_rows(result, expected)
    plan = get_final_plan(result)
    assert "Join" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("max_bytes", [10**6, 300], ids=["at_once", "in_parts"])
def test_large_rule_set_matches_brute_force(spark, max_bytes):
    rng = Random(0)

    def make_host_and_path(max_labels, max_segments):
        host = ".".join(
            rng.choices(["a", "bb", "c", "dd", "e", "f"], k=rng.randint(1, max_labels))
        )
        return host, "".join(
            rng.choices(["/x", "/xy", "/z/"], k=rng.randint(0, max_segments))
        )

    rules = [
        (*make_host_and_path(3, 2), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    expected = []
    for host, path in (make_host_and_path(5, 4) for _ in range(3_000)):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        *_, verdict, rule = max(matching_rules, default=("unlisted", None))
        expected.append((f"https://{host}{path}", host, path, rule, verdict))
    df = make_urls_df(spark, [row[0] for row in expected])
    result = apply_url_rules(
        df, spark.createDataFrame(rules, RULES_SCHEMA), "unlisted", max_bytes
    )
    assert_same_rows(result, expected)


def test_empty_inputs_and_malformed_rules(spark):
    urls_df = make_urls_df(spark, ["a://b/"])
    rules = [("B", None, "block")]
    assert (
        apply_url_rules(urls_df, spark.createDataFrame([], RULES_SCHEMA))
        .first()
        .verdict
        == "allow"
    )
    assert (
        apply_url_rules(urls_df, spark.createDataFrame(rules, RULES_SCHEMA))
        .first()
        .verdict
        == "block"
    )
    assert apply_url_rules(
        make_urls_df(spark, []), spark.createDataFrame(rules, RULES_SCHEMA)
    ).isEmpty()
    with pytest.raises(ValueError, match="Malformed"):
        apply_url_rules(
            urls_df, spark.createDataFrame([(None, "/", "block")], RULES_SCHEMA)
        )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sample_dir, sql.URL_VERDICTS
    )
