from random import Random

import numpy as np
import pytest
import xxhash

from spokeflow.llm import queries
from spokeflow.llm.pivot_tables import find_near_duplicate_edges
from spokeflow.llm.simhash import NearDuplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_words,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples


def compute_simhash(text):
    words = words_of("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints, distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    return find_connected_components(fingerprints, edges)


def brute_force_simhash_clusters(rows):
    fingerprints = [compute_simhash(text) for _, text in rows]
    clusters = cluster_fingerprints(set(fingerprints), 2)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        ids = [
            i
            for (i, _), other in zip(rows, fingerprints)
            if other in clusters[fingerprint] and i is not None
        ]
        yield doc_id, fingerprint, min(ids, default=None)


@pytest.mark.parametrize("distance, cell_rows", [(2, 512), (2, 12), (3, 200)])
def test_edges_yield_same_components_as_all_pairs_comparison(
    spark, distance, cell_rows
):
    rng, fingerprints = Random(distance), {0, 2**64 - 1}
    for _ in range(60):
        fingerprint = rng.getrandbits(64)
        for _ in range(8):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 4))
            )
    center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 15)
    fingerprints |= {
        center ^ sum(rng.getrandbits(1) << bit for bit in variable_bits)
        for _ in range(500)
    }
    signed = [value - 2**63 for value in fingerprints]
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    actual = find_connected_components(
        signed, to_tuples(find_near_duplicate_edges(df, distance, cell_rows))
    )
    assert actual == cluster_fingerprints(signed, distance)


def test_clusters_and_deduplicates_near_duplicates_and_edge_cases(spark, at_scale):
    rng = Random(0)
    base = make_random_words(rng, 900)
    variants = [base[:n] + ["changed"] + base[n + 1 :] for n in range(0, 900, 30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, variants),
        " ".join(make_random_words(rng, 70_000)),
        "two words",
    ]
    rows = [*enumerate(texts), (3, "one"), (20, "same id but other words")]
    rows += [(None, "one"), (None, "no id")]
    df = make_documents_df(
        spark, rows, "fingerprint", "component_id", "row", "key", "root"
    )
    near_duplicates = NearDuplicates(df)
    expected = list(brute_force_simhash_clusters(rows))
    actual = [
        (i, value % 2**64, cluster_id)
        for i, value, cluster_id in to_tuples(near_duplicates.components())
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        len({value for _, value, _ in expected})
        > len({cluster_id for _, _, cluster_id in expected}) + 3
    )

    representatives = {
        row
        for row, (doc_id, _, cluster_id) in zip(rows, expected)
        if doc_id == cluster_id
    }
    assert_same_rows(
        near_duplicates.one_per_group(),
        [(*row, *["extra"] * 5) for row in representatives],
    )


def test_empty_input_returns_no_rows(spark):
    assert NearDuplicates(make_documents_df(spark, [])).components().isEmpty()


def test_report_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in brute_force_simhash_clusters(rows)
    ]
    assert_same_rows(queries.near_duplicates(spark, sample_dir), expected)
