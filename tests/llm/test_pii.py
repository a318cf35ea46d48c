"""All names, addresses, numbers and credentials in these tests are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import queries
from spokeflow.llm.corpus import read_corpus
from spokeflow.llm.pii import (
    find_personal_data,
    redact_personal_data,
    tag_texts,
    train_tagger,
)
from spokeflow.llm.pii_examples import generate_synthetic_example
from spokeflow.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from spokeflow.llm.skip_chain import Graph, RandomField
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_same_rows, read_table_rows


def passes_luhn(digits):
    doubled = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m, d: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m, d: 13 <= len(d) <= 19 and passes_luhn(d)),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m, d: 9 <= len(d) <= 15),
}


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return train_tagger(
        read_corpus(spark, sample_dir, "documents").where("doc_id % 2 = 0")
    )


def find_pii(text, tagger):
    return [
        (kind, text[start:end]) for kind, start, end in tag_texts([text], tagger)[0]
    ]


@settings(max_examples=1_000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"@.. -_+(é", "a", "b.c", "1.", "0255", "256", "4111", "1111"])
    )
)
def test_linear_time_search_matches_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == find_reference_spans(
        "".join(fragments)
    )


def test_loopy_belief_propagation_approximates_exact_marginals():
    rng = np.random.default_rng(0)
    unary = rng.normal(size=(3, 5))
    pairwise = rng.normal(0, 0.5, (2, 3, 3))
    edges = [np.array([[0, 1, 2, 3], [1, 2, 3, 4]]), np.array([[0], [4]])]
    exact = np.zeros((3, 5))
    for labels in map(np.array, product(range(3), repeat=5)):
        pairwise_score = sum(
            table[tuple(labels[endpoints])].sum()
            for table, endpoints in zip(pairwise, edges)
        )
        exact[labels, range(5)] += np.exp(
            unary[labels, range(5)].sum() + pairwise_score
        )
    actual, _ = RandomField(unary, pairwise).marginals(Graph(np.arange(5)[None], edges))
    np.testing.assert_allclose(actual, exact / exact.sum(axis=0), atol=0.02)


def test_skip_edges_propagate_name_labels_to_distant_mentions_within_document(tagger):
    suffix = (
        "The weather in Paris was fine. " * 300
        + "Later, Varnabas left with Quillon's dog."
    )
    text = f"We met Dr. Quillon Varnabas at the lab. {suffix}"
    names = [("name", "Quillon Varnabas"), ("name", "Varnabas"), ("name", "Quillon")]
    assert find_pii(text, tagger) == names
    assert tag_texts([text, suffix], tagger)[1] == []
    linear_chain_weights = tagger.pairwise * np.float32([1, 1, 0, 0])[:, None, None]
    assert find_pii(text, replace(tagger, pairwise=linear_chain_weights)) == names[:1]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "password: hunterxyz9 and then hunterxyz9 again",
            [("secret", "hunterxyz9")] * 2,
        ),
        ("SSN 123-45-6789; as said, 123-45-6789.", [("account", "123-45-6789")] * 2),
        (
            "Use +1 (555) 010-9876 or 010-9876",
            [("phone", "+1 (555) 010-9876"), ("contact", "010-9876")],
        ),
        (
            "In 2024 the key is in Oslo, see commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0.",
            [],
        ),
    ],
)
def test_context_cues_determine_pii_labels(tagger, text, expected):
    assert find_pii(text, tagger) == expected


# The passwords and numbers in the next three tests are synthetic.
@pytest.mark.parametrize(
    "cue, kind, value",
    [
        ("password:", "secret", "swordfish"),
        ("password:", "secret", "hunter"),
        ("account no.", "account", "48213"),
        ("phone:", "contact", "555 010 9876"),
        ("account:", "account", "1234 5678 9012 3456"),
    ],
)
@pytest.mark.parametrize("repeats", [1, 40])
def test_label_propagates_to_exact_repeats_within_document(
    tagger, cue, kind, value, repeats
):
    suffix = f"and then {value} came up again " * repeats
    text = f"{cue} {value} {suffix}"
    assert find_pii(text, tagger) == [(kind, value)] * (1 + repeats)
    assert tag_texts([text, suffix], tagger)[1] == []


def test_grouped_number_label_propagates_only_to_full_matches(tagger):
    text = "phone: 555 010 9876 and 555 pears, lot 555 777 1234, then 12 555 010 9876 again"
    first, repeat = find_pii(text, tagger)
    assert first == ("contact", "555 010 9876")
    assert repeat[0] == "contact" and repeat[1].endswith("555 010 9876")


def test_common_words_sharing_stem_with_cued_token_are_not_tagged(tagger):
    text = (
        "The secret: the cat likes the sun. Mr. Brown has a brown dog, so Brown walks."
    )
    assert find_pii(text, tagger) == [("name", "Brown")] * 2
    assert find_pii("we call 12 times and buy 12 eggs", tagger) == []


def test_synthetic_examples_repeat_lowercase_secrets_and_grouped_numbers():
    rng, repeated = Random(99), set()
    for text, spans in (generate_synthetic_example("", rng) for _ in range(200)):
        values = [text[start:end] for _, start, end in spans]
        assert all(values)
        repeated |= {value for value in values if values.count(value) > 1}
    for pattern in ("[a-z]+", "[0-9]{3} [0-9]{3} [0-9]{4}"):
        assert any(re.fullmatch(pattern, value) for value in repeated)


def test_precision_and_recall_on_held_out_texts_with_unseen_entities(
    tagger, sample_dir
):
    rng = Random(99)
    held_out = [
        row["text"]
        for row in read_table_rows(sample_dir, "documents")
        if row["doc_id"] % 2
    ]
    texts, injected_spans = zip(
        *(generate_synthetic_example(text, rng) for text in held_out)
    )
    expected = [
        [*spans, *find_reference_spans(text)]
        for text, spans in zip(texts, injected_spans)
    ]
    predicted, expected = (
        {
            (doc_index, start, end)
            for doc_index, spans in enumerate(spans_by_doc)
            for _, start, end in spans
        }
        for spans_by_doc in (tag_texts(texts, tagger), expected)
    )
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_redaction_replaces_pii_and_preserves_other_data(spark, tagger):
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "7" * 200_000 + " " + "a" * 200_000 + "@"),
        (3, "one"),
    ]
    text = "😀 jo@10.0.0.1 paid by 4111 1111 1111 1111, said Mrs. Okoro. So Okoro did."
    redacted = "😀 [email] paid by [card], said Mrs. [name]. So [name] did."
    df = make_documents_df(spark, [*clean_rows, (99, text)], "pii", "row").selectExpr(
        "*", "-1 AS n_chars"
    )
    expected = [(*row, "extra", "extra", -1) for row in clean_rows]
    expected.append((99, redacted, "extra", "extra", len(redacted)))
    assert_same_rows(redact_personal_data(df, tagger), expected)


def test_tagger_trains_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    tagger = train_tagger(empty_df)
    assert find_pii("ask Mr. Tovrik", tagger) == [("name", "Tovrik")]
    assert find_personal_data(empty_df, tagger).collect() == []


def test_report_includes_all_pattern_matches_and_does_not_flag_clean_documents(
    spark, sample_dir
):
    report = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    for document in read_table_rows(sample_dir, "documents"):
        row, spans = report.pop(document["doc_id"]), find_reference_spans(
            document["text"]
        )
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert (
            row.spans.startswith(serialized)
            if "token" in document["text"]
            else row.spans == serialized
        )
        assert "secret" in row.spans or not re.search(
            r'\btoken = "\w+"', document["text"]
        )
    assert not report
