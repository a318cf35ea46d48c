"""Detect and redact PII using regexes and a skip-chain conditional random field (CRF)."""

from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from spokeflow.llm.pii_examples import generate_synthetic_example
from spokeflow.llm.pii_graph import FEATURE_COUNT, LABELS, PATTERN_LABELS, TokenGraph
from spokeflow.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from spokeflow.llm.skip_chain import RandomField, fit_random_field
from spokeflow.llm.workers import iter_text_slices, prepare_text_column

PII_KINDS = (*PATTERN_KINDS, *LABELS[1:])

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
_FINDINGS_TYPE = pa.struct({"spans": pa.list_(_SPAN_TYPE), "redacted": pa.string()})


def train_tagger(
    documents_df: DataFrame,
    sample_rows: int = 400,
    max_text_bytes: int = 2_000,
    seed: int = 0,
) -> RandomField:
    """Train a tagger on an unlabeled corpus using synthetic examples; see ``pii_examples``.

    Samples by hash up to ``sample_rows`` complete texts of at most ``max_text_bytes`` each. If
    fewer are available they are reused; if there are none, only synthetic phrases are used.
    """
    # Downsample first, since otherwise every task would return a full sample of its own.
    stride = documents_df.count() // (10 * sample_rows) + 1
    sample = (
        documents_df.where(F.octet_length("text") <= max_text_bytes)
        .select(F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot"), "text")
        .where(F.col("lot") % stride == 0)
        .orderBy("lot")
        .head(sample_rows)
    )
    base_texts = islice(cycle([row["text"] for row in sample] or [""]), sample_rows)
    rng = Random(seed)
    return fit_tagger([generate_synthetic_example(text, rng) for text in base_texts])


def fit_tagger(examples: Sequence[tuple[str, Sequence[Span]]]) -> RandomField:
    """Fit a tagger to texts annotated with ``LABELS`` spans. Regex matches need no annotation."""
    texts = [text for text, _ in examples]
    pattern_spans = [find_pattern_spans(text) for text in texts]
    token_graph = TokenGraph(texts, pattern_spans)
    label_ids = {
        kind: LABELS.index(PATTERN_LABELS.get(kind, kind)) for kind in PII_KINDS
    }
    gold_labels = token_graph.covering(
        [
            [*matched, *annotated]
            for matched, (_, annotated) in zip(pattern_spans, examples)
        ],
        label_ids,
    )
    return fit_random_field(token_graph.graph, gold_labels, len(LABELS), FEATURE_COUNT)


def find_personal_data(documents_df: DataFrame, tagger: RandomField) -> DataFrame:
    """Add a ``pii`` struct with the ``spans`` detected in ``text`` and the ``redacted`` text.

    Regexes detect email addresses, IP addresses, card numbers and international phone numbers.
    The tagger adds names, secrets, account numbers and other contact details. Its skip edges
    propagate a label from a mention identified by context to similar tokens anywhere in the
    document. Spans are ``kind, start, end`` in code points, end exclusive, sorted in ``PII_KINDS``
    order and then by start. Regex matches of different kinds may overlap. No shuffle is required.

    Null text is treated as empty. ``redacted`` is null if no spans are found. Every row is scanned
    in full and independently, including duplicates. An existing ``pii`` column is replaced.
    """

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def detect_pii(batch: pa.Array) -> pa.Array:
        findings = []
        for texts in (
            batch[row_slice].to_pylist() for row_slice in iter_text_slices(batch)
        ):
            for text, spans in zip(texts, tag_texts(texts, tagger)):
                findings.append((spans, _redact_spans(text, spans) if spans else None))
        return pa.array(findings, _FINDINGS_TYPE)

    return documents_df.withColumn(
        "pii", detect_pii(prepare_text_column(documents_df.sparkSession))
    )


def redact_personal_data(documents_df: DataFrame, tagger: RandomField) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[email]``.

    All rows and columns are preserved. Overlapping spans share one placeholder. ``n_chars``, if
    present, is recomputed for redacted rows. Other rows, including null texts, are unchanged.
    """
    findings_df = find_personal_data(
        documents_df.select(F.struct("*").alias("row"), "text"), tagger
    )
    redacted_row = F.col("row").withField("text", F.col("pii.redacted"))
    if "n_chars" in documents_df.columns:
        length = F.length("pii.redacted").cast(documents_df.schema["n_chars"].dataType)
        redacted_row = redacted_row.withField("n_chars", length)
    output_row = F.when(F.col("pii.redacted").isNull(), F.col("row")).otherwise(
        redacted_row
    )
    return findings_df.select(output_row.alias("row")).select("row.*")


def tag_texts(texts: Sequence[str], tagger: RandomField) -> list[list[Span]]:
    """Return the PII spans of each text, sorted in ``PII_KINDS`` order and then by start."""
    spans = [find_pattern_spans(text) for text in texts]
    token_graph = TokenGraph(texts, spans)
    for row, span in token_graph.spans(tagger.labels(token_graph.graph)):
        spans[row].append(span)
    return [
        sorted(text_spans, key=lambda span: (PII_KINDS.index(span[0]), span[1]))
        for text_spans in spans
    ]


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
