from collections import Counter
from random import Random
from unicodedata import category

from spokeflow.llm import queries
from spokeflow.llm.corpus import read_corpus
from spokeflow.llm.quality import Threshold, assess_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_final_plan,
    make_random_words,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows, to_tuples

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            s + n
            for s, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_sentence(rng, n_words=60):
    """Return a list of random words in which every third word is "the"."""
    return [
        "".join(rng.choices("bcdfgaeiou", k=5)) if n % 3 else "the"
        for n in range(n_words)
    ]


def test_base_metrics_match_brute_force_on_edge_cases_and_at_thresholds(spark):
    rng = Random(0)
    vocab = [f"u{n}" for n in range(85)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n\n \n \na\na \nb\r\nb\r\n",
        "<#*$%&|>",
        "a " * 8,
        "a " * 9,
    ]
    texts += map(
        " ".join, (vocab[:19], vocab[:20], vocab + vocab[:15], vocab[:84] + vocab[:15])
    )
    texts += [
        " ".join(make_random_words(rng, size, 3)) for size in (30, 100, 300, 60_000)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    result = assess_quality(
        make_documents_df(spark, rows, "quality", "words", "n_words")
    )
    result = result.select(
        "doc_id", *(f"quality.{name}" for name in BASE_METRIC_COLUMNS)
    )
    assert_same_rows(
        result, [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    )


def test_characters_are_counted_by_unicode_category(spark):
    def count_char_categories(text):
        categories = [category(char) for word in words_of(text) for char in word]
        return categories.count("Lu"), sum(code[0] not in "LM" for code in categories)

    rows = list(enumerate([*EDGE_CASE_TEXTS, "𝐀a𝐁 😀z😀 ǅ 1 2\t3"]))
    result = assess_quality(make_documents_df(spark, rows))
    result = result.select("doc_id", "quality.n_capitals", "quality.n_non_letters")
    assert_same_rows(
        result, [(doc_id, *count_char_categories(text)) for doc_id, text in rows]
    )


def test_each_rule_rejects_matching_low_quality_text(spark):
    words = make_sentence(Random(1))
    lines = [" ".join(words[start : start + 6]) for start in range(0, 60, 6)]
    cases = {
        "": " ".join(words),
        "mean_word_length": " ".join(w if w == "the" else w * 4 for w in words),
        "symbols_per_word": " | ".join(lines),
        "capital_share": " ".join(w if w == "the" else w.upper() for w in words),
        "non_letter_share": " ".join(
            w if w == "the" else f"{n:05}" for n, w in enumerate(words)
        ),
        "stop_word_share": " ".join(words).replace("the", "thy"),
        "words_per_line": "\n".join(words),
        "duplicate_line_share": " ".join(words) + "\nmenu" * 5,
        "bullet_line_share": "\n".join(f"- {line}" for line in lines),
        "ellipsis_line_share": "...\n".join(lines),
    }
    rows = [(rule, text, "en") for rule, text in cases.items()]
    rows += [("", cases["stop_word_share"], lang) for lang in (None, "fi")]
    df = spark.createDataFrame(rows, "rule string, text string, lang string")
    for row in assess_quality(df).collect():
        assert ("".join(row.quality.failed_rules), row.quality.kept) == (
            row.rule,
            not row.rule,
        )


def test_filter_accepts_custom_thresholds_and_preserves_columns(spark):
    rows = [
        (size, " ".join(make_sentence(Random(size), size))) for size in (10, 30, 31)
    ]
    df = make_documents_df(spark, rows, "quality", "row")
    filtered_df = filter_by_quality(df, [Threshold("n_words", most=30)])
    assert to_tuples(filtered_df) == [(*rows[1], "extra", "extra")]
    assert filter_by_quality(df, []).count() == 2
    assert filter_by_quality(make_documents_df(spark, [])).isEmpty()


def test_plan_has_no_shuffle_or_python_udf_and_splits_words_once(spark, sample_dir):
    df = read_corpus(spark, sample_dir, "documents").where("doc_id < 5")
    plan = get_final_plan(assess_quality(df).select("quality.*"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count(r"[^\x20\x09-\x0D]+, 0)") == 1


def test_report_matches_brute_force_and_agrees_with_labels(spark, sample_dir):
    report = queries.quality_verdicts(spark, sample_dir).toArrow()
    rows = read_table_rows(sample_dir, "documents")
    expected = [(row["doc_id"], *compute_base_metrics(row["text"])) for row in rows]
    assert_same_rows(report.select(["doc_id", *BASE_METRIC_COLUMNS]), expected)
    verdicts = {
        row["doc_id"]: row["kept"]
        for row in report.to_pylist()
        if not row["base_failed"]
    }
    labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if row["doc_id"] in verdicts
    ]
    assert sum(
        verdicts[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.95 * len(labels)
