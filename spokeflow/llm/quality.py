"""Quality rules: a table of thresholds, compiled into one expression of built-in functions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_REPEAT_WINDOW = 8
_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu",
    "es": "al con de del el en es la las lo los no para por que se su un una y",
    "fr": "au avec dans de des du en est et la le les par pas pour que qui sur un une",
}

# Each measure is one count divided by another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds for a ratio or count, in documents of at least ``from_words`` words."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")
    from_words: int = 0


THRESHOLDS = (
    Threshold("mean_word_length", least=2, most=12),
    Threshold("symbols_per_word", most=0.1),
    Threshold("capital_share", most=0.4),
    Threshold("non_letter_share", most=0.5),
    Threshold("stop_word_share", least=0.04, from_words=50),
    Threshold("words_per_line", least=2, from_words=50),
    Threshold("duplicate_line_share", most=0.5, from_words=50),
    Threshold("bullet_line_share", most=0.9, from_words=50),
    Threshold("ellipsis_line_share", most=0.5, from_words=50),
)


def assess_quality(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add the struct ``quality``: counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts of under 20 words, or with over 30% of their words inside repeated
    8-word windows. ``failed_rules`` names the measures outside their thresholds, and a document is
    ``kept`` if it has neither fault. The plan is a projection: no shuffle and no Python.

    A null text is empty, and fails for its length. A ratio that divides by zero is not judged, nor
    are stop words where ``lang`` is null, absent or not in ``stop_words``. Every row is judged on
    its own, repeated or not. An input column named ``quality`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lang = F.col("lang") if "lang" in documents.columns else F.lit(None).cast("string")
    counts = _let(
        F.regexp_extract_all(text, F.lit(_WORD), 0),
        lambda words: _let(
            F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
            lambda lines: _compute_text_counts(
                text, words, lines, _count_stop_words(words, lang, stop_words)
            ),
        ),
    )
    return documents.withColumn(
        "quality", _let(counts, lambda known: _apply_quality_rules(known, thresholds))
    )


def filter_by_quality(
    documents: DataFrame, thresholds: Sequence[Threshold] = THRESHOLDS
) -> DataFrame:
    """The rows that ``assess_quality`` keeps, with their columns unchanged."""
    judged = [name for name in ("text", "lang") if name in documents.columns]
    rows = documents.select(F.struct("*").alias("row"), *judged)
    return assess_quality(rows, thresholds).where("quality.kept").select("row.*")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once per row however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_word_count: Column
) -> Column:
    def is_bullet(line: Column) -> Column:
        return F.substring(F.ltrim(line), 1, 2).isin("- ", "* ", "• ")

    def trails_off(line: Column) -> Column:
        return F.rtrim(line).endswith("...") | F.rtrim(line).endswith("…")

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\s\p{M}]")),
        "n_stop_words": stop_word_count,
        "n_lines": F.size(lines),
        "n_bullet_lines": F.size(F.filter(lines, is_bullet)),
        "n_ellipsis_lines": F.size(F.filter(lines, trails_off)),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _count_stop_words(
    words: Column, lang: Column, stop_words: Mapping[str, str]
) -> Column:
    """Words of any listed language count, so that a wrong language tag rejects nothing."""
    listed = {word for line in stop_words.values() for word in line.split()}
    spellings = sorted(listed | {word.capitalize() for word in listed})
    count = F.size(F.filter(words, lambda word: word.isin(spellings)))
    return F.when(lang.isin(list(stop_words)), count)


def _sliding_windows(
    values: Column, join: Callable[[Column, Column], Column]
) -> Column:
    """Every ``_REPEAT_WINDOW`` successive values joined into one, by doubling."""

    def doubled(runs: Column, width: int) -> Column:
        count = F.size(runs) - width
        return F.zip_with(
            F.slice(runs, 1, count), F.slice(runs, width + 1, count), join
        )

    width = 1
    while width < _REPEAT_WINDOW:
        values = _let(values, lambda runs: doubled(runs, width))
        width *= 2
    return values


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has more than once.

    Hashes show that most texts have none. Only the others have their windows spelled out.
    """

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            before = F.get(ordered, place - 1)
            after = F.get(ordered, place + 1)
            return (window["words"] == before["words"]) | (
                window["words"] == after["words"]
            )

        return F.sort_array(F.filter(ordered, has_twin)["start"])

    def covered(starts: Column) -> Column:
        def until_next(start: Column, place: Column) -> Column:
            return F.least(F.get(starts, place + 1) - start, F.lit(_REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, until_next), F.lit(0), lambda a, b: a + b
        )

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashes = _sliding_windows(word_hashes, lambda a, b: F.xxhash64(a, b))
    all_differ = _let(
        hashes, lambda known: F.size(F.array_distinct(known)) == F.size(known)
    )
    placed = F.transform(
        _sliding_windows(words, lambda a, b: F.concat(a, F.lit(" "), b)),
        lambda window, start: F.struct(window.alias("words"), start.alias("start")),
    )
    starts = _let(F.sort_array(placed), repeated_starts)
    too_short = F.size(words) <= _REPEAT_WINDOW
    return F.when(too_short, 0).when(all_differ, 0).otherwise(_let(starts, covered))


def _apply_quality_rules(counts: Column, thresholds: Sequence[Threshold]) -> Column:
    def failure(rule: Threshold) -> Column:
        if rule.measure in RATIOS:
            value = F.try_divide(*(counts[name] for name in RATIOS[rule.measure]))
        else:
            value = counts[rule.measure]
        applies = counts["n_words"] >= rule.from_words
        return F.when(applies & ~value.between(rule.least, rule.most), rule.measure)

    repetitive = (
        100 * counts["n_repeat_words"] > _MAX_REPEATED_PERCENT * counts["n_words"]
    )
    base_failed = (counts["n_words"] < _MIN_WORDS) | repetitive
    failed_rules = F.array_compact(
        F.array(*map(failure, thresholds)).cast("array<string>")
    )
    return (
        counts.withField("base_failed", base_failed)
        .withField("kept", ~base_failed & (F.size(failed_rules) == 0))
        .withField("failed_rules", failed_rules)
    )
