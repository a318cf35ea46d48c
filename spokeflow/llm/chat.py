"""Render each dialogue as ChatML, once from each participant's perspective."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.operators.joins import Lookup, attach
from spokeflow.operators.ranking import running_total

# ChatML special tokens that delimit a turn.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

SYSTEM = "system"
UNKNOWN = "unknown"

_TURN_SORT_FIELDS = ("turn", "speaker", "text")


def build_perspective_examples(
    turns: DataFrame, part_chars: int = 1_000_000, part_turns: int = 1_000
) -> DataFrame:
    """Build one training example per participant from ``conv_id, turn, role, text`` rows.

    Every ``role`` except ``system`` is a participant. In a participant's example, their own turns
    get the assistant role, other participants become named users, and system turns are unchanged.
    Returns ``conv_id, participant, part, n_turns, text, mask``. The loss mask lists the spans to
    train on (code points, end exclusive): the participant's messages, including their end tokens.

    A dialogue that exceeds ``part_chars`` or ``part_turns`` is never collected into a single row.
    It is split at turn boundaries; concatenating the texts in ``part`` order gives the full text.

    Rows are deduplicated. Turns are sorted by number (nulls first), then by role and text. A null
    text is treated as empty, a null role as ``unknown``, and rows with a null ``conv_id`` as one
    dialogue. A dialogue without participants yields one example with a null participant and an
    empty mask. Special tokens inside texts and names are escaped by inserting a space. Other
    columns are ignored.
    """
    turns = turns.select(
        F.struct("conv_id").alias("dialogue"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN)).alias("speaker"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    cost = F.greatest(F.length("text"), F.lit(-(-part_chars // part_turns)))
    costs = turns.groupBy("dialogue").agg(F.sum(cost).alias("cost"))
    long_dialogues = Lookup(
        costs.where(F.col("cost") > part_chars).select("dialogue"), ["dialogue"]
    )

    short_dialogues = _collect_turns(
        long_dialogues.attach_to(turns, "anti").withColumn(
            "part", F.lit(0).cast("bigint")
        )
    )
    participants = F.array_except("turns.speaker", F.array(F.lit(SYSTEM)))
    examples = short_dialogues.withColumn("participant", F.explode_outer(participants))
    if not long_dialogues.rows.isEmpty():
        parts = _split_long_dialogues(
            long_dialogues.attach_to(turns, "semi"), cost, part_chars
        )
        examples = examples.unionByName(parts)

    rendered = examples.withColumn("turns", F.transform("turns", _render_turn))
    texts = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["body"], F.lit("\n"))
    )
    return rendered.select(
        "dialogue.conv_id",
        "participant",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join(texts, "").alias("text"),
        _build_loss_mask(F.col("turns")).alias("mask"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_set(F.struct(*_TURN_SORT_FIELDS)))
    return turns.groupBy("dialogue", "part").agg(sorted_turns.alias("turns"))


def _split_long_dialogues(turns: DataFrame, cost: Column, part_chars: int) -> DataFrame:
    """Split long dialogues into parts, with a row per part and participant of the full dialogue."""
    cumulative_df = running_total(
        turns.distinct(), ["dialogue"], _TURN_SORT_FIELDS, cost, "reach"
    )
    parts = _collect_turns(
        cumulative_df.withColumn("part", F.floor((F.col("reach") - cost) / part_chars))
    )
    participants = turns.where(F.col("speaker") != SYSTEM).selectExpr(
        "dialogue", "speaker AS participant"
    )
    return attach(parts, participants.distinct(), ["dialogue"])


def _render_turn(turn: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(F.col("participant"))
    name = _sanitize_special_tokens(F.regexp_replace(turn["speaker"], r"\s", " "))
    role = (
        F.when(is_assistant, "assistant")
        .when(turn["speaker"] == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.concat(_sanitize_special_tokens(turn["text"]), F.lit(TURN_END)).alias("body"),
        is_assistant.alias("own"),
    )


def _sanitize_special_tokens(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = F.replace(text, F.lit(token), F.lit(f"{token[0]} {token[1:]}"))
    return text


def _build_loss_mask(turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["position"] + F.length(turn["header"])
        end = start + F.length(turn["body"])
        extended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["own"], extended).otherwise(acc["spans"])
        return F.struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(turns, initial, accumulate_spans)["spans"]
