"""Turning dialogues of any number of speakers into one training example per participant.

In each example that participant is the assistant, all others are users who carry their names, and
only the assistant's words are trained on. The work is done by built-in functions alone.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import rank_in_group
from tunehouse.storage.scratch import materialize

UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ["unnumbered", "turn", "speaker", "content"]


@dataclass(frozen=True)
class ChatTemplate:
    """A message is ``start``, its role, any name after ``name_prefix``, a line break, its content and ``end``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    name_prefix: str = " name="
    separator: str = "\n"

    def defused(self, text: Column) -> Column:
        """Text in which a space breaks up the markers, so that a speaker cannot forge a message."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return text

    def header(self, message: Column) -> Column:
        """All of a message before its content."""
        return concat(
            lit(self.start),
            concat_ws(self.name_prefix, message.role, message["name"]),
            lit("\n"),
        )


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    system_speakers: Sequence[str] = ("system",),
    max_turns: int = 512,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation, ``part`` and ``participant``.

    - ``messages``: ``role``, ``name`` and ``content`` of each turn as that participant sees it;
    - ``loss_mask``: for each message, whether it is the participant's own;
    - ``text``: the messages rendered with the template;
    - ``loss_spans``: ``start`` and ``end`` in ``text``, in code points from 0, of each own content and its end marker.

    System speakers keep the role ``system`` and get no example. A conversation of more than
    ``max_turns`` turns is cut into consecutive parts, each rotated over those who speak in it, so
    no turn is lost and no task gathers an unbounded conversation.

    A null text is empty, a null speaker is ``unknown``, and rows with a null conversation form one.
    Turns without a number come last; ties go by speaker and text. Repeated rows are repeated
    messages. Texts are never shortened, and other columns are ignored.
    """
    rows = turns.select(
        struct(turns[conversation_col].alias("id")).alias("conversation"),
        turns[turn_col].isNull().alias("unnumbered"),
        turns[turn_col].alias("turn"),
        coalesce(turns[speaker_col].cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        template.defused(coalesce(turns[text_col], lit(""))).alias("content"),
    )
    parts = _with_parts(rows, max_turns).groupBy("conversation", "part")
    dialogues = parts.agg(sort_array(collect_list(struct(*_TURN_ORDER))).alias("turns"))
    participants = array_except(
        "turns.speaker", lit(list(system_speakers)).cast("array<string>")
    )

    def as_message(turn: Column) -> Column:
        role = (
            when(turn.speaker == col("participant"), "assistant")
            .when(turn.speaker.isin(list(system_speakers)), "system")
            .otherwise("user")
        )
        name = template.defused(regexp_replace(turn.speaker, r"[\s\p{Cc}]+", "_"))
        return struct(
            role.alias("role"),
            when(role == "user", name).alias("name"),
            turn.content.alias("content"),
        )

    def rendered(message: Column) -> Column:
        return concat(
            template.header(message),
            message.content,
            lit(template.end + template.separator),
        )

    views = dialogues.withColumn("participant", explode(participants))
    return views.withColumn("messages", transform("turns", as_message)).select(
        col("conversation.id").alias(conversation_col),
        "part",
        "participant",
        "messages",
        transform("messages", lambda message: message.role == "assistant").alias(
            "loss_mask"
        ),
        concat_ws("", transform("messages", rendered)).alias("text"),
        _compute_loss_spans(col("messages"), template).alias("loss_spans"),
    )


def _with_parts(rows: DataFrame, max_turns: int) -> DataFrame:
    """Only the turns of long conversations need a rank, which is found without sorting any in one task."""
    long = materialize(
        rows.groupBy("conversation")
        .count()
        .filter(col("count") > max_turns)
        .drop("count")
    )
    ranked = rank_in_group(
        skew_join(rows, long, "conversation", "semi"),
        ["conversation"],
        _TURN_ORDER,
        "rank",
    )
    cut = ranked.withColumn("part", expr(f"(rank - 1) div {max_turns}")).drop("rank")
    return (
        skew_join(rows, long, "conversation", "anti")
        .withColumn("part", lit(0))
        .unionByName(cut)
    )


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def advance(done: Column, message: Column) -> Column:
        start = done.length + length(template.header(message))
        end = start + length(message.content) + len(template.end)
        with_own = array_append(
            done.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message.role == "assistant", with_own).otherwise(done.spans)
        return struct(
            (end + len(template.separator)).alias("length"), spans.alias("spans")
        )

    nothing = expr(
        "named_struct('length', 0, 'spans', CAST(array() AS array<struct<start: int, end: int>>))"
    )
    return aggregate(messages, nothing, advance).spans
