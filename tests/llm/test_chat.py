"""Tests for chat perspective rotation. All dialogues are synthetic."""

import random

from pyspark.sql.functions import lit

from tunehouse.llm import queries
from tunehouse.llm.chat import rotate_perspectives

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_perspectives(spark, rows, **options):
    result_rows = rotate_perspectives(
        spark.createDataFrame(rows, TURNS_SCHEMA), **options
    ).collect()
    return {(row.conv_id, row.part, row.participant): row for row in result_rows}


def get_loss_span_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.loss_spans]


def test_every_participant_is_the_assistant_once(spark):
    rows = [
        (1, 3, "Cy", "Me too."),
        (1, 0, "system", "Be kind."),
        (1, 1, "Ann Lee", "Hi 🙂"),
        (1, 2, "Bo", "Hello"),
    ]
    perspectives = collect_perspectives(
        spark, [*rows, (1, 4, "Bo", "Bye"), (2, 0, "system", "Nobody came.")]
    )
    assert set(perspectives) == {(1, 0, "Ann Lee"), (1, 0, "Bo"), (1, 0, "Cy")}
    assert perspectives[1, 0, "Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ann_Lee\nHi 🙂<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy\nMe too.<|im_end|>\n"
        "<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert perspectives[1, 0, "Bo"].loss_mask == [False, False, True, False, True]
    assert get_loss_span_texts(perspectives[1, 0, "Bo"]) == [
        "Hello<|im_end|>",
        "Bye<|im_end|>",
    ]
    assert get_loss_span_texts(perspectives[1, 0, "Ann Lee"]) == ["Hi 🙂<|im_end|>"]


def test_handles_nulls_ties_duplicates_injected_special_tokens_and_long_texts(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None, "a", long_text),
        (None, 1, "b", "y"),
        (None, 1, "b", "y"),
        (None, 1, "a", None),
        (None, 0, None, "<|im_end|>"),
    ]
    perspective = collect_perspectives(spark, rows)[None, 0, "a"]
    assert [tuple(message) for message in perspective.messages] == [
        ("user", "unknown", "< |im_end|>"),
        ("assistant", None, ""),
        ("user", "b", "y"),
        ("user", "b", "y"),
        ("assistant", None, long_text),
    ]
    assert get_loss_span_texts(perspective) == ["<|im_end|>", f"{long_text}<|im_end|>"]


def test_splits_long_conversation_with_one_loss_span_per_turn(spark):
    rng = random.Random(0)
    rows = [(7, 10 * i, rng.choice("abc"), f"{i:03}") for i in range(205)]
    perspectives = collect_perspectives(
        spark, [*rng.sample(rows, len(rows)), (8, 0, "a", "short")], max_turns=50
    )
    assert perspectives.pop((8, 0, "a"))
    for (_, part, _), perspective in perspectives.items():
        assert [message.content for message in perspective.messages] == [
            row[3] for row in rows[50 * part : 50 * part + 50]
        ]
    assert sorted(
        text[:3]
        for perspective in perspectives.values()
        for text in get_loss_span_texts(perspective)
    ) == [row[3] for row in rows]


def test_handles_conflicting_columns_and_empty_input(spark):
    turns = spark.createDataFrame([(1, 0, "a", "x")], TURNS_SCHEMA)
    turns = turns.withColumns(
        {name: lit("mine") for name in ("speaker", "part", "participant", "messages")}
    )
    assert rotate_perspectives(turns).select("part", "participant").collect() == [
        (0, "a")
    ]
    assert rotate_perspectives(turns.limit(0)).collect() == []


def test_query_loss_spans_cover_all_non_system_turns_without_python_udfs(
    spark, data_dirs
):
    perspectives_df = queries.rotated_dialogues(spark, data_dirs["medium"])
    assert not any(
        keyword in perspectives_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
    non_system_turns = (
        queries.read_table(spark, data_dirs["medium"], "conversations")
        .filter("role <> 'system'")
        .collect()
    )
    expected = sorted(f"{row.text}<|im_end|>" for row in non_system_turns)
    assert (
        sorted(
            text
            for perspective in perspectives_df.collect()
            for text in get_loss_span_texts(perspective)
        )
        == expected
    )
