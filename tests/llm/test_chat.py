"""Tests for chat template formatting, using synthetic conversations."""

import random
import re
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from pumplake.llm import chat
from tests.building import make_df, collect_rows
from tests.llm.inventing import EDGE_CASE_TEXTS, collect_records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"

TAGGED_TEMPLATE = replace(
    chat.DEFAULT_TEMPLATE,
    opening="<|start|>",
    separator="\n",
    closing="<|end|>",
    controls=("<|", "|>", "end"),
)


def test_builds_segments_with_loss_mask(spark):
    turns_df = make_df(
        spark,
        TURNS_SCHEMA,
        [(1, 1, "assistant", "4 </turn>"), (1, 0, "user", r"2\2 ###")],
    )
    (row,) = collect_records(chat.format_conversations(turns_df), "conv_id")
    assert row["text"] == "### User:\n2\\02 \\1</turn>\n### Assistant:\n4 \\2</turn>\n"
    assert [segment["text"] for segment in row["segments"] if segment["loss"]] == [
        "4 \\2"
    ]

    segments = collect_records(
        chat.build_chat_segments(
            turns_df, replace(TAGGED_TEMPLATE, loss_on_closing=True)
        ),
        "part",
        "position",
    )
    assert [
        (segment["kind"], segment["text"], segment["loss"]) for segment in segments[2:]
    ] == [
        ("closing", "<|end|>", False),
        ("header", "<|start|>Assistant\n", False),
        ("body", "4 </turn>", True),
        ("closing", "<|end|>", True),
    ]


@pytest.mark.parametrize("template", [chat.DEFAULT_TEMPLATE, TAGGED_TEMPLATE])
def test_round_trips_injected_markers_and_edge_case_turns(spark, template):
    rng = random.Random(0)
    fragments = [
        "\\",
        "0",
        "1",
        "2",
        "#",
        "###",
        "### User:\n",
        "</turn>",
        "</",
        "turn>",
        "\n",
        "<|",
        "end",
        "|>",
        "?",
    ]
    adversarial_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)
    ]
    roles = ["user", "assistant", "Assistant", None, "a:\nb</turn>\n", "ñ"]
    texts = [*adversarial_texts, *EDGE_CASE_TEXTS, "long # " * 300_000]
    rows = [(i % 40, i * 7, rng.choice(roles), text) for i, text in enumerate(texts)]
    formatted_df = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows))), template
    )
    parsed_df = formatted_df.select(
        "conv_id",
        chat.parse_turns(F.col("text"), template),
        chat.extract_loss_text("segments", template),
    )
    actual = collect_records(parsed_df.toDF("conv_id", "turns", "trained"), "conv_id")
    assert len(actual) == 40
    for row in actual:
        expected = [
            {"role": role or "", "text": text or ""}
            for conv_id, _, role, text in rows
            if conv_id == row["conv_id"]
        ]
        assert row["turns"] == expected
        assert row["trained"] == "".join(
            turn["text"] for turn in expected if turn["role"] == "assistant"
        )


def test_turn_order_validation_matches_regex_across_parts(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    sequences = [
        "".join(seq) for size in range(1, 6) for seq in product(roles, repeat=size)
    ]
    rows = [
        (n, 100 * turn - 150, roles[code], "")
        for n, seq in enumerate(sequences)
        for turn, code in enumerate(seq)
    ]
    is_complete = re.compile(r"s?ua(ua|t+a)*").fullmatch

    def get_expected(seq: str) -> tuple:
        n_in_order = max(
            n
            for n in range(len(seq) + 1)
            if any(is_complete(seq[:n] + suffix) for suffix in ("", "a", "ua"))
        )
        status = (
            "complete"
            if is_complete(seq)
            else "unfinished" if n_in_order == len(seq) else "out_of_order"
        )
        return status, len(seq), n_in_order

    assert collect_rows(
        chat.validate_turn_order(make_df(spark, TURNS_SCHEMA, rows))
    ) == [(n, *get_expected(seq)) for n, seq in enumerate(sequences)]


def test_handles_nulls_ties_duplicates_and_column_collisions(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 5, "user", "b"),
        (None, 5, "user", "a"),
        (None, 5, "user", "a"),
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("part", "segments", "status")}
    )
    (row,) = (
        chat.format_conversations(turns_df)
        .withColumn("turns", chat.parse_turns(F.col("text")))
        .collect()
    )
    assert (row.conv_id, row.status, row.n_in_order) == (None, "out_of_order", 1)
    assert [turn.text for turn in row.turns] == ["a", "a", "b", "last"]
    assert chat.format_conversations(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_splits_large_conversation_into_parts_without_python_udfs(spark):
    turns_df = spark.range(40_000).selectExpr(
        "1 conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role"
    )
    turns_df = turns_df.withColumn("text", F.lit("x"))
    segments_df = chat.build_chat_segments(turns_df)
    assert collect_rows(
        segments_df.groupBy("status", "part").count().groupBy("status").max("count")
    ) == [("complete", 3 * 256)]
    turn_count_df = chat.format_conversations(turns_df).select(
        F.array_size(chat.parse_turns(F.col("text")))
    )
    assert collect_rows(turn_count_df) == [(40_000,)]
    assert not re.search(
        "Python|Arrow|Pandas",
        turn_count_df._jdf.queryExecution().executedPlan().toString(),
    )


@pytest.mark.parametrize(
    "change",
    [
        {"controls": ("###",)},
        {"closing": "###\n###"},
        {"controls": ("</turn>", "1x")},
        {"separator": "s"},
    ],
)
def test_rejects_templates_that_cannot_round_trip(change):
    with pytest.raises(ValueError):
        replace(chat.DEFAULT_TEMPLATE, **change)
